"""Tests for the metrics table, reports and chart datasets. All index values are synthetic."""

from __future__ import annotations

import re
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from basketline.jobs.load import import_history, load_messages
from basketline.jobs.refresh import Outputs
from basketline.operators import reports
from basketline.operators.metrics import inflation_metrics
from basketline.session import create_small_df
from basketline.sources.exports import SUMMARY_REPORT, WIDE_REPORT
from basketline.sources.warehouse import Warehouse
from tests.support import (
    write_landing_file,
    make_ledger_df,
    measured,
    make_messages_from_payloads,
    month,
    payload,
    collect_sorted_rows,
    settings,
)

# June of the first year is missing, and March is zero.
VALUES_WITH_GAP = [100, 101, 0, 103, 104, None, *range(106, 117)]


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, str(tmp_path / "outputs"))


def read_csv_lines(folder, report_name):
    """Return the lines of a report's CSV part files in file name order, with a single header."""
    parts = [
        part.read_text().splitlines()
        for part in sorted(Path(folder, report_name).glob("*.csv"))
    ]
    assert len({part[0] for part in parts}) == 1
    return [parts[0][0], *(line for part in parts for line in part[1:])]


def test_lags_are_row_based_and_zero_denominator_returns_null(spark):
    metrics = (
        inflation_metrics(make_ledger_df(spark, cpi=VALUES_WITH_GAP))
        .orderBy("date")
        .collect()
    )
    metric_values = [
        tuple(None if x is None else float(x) for x in row[-3:]) for row in metrics
    ]
    assert metric_values[:4] == [
        (None, None, 100),
        (1, None, 100.5),
        (-100, None, 67),
        (None, None, 68),
    ]
    assert metric_values[5] == (1.9231, None, 104.3333)
    assert [row[1] for row in metric_values[11:]] == [None, 13, 12.8713, None, 12.6214]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_overflow_fails_refresh_and_preserves_existing_metrics(spark, outputs, ansi):
    outputs.refresh_metrics(make_ledger_df(spark, cpi=[128, 128.04]))
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(
            PySparkException, match="out of range for bls cpi 2020-02-01"
        ):
            outputs.refresh_metrics(make_ledger_df(spark, cpi=[0.0001, 1000]))
    assert collect_sorted_rows(outputs.metrics(), "pct_change_1m") == [
        (None,),
        (Decimal("0.0313"),),
    ]


def test_ranking_breaks_ties_by_date_desc_then_source_asc(spark, catalog):
    tied_yoy_values = [100] * 12 + [105] * 6
    ledger_df = make_ledger_df(
        spark, "bls", us_all_items_cpi=tied_yoy_values, outside=[1] * 12 + [2]
    ).union(make_ledger_df(spark, "imf", us_all_items_cpi=tied_yoy_values))
    metrics_df = reports.supported(inflation_metrics(ledger_df), catalog)
    expected = [
        (month(i), source) for i in range(17, 12, -1) for source in ("bls", "imf")
    ]
    ranked_rows = collect_sorted_rows(
        reports.top_periods(metrics_df), "rank_12m", "date", "source"
    )
    assert [row[1:] for row in ranked_rows] == expected
    assert collect_sorted_rows(reports.top_chart(metrics_df), "position", "bar_label")[
        0
    ] == (1, "2021-02 | BLS")


def test_export_writes_sorted_csv_and_overwrites_on_rerun(spark, outputs, catalog):
    outputs.refresh_metrics(
        make_ledger_df(spark, us_all_items_cpi=VALUES_WITH_GAP, outside=[1])
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert list(outputs.export(catalog).values()) == [1, 16, 3, 22]
    assert read_csv_lines(outputs.reports_folder, "source_summary") == [
        "normalized_series,source,record_count,min_value,max_value,avg_value",
        "us_all_items_cpi,bls,16,0.0000,116.0000,101.8125",
    ]
    header, *lines = read_csv_lines(outputs.reports_folder, "inflation_metrics")
    assert (
        header
        == "date,normalized_series,source,pct_change_1m,pct_change_12m,rolling_avg_3m"
    )
    assert lines == sorted(lines, reverse=True)
    assert lines[-1] == "2020-01-01,us_all_items_cpi,bls,,,100.0000"

    outputs.refresh_metrics(make_ledger_df(spark))
    assert list(outputs.export(catalog).values()) == [0, 0, 0, 0]
    assert read_csv_lines(outputs.reports_folder, "top_12m_inflation_periods") == [
        header
    ]
    assert outputs.charts().isEmpty()


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    notes_path = write_landing_file(
        tmp_path / SUMMARY_REPORT.name, "notes.txt", "keep me"
    )
    with pytest.raises(FileExistsError, match="notes.txt"):
        SUMMARY_REPORT.write(
            create_small_df(spark, [], SUMMARY_REPORT.schema), str(tmp_path)
        )
    assert notes_path.exists()


def test_export_round_trips_special_characters(spark, tmp_path):
    names = [
        "",
        " ",
        " a ",
        "a,b",
        '"',
        'a"b"',
        "a\nb",
        "a\r\nb",
        "\r",
        "\\",
        '\\"',
        "#",
        "é😀",
    ]
    rows = sorted((name, "bls", 1, Decimal(-1), Decimal(0), None) for name in names)
    SUMMARY_REPORT.write(
        create_small_df(spark, rows, SUMMARY_REPORT.schema), str(tmp_path)
    )
    assert collect_sorted_rows(SUMMARY_REPORT.read(spark, str(tmp_path))) == rows


def test_wide_export_leaves_missing_months_empty(spark, tmp_path):
    WIDE_REPORT.write(
        reports.pivot_by_month(make_ledger_df(spark, cpi=[1, None, 0])), str(tmp_path)
    )
    assert read_csv_lines(tmp_path, WIDE_REPORT.name)[1:] == [
        "bls,cpi,2020,1.0000,,0.0000,,,,,,,,,"
    ]


def test_chart_series_read_uses_partition_pruning_and_pushdown(
    spark, outputs, catalog, capsys
):
    series_names = [row.normalized_series for row in catalog.collect()]
    outputs.refresh_metrics(
        make_ledger_df(spark, **dict.fromkeys(series_names, VALUES_WITH_GAP))
    )
    outputs.export_charts(catalog)
    series_df = outputs.charts("us_education_cpi")
    assert collect_sorted_rows(series_df) == collect_sorted_rows(
        outputs.charts().filter("normalized_series = 'us_education_cpi'")
    )
    assert collect_sorted_rows(series_df.groupBy("chart").count()) == [
        ("index", 16),
        ("top", 3),
        ("yoy", 3),
    ]
    series_df.explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(r"PartitionFilters: .*series_bucket#\d+ = \d", plan)
    assert "EqualTo(normalized_series,us_education_cpi)" in plan
    for part_file in Path(outputs.folder, "charts").rglob("*.parquet"):
        stored_series = pq.read_table(part_file)["normalized_series"].to_pylist()
        assert stored_series == sorted(stored_series)


def test_update_upserts_only_rows_affected_by_late_month(spark, outputs, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    import_history(
        warehouse,
        make_ledger_df(
            spark, us_all_items_cpi=VALUES_WITH_GAP, untouched=VALUES_WITH_GAP
        ),
    )
    assert outputs.update_metrics(warehouse) is None
    load_messages(
        warehouse,
        make_messages_from_payloads(spark, payload(date="2020-06-01", value=105)),
    )
    assert collect_sorted_rows(outputs.update_metrics(warehouse), "date", "action") == [
        (month(5), "inserted"),
        *((month(i), "updated") for i in (6, 7, 12, 13, 14, 15, 16)),
    ]
    assert collect_sorted_rows(outputs.metrics()) == collect_sorted_rows(
        inflation_metrics(warehouse.ledger())
    )
    assert outputs.update_metrics(warehouse).isEmpty()


@pytest.mark.usefixtures("as_on_a_cluster")
def test_update_does_not_shuffle_unchanged_series_in_affected_buckets(
    spark, outputs, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    import_history(
        warehouse, make_ledger_df(spark, "imf", us_all_items_cpi=[100] * 500)
    )
    outputs.update_metrics(warehouse)
    for offset, value in enumerate([100, 110]):
        payload_json = payload(date=str(month(offset)), value=value)
        load_messages(
            warehouse,
            make_messages_from_payloads(spark, payload_json, first_offset=offset),
        )
        with measured(spark) as job_stats:
            changes_df = outputs.update_metrics(warehouse)
        assert 0 < job_stats["shuffled_rows"] < 50
    assert collect_sorted_rows(changes_df, "source", "pct_change_1m") == [("bls", 10)]


def test_chart_export_shuffles_each_point_once(spark, outputs, catalog):
    outputs.refresh_metrics(make_ledger_df(spark, us_all_items_cpi=range(100, 600)))
    with measured(spark) as job_stats:
        point_count = outputs.export_charts(catalog)
    assert point_count == 500 + 488 + 10 == job_stats["shuffled_rows"]
