"""Test pruning and predicate pushdown for small batches and queries. All index values are synthetic."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from basketline import session
from basketline.jobs import refresh
from basketline.jobs.load import Batch, import_history, load_messages
from basketline.jobs.status import get_category_status
from basketline.operators.events import decode
from basketline.plans import reports
from basketline.sources.loads import Load, LoadedTables
from basketline.sources.tables import TableFolder
from basketline.sources.topics import MessageFolder
from basketline.sources.warehouse import ARCHIVE, LEDGER, Warehouse
from basketline.streaming import feeds, monitor
from tests.support import (
    make_ledger_df,
    make_messages_from_payloads,
    month,
    payload,
    collect_sorted_rows,
    settings,
)

RISING_VALUES = [100] * 12 + [103, 101, 104, 102]


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "9000"}):
        yield


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    """Return a warehouse with three imported series, one with a later update and a new month."""
    seeded_warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    import_history(
        seeded_warehouse,
        make_ledger_df(
            spark, us_all_items_cpi=RISING_VALUES, us_education_cpi=RISING_VALUES, x=[1]
        ),
    )
    payloads = payload(date=str(month(0)), value=100, units="points"), payload(
        date=str(month(16))
    )
    load_messages(seeded_warehouse, make_messages_from_payloads(spark, *payloads))
    return seeded_warehouse


def get_pushed_filters(dfs, table: str) -> list[str]:
    """Return the filters pushed down to Parquet by each scan of ``table`` in the plans of ``dfs``."""
    plans = "\n".join(df._jdf.queryExecution().sparkPlan().toString() for df in dfs)
    filters = re.findall(
        rf"Location: [^\n]*/{table}[^\n]*PushedFilters: (.*), ReadSchema", plans
    )
    assert filters
    return filters


def spy(monkeypatch, target, name: str, arg_index: int) -> list:
    """Patch a function and return a list that records the argument at ``arg_index`` on each call."""
    captured, original = [], getattr(target, name)

    def wrapper(*args, **kwargs):
        captured.append(args[arg_index])
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)
    return captured


def test_import_range_partitions_files_by_bucket_and_date(spark, sample_dir, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        import_history(
            Warehouse(spark, str(tmp_path)), TableFolder(spark, sample_dir).ledger()
        )
    files = [pq.read_table(path) for path in sorted(tmp_path.rglob("*.parquet"))]
    sort_keys = [
        row
        for file in files
        for row in zip(*file.select(["bucket", "date"]).to_pydict().values())
    ]
    assert len(files) == 8 and sort_keys == sorted(sort_keys)


@pytest.mark.parametrize("table", [LEDGER, ARCHIVE], ids=lambda table: table.name)
def test_batch_with_many_dates_pushes_down_date_and_bucket_filters(
    spark, warehouse, table
):
    batch = Batch.of(
        decode(
            make_messages_from_payloads(
                spark, *(payload(date=str(month(16 + n))) for n in range(99))
            )
        )
    )
    pruned_df = warehouse.read(table, within=batch.reach(table))
    assert collect_sorted_rows(pruned_df, "date") == [(month(16),)]
    for filters in get_pushed_filters([pruned_df], table.name):
        assert "In(date, [2021-05-01," in filters and "EqualTo(bucket," in filters


def test_metrics_update_reads_only_affected_buckets(spark, tmp_path, monkeypatch):
    source_warehouse = Warehouse(spark, f"{tmp_path}/w")
    outputs = refresh.Outputs(spark, f"{tmp_path}/o")
    import_history(
        source_warehouse,
        make_ledger_df(spark, us_all_items_cpi=RISING_VALUES, other=RISING_VALUES),
    )
    outputs.update_metrics(source_warehouse)
    load_messages(source_warehouse, make_messages_from_payloads(spark, payload()))
    checkpointed_dfs = spy(monkeypatch, refresh, "checkpoint", 0)
    assert outputs.update_metrics(source_warehouse).count() == 1
    for table in (LEDGER, refresh.METRICS):
        first_load_path = f"{table.name}/load=00000001"
        assert all(
            "EqualTo(bucket," in filters
            for filters in get_pushed_filters(checkpointed_dfs, first_load_path)
        )


def test_streams_push_down_date_and_hour_filters(
    spark, warehouse, tmp_path, monkeypatch
):
    topics = MessageFolder(spark, f"{tmp_path}/in")
    tables = LoadedTables(spark, f"{tmp_path}/out")
    checkpointed_dfs = spy(
        monkeypatch, type(session.create_empty_df(spark, "id int")), "checkpoint", 0
    )
    written_dfs = spy(monkeypatch, Load, "write", 3)
    for offset in (0, 600):
        make_messages_from_payloads(
            spark, payload(), first_offset=offset
        ).write.parquet(topics.path, "append")
        monitor.monitor_traffic(topics, tables, True).awaitTermination()
    imported_df = warehouse.read(LEDGER, warehouse.loads()[:1])
    for feed in (feeds.feed_new_revisions, feeds.feed_alerts):
        feed(topics, imported_df, tables, True).awaitTermination()
    hourly_filter_columns = dict.fromkeys(
        [monitor.HOURLY_SERIES, monitor.HOURLY_TRAFFIC], "window_start"
    )
    for table, column in {LEDGER: "date", **hourly_filter_columns}.items():
        for filters in get_pushed_filters(checkpointed_dfs + written_dfs, table.name):
            assert f"EqualTo({column}," in filters


def test_single_series_query_returns_ranked_rows_from_live_warehouse(spark, warehouse):
    series_df = reports.top_periods_one_series(
        spark, warehouse.root, "us_all_items_cpi", top=3
    )
    ranked_rows = [tuple(row) for row in series_df.collect()]
    assert ranked_rows == [
        (1, month(14), "bls", 4),
        (2, month(12), "bls", 3),
        (3, month(15), "bls", 2),
    ]
    category_df = reports.top_periods(
        spark, warehouse.root, top=3, category="all_items"
    )
    assert collect_sorted_rows(category_df, *series_df.columns) == ranked_rows
    for filters in get_pushed_filters([series_df], LEDGER.name):
        assert "EqualTo(normalized_series,us_all_items_cpi)" in filters
        assert "EqualTo(bucket," in filters
    assert reports.top_periods_one_series(spark, warehouse.root, "unknown").isEmpty()


def test_category_status_ignores_uncommitted_load(spark, warehouse, catalog):
    with pytest.raises(InterruptedError), warehouse.load("unfinished") as load:
        load.write(LEDGER, "append", warehouse.ledger())
        status_df = get_category_status(warehouse, catalog)
        assert collect_sorted_rows(status_df.drop("normalized_series")) == [
            ("bls", 17, 1, month(16), 100.5, 0.5),
            ("imf", 0, 0, None, None, None),
        ]
        raise InterruptedError
    assert all(
        "EqualTo(bucket," in filters
        for filters in get_pushed_filters([status_df], LEDGER.name)
    )
    series_status_df = get_category_status(
        warehouse, catalog, series="us_education_cpi"
    )
    assert collect_sorted_rows(series_status_df, "record_count", "new_revisions") == [
        (0, 0),
        (16, 0),
    ]
    assert get_category_status(warehouse, catalog, "unknown").isEmpty()
