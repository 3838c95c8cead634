"""Test query boundary cases on small synthetic inputs against hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest

from basketline.cli import QUERIES
from tests.odd_tables import write_tables
from tests.support import (
    LONG_HEADER,
    START,
    make_message_rows,
    month,
    payload,
    revision,
    collect_sorted_rows,
)

SERIES_NAME = "us_all_items_cpi"
JANUARY = date(2024, 1, 1)


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def monthly(values, series="a", source="bls") -> list[tuple]:
    """Build ``revision`` arguments for monthly values from January 2020; None skips a month."""
    return [
        (month(i), value, series, source)
        for i, value in enumerate(values)
        if value is not None
    ]


def loaded(obs_date: date, value, created_at: datetime) -> tuple:
    return obs_date, value, SERIES_NAME, "bls", "CUSR0000SA0", created_at


def entry(
    code: str, series: str, category: str = "all_items", source: str = "bls"
) -> tuple:
    return source, code, category, "Label", series


def make_archive_rows(*payloads: str) -> list[tuple]:
    return [
        (
            i,
            "bls",
            "X",
            "all_items",
            text,
            JANUARY,
            Decimal(i),
            START + timedelta(days=i),
        )
        for i, text in enumerate(payloads)
    ]


def make_long_file_tables(*files: list[str]) -> dict[str, list]:
    """Build the landed file and line tables, converting spaces in each line to tabs."""
    landed_files = [
        (i, f"cu.data.{i}", LONG_HEADER, None, START) for i in range(len(files))
    ]
    lines = [
        (file_id, line_no, line.replace(" ", "\t"))
        for file_id, file in enumerate(files)
        for line_no, line in enumerate(file)
    ]
    return {"landed_files": landed_files, "long_file_lines": lines}


def plain(value):
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc)
    return round(float(value), 6) if isinstance(value, (float, Decimal)) else value


@pytest.fixture
def answer(spark, tmp_path):
    """Return a helper that queries the given tables, filters rows and collects selected columns."""

    def run_query(
        query: str, columns: str, ledger=(), where: str = "true", **tables
    ) -> list[tuple]:
        rows = [revision(row_id, *point) for row_id, point in enumerate(ledger)]
        write_tables(tmp_path, {"cpi_ledger": rows, **tables})
        result_df = QUERIES[query](spark, str(tmp_path)).filter(where)
        return [
            tuple(map(plain, row))
            for row in collect_sorted_rows(result_df, *columns.split())
        ]

    return run_query


def test_base_effects(answer):
    ledger = monthly([100, 125, *[120] * 10, 110, 130])
    actual = answer(
        "base_effects", "date yoy yoy_move base_effect price_effect", ledger
    )
    assert actual == [(month(13), 4, -6, -22, 16)]


def test_inflation_momentum(answer):
    ledger = monthly([2**i / 10_000 for i in range(24)]) + monthly(
        [5] * 23, "too short"
    )
    columns = "normalized_series date annualized_3m annualized_6m annualized_12m"
    actual = answer("inflation_momentum", columns, ledger)
    rate = (2**12 - 1) * 100
    assert len(actual) == 24
    assert [actual[i][2:] for i in (2, 3, 12)] == [
        (None,) * 3,
        (rate, None, None),
        (rate,) * 3,
    ]


def test_rebuild_ledger_from_archive(answer):
    archive = make_archive_rows(
        payload(value=1), payload(value=2), payload(value=1, units="Points"), "{"
    )
    actual = answer(
        "rebuild_ledger_from_archive", "value units is_latest", raw_archive=archive
    )
    assert actual == [(1, "points", False), (2, "index", True)]


def test_calendar_metrics(answer):
    ledger = monthly([100, None, *[104] * 9, 0, 110, 121])
    actual = answer(
        "calendar_metrics", "date mom yoy avg_3m differs_from_row_lag", ledger
    )
    assert actual[1] == (month(2), None, None, 102, False)
    assert actual[-2:] == [
        (month(12), None, 10, 107, True),
        (month(13), 10, None, 115.5, True),
    ]


def test_fill_gaps(answer):
    ledger = [
        *monthly([None, 10, 99, None, 16]),
        (month(2), 0, "a"),
        (date(2020, 7, 15), 5, "a"),
    ]
    assert answer("fill_gaps", "date value imputed", ledger) == [
        (month(1), 10, False),
        (month(2), 12, True),
        (month(3), 14, True),
        (month(4), 16, False),
    ]


def test_series_gaps(answer):
    ledger = [
        *monthly([1, None, 0]),
        (date(2021, 2, 15), 1, "a"),
        *monthly([None, 1], "single"),
    ]
    actual = answer("series_gaps", "gap_start gap_end missing_months", ledger)
    assert actual == [(month(1), month(1), 1), (month(3), month(12), 10)]


def test_period_averages(answer):
    ledger = monthly([1, 1, 2, *[2] * 9, 2, 2, 2, 3])
    actual = answer("period_averages", "period months avg_value pct_change_yoy", ledger)
    assert actual[:2] == [("2020", 12, 1.8333, None), ("2020-Q1", 3, 1.3333, None)]
    assert actual[5:] == [
        ("2021", 4, 2.25, None),
        ("2021-Q1", 3, 2, 50),
        ("2021-Q2", 1, 3, None),
    ]


def test_inflation_episodes(answer):
    ledger = monthly([100] * 12 + [105, 107, 107, 104.9999, 106, 106, None, 106])
    actual = answer(
        "inflation_episodes", "start_date end_date months peak_yoy peak_date", ledger
    )
    assert actual == [(month(12), month(14), 3, 7, month(14))]


def test_seasonal_adjust(answer):
    ledger = monthly([90, 110] * 12) + monthly([90, 110] * 11 + [90], "short")
    actual = answer(
        "seasonal_adjust",
        "normalized_series date trend seasonal_factor adjusted",
        ledger,
    )
    assert [actual[i][2:] for i in (5, 6, 30)] == [
        (None, 1.1, 100),
        (100, 0.9, 100),
        (100, None, None),
    ]


def test_jump_outliers(answer):
    # Five changes of -50%, six of 100% and one of 900% give a median of 100 and a MAD of 75.
    ledger = monthly([1, 2] * 6 + [20]) + monthly(
        [2, 1] * 5 + [2, 20], "eleven changes"
    )
    actual = answer("jump_outliers", "normalized_series date robust_z", ledger)
    assert actual == [("a", month(12), round(0.6745 * 800 / 75, 6))]


def test_top_movers(answer):
    end_levels = {"a": 102, "B": 102, "c": 99, "unlisted": 150}
    ledger = [
        point
        for name, end in end_levels.items()
        for point in monthly([100] * 12 + [end], name)
    ]
    catalog = [entry(name, name, source="imf") for name in "aBc"]
    actual = answer(
        "top_movers",
        "direction position normalized_series",
        ledger,
        series_catalog=catalog,
    )
    assert "".join(row[2] for row in actual) == "Bac" + "cBa"


TWO_SOURCES = monthly([100] * 12 + [101, 102, 103, 104]) + monthly(
    [50] * 12 + [52, 51, 50], "a", "imf"
)


def test_source_spread(answer):
    actual = answer("source_spread", "bls_yoy imf_yoy spread", TWO_SOURCES)
    assert actual == [(1, 4, -3), (2, 2, 0), (3, 0, 3), (4, None, None)]


def test_source_agreement(answer):
    columns = "pairs mean_spread mean_abs_spread worst_date correlation"
    assert answer("source_agreement", columns, TWO_SOURCES) == [
        (3, 0, 2, month(14), -1)
    ]


def test_rebase_index(answer):
    ledger = monthly([40, 50]) + monthly([0, 8, 10], "a", "imf")
    ledger += monthly([1], "apart") + monthly([None, 1], "apart", "imf")
    assert answer("rebase_index", "value base_date rebased", ledger) == [
        *[(1, None, None)] * 2,
        (8, month(1), 100),
        (10, month(1), 125),
        (40, month(1), 80),
        (50, month(1), 100),
    ]


def test_splice_sources(answer):
    ledger = monthly([None, 20, None, None, 90]) + monthly(
        [5, 10, 11, 12, 30, 31], "a", "imf"
    )
    ledger += (
        monthly([1], "b") + monthly([None, 2], "b", "imf") + monthly([3], "c", "imf")
    )
    actual = answer(
        "splice_sources", "normalized_series date spliced taken_from link_date", ledger
    )
    assert [row[2] for row in actual] == [10, 20, 22, 24, 90, 93, 1, None, 3]
    assert [row[3] for row in actual] == "imf bls imf imf bls imf bls imf imf".split()
    assert [row[4] and row[4].month for row in actual] == [
        2,
        None,
        2,
        2,
        None,
        5,
        None,
        None,
        None,
    ]


def test_category_inflation(answer):
    changes = dict(zip("abcdefghij", [-50, 0, 1, 1, 1, 2, 2, 3, 7, 90]))
    ledger = [
        p
        for name, change in changes.items()
        for p in monthly([100] * 12 + [100 + change], name)
    ]
    catalog = [*(entry(name, name) for name in changes), entry("second code", "j")]
    columns = "series_count median_yoy trimmed_mean_yoy rising_count"
    assert answer("category_inflation", columns, ledger, series_catalog=catalog) == [
        (10, 1.5, 2.125, 8)
    ]


def test_revision_count(answer):
    ledger = monthly([1, 2]) + monthly([3]) + monthly([4], "retired")
    catalog = [entry("old", "a"), entry("new", "a"), entry("unused", "b")]
    columns = "normalized_series revision_count observation_count in_catalog"
    actual = answer("revision_count", columns, ledger, series_catalog=catalog)
    assert actual == [("a", 3, 2, True), ("b", 0, 0, True), ("retired", 1, 1, False)]


def test_revision_history(answer):
    early, late = utc(2024, 2, 1), utc(2024, 3, 1)
    ledger = [
        loaded(JANUARY, 5, late),
        loaded(JANUARY, 1, early),
        loaded(JANUARY, 2, early),
    ]
    actual = answer("revision_history", "revision_no id value_change valid_to", ledger)
    assert actual == [(1, 1, None, early), (2, 2, 1, late), (3, 0, 3, None)]


def test_revision_summary(answer):
    ledger = monthly([10, 10, 10, 10]) + monthly([11, 12, 7.9999]) + monthly([10])
    columns = "observations revised max_versions mean_revision mean_abs_revision"
    assert answer("revision_summary", columns, ledger) == [(4, 2, 3, -0.0001, 2.0001)]


def test_metrics_as_of(answer):
    year_start = utc(2021, 1, 1)
    prior_year_end = year_start - timedelta(microseconds=1)
    ledger = [
        loaded(month(0), 100, prior_year_end),
        loaded(month(2), 120, prior_year_end),
    ]
    ledger += [loaded(month(1), 80, year_start), loaded(month(2), 88, utc(2023, 5, 5))]
    columns = "vintage_year value pct_change_1m"
    actual = answer("metrics_as_of", columns, ledger, where="date = '2020-03-01'")
    assert actual == [(2020, 120, 20), (2021, 120, 50), (2023, 88, 10)]


def test_first_release_yoy(answer):
    released_at = utc(2021, 2, 1)
    revised_at = utc(2021, 2, 1, 0, 0, 1)
    ledger = [loaded(month(0), 50, utc(2020, 2, 1)), loaded(month(0), 80, revised_at)]
    ledger += [loaded(month(12), 110, released_at), loaded(month(12), 120, revised_at)]
    ledger += [loaded(month(0), 100, released_at)]
    ledger += [
        loaded(date(2023, 2, 28), 1, released_at),
        loaded(date(2024, 2, 29), 2, revised_at),
    ]
    actual = answer("first_release_yoy", "date first_yoy final_yoy", ledger)
    assert [row[1:] for row in actual] == [
        (None, None),
        (10, 50),
        (None, None),
        (None, None),
    ]


def test_reverted_values(answer):
    payloads = [payload(value=value) for value in (2, 1, "bad")]
    payloads += [payload(value=value, date="2024-02-01") for value in (2, 1, 2)]
    ledger = [(JANUARY, 1), (date(2024, 2, 1), 1)]
    columns = "date ledger_value last_sent_value last_offset"
    actual = answer(
        "reverted_values", columns, ledger, topic_messages=make_message_rows(payloads)
    )
    assert actual == [(JANUARY, 2, 1, 1)]


def test_series_freshness(answer):
    ledger = [
        loaded(month(0), 1, utc(2020, 1, 11, 23, 59)),
        loaded(month(0), 2, utc(2021, 1, 1)),
    ]
    ledger += [loaded(date(2020, 2, 29), 1, utc(2020, 3, 5)), (month(4), 1, "unlisted")]
    columns = "last_date last_loaded_at months_behind median_delay_days"
    catalog = [entry("X", SERIES_NAME), entry("Y", "never loaded")]
    actual = answer("series_freshness", columns, ledger, series_catalog=catalog)
    assert actual == [(None,) * 4, (date(2020, 2, 29), utc(2021, 1, 1), 3, 7.5)]


def test_ledger_quality_audit(answer):
    ledger = [
        (month(0), 0),
        (month(0), 1),
        (date(2020, 2, 2), 1),
        (month(2), 1, "renamed"),
    ]
    ledger.append((month(3), 1, SERIES_NAME, "bls", "cusr0000sa0"))
    catalog = [entry("CUSR0000SA0", SERIES_NAME)]
    assert answer(
        "ledger_quality_audit", "id finding is_latest", ledger, series_catalog=catalog
    ) == [
        (0, "not_positive", False),
        (2, "mid_month", True),
        (3, "catalog_mismatch", True),
        (4, "unmapped_code", True),
    ]


def test_archive_ledger_reconcile(answer):
    archive = make_archive_rows(
        payload(value=1), payload(value=2.00001, date="2024-02-01"), "[]"
    )
    ledger = [(JANUARY, 1), (month(49), 2), (month(50), 3)]
    actual = answer(
        "archive_ledger_reconcile", "date status", ledger, raw_archive=archive
    )
    assert actual == [
        (month(49), "archive_only"),
        (month(49), "folded"),
        (month(50), "ledger_only"),
    ]


def test_payload_field_profile(answer):
    archive = make_archive_rows(
        '{"a": 1, "a": "1", "b": {"c": 1}}', "[1]", '{"\\u0061": "x", "b": null}'
    )
    columns = "field_name json_type row_count last_seen"
    assert answer("payload_field_profile", columns, raw_archive=archive) == [
        ("a", "string", 2, utc(2024, 7, 3)),
        ("b", "null", 1, utc(2024, 7, 3)),
        ("b", "object", 1, START),
    ]


def test_catalog_by_series(answer):
    catalog = [
        entry("A", "a"),
        entry("A", "a", source="imf"),
        entry("b", "b"),
        entry("B", "b"),
    ]
    catalog += [
        entry("C", "c", "food"),
        entry("C2", "c"),
        entry("D", "d", source="imf"),
    ]
    columns = "bls_series_id imf_series_id code_count status"
    assert answer("catalog_by_series", columns, series_catalog=catalog) == [
        (None, "D", 1, "incomplete"),
        ("A", "A", 2, "ok"),
        ("B", None, 2, "several_codes"),
        ("C", None, 2, "mixed_category"),
    ]


def test_frequent_keys(answer):
    keys = [f"bls:A:{i}" for i in range(1995)] + ["plain"] * 4 + ["rare:x", None]
    messages = [(offset, "t", key, None, START) for offset, key in enumerate(keys)]
    actual = answer(
        "frequent_keys",
        "series_key deliveries topic_deliveries",
        topic_messages=messages,
    )
    assert actual == [("bls:A", 1995, 2000), ("plain", 4, 2000)]


def test_preview_file_load(answer):
    cells = ["M01 1", "M01 2", "M01 2.0", *["M01 3"] * 3, *["M02 1"] * 4, "M03 bad"]
    tables = make_long_file_tables([f"CUSR0000SA0 2024 {cell}" for cell in cells])
    columns = "superseded unchanged revisions new_observations"
    catalog = [entry("CUSR0000SA0", SERIES_NAME)]
    ledger = [(JANUARY, 1), (JANUARY, 2)]
    actual = answer(
        "preview_file_load", columns, ledger, series_catalog=catalog, **tables
    )
    assert actual == [(1, 2, 3, 4)]


def test_annual_average_check(answer):
    lines = [f"{code} 2020 M{i:02d} {i}" for code in "ABC" for i in range(1, 13)][:-1]
    lines += ["A 2020 M13 9", "A 2020 M13 6.501", "B 2020 M13 6.5011", "C 2020 M13 6"]
    actual = answer(
        "annual_average_check",
        "series_id months computed_avg status",
        **make_long_file_tables(lines),
    )
    assert actual == [
        ("A", 12, 6.5, "ok"),
        ("B", 12, 6.5, "mismatch"),
        ("C", 11, None, "incomplete"),
    ]


def test_unmapped_codes(answer):
    tables = make_long_file_tables(
        ["ab 2020 M13 -", "ab 2020 M01 1", "AB 2020 M01 1"], ["ab", "I", " 2020"]
    )
    catalog = [entry("Ab", "a"), entry("AB", "a"), entry("I", "a", source="imf")]
    columns = "source_series_id file_count row_count near_match"
    actual = answer("unmapped_codes", columns, series_catalog=catalog, **tables)
    assert actual == [("I", 1, 1, None), ("ab", 2, 3, "AB")]


def test_run_counts(answer):
    lines = ["A 2020 M01 1"] * 2 + [
        "A 2020 M01 2",
        "A 2020 M14 1",
        "X 2020 M13 1",
        "X 2020 M01 bad",
    ]
    tables = make_long_file_tables([*lines, "LONG 2020 M01 1"])
    catalog = [entry("A", "a"), entry("LONG", "b", "x" * 101)]
    actual = answer(
        "run_counts",
        "stage row_count",
        (),
        "row_count > 0",
        series_catalog=catalog,
        **tables,
    )
    counts = {"scanned": 7, "skipped": 1, "unmapped": 1, "rejected": 1, "published": 4}
    assert dict(actual) == dict(
        counts, processed=3, ledger=2, source_summary=1, inflation_metrics=1
    )


def test_missing_series(answer):
    tables = make_long_file_tables(
        ["A 2020 M01 1", "B 2020 M01 -"], ["A 2020 M01 bad", "B 2020 M01 1"], []
    )
    catalog = [entry("A", "a"), entry("B", "a"), entry("C", "c", "food")]
    actual = answer(
        "missing_series", "file_id source_series_id", series_catalog=catalog, **tables
    )
    assert actual == [(0, "B"), (1, "A"), (2, "A"), (2, "B")]


def weights(*members: tuple) -> list[tuple]:
    """Build "all" basket rows from (name, category, year, weight) tuples in publication order."""
    return [
        (i, "all", *member[:3], Decimal(member[3])) for i, member in enumerate(members)
    ]


def test_category_contributions(answer):
    # Index levels for December 2020, June 2021, December 2021 and June 2022.
    levels = {
        "all": [100, 125, 150, 175],
        "a": [10, 12, 15, 18],
        "b": [10, None, 10, 20],
    }
    ledger = [
        (month(i), level, name)
        for name, values in levels.items()
        for i, level in zip((11, 17, 23, 29), values)
        if level
    ]
    members = [("a", "old", 2021, 1), ("b", "food", 2021, 1), ("b", "food", 2022, 3)]
    members += [
        ("a", "food", 2022, 9),
        ("a", "food", 2022, 1),
        ("c", "x", 2022, 5),
        ("c", "x", 2022, 0),
    ]
    columns = "category date series_count contribution all_items_yoy"
    actual = answer(
        "category_contributions", columns, ledger, expenditure_weights=weights(*members)
    )
    # Quantities are 1/4 * 150/15 in 2022 and 1/2 * 100/10 in 2021, each applied to a change of 3.
    assert actual == [("food", month(29), 1, 100 * (2.5 * 3 + 5 * 3) / 125, 40)]


def test_weighted_basket_index(answer):
    levels = {"a": {11: 10, 23: 20, 24: 30, 35: 50, 47: 7, 48: 14}, "b": {11: 4, 23: 4}}
    ledger = [
        (month(i), level, name) for name in levels for i, level in levels[name].items()
    ]
    members = [("a", "rent", year, 1) for year in (2021, 2022, 2024)]
    members += [("b", "groceries", year, 3) for year in (2021, 2022)]
    columns = "scope date coverage base_date index_value yoy"
    actual = answer(
        "weighted_basket_index", columns, ledger, expenditure_weights=weights(*members)
    )
    assert [row[4] for row in actual[:4]] == [200, 300, 500, 200]
    assert [row[1:] for row in actual[4:]] == [
        (month(23), 1, month(11), 125, 25),
        (month(24), 0.25, month(11), 187.5, None),
        (month(35), 0.25, month(11), 312.5, 150),
        (month(48), 1, month(47), 200, None),
    ]
