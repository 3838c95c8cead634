"""Tests for atomic loads into transactional tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from basketline.jobs.rebuild import compact
from basketline.session import create_small_df
from basketline.sources.layout import Table
from basketline.sources.loads import APPEND, REPLACE, UPSERT, LoadedTables
from tests.support import collect_sorted_rows

PRICES = Table("prices", "item string, shop string, price int", ("item",), ("shop",))
NOTES = Table("notes", "note string")


@pytest.fixture
def tables(spark, tmp_path):
    return LoadedTables(spark, str(tmp_path))


def write_prices(tables, mode, *rows, input_id=None):
    with tables.load("test", input_id) as load:
        load.write(PRICES, mode, create_small_df(tables.spark, rows, PRICES.schema))


def test_table_is_empty_with_schema_before_first_load(tables):
    assert tables.read(PRICES).dtypes == [
        ("item", "string"),
        ("shop", "string"),
        ("price", "int"),
    ]
    assert tables.read(PRICES).isEmpty()


def test_append_upsert_and_replace_modes(tables):
    write_prices(tables, APPEND, ("a", "01", 1), ("b", "02", 1))
    write_prices(tables, UPSERT, ("a", "01", 2), ("c", "01", 2))
    write_prices(tables, UPSERT, ("a", "02", 3))
    assert collect_sorted_rows(tables.read(PRICES)) == [
        ("a", "02", 3),
        ("b", "02", 1),
        ("c", "01", 2),
    ]
    assert collect_sorted_rows(tables.read(PRICES, tables.loads()[:1]), "price") == [
        (1,),
        (1,),
    ]
    latest_load_df = tables.scan(PRICES, tables.folders(PRICES, tables.loads()[2:]))
    assert collect_sorted_rows(latest_load_df, "price") == [(3,)]
    write_prices(tables, REPLACE, ("d", "01", 4))
    assert collect_sorted_rows(tables.read(PRICES)) == [("d", "01", 4)]


def test_failed_load_is_not_visible_and_is_overwritten_on_retry(
    spark, tables, tmp_path
):
    with pytest.raises(InterruptedError), tables.load("test", "batch-1") as load:
        load.write(
            PRICES, APPEND, create_small_df(spark, [("lost", "01", 0)], PRICES.schema)
        )
        load.notes["seen"] = True
        raise InterruptedError
    assert tables.read(PRICES).isEmpty() and tables.notes() == {}
    assert not tables.has_loaded("batch-1")
    write_prices(tables, APPEND, ("a", "01", 1), input_id="batch-1")
    assert tables.has_loaded("batch-1")
    assert spark.read.parquet(str(tmp_path / "prices")).count() == 1


def test_next_load_does_not_commit_orphan_files_from_failed_load(spark, tables):
    with pytest.raises(InterruptedError), tables.load("test") as load:
        load.write(NOTES, APPEND, create_small_df(spark, [("lost",)], NOTES.schema))
        raise InterruptedError
    write_prices(tables, APPEND, ("a", "01", 1))
    assert tables.read(NOTES).isEmpty()


def test_concurrent_load_that_commits_last_fails(spark, tables):
    with pytest.raises(RuntimeError, match="Another job"), tables.load("slow") as load:
        load.write(
            PRICES, APPEND, create_small_df(spark, [("a", "01", 0)], PRICES.schema)
        )
        write_prices(tables, APPEND, ("a", "01", 1))
    assert collect_sorted_rows(tables.read(PRICES), "price") == [(1,)]


def test_compaction_preserves_rows_and_does_not_delete_obsolete_folders(tables):
    write_prices(tables, APPEND, ("a", "01", 1), ("b", "02", 1))
    write_prices(tables, UPSERT, ("a", "01", 2))
    rows_before = collect_sorted_rows(tables.read(PRICES))
    obsolete_folders = compact(tables, PRICES)
    assert collect_sorted_rows(tables.read(PRICES)) == rows_before
    assert len(obsolete_folders) == 2 and all(
        Path(folder).exists() for folder in obsolete_folders
    )
    assert all("compact" in file for file in tables.read(PRICES).inputFiles())
