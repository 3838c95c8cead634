"""Queries on landed files stored as tables of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketline.jobs.quarantine import quarantine_cells, read_log
from basketline.operators import cells, file_audit
from basketline.schemas import SOURCE_SERIES_KEY
from basketline.session import new_scratch_path
from basketline.sources.tables import TableFolder
from basketline.sources.warehouse import FILE_REJECTS

EVENT_COLUMNS = [
    "file_id",
    *SOURCE_SERIES_KEY,
    "category",
    "normalized_series",
    "date",
    "value",
]


def upload_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that each file produces for its upload category."""
    tables = TableFolder(spark, data_dir)
    classified_cells = cells.get_upload_cells(tables.landing(), tables.catalog())
    return cells.filter_by_outcome(classified_cells, cells.PUBLISHED).select(
        *EVENT_COLUMNS
    )


def file_rejects(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Quarantine and return the cells of mapped series that cannot be converted to events."""
    tables = TableFolder(spark, data_dir)
    log_dir = new_scratch_path(spark, "log")
    quarantine_cells(
        cells.get_full_load_cells(tables.landing(), tables.catalog()), log_dir, strict
    )
    return read_log(spark, FILE_REJECTS, log_dir).drop(*FILE_REJECTS.key)


def missing_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series requested by an upload for which its file produced no events."""
    tables = TableFolder(spark, data_dir)
    landing = tables.landing()
    catalog = tables.catalog()
    return file_audit.missing_series(
        landing, catalog, cells.get_upload_cells(landing, catalog)
    )


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows at each stage of a full load, from scanned cells to report rows."""
    tables = TableFolder(spark, data_dir)
    return file_audit.run_counts(tables.landing(), tables.catalog())


def preview_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes each file would make to the ledger, without loading it."""
    tables = TableFolder(spark, data_dir)
    events = file_audit.build_file_events(
        cells.get_full_load_cells(tables.landing(), tables.catalog())
    )
    return file_audit.preview_load(events, tables.ledger())


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmapped codes that a load silently drops, as candidates for the catalog."""
    tables = TableFolder(spark, data_dir)
    return file_audit.unmapped_codes(tables.landing(), tables.catalog())


def annual_average_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate long-format files against their own annual averages."""
    return file_audit.annual_average_check(TableFolder(spark, data_dir).landing())
