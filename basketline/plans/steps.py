"""Individual steps of the load jobs, for debugging where a row was dropped or changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.operators import cells, events, revisions, scans
from basketline.schemas import ARCHIVE_KEY, SOURCE_SERIES_KEY, LONG_SOURCE, WIDE_SOURCE
from basketline.sources.tables import TableFolder

_PLACE = ["file_id", "line_no"]
_SCANNED = [*_PLACE, "source_series_id", "year", "period", "raw_value"]
_EVENT = [*_PLACE, *SOURCE_SERIES_KEY, "category", "normalized_series", "date", "value"]


def drop_annual_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return long-format rows, excluding annual averages."""
    rows = scans.parse_long_rows(TableFolder(spark, data_dir).landing())
    return rows.filter(~cells.is_annual()).select(*_SCANNED)


def drop_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return long-format rows, excluding values marked as missing."""
    rows = scans.parse_long_rows(TableFolder(spark, data_dir).landing())
    return rows.filter(~cells.is_missing()).select(*_SCANNED)


def unpivot_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the month columns of wide-format files, keeping empty cells."""
    records = scans.parse_wide_records(TableFolder(spark, data_dir).landing())
    return scans.unpivot_months(records).select(*_SCANNED)


def first_series_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record per code in each wide-format file, as used by an upload."""
    records = scans.parse_wide_records(TableFolder(spark, data_dir).landing())
    return cells.first_record_per_code(records).select(*_PLACE, "source_series_id")


def catalog_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose code is in the catalog, flagging those that match the upload category."""
    tables = TableFolder(spark, data_dir)
    landing = tables.landing()
    rows = scans.parse_long_rows(landing).unionByName(
        scans.parse_wide_records(landing), allowMissingColumns=True
    )
    return cells.join_catalog(rows, tables.catalog(), "inner").select(
        *_PLACE,
        *SOURCE_SERIES_KEY,
        "category",
        "normalized_series",
        cells.matches_upload_category().alias("chosen"),
    )


def _read_published_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = TableFolder(spark, data_dir)
    return cells.filter_by_outcome(
        cells.get_full_load_cells(tables.landing(), tables.catalog()), cells.PUBLISHED
    )


def long_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events from long-format files with their source line numbers."""
    return (
        _read_published_cells(spark, data_dir)
        .filter(F.col("source") == LONG_SOURCE)
        .select(*_EVENT)
    )


def wide_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events from wide-format files with their source record numbers."""
    return (
        _read_published_cells(spark, data_dir)
        .filter(F.col("source") == WIDE_SOURCE)
        .select(*_EVENT)
    )


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic, key and revision hash of each message built from either file format."""
    messages = events.validate_and_normalize(
        cells.to_messages(_read_published_cells(spark, data_dir))
    )
    return messages.select(
        "file_id", "arrival.line_no", "topic", "msg_key", "record_hash"
    )


def subscribe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's raw series identifiers, category and date before validation."""
    messages = events.deduplicate_messages(TableFolder(spark, data_dir).messages())
    fields = (
        f"sent.{name}"
        for name in (*SOURCE_SERIES_KEY, "normalized_series", "category", "date")
    )
    return events.decode(messages).select("topic", "msg_offset", *fields)


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that loading the message backlog would insert into the archive."""
    tables = TableFolder(spark, data_dir)
    candidate_rows = revisions.to_archive_rows(
        events.parse_message_events(tables.messages())
    )
    new_rows = revisions.get_new_archive_rows(candidate_rows, tables.archive())
    return new_rows.select(*ARCHIVE_KEY, "category", "raw_payload_json", "first_offset")
