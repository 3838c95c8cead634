"""Revision queries and data quality checks for the ledger, archive and catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketline.jobs.rebuild import recover_ledger, remap_ledger
from basketline.operators import lineage, quality, revisions, vintages
from basketline.schemas import SOURCE_SERIES_KEY, OBSERVATION_KEY
from basketline.session import new_scratch_path
from basketline.sources.tables import TableFolder


def latest_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision of each observation."""
    return revisions.latest_revisions(TableFolder(spark, data_dir).ledger()).select(
        *OBSERVATION_KEY,
        "id",
        "source_series_id",
        "category",
        "value",
        "units",
        "created_at",
    )


def revision_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored revisions per series, including catalog series with no loaded data."""
    tables = TableFolder(spark, data_dir)
    return quality.revision_counts(tables.ledger(), tables.catalog())


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every revision with its validity interval."""
    return vintages.revision_history(TableFolder(spark, data_dir).ledger())


def revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revision frequency and magnitude by source and series."""
    return vintages.revision_summary(TableFolder(spark, data_dir).ledger())


def metrics_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time metrics as of the end of each past year."""
    return vintages.metrics_by_vintage(TableFolder(spark, data_dir).ledger())


def first_release_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare year-over-year inflation at first release and after all revisions."""
    return vintages.first_release_yoy(TableFolder(spark, data_dir).ledger())


def catalog_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each normalized series with its codes, flagging incomplete or ambiguous mappings."""
    return quality.catalog_by_series(TableFolder(spark, data_dir).catalog())


def series_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date coverage and staleness of each catalog series."""
    tables = TableFolder(spark, data_dir)
    return quality.series_freshness(tables.ledger(), tables.catalog())


def series_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace series lineage across name and code changes."""
    tables = TableFolder(spark, data_dir)
    return lineage.series_lineage(tables.ledger(), tables.catalog())


def ledger_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger rows that distort the metrics or are inconsistent with the catalog."""
    tables = TableFolder(spark, data_dir)
    return quality.audit_ledger(tables.ledger(), tables.catalog())


def archive_ledger_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revisions that differ between the stored ledger and one rebuilt from the archive."""
    tables = TableFolder(spark, data_dir)
    return quality.reconcile(tables.archive(), tables.ledger())


def rebuild_ledger_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the ledger from the archived payloads and return its revisions."""
    ledger = recover_ledger(
        TableFolder(spark, data_dir).archive(), new_scratch_path(spark, "ledger")
    )
    return revisions.flag_latest(ledger, ledger).drop("id")


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile archive schema drift: fields and JSON types per source, with first and last seen."""
    return quality.payload_field_profile(TableFolder(spark, data_dir).archive())


def remap_ledger_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the ledger using the catalog's current code-to-series mapping and read it back."""
    tables = TableFolder(spark, data_dir)
    ledger = remap_ledger(
        tables.ledger(), tables.catalog(), new_scratch_path(spark, "ledger")
    )
    revision_columns = [
        *SOURCE_SERIES_KEY,
        "normalized_series",
        "category",
        "date",
        "value",
    ]
    return ledger.select(
        "record_hash", "id", *revision_columns, "created_at", "remapped"
    )
