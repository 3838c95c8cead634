"""Queries that inspect a message backlog and report the effects of loading it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketline.jobs.load import Batch, archive_batch, import_history, merge_batch
from basketline.jobs.quarantine import quarantine_messages, read_log
from basketline.jobs.refresh import Outputs
from basketline.operators import events, revisions, traffic
from basketline.operators.skew import repartition_small_scan
from basketline.schemas import (
    ARCHIVE_KEY,
    DELIVERY_KEY,
    METRIC_COLUMNS,
    OBSERVATION_KEY,
)
from basketline.session import checkpoint, run_concurrently, new_scratch_path
from basketline.sources.tables import TableFolder
from basketline.sources.warehouse import REJECTED_MESSAGES, Warehouse


def validate_messages(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Quarantine invalid messages and return each message's ``reject_reason`` (null if valid)."""
    messages = TableFolder(spark, data_dir).messages()
    log_dir = new_scratch_path(spark, "log")
    # Validate before deduplicating so that only the few invalid payloads are shuffled.
    rejected = events.rejected(
        events.validate(events.decode(repartition_small_scan(messages)))
    )
    quarantine_messages(events.deduplicate_messages(rejected), log_dir, strict)
    reject_log = read_log(spark, REJECTED_MESSAGES, log_dir)
    results = (
        messages.select(*DELIVERY_KEY).distinct().join(reject_log, DELIVERY_KEY, "left")
    )
    return results.select("topic", "msg_offset", "reject_reason")


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, normalized events with their revision hashes."""
    return events.parse_message_events(TableFolder(spark, data_dir).messages()).select(
        "topic",
        "msg_offset",
        *revisions.INSERT_ONLY_COLUMNS,
        *revisions.UPDATED_COLUMNS,
        "record_hash",
    )


def _prepare_backlog(
    tables: TableFolder, **history: DataFrame
) -> tuple[Warehouse, Batch]:
    """Return a new warehouse seeded with ``history`` and one batch of deduplicated messages."""
    warehouse = Warehouse(tables.spark, new_scratch_path(tables.spark, "warehouse"))
    _, batch = run_concurrently(
        tables.spark,
        lambda: import_history(warehouse, **history),
        lambda: Batch.of(events.decode(events.deduplicate_messages(tables.messages()))),
    )
    return warehouse, batch


def archive_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the archive with the first occurrence of each new event appended."""
    tables = TableFolder(spark, data_dir)
    warehouse, batch = _prepare_backlog(tables, archive=tables.archive())
    with warehouse.load("backlog") as load:
        archive_batch(warehouse, load, batch)
    return warehouse.archive().select(
        *ARCHIVE_KEY, "category", "raw_payload_json", "first_offset"
    )


def upsert_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the backlog into a copy of the ledger and return each revision's merge action."""
    tables = TableFolder(spark, data_dir)
    warehouse, batch = _prepare_backlog(tables, ledger=tables.ledger())
    with warehouse.load("backlog") as load:
        merge_result = merge_batch(warehouse, load, batch)
    return merge_result.rows.select(
        "record_hash",
        "action",
        *OBSERVATION_KEY,
        "category",
        "region",
        *revisions.UPDATED_COLUMNS,
        "event_count",
        "last_offset",
    )


def refresh_changed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the metrics table, merge the backlog, and return the incrementally upserted metrics."""
    tables = TableFolder(spark, data_dir)
    outputs = Outputs(spark, new_scratch_path(spark, "outputs"))
    warehouse, batch = _prepare_backlog(tables, ledger=tables.ledger())
    with warehouse.load("backlog") as load:
        # The merge is not visible until the load commits, so the initial metrics exclude it.
        run_concurrently(
            spark,
            lambda: outputs.update_metrics(warehouse),
            lambda: merge_batch(warehouse, load, batch),
        )
    changes = outputs.update_metrics(warehouse).filter("action IS NOT NULL")
    return changes.select(
        *OBSERVATION_KEY, "action", *METRIC_COLUMNS, "old_pct_change_12m"
    )


def reverted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observations whose source reverted to a value that the ledger treats as superseded."""
    tables = TableFolder(spark, data_dir)
    valid_events = checkpoint(
        events.parse_message_events(tables.messages()).drop("payload", "msg_key")
    )
    return revisions.reverted_values(valid_events, tables.ledger())


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct observation count per topic to show how much traffic is replayed."""
    return traffic.distinct_keys(TableFolder(spark, data_dir).messages())


def frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent series keys (heavy hitters) in each topic."""
    return traffic.frequent_series(TableFolder(spark, data_dir).messages())
