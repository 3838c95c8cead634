"""Merge events into ledger revisions and resolve the current revision.

The latest revision of an observation is the one with the most recent *first* arrival. If a source
sends A, then B, then A again, there are two revisions and B stays current.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketline.functions.text import clean_label, pack_digest, unpack_digest
from basketline.operators.events import HASH_VALUE_TYPE, record_hash
from basketline.operators.skew import first_per_group, skew_aware_join
from basketline.schemas import SOURCE_SERIES_KEY, OBSERVATION_KEY, SERIES_KEY

# Upserting an existing revision changes only UPDATED_COLUMNS; the rest keep their original values.
INSERT_ONLY_COLUMNS = [
    *SOURCE_SERIES_KEY,
    "normalized_series",
    "category",
    "region",
    "date",
    "year",
    "month",
]
UPDATED_COLUMNS = ["value", "units", "frequency"]

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def load_order() -> Column:
    """Encode ``created_at``, then ``id``, as a single numeric sort key.

    A struct would sort the same way, but a fixed-width number lets ``max_by`` use hash
    aggregation instead of sorting the ledger.
    """
    return F.expr(f"CAST(unix_micros(created_at) AS DECIMAL(18, 0)) * {2**64} + id")


def latest_revisions(ledger: DataFrame) -> DataFrame:
    """Return the full ledger row of each observation's latest revision."""
    return first_per_group(
        ledger, ["date", *SERIES_KEY], [F.desc("created_at"), F.desc("id")]
    )


def deduplicate_by_hash(ledger: DataFrame) -> DataFrame:
    """Deduplicate the ledger by ``record_hash``, keeping the earliest loaded row."""
    return first_per_group(ledger, ["record_hash"], ["created_at", "id"])


def current_values(ledger: DataFrame) -> DataFrame:
    """Return each observation with the ``value`` of its latest revision.

    This removes skew from heavily revised observations: the result has at most one row per series
    and calendar day, so per-series windows and arrays are bounded.
    """
    return ledger.groupBy(*OBSERVATION_KEY).agg(
        F.max_by("value", load_order()).alias("value")
    )


def _convert_record_hash(df: DataFrame, convert: Callable[[str], Column]) -> DataFrame:
    """Apply ``convert`` to the ``record_hash`` column, if present."""
    return df.withColumns(
        {name: convert(name) for name in df.columns if name == "record_hash"}
    )


def flag_latest(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ``is_latest`` to ledger rows. Joining on ``id`` avoids skew from hot observation keys."""
    latest = ledger.groupBy(*OBSERVATION_KEY).agg(
        F.max_by("id", load_order()).alias("id")
    )
    flags = latest.select("id", F.lit(True).alias("is_latest"))
    flagged = _convert_record_hash(df, pack_digest).join(flags, "id", "left")
    return _convert_record_hash(flagged, unpack_digest).withColumn(
        "is_latest", F.isnotnull("is_latest")
    )


def with_first_offset(df: DataFrame) -> DataFrame:
    """Add a null ``first_offset`` column to an external ledger or archive that lacks one."""
    if "first_offset" in df.columns:
        return df
    return df.withColumn("first_offset", F.lit(None).cast("bigint"))


def to_archive_rows(events: DataFrame) -> DataFrame:
    """Project events to archive columns, keeping the raw code, raw category and full payload."""
    return events.select(
        "source",
        F.col("sent_code").alias("source_series_id"),
        F.col("sent_category").alias("category"),
        F.col("payload").alias("raw_payload_json"),
        "date",
        "value",
        F.col("msg_offset").alias("first_offset"),
        "arrival",
    )


def get_new_archive_rows(incoming: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the earliest ``to_archive_rows`` row for each key not yet in the archive."""
    keys = ["value", "date", *SOURCE_SERIES_KEY]
    return first_per_group(incoming, keys, ["arrival"]).join(archive, keys, "left_anti")


def aggregate_events_by_hash(events: DataFrame) -> DataFrame:
    """Aggregate events to one row per hash.

    ``first`` holds the earliest event's insert-only columns, and ``last`` holds the latest event's
    updatable columns.
    """
    insert_only_values = F.struct(
        *INSERT_ONLY_COLUMNS, F.col("msg_offset").alias("first_offset")
    )
    return events.groupBy("record_hash").agg(
        F.min_by(insert_only_values, "arrival").alias("first"),
        F.max_by(F.struct(*UPDATED_COLUMNS), "arrival").alias("last"),
        F.min("arrival").alias("arrival"),
        F.max("msg_offset").alias("last_offset"),
        F.count("*").alias("event_count"),
    )


def merge_events(
    events: DataFrame, ledger: DataFrame, include_existing_columns: bool = True
) -> DataFrame:
    """Return one row per revision in ``events``, with its state after an upsert into the ledger.

    ``action`` is the merge outcome. Existing revisions keep their ``id``, ``created_at`` and
    ``first_offset``; new revisions have no ``id`` yet and take their first event's ``arrival`` and
    offset. ``ledger`` must be unique on ``record_hash``, as a warehouse ledger is. If
    ``include_existing_columns`` is false, the insert-only columns and ``first_offset`` of existing
    revisions are null in the result and are neither read nor shuffled.
    """
    existing = with_first_offset(ledger).select(
        pack_digest("record_hash").alias("record_hash"),
        "id",
        "created_at",
        F.struct(*INSERT_ONLY_COLUMNS, "first_offset").alias("kept"),
        F.struct(*UPDATED_COLUMNS).alias("before"),
    )
    action = (
        F.when(F.isnull("id"), INSERTED)
        .when(F.col("last") != F.col("before"), UPDATED)
        .otherwise(UNCHANGED)
    )
    insert_only_values = F.when(F.isnull("id"), F.col("first"))
    if include_existing_columns:
        insert_only_values = F.coalesce("kept", "first")
    return (
        aggregate_events_by_hash(_convert_record_hash(events, pack_digest))
        .join(existing, "record_hash", "left")
        .withColumns(
            {
                "record_hash": unpack_digest("record_hash"),
                "kept": insert_only_values,
                "action": action,
            }
        )
        .select("*", "kept.*", "last.*")
        .drop("first", "last", "kept", "before")
    )


def values_after_merge(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute ``current_values`` as if ``events`` were merged into the ledger, without writing."""
    columns = [*OBSERVATION_KEY, "value", "id", "created_at"]
    merged = merge_events(events, deduplicate_by_hash(ledger)).select(
        *columns, "arrival"
    )
    # An existing revision that was resent appears twice; prefer the row with a non-null arrival.
    sort_key = F.struct(F.isnull("id"), load_order(), "arrival")
    return (
        merged.unionByName(ledger.select(*columns), allowMissingColumns=True)
        .groupBy(*OBSERVATION_KEY)
        .agg(F.max_by("value", sort_key).alias("value"))
    )


def reverted_values(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return observations whose last sent value differs from the merged ledger's current value."""
    last_sent = events.groupBy(*OBSERVATION_KEY).agg(
        F.max_by("value", "arrival").alias("last_sent_value"),
        F.max("msg_offset").alias("last_offset"),
    )
    return (
        values_after_merge(events, ledger)
        .withColumnRenamed("value", "ledger_value")
        .join(last_sent, OBSERVATION_KEY)
        .filter(F.col("ledger_value") != F.col("last_sent_value"))
    )


def remap_to_catalog(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """Remap each ledger revision to the series that the catalog currently assigns to its code.

    Changed rows are rehashed and flagged ``remapped``. Any resulting duplicates are removed,
    keeping the earliest loaded row.
    """
    mappings = catalog.select(
        *SOURCE_SERIES_KEY,
        clean_label("normalized_series").alias("new_series"),
        clean_label("category").alias("new_category"),
    )
    is_remapped = F.col("remapped")
    new_hash = record_hash(F.col("value").cast(HASH_VALUE_TYPE).cast("string"))
    remapped_ledger = (
        skew_aware_join(
            ledger, mappings, SOURCE_SERIES_KEY, spread_by=["id"], how="left"
        )
        .withColumn(
            "remapped", F.expr("coalesce(new_series != normalized_series, false)")
        )
        .withColumns(
            {
                "normalized_series": F.coalesce("new_series", "normalized_series"),
                "category": F.when(is_remapped, F.col("new_category")).otherwise(
                    F.col("category")
                ),
            }
        )
        .withColumn(
            "record_hash", F.when(is_remapped, new_hash).otherwise(F.col("record_hash"))
        )
    )
    return deduplicate_by_hash(remapped_ledger).select(*ledger.columns, "remapped")
