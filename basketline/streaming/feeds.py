"""Append-only feeds that emit each new revision, alert and source pair once.

The first event per key is kept in Spark's state store, with no expiry. A streaming aggregation is
used instead of ``dropDuplicates`` because it keeps the *first* event of a batch, not an arbitrary
one, and partial aggregation collapses a stuck producer's replays before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketline.functions.dates import MICROS_PER_SECOND
from basketline.operators import events
from basketline.operators.revisions import current_values
from basketline.operators.skew import with_sequence_columns, near_batch
from basketline.schemas import LEVEL_TYPE, OBSERVATION_KEY, SOURCES
from basketline.session import checkpoint, checkpoint_with_metrics, run_concurrently
from basketline.sources.layout import Table, collect_epoch_days, in_epoch_days
from basketline.sources.loads import APPEND, UPSERT, LoadedTables
from basketline.sources.topics import Topics
from basketline.streaming.runner import start_stream

ALERT_SHARE = Decimal("0.01")

NEW_REVISIONS = Table(
    "new_revisions",
    "record_hash string, topic string, msg_offset bigint, source string, "
    f"source_series_id string, normalized_series string, date date, value {LEVEL_TYPE}",
)
ALERTS = Table(
    "revision_alerts",
    "record_hash string, source string, normalized_series string, date date, msg_offset bigint, "
    f"old_value {LEVEL_TYPE}, new_value {LEVEL_TYPE}",
)
STREAMED_VALUES = Table(
    "streamed_values",
    f"source string, normalized_series string, date date, value {LEVEL_TYPE}",
    key=tuple(OBSERVATION_KEY),
    cluster_by=("date",),
)
SOURCE_PAIRS = Table(
    "source_pairs",
    f"normalized_series string, date date, bls_value {LEVEL_TYPE}, imf_value {LEVEL_TYPE}, "
    "bls_sent_at timestamp, imf_sent_at timestamp, lag_seconds double",
)
ALL_TABLES = (NEW_REVISIONS, ALERTS, STREAMED_VALUES, SOURCE_PAIRS)


def _read_accepted_events(topics: Topics) -> DataFrame:
    """Stream accepted events with a ``batch_time``, which is stable across batch retries."""
    accepted = events.accepted(
        events.validate_and_normalize(events.decode(topics.stream()))
    )
    return accepted.withColumn("batch_time", F.current_timestamp())


def _single_batch_time(batch_time: Column) -> Column:
    """Aggregate to the batch time if all rows so far came from one batch, otherwise to null."""
    return F.when(F.min(batch_time) == F.max(batch_time), F.min(batch_time))


def deduplicate_events(topics: Topics) -> DataFrame:
    """Return an update-mode stream that emits the first event per ``record_hash`` once."""
    event = F.struct(
        "arrival", *(name for name in NEW_REVISIONS.columns if name != "record_hash")
    )
    return (
        _read_accepted_events(topics)
        .groupBy("record_hash")
        .agg(
            F.min(event).alias("first"),
            _single_batch_time(F.col("batch_time")).alias("seen_only_at"),
        )
        .filter(F.isnotnull("seen_only_at"))
        .select("record_hash", "first.*")
    )


def _exclude_stored_events(batch_df: DataFrame, ledger: DataFrame) -> DataFrame:
    return batch_df.join(ledger, "record_hash", "left_anti")


def _prepare_table_pruning(
    batch_df: DataFrame,
) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """Return the checkpointed batch and a function that prunes a table by the batch's join keys.

    The batch's dates are pushed down to the table scan.
    """
    batch_df, metrics = checkpoint_with_metrics(batch_df, days=collect_epoch_days())

    def prune(table_df: DataFrame, keys: list[str]) -> DataFrame:
        return near_batch(
            table_df.filter(in_epoch_days(metrics["days"])),
            batch_df,
            keys,
            metrics["rows"],
        )

    return batch_df, prune


def feed_new_revisions(
    topics: Topics,
    ledger: DataFrame,
    tables: LoadedTables,
    until_caught_up: bool = False,
) -> StreamingQuery:
    """Append the first occurrence of each revision not in ``ledger`` to ``NEW_REVISIONS``."""

    def load_batch(batch_df: DataFrame, input_id: str) -> None:
        batch_df, prune = _prepare_table_pruning(batch_df)
        new_revisions = _exclude_stored_events(batch_df, prune(ledger, ["record_hash"]))
        with tables.load("revisions", input_id) as load:
            load.write(NEW_REVISIONS, APPEND, new_revisions)

    return start_stream(
        deduplicate_events(topics), tables, "revisions", load_batch, until_caught_up
    )


def get_value_changes(revisions: DataFrame, current: DataFrame) -> DataFrame:
    """Return the revisions that replace an existing value, with ``old_value`` and ``new_value``.

    ``current`` holds each observation's value before these revisions. Its rows get a null
    ``arrival``, so they sort first within each observation.
    """
    versions = checkpoint(revisions.unionByName(current, allowMissingColumns=True))
    return (
        with_sequence_columns(
            versions, OBSERVATION_KEY, ["arrival"], previous=["value"]
        )
        .withColumnsRenamed({"previous_value": "old_value", "value": "new_value"})
        .filter(F.isnotnull("old_value"))
    )


def feed_alerts(
    topics: Topics,
    ledger: DataFrame,
    tables: LoadedTables,
    until_caught_up: bool = False,
    share: Decimal = ALERT_SHARE,
) -> StreamingQuery:
    """Append new revisions with a relative value change of at least ``share`` to ``ALERTS``.

    ``ledger`` is the state before the first message; it must not be loaded from the same topics.
    """
    old, new = F.col("old_value"), F.col("new_value")
    meets_threshold = (new != old) & (F.abs(new - old) >= F.abs(old) * F.lit(share))

    def load_batch(batch_df: DataFrame, input_id: str) -> None:
        batch_df, prune = _prepare_table_pruning(batch_df)
        history = ledger.select(
            *OBSERVATION_KEY, "record_hash", "value", "created_at", "id"
        )
        history = checkpoint(prune(history, OBSERVATION_KEY))
        revisions = checkpoint(_exclude_stored_events(batch_df, history))
        streamed = prune(tables.read(STREAMED_VALUES), OBSERVATION_KEY)
        current = (
            current_values(history)
            .withColumn("streamed", F.lit(False))
            .unionByName(streamed.withColumn("streamed", F.lit(True)))
            .groupBy(*OBSERVATION_KEY)
            .agg(F.max_by("value", "streamed").alias("value"))
        )
        alerts = get_value_changes(revisions, current).filter(meets_threshold)
        latest = revisions.groupBy(*OBSERVATION_KEY).agg(
            F.max_by("value", "arrival").alias("value")
        )
        with tables.load("alerts", input_id) as load:
            run_concurrently(
                tables.spark,
                lambda: load.write(ALERTS, APPEND, alerts),
                lambda: load.write(STREAMED_VALUES, UPSERT, latest),
            )

    return start_stream(
        deduplicate_events(topics), tables, "alerts", load_batch, until_caught_up
    )


def stream_source_pairs(
    topics: Topics, tables: LoadedTables, until_caught_up: bool = False
) -> StreamingQuery:
    """Append each source's first report per series and month to ``SOURCE_PAIRS`` once both arrive."""

    def build_source_aggs(source: str) -> list[Column]:
        is_source = F.col("source") == source
        return [
            F.min(F.when(is_source, F.struct("arrival", "value", "sent_at"))).alias(
                source
            ),
            _single_batch_time(F.when(is_source, F.col("batch_time"))).alias(
                f"{source}_only_at"
            ),
        ]

    is_new_in_batch = F.current_timestamp().isin(
        *(F.col(f"{name}_only_at") for name in SOURCES)
    )
    lag = (
        F.unix_micros("imf.sent_at") - F.unix_micros("bls.sent_at")
    ) / MICROS_PER_SECOND
    pairs = (
        _read_accepted_events(topics)
        .groupBy("normalized_series", "date")
        .agg(*(column for source in SOURCES for column in build_source_aggs(source)))
        .filter(F.isnotnull("bls") & F.isnotnull("imf") & is_new_in_batch)
        .select(
            "normalized_series",
            "date",
            *(
                F.col(f"{source}.{name}").alias(f"{source}_{name}")
                for name in ("value", "sent_at")
                for source in SOURCES
            ),
            lag.alias("lag_seconds"),
        )
    )

    def load_batch(batch_df: DataFrame, input_id: str) -> None:
        with tables.load("pairs", input_id) as load:
            load.write(SOURCE_PAIRS, APPEND, batch_df)

    return start_stream(pairs, tables, "pairs", load_batch, until_caught_up)
