"""Producer monitoring: hourly message volumes and publishing runs.

Both monitors deduplicate deliveries and accept arbitrarily late messages. Keeping every delivery
in the state store would not scale, so each micro-batch is deduplicated against a narrow Parquet
table instead, then aggregated into a few rows that incrementally update the stored results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketline.functions.dates import MICROS_PER_HOUR, MICROS_PER_MINUTE, floor_time
from basketline.jobs.load import filter_new_messages
from basketline.operators import events
from basketline.operators.skew import near_batch
from basketline.schemas import SOURCE_SERIES_KEY
from basketline.session import checkpoint, checkpoint_with_metrics, run_concurrently
from basketline.sources.layout import Table, is_in_values
from basketline.sources.loads import APPEND, UPSERT, Load, LoadedTables
from basketline.sources.topics import Topics
from basketline.sources.warehouse import DELIVERIES
from basketline.streaming.runner import start_stream

RUN_GAP_MICROS = 30 * MICROS_PER_MINUTE

HOURLY_KEY = ["topic", "window_start"]
HOURLY_TRAFFIC = Table(
    "hourly_traffic",
    "topic string, window_start timestamp, messages bigint, rejected bigint, series_count bigint",
    key=tuple(HOURLY_KEY),
    cluster_by=("window_start",),
)
HOURLY_SERIES = Table(
    "hourly_series",
    "topic string, window_start timestamp, normalized_series string",
    cluster_by=("window_start", "normalized_series"),
)
RUN_FRAGMENTS = Table(
    "run_pieces",
    "source string, source_series_id string, run_start timestamp, run_end timestamp, "
    "event_count bigint, first_date date, last_date date",
)
ALL_TABLES = (HOURLY_TRAFFIC, HOURLY_SERIES, RUN_FRAGMENTS, DELIVERIES)


def _sent_at_hour() -> Column:
    return floor_time("sent_at", MICROS_PER_HOUR)


def _start_monitor_query(
    topics: Topics,
    tables: LoadedTables,
    name: str,
    columns: list[str],
    process_batch: Callable[[Load, DataFrame, dict], object],
    until_caught_up: bool,
) -> StreamingQuery:
    """Start a query that passes the ``columns`` of each batch's new messages to ``process_batch``.

    The callback also receives batch metrics: the count (``rows``) and distinct send ``hours``.
    """

    def load_batch(messages: DataFrame, input_id: str) -> None:
        with tables.load(name, input_id) as load:
            if load.notes.setdefault("stream", name) != name:
                raise ValueError(
                    f"{tables.root} belongs to the {load.notes['stream']} stream."
                )
            new_messages, _ = filter_new_messages(tables, load, messages)
            validated = events.validate_and_normalize(events.decode(new_messages))
            batch_df, metrics = checkpoint_with_metrics(
                validated.select(
                    *DELIVERIES.columns, "sent_at", "reject_reason", *columns
                ),
                hours=F.collect_set(F.unix_seconds(_sent_at_hour())),
            )
            run_concurrently(
                tables.spark,
                lambda: process_batch(load, batch_df, metrics),
                lambda: load.write(DELIVERIES, APPEND, batch_df),
            )

    return start_stream(topics.stream(), tables, name, load_batch, until_caught_up)


def monitor_traffic(
    topics: Topics, tables: LoadedTables, until_caught_up: bool = False
) -> StreamingQuery:
    """Upsert message, reject and distinct series counts per topic and hour to ``HOURLY_TRAFFIC``."""

    def process_batch(load: Load, batch_df: DataFrame, metrics: dict) -> None:
        hourly = batch_df.withColumn("window_start", _sent_at_hour())
        hour_filter = is_in_values(
            "window_start", metrics["hours"], "timestamp_seconds"
        )
        incoming = events.accepted(hourly).select(*HOURLY_SERIES.columns)
        existing = tables.read(HOURLY_SERIES, within=hour_filter)
        existing = near_batch(
            existing, incoming, HOURLY_SERIES.columns, metrics["rows"]
        )
        new_series = checkpoint(
            incoming.distinct().join(existing, HOURLY_SERIES.columns, "left_anti")
        )
        count_columns = ("messages", "rejected", "series_count")
        partial_counts = (
            hourly.selectExpr(
                *HOURLY_KEY, "1", "int(reject_reason IS NOT NULL)", "0", "true"
            )
            .union(new_series.selectExpr(*HOURLY_KEY, "0", "0", "1", "true"))
            .union(
                tables.read(HOURLY_TRAFFIC, within=hour_filter).selectExpr("*", "false")
            )
            .toDF(*HOURLY_KEY, *count_columns, "is_new")
        )
        totals = partial_counts.groupBy(*HOURLY_KEY).agg(
            *(F.sum(name).alias(name) for name in count_columns),
            F.max("is_new").alias("changed"),
        )
        run_concurrently(
            tables.spark,
            lambda: load.write(HOURLY_TRAFFIC, UPSERT, totals.filter("changed")),
            lambda: load.write(HOURLY_SERIES, APPEND, new_series),
        )

    return _start_monitor_query(
        topics, tables, "traffic", ["normalized_series"], process_batch, until_caught_up
    )


def _aggregate_run_fragments(fragments: DataFrame, group_column: str) -> DataFrame:
    return fragments.groupBy(*SOURCE_SERIES_KEY, group_column).agg(
        F.min("run_start").alias("run_start"),
        F.max("run_end").alias("run_end"),
        F.sum("event_count").alias("event_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def merge_run_fragments(fragments: DataFrame) -> DataFrame:
    """Sessionize each source series, merging fragments that overlap or are at most 30 minutes apart.

    Fragments starting in the same half-hour slot always belong to one run, so they are aggregated
    before any shuffle. The window then sees at most two rows per series and hour at any volume.
    """
    slots = _aggregate_run_fragments(
        fragments.withColumn("slot", floor_time("run_start", RUN_GAP_MICROS)), "slot"
    )
    window = Window.partitionBy(*SOURCE_SERIES_KEY).orderBy("slot")
    previous_end = F.max("run_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = (
        F.unix_micros("run_start") - F.unix_micros(previous_end) > RUN_GAP_MICROS
    )
    with_run_ids = slots.withColumn("after_pause", exceeds_gap).withColumn(
        "run", F.count_if("after_pause").over(window)
    )
    return _aggregate_run_fragments(with_run_ids, "run").drop("run")


def track_runs(
    topics: Topics, tables: LoadedTables, until_caught_up: bool = False
) -> StreamingQuery:
    """Append each batch's run fragments to ``RUN_FRAGMENTS`` for ``publishing_runs`` to merge."""

    def process_batch(load: Load, batch_df: DataFrame, _metrics: dict) -> None:
        fragments = events.accepted(batch_df).select(
            *SOURCE_SERIES_KEY, "sent_at", "sent_at", F.lit(1), "date", "date"
        )
        load.write(
            RUN_FRAGMENTS,
            APPEND,
            merge_run_fragments(fragments.toDF(*RUN_FRAGMENTS.columns)),
        )

    return _start_monitor_query(
        topics,
        tables,
        "runs",
        [*SOURCE_SERIES_KEY, "date"],
        process_batch,
        until_caught_up,
    )


def publishing_runs(tables: LoadedTables) -> DataFrame:
    """Return all runs so far. A run may span batches, and a late event may merge two runs."""
    return merge_run_fragments(tables.read(RUN_FRAGMENTS))
