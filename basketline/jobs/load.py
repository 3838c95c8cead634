"""Load the warehouse from existing tables, messages or landing files.

Each load is atomic. It avoids shuffling the stored tables where possible, and writes only
inserted or updated rows.
"""

from __future__ import annotations

import logging
import time
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketline.operators import cells, events, revisions
from basketline.operators.skew import (
    first_per_group,
    near_batch,
    with_increasing_ids,
    duplicate_fingerprints,
    without_repeats,
)
from basketline.schemas import ARCHIVE_KEY
from basketline.session import (
    checkpoint_with_metrics,
    run_concurrently,
    observe_metrics,
)
from basketline.sources.landing import LandedTables, classify_files
from basketline.sources.layout import (
    Table,
    collect_epoch_days,
    is_in_values,
    hash_bucket,
    in_buckets,
    in_epoch_days,
)
from basketline.sources.loads import APPEND, REPLACE, UPSERT, Load, LoadedTables
from basketline.sources.warehouse import (
    ARCHIVE,
    DELIVERIES,
    FILE_LOADS,
    FILE_REJECTS,
    LAST_IMPORTED,
    LEDGER,
    READ_FILES,
    REJECTED_MESSAGES,
    Warehouse,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Batch:
    """Validated and normalized messages, materialized once for all target tables."""

    rows: DataFrame
    accepted: int
    rejected: int
    days: list[int]
    buckets: dict[str, list[int]]

    @classmethod
    def of(cls, decoded_df: DataFrame) -> Batch:
        """Validate and normalize ``decoded_df``, collecting counts, dates and per-table buckets."""
        bucket_columns = {LEDGER.name: "normalized_series", ARCHIVE.name: "sent_code"}
        df, stats = checkpoint_with_metrics(
            events.validate_and_normalize(decoded_df),
            rejected=F.count("reject_reason"),
            days=collect_epoch_days(),
            **{
                table: F.collect_set(hash_bucket(name))
                for table, name in bucket_columns.items()
            },
        )
        buckets = {table: stats[table] for table in bucket_columns}
        return cls(
            df,
            stats["rows"] - stats["rejected"],
            stats["rejected"],
            stats["days"],
            buckets,
        )

    @property
    def events(self) -> DataFrame:
        return events.accepted(self.rows)

    def reach(self, table: Table) -> Column:
        """Return a predicate that prunes the ledger or archive to the batch's buckets and dates."""
        return in_buckets(self.buckets[table.name]) & in_epoch_days(self.days)


@dataclass(frozen=True)
class LoadResult:
    """Counts of the events a load processed or rejected and of the rows it wrote.

    ``redelivered`` counts messages skipped as exact duplicates of earlier ones.
    """

    processed: int
    rejected: int
    archived: int
    inserted: int
    updated: int
    redelivered: int = 0


@dataclass(frozen=True)
class MergeResult:
    """Result of merging a batch into the ledger; ``rows`` comes from ``revisions.merge_events``."""

    rows: DataFrame
    inserted: int
    updated: int


def import_history(
    warehouse: Warehouse,
    ledger: DataFrame | None = None,
    archive: DataFrame | None = None,
) -> None:
    """Initialize an empty warehouse from an external ledger and archive.

    The ledger's ``id`` must be unique. Ledger rows are deduplicated by ``record_hash``, keeping
    the earliest loaded row.
    """
    if warehouse.loads():
        raise ValueError(
            f"{warehouse.root} already holds data; import into an empty warehouse."
        )

    def copy(table: Table, df: DataFrame | None) -> None:
        if df is not None:
            clustered_df = table.clustered(revisions.with_first_offset(df))
            _write_with_high_water_mark(load, table, REPLACE, clustered_df)

    def has_duplicates() -> bool:
        if ledger is None:
            return False
        return not duplicate_fingerprints(ledger, ["record_hash"]).isEmpty()

    with warehouse.load("import") as load:
        # Duplicates are rare, so check in parallel with the copy instead of deduplicating up front.
        steps = (
            has_duplicates,
            lambda: copy(LEDGER, ledger),
            lambda: copy(ARCHIVE, archive),
        )
        if run_concurrently(warehouse.spark, *steps)[0]:
            copy(LEDGER, revisions.deduplicate_by_hash(ledger))
        load.notes[LAST_IMPORTED] = load.notes.get(LEDGER.name, {})


def _write_with_high_water_mark(
    load: Load, table: Table, mode: str, df: DataFrame
) -> int:
    """Write rows and record their max id and load time as the high-water mark for later loads."""
    stats = load.write(
        table, mode, df, id=F.max("id"), time=F.max(F.unix_micros("created_at"))
    )
    if stats["rows"]:
        load.notes[table.name] = {"last_id": stats["id"], "last_time": stats["time"]}
    return stats["rows"]


def _append_new(load: Load, table: Table, df: DataFrame) -> int:
    """Append rows so that they sort after all existing rows, in ``arrival`` order."""
    high_water_mark = load.notes.get(table.name, {"last_id": 0, "last_time": 0})
    load_time = max(time.time_ns() // 1000, high_water_mark["last_time"])
    output_df = with_increasing_ids(
        df, "arrival", "id", high_water_mark["last_id"] + 1
    ).withColumn("created_at", F.timestamp_micros(F.lit(load_time)))
    return _write_with_high_water_mark(load, table, APPEND, output_df)


def archive_batch(warehouse: Warehouse, load: Load, batch: Batch) -> int:
    """Append the first occurrence of each event not yet archived and return the row count."""
    incoming_df = revisions.to_archive_rows(batch.events)
    pruned_df = warehouse.archive(batch.reach(ARCHIVE))
    existing_df = near_batch(pruned_df, incoming_df, ARCHIVE_KEY, batch.accepted)
    return _append_new(
        load, ARCHIVE, revisions.get_new_archive_rows(incoming_df, existing_df)
    )


def merge_batch(
    warehouse: Warehouse, load: Load, batch: Batch, describe_stored: bool = True
) -> MergeResult:
    """Upsert the batch into the ledger by ``record_hash``. Unchanged revisions are not written.

    If ``describe_stored`` is false, the result omits unchanged revisions and only new revisions
    are fully populated.
    """

    def read_candidates(df: DataFrame, key: str, row_count: int) -> DataFrame:
        prefilter = partial(near_batch, batch=df, keys=[key], batch_rows=row_count)
        return warehouse.ledger(batch.reach(LEDGER), prefilter)

    existing_df = read_candidates(batch.events, "record_hash", batch.accepted)
    is_update = F.col("action") == revisions.UPDATED
    merged_df = revisions.merge_events(batch.events, existing_df, describe_stored)
    if not describe_stored:
        merged_df = merged_df.filter(F.col("action") != revisions.UNCHANGED).drop(
            "created_at"
        )
    merged_df, counts = checkpoint_with_metrics(
        merged_df, updated=F.count_if(is_update)
    )

    def write_updates() -> None:
        if counts["updated"]:
            join_keys = ["id", "record_hash"]
            update_columns = revisions.UPDATED_COLUMNS
            updates_df = merged_df.filter(is_update).select(*join_keys, *update_columns)
            target_df = read_candidates(updates_df, "id", counts["updated"])
            load.write(
                LEDGER,
                UPSERT,
                target_df.drop(*update_columns).join(updates_df, join_keys),
            )

    inserts_df = merged_df.filter(F.col("action") == revisions.INSERTED)
    inserted, _ = run_concurrently(
        warehouse.spark, lambda: _append_new(load, LEDGER, inserts_df), write_updates
    )
    return MergeResult(merged_df, inserted, counts["updated"])


def store_batch(
    warehouse: Warehouse, load: Load, batch: Batch
) -> tuple[LoadResult, MergeResult]:
    """Archive and merge the batch's events, and quarantine its invalid messages."""

    def quarantine() -> None:
        if batch.rejected:
            load.write(REJECTED_MESSAGES, APPEND, events.rejected(batch.rows))

    archived, merge, _ = run_concurrently(
        warehouse.spark,
        lambda: archive_batch(warehouse, load, batch),
        lambda: merge_batch(warehouse, load, batch, describe_stored=False),
        quarantine,
    )
    result = LoadResult(
        batch.accepted, batch.rejected, archived, merge.inserted, merge.updated
    )
    load.notes["processed"] = load.notes.get("processed", 0) + result.processed
    return result, merge


def filter_new_messages(
    tables: LoadedTables, load: Load, messages_df: DataFrame
) -> tuple[DataFrame, int]:
    """Return the deduplicated messages not yet in ``DELIVERIES``, and the input row count.

    A message is identified by its topic, partition, offset and a hash of its content and timestamp,
    so nothing is lost when a recreated topic reuses offsets. The load records the highest offset of
    each topic partition. ``DELIVERIES`` is read only for offsets at or below those high-water
    marks, so a stream with increasing offsets never reads it.
    """
    max_offsets = load.notes.setdefault("offsets", {})
    grouped = messages_df.withColumn("task", F.spark_partition_id()).groupBy(
        F.concat_ws("/", "topic", "msg_partition"), "task"
    )
    offset_ranges_df = grouped.agg(
        F.min("msg_offset"), F.max("msg_offset"), F.count("*")
    )
    previous_offsets = dict(max_offsets)
    overlap_bounds = []
    task_counts = Counter()
    for (
        topic_partition,
        task,
        min_offset,
        max_offset,
        count,
    ) in offset_ranges_df.collect():
        task_counts[task] += count
        if min_offset is None:
            continue
        if (
            topic_partition in previous_offsets
            and min_offset <= previous_offsets[topic_partition]
        ):
            overlap_bounds += [
                min_offset,
                min(max_offset, previous_offsets[topic_partition]),
            ]
        max_offsets[topic_partition] = max(
            max_offset, max_offsets.get(topic_partition, max_offset)
        )

    row_count = task_counts.total()
    cores = messages_df.sparkSession.sparkContext.defaultParallelism
    # Shuffling all payloads is only worthwhile if it increases parallelism for parsing.
    is_balanced = max(task_counts.values(), default=0) * cores < 2 * row_count
    deduplicate = without_repeats if is_balanced else first_per_group
    hashed_df = messages_df.withColumn(
        "msg_digest", F.xxhash64("msg_key", "payload", "sent_at")
    )
    new_df = deduplicate(hashed_df, DELIVERIES.columns, ["sent_at"])
    if overlap_bounds:
        in_range = F.col("msg_offset").between(min(overlap_bounds), max(overlap_bounds))
        delivered_df = tables.read(DELIVERIES, within=in_range)
        new_df = new_df.join(delivered_df, DELIVERIES.columns, "left_anti")
    return new_df, row_count


def load_messages(
    warehouse: Warehouse,
    messages_df: DataFrame,
    input_id: str | None = None,
    strict: bool = False,
) -> LoadResult:
    """Archive and merge a batch of messages, and quarantine the invalid ones.

    Previously loaded messages are skipped, so a redelivery can never undo a later update.
    With ``strict``, any invalid message fails the load before it writes.
    """
    with warehouse.load("messages", input_id) as load:
        new_df, input_count = filter_new_messages(warehouse, load, messages_df)
        batch = Batch.of(events.decode(new_df))
        if strict:
            events.fail_on_rejects(batch.rows, "topic", "msg_offset")
        (result, _), _ = run_concurrently(
            warehouse.spark,
            lambda: store_batch(warehouse, load, batch),
            lambda: load.write(DELIVERIES, APPEND, batch.rows),
        )
    result = replace(result, redelivered=input_count - batch.accepted - batch.rejected)
    logger.info("Load %s: %s", load.name, result)
    return result


def load_files(
    warehouse: Warehouse,
    landing: LandedTables,
    catalog: DataFrame,
    file_order: Sequence[str] = cells.FILE_NAME_ORDER,
    strict: bool = False,
) -> LoadResult:
    """Load every mapped series directly from the landing files, bypassing the topics.

    Invalid cells are quarantined, or with ``strict`` fail the load before it writes. Each file that
    produced events is recorded in the load log.
    """
    cells_df = cells.get_full_load_cells(landing, catalog)
    invalid_file_ids = F.collect_set(
        F.when(F.isnotnull("reject_reason"), F.col("file_id"))
    )
    observed_df, stats = observe_metrics(cells_df, faulty_files=invalid_file_ids)
    batch = Batch.of(cells.to_messages(observed_df, file_order))
    # Reparsing only the files with rejected cells is cheaper than materializing every cell.
    rejects_df = events.rejected(
        cells_df.filter(is_in_values("file_id", stats.get["faulty_files"]))
    )
    if strict:
        events.fail_on_rejects(rejects_df, "file_name", "line_no", "period")
        events.fail_on_rejects(batch.rows, "msg_key")
    readable_files_df = landing.files
    if landing.unclosed is not None:
        readable_files_df = readable_files_df.join(
            landing.unclosed, "file_id", "left_anti"
        )
    with warehouse.load("files") as load:
        (result, merge), rejected_cell_count, _ = run_concurrently(
            warehouse.spark,
            lambda: store_batch(warehouse, load, batch),
            lambda: load.write(FILE_REJECTS, UPSERT, rejects_df)["rows"],
            lambda: load.write(READ_FILES, APPEND, readable_files_df),
        )
        load.write(FILE_LOADS, APPEND, _build_load_log(landing, batch, merge))
    result = replace(result, rejected=result.rejected + rejected_cell_count)
    logger.info("Load %s: %s", load.name, result)
    return result


def _build_load_log(
    landing: LandedTables, batch: Batch, merge: MergeResult
) -> DataFrame:
    events_df = batch.events.select("file_id", F.lit(False).alias("is_revision"))
    inserts_df = merge.rows.filter(F.col("action") == revisions.INSERTED)
    return (
        events_df.union(inserts_df.select("arrival.file_id", F.lit(True)))
        .groupBy("file_id")
        .agg(
            F.count_if(~F.col("is_revision")).alias("event_count"),
            F.count_if("is_revision").alias("new_revisions"),
        )
        .join(classify_files(landing.files), "file_id")
    )
