"""Joins and ordered windows that stay parallel under data skew.

A stuck producer or a series with running estimates can put a third of a table under one key.
Aggregations tolerate this through partial aggregation before the shuffle. Joins and windows that
keep every row do not, so they use this module.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketline.session import checkpoint, checkpoint_with_metrics, shuffle_partitions

HOT_GROUP_SETTING = "spark.basketline.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 20_000
MAX_SALTED_KEYS = 1000
PIECES_PER_PARTITION = 4
MAX_BROADCAST_FINGERPRINTS = 2_000_000
BYTES_PER_CORE = 8 * 2**20


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _salt_bucket_count(rows: DataFrame) -> int:
    """Return a bucket count high enough to hash hot-key rows evenly across the partitions."""
    return PIECES_PER_PARTITION * shuffle_partitions(rows.sparkSession)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the size of ``frame`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return _estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def task_count(rows: DataFrame, growth: int = 1) -> int:
    """Return the task count for an expensive operation on ``rows``.

    Uses the session's shuffle partition count, capped at one task per core for small inputs.
    ``growth`` is the factor by which the operation expands the data.
    """
    partitions = shuffle_partitions(rows.sparkSession)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small = (
        partitions > cores and growth * _estimated_bytes(rows) < cores * BYTES_PER_CORE
    )
    return cores if is_small else partitions


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before an expensive operation, preventing partition coalescing.

    Spark coalesces by compressed size, which is a poor predictor of processing cost.
    """
    return rows.repartition(task_count(rows), *keys)


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan with too few row groups for the cluster; leave large scans unchanged."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(cores)
        if _estimated_bytes(scan) < cores * BYTES_PER_CORE
        else scan
    )


def hot_key_predicate(
    rows: DataFrame, keys: Sequence[str], at_most: int
) -> Column | None:
    """Return a predicate on ``keys`` for groups too large for one task, or None if there are none.

    Collects only the 64-bit fingerprints of the ``at_most`` largest groups. Any other group holds
    under 1/``at_most`` of the rows and takes the regular path, which gives the same result.
    """
    threshold = int(
        rows.sparkSession.conf.get(HOT_GROUP_SETTING, str(DEFAULT_HOT_GROUP_ROWS))
    )
    fingerprint = f"xxhash64({', '.join(keys)})"
    hot_groups = (
        rows.groupBy(F.expr(fingerprint).alias("fingerprint"))
        .count()
        .filter(F.col("count") > threshold)
        .orderBy(F.desc("count"))
        .take(at_most)
    )
    in_list = ", ".join(f"{group.fingerprint}L" for group in hot_groups)
    return F.expr(f"{fingerprint} IN ({in_list})") if hot_groups else None


def skew_aware_join(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a ``dimension`` that has few rows per key.

    The dimension is broadcast if it is small enough. Otherwise hot-key rows are salted by their
    ``spread_by`` columns, and only those keys' dimension rows are replicated for every salt.
    """
    if fits_broadcast(dimension):
        return rows.join(F.broadcast(dimension), list(keys), how)
    is_hot = hot_key_predicate(rows, keys, MAX_SALTED_KEYS)
    if is_hot is None:
        return rows.join(dimension, list(keys), how)
    num_salts = F.when(is_hot, _salt_bucket_count(rows)).otherwise(1)
    salted = rows.withColumn("_salt", F.pmod(F.hash(*spread_by), num_salts))
    replicated = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def near_batch(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], batch_rows: int
) -> DataFrame:
    """Prefilter ``stored`` to rows that share ``keys`` with ``batch``, allowing false positives.

    If the batch has at most ``MAX_BROADCAST_FINGERPRINTS`` distinct keys, regardless of row count,
    their 8-byte hashes are broadcast to filter the stored table during the scan. The downstream
    join then shuffles only matching rows. With more keys, ``stored`` is returned unfiltered.
    """
    fingerprints = batch.select(F.xxhash64(*keys).alias("_fingerprint"))
    if batch_rows > MAX_BROADCAST_FINGERPRINTS:
        fingerprints, counts = checkpoint_with_metrics(fingerprints.distinct())
        if counts["rows"] > MAX_BROADCAST_FINGERPRINTS:
            return stored
    return stored.join(
        F.broadcast(fingerprints),
        F.xxhash64(*keys) == F.col("_fingerprint"),
        "left_semi",
    )


def with_sequence_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
) -> DataFrame:
    """Add row number, group size, lag and lead columns within each group.

    Adds ``position`` (from 1), ``group_size``, ``previous_<name>`` for the ``previous`` columns and
    ``next_<name>`` for the ``following`` ones. ``keys`` must not be null, and ``order`` must be
    unique within a group. ``rows`` is read more than once.

    Regular groups use a plain window. Hot groups are range-partitioned into slices; each slice is
    windowed independently and then corrected using a summary table with one row per slice.
    """
    is_hot = hot_key_predicate(rows, keys, _salt_bucket_count(rows))
    if is_hot is None:
        return _sequence_with_window(rows, keys, order, previous, following)
    regular = _sequence_with_window(
        rows.filter(~is_hot), keys, order, previous, following
    )
    return regular.unionByName(
        _sequence_in_slices(rows.filter(is_hot), keys, order, previous, following)
    )


def _sequence_with_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    previous: Sequence[str],
    following: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.select(
        "*",
        F.row_number().over(window).cast("bigint").alias("position"),
        F.count("*").over(unbounded_window).alias("group_size"),
        *(F.lag(name).over(window).alias(f"previous_{name}") for name in previous),
        *(F.lead(name).over(window).alias(f"next_{name}") for name in following),
    )


def _sequence_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    previous: Sequence[str],
    following: Sequence[str],
) -> DataFrame:
    # Range bounds are sampled, so checkpoint to give both downstream reads the same slices.
    partitioned = rows.repartitionByRange(_salt_bucket_count(rows), *keys, *order)
    slices = checkpoint(partitioned.withColumn("_slice", F.spark_partition_id()))
    slice_keys = [*keys, "_slice"]

    sort_key = F.struct(*order)
    slice_stats = slices.groupBy(*slice_keys).agg(
        F.count("*").alias("_rows"),
        *(F.max_by(name, sort_key).alias(f"_last_{name}") for name in previous),
        *(F.min_by(name, sort_key).alias(f"_first_{name}") for name in following),
    )
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    slice_context = F.struct(
        (F.sum("_rows").over(slice_window) - F.col("_rows")).alias("rows_before"),
        F.sum("_rows").over(Window.partitionBy(*keys)).alias("group_size"),
        *(
            F.lag(f"_last_{name}").over(slice_window).alias(f"previous_{name}")
            for name in previous
        ),
        *(
            F.lead(f"_first_{name}").over(slice_window).alias(f"next_{name}")
            for name in following
        ),
    )

    def fill_boundary(position: Column, name: str) -> Column:
        return F.when(
            F.col("position") == position, F.col(f"_outside.{name}")
        ).otherwise(F.col(name))

    corrected_columns = {
        "position": F.col("position") + F.col("_outside.rows_before"),
        "group_size": F.col("_outside.group_size"),
        **{
            f"previous_{name}": fill_boundary(F.lit(1), f"previous_{name}")
            for name in previous
        },
        **{
            f"next_{name}": fill_boundary(F.col("group_size"), f"next_{name}")
            for name in following
        },
    }
    return (
        _sequence_with_window(
            repartition_by_keys(slices, *slice_keys),
            slice_keys,
            order,
            previous,
            following,
        )
        .join(
            slice_stats.select(*slice_keys, slice_context.alias("_outside")), slice_keys
        )
        .withColumns(corrected_columns)
        .drop("_slice", "_outside")
    )


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the rank limit before the shuffle, so a group of any size shuffles at most
    ``count`` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= count)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return each group's first row. Sorting is fastest with the highest-cardinality key first."""
    return top_per_group(rows, keys, order, 1, "_place").drop("_place")


def duplicate_fingerprints(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the 64-bit ``_fingerprint`` of all duplicate ``keys``, plus rare hash collisions."""
    counts = rows.groupBy(F.xxhash64(*keys).alias("_fingerprint")).count()
    return counts.filter("count > 1").drop("count")


def without_repeats(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate like ``first_per_group``, optimized for large rows with few duplicate ``keys``.

    Rows with unique keys are not shuffled unless more than ``MAX_BROADCAST_FINGERPRINTS`` keys
    are duplicated. ``rows`` is read three times.
    """
    fingerprints, counts = checkpoint_with_metrics(duplicate_fingerprints(rows, keys))
    if not counts["rows"]:
        return rows
    if counts["rows"] > MAX_BROADCAST_FINGERPRINTS:
        return first_per_group(rows, keys, order)
    unique_rows, duplicate_candidates = (
        rows.join(
            F.broadcast(fingerprints), F.xxhash64(*keys) == F.col("_fingerprint"), how
        )
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.unionByName(first_per_group(duplicate_candidates, keys, order))


def with_increasing_ids(
    rows: DataFrame, order: str, name: str, start: int
) -> DataFrame:
    """Add unique IDs from ``start`` that increase with ``order``.

    The IDs are not consecutive, so each partition of the range sort can assign them independently.
    """
    return rows.orderBy(order).withColumn(name, F.monotonically_increasing_id() + start)
