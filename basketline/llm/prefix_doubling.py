"""Distributed prefix doubling to find suffixes that share their first n bytes with another suffix.

Two suffixes have the same rank at width w if and only if their first w bytes are equal. The ranks
at width 2w are computed by pairing the rank at each position with the rank w bytes later, then
sorting and numbering the pairs. A suffix with a unique pair stays unique, so it is dropped.

Within repeated text, consecutive suffixes get consecutive ranks. Rank tables are therefore
run-length encoded, with one row per *run* rather than per byte: within a ``region``, each position
in [``start``, ``end``) has rank ``position + shift``. Ranks only encode prefix equality. They are
not in lexicographic order, because that would break up the runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketline.llm import columnar, minimizers
from basketline.llm.frames import materialize
from basketline.operators.skew import hot_key_predicate, skew_aware_join, task_count

TILE_BITS = 12
HOT_SAMPLE_SHARE = 0.2
_RUN = ["start", "end", "shift"]
_TILE = ["diagonal", "tile"]


def find_repeated_suffixes(
    regions: DataFrame, min_bytes: int, seed_width: int, work_dir: str
) -> DataFrame:
    """Return the runs of suffixes whose first ``min_bytes`` bytes also occur at another position.

    ``regions`` holds each region's binary ``content`` and base address, ``region``. The address
    ranges must not overlap or be adjacent. Intermediate tables are written to ``work_dir``.
    """
    width = min(seed_width, min_bytes)
    ranks = _compute_seed_ranks(regions, width, work_dir)
    while width < min_bytes:
        offset = min(width, min_bytes - width)
        width += offset
        pairs = materialize(
            _build_rank_pairs(ranks, offset), f"pairs-{width}", work_dir
        )
        ties = materialize(_rank_tied_pairs(pairs), f"ties-{width}", work_dir)
        ranks = _update_ranks(pairs, ties)
        if ties.isEmpty():
            break
    return ranks.select("region", "start", "end")


def _build_rank_pairs(ranks: DataFrame, offset: int) -> DataFrame:
    """Pair each position's rank with the rank ``offset`` bytes later, encoded as runs.

    The first rank ranges over [``low``, ``high``), and the second is the first plus ``diagonal``.
    Runs are split at ``tile`` boundaries of the first rank so tiles can be sorted independently.
    """

    def pair_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pair_runs(runs, offset)
            for runs in columnar.rebatch_by_key(batches, "region")
        )

    paired = (
        ranks.repartition("region")
        .sortWithinPartitions("region")
        .mapInArrow(
            pair_partition,
            "region long, shift long, diagonal long, low long, high long",
        )
    )
    tiles = F.sequence(
        F.shiftright("low", TILE_BITS), F.shiftright(F.col("high") - 1, TILE_BITS)
    )
    return paired.withColumn("tile", F.explode(tiles)).withColumns(
        {
            "low": F.greatest("low", F.shiftleft("tile", TILE_BITS)),
            "high": F.least("high", F.shiftleft(F.col("tile") + 1, TILE_BITS)),
        }
    )


def _pair_runs(runs: pa.RecordBatch, offset: int) -> pa.RecordBatch:
    """Merge the adjacent runs of complete regions and intersect them with a copy shifted by ``offset``."""
    regions, starts, ends, shifts = (
        runs[name].to_numpy() for name in ("region", *_RUN)
    )
    order = np.argsort(regions + starts)
    starts, ends = (regions + starts)[order], (regions + ends)[order]
    is_run_start = np.append(
        True, (starts[1:] != ends[:-1]) | (np.diff(shifts[order]) != 0)
    )
    starts, ends = starts[is_run_start], ends[np.roll(is_run_start, -1)]
    regions = regions[order[is_run_start]]
    shifts = shifts[order[is_run_start]]

    boundaries = np.sort(np.append(starts, starts - offset))
    boundaries = boundaries[columnar.find_run_starts(boundaries)]
    first_run, second_run = (
        np.searchsorted(starts, boundaries + delta, "right") - 1
        for delta in (0, offset)
    )
    lengths = np.minimum(ends[first_run], ends[second_run] - offset) - boundaries
    low = boundaries - regions[first_run] + shifts[first_run]
    pairs = {
        "region": regions[first_run],
        "shift": shifts[first_run],
        "diagonal": shifts[second_run] - shifts[first_run] + offset,
        "low": low,
        "high": low + lengths,
    }
    return pa.record_batch(pairs).filter((first_run >= 0) & (lengths > 0))


def _rank_tied_pairs(pairs: DataFrame) -> DataFrame:
    """Find repeated ranges of pairs with a sweep line, and assign each new ranks from ``base``.

    Run endpoints are aggregated before sorting, so a tile has at most one row per rank regardless
    of how often its text is repeated.
    """
    endpoints = pairs.select(
        *_TILE, F.stack(F.lit(2), "low", F.lit(1), "high", F.lit(-1))
    )
    deltas = (
        endpoints.toDF(*_TILE, "at", "step")
        .groupBy(*_TILE, "at")
        .agg(F.sum("step").alias("step"))
    )
    window = Window.partitionBy(*_TILE).orderBy("at")
    return (
        deltas.withColumn("depth", F.sum("step").over(window))
        .filter("(depth > 1) != (depth - step > 1)")
        .withColumn("until", F.lead("at").over(window))
        .filter("depth > 1")
        .withColumn("base", F.monotonically_increasing_id() * 2**TILE_BITS)
        .select(*_TILE, "at", "until", "base")
    )


def _update_ranks(pairs: DataFrame, ties: DataFrame) -> DataFrame:
    joined = skew_aware_join(pairs, ties, _TILE, spread_by=["region", "shift"])
    return joined.filter("low < until AND at < high").select(
        "region",
        (F.greatest("low", "at") - F.col("shift")).alias("start"),
        (F.least("high", "until") - F.col("shift")).alias("end"),
        (F.col("shift") - F.col("at") + F.col("base")).alias("shift"),
    )


def _compute_seed_ranks(regions: DataFrame, width: int, work_dir: str) -> DataFrame:
    """Compute each suffix's initial rank: the lowest address with the same ``width``-byte prefix.

    Suffixes are grouped into pieces and partitioned by minimizer, so equal prefixes are ranked by
    the same task. To avoid skew, hot minimizers detected by sampling are spread across all tasks
    and ranked by aggregation instead, which gives the same result.
    """

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _split_by_minimizer(batch, width)

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in columnar.rebatch_by_key(batches, "minimizer"):
            is_colocated = batch["minimizer"].to_numpy() >= 0
            if is_colocated.any():
                yield _rank_locally(batch.filter(is_colocated), width)
            hot_batch = batch.filter(~is_colocated)
            nulls = pa.nulls(len(hot_batch), pa.int64())
            yield _build_seed_batch(
                hot_batch["region"],
                hot_batch["start"],
                nulls,
                nulls,
                hot_batch["piece"],
            )

    contents = regions.select("region", "content")
    schema = "minimizer long, region long, start long, piece binary"
    sample = contents.sample(HOT_SAMPLE_SHARE, seed=0).mapInArrow(
        split_partition, schema
    )
    n_tasks = task_count(regions, growth=16)
    partition_key = F.shiftrightunsigned("minimizer", 1)
    if (
        is_hot := hot_key_predicate(sample, ["minimizer"], at_most=4 * n_tasks)
    ) is not None:
        partition_key = F.when(is_hot, -1 - F.col("region")).otherwise(partition_key)
    seeds = (
        contents.mapInArrow(split_partition, schema)
        .withColumn("minimizer", partition_key)
        .repartition(n_tasks, "minimizer")
        .sortWithinPartitions("minimizer")
        .mapInArrow(
            rank_partition,
            "region long, start long, end long, shift long, piece binary",
        )
    )
    seeds = materialize(seeds, "seeds", work_dir)
    ranked = seeds.filter("piece IS NULL").drop("piece")
    hot_pieces = seeds.filter("piece IS NOT NULL").select("region", "start", "piece")
    return _merge_adjacent_runs(
        ranked.unionByName(_rank_by_aggregation(hot_pieces, width, work_dir)), "region"
    )


def _split_by_minimizer(
    regions: pa.RecordBatch, width: int
) -> Iterator[pa.RecordBatch]:
    data, offsets = columnar.as_bytes(regions["content"])
    for spans in minimizers.find_minimizer_spans(
        data, offsets, width, choices=-(-2 * width // 3)
    ):
        lengths = spans.end - spans.start + width - 1
        content = data[
            columnar.concat_ranges(offsets[spans.text] + spans.start, lengths)
        ]
        pieces = {
            "minimizer": spans.minimizer,
            "region": regions["region"].take(spans.text),
            "start": spans.start,
            "piece": columnar.from_bytes(content, columnar.lengths_to_offsets(lengths)),
        }
        yield pa.record_batch(pieces)


def _build_seed_batch(*columns) -> pa.RecordBatch:
    return pa.record_batch(list(columns), names=["region", *_RUN, "piece"])


def _find_equivalence_classes(
    values: pa.Array, addresses: np.ndarray, counts: np.ndarray | None = None
) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Return the dictionary-encoded ``values``, plus the minimum address and size of each class."""
    encoded = values.dictionary_encode()
    min_addresses = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_addresses, encoded.indices.to_numpy(), addresses)
    return encoded, min_addresses, np.bincount(encoded.indices.to_numpy(), counts)


def _rank_locally(pieces: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Compute rank runs for a batch of complete minimizer groups, ranking duplicate pieces once."""
    regions = pieces["region"].to_numpy()
    starts = pieces["start"].to_numpy()
    encoded_pieces, addresses, piece_counts = _find_equivalence_classes(
        pieces["piece"], regions + starts
    )
    data, offsets = columnar.as_bytes(encoded_pieces.dictionary)
    n_suffixes = np.diff(offsets) - width + 1
    piece_ids = columnar.offsets_to_segment_ids(columnar.lengths_to_offsets(n_suffixes))
    positions = columnar.concat_ranges(0, n_suffixes)
    prefixes = sliding_window_view(data, width)[offsets[piece_ids] + positions]
    prefixes = columnar.from_bytes(prefixes, np.arange(len(prefixes) + 1) * width)
    encoded_prefixes, min_addresses, class_sizes = _find_equivalence_classes(
        prefixes, addresses[piece_ids] + positions, piece_counts[piece_ids]
    )

    class_ids = encoded_prefixes.indices.to_numpy()
    is_tied = class_sizes[class_ids] > 1
    piece_ids, positions, shifts = (
        piece_ids[is_tied],
        positions[is_tied],
        (min_addresses[class_ids] - positions)[is_tied],
    )
    is_run_start = np.ones(len(positions), bool)
    is_run_start[1:] = (
        (np.diff(piece_ids) != 0) | (np.diff(positions) != 1) | (np.diff(shifts) != 0)
    )
    start_indices = np.flatnonzero(is_run_start)
    lengths = np.diff(start_indices, append=len(positions))

    run_offsets = np.searchsorted(piece_ids[start_indices], np.arange(len(offsets)))
    piece_codes = encoded_pieces.indices
    n_runs = np.diff(run_offsets)[piece_codes]
    run_ids = columnar.concat_ranges(run_offsets[piece_codes], n_runs)
    regions = np.repeat(regions, n_runs)
    starts = np.repeat(starts, n_runs)
    run_starts = starts + positions[start_indices][run_ids]
    shifts = shifts[start_indices][run_ids] - starts
    null_pieces = pa.nulls(len(run_ids), pa.binary())
    return _build_seed_batch(
        regions, run_starts, run_starts + lengths[run_ids], shifts, null_pieces
    )


def _rank_by_aggregation(pieces: DataFrame, width: int, work_dir: str) -> DataFrame:
    """Compute the same ranks as ``_rank_locally``, distributed to scale to any number of pieces."""
    distinct_pieces = pieces.groupBy("piece").agg(
        F.min(F.col("region") + F.col("start")).alias("address"),
        F.count("*").alias("copies"),
    )
    starts = F.sequence(F.lit(0), F.length("piece") - width)
    suffixes = distinct_pieces.withColumn("start", F.explode(starts))
    suffixes = suffixes.withColumn(
        "prefix", F.substring("piece", F.col("start") + 1, width)
    )
    suffixes = materialize(suffixes, "seed-suffixes", work_dir)
    classes = suffixes.groupBy("prefix").agg(
        F.min(F.col("address") + F.col("start")).alias("rank"),
        F.sum("copies").alias("members"),
    )
    ties = materialize(classes.filter("members > 1"), "seed-ties", work_dir)
    ranked = skew_aware_join(
        suffixes, ties, ["prefix"], spread_by=["address"]
    ).withColumns({"end": F.col("start") + 1, "shift": F.col("rank") - F.col("start")})
    runs = (
        _merge_adjacent_runs(ranked, "piece")
        .groupBy("piece")
        .agg(F.collect_list(F.struct(*_RUN)))
    )
    runs = materialize(runs.toDF("piece", "runs"), "seed-runs", work_dir)
    joined = skew_aware_join(pieces, runs, ["piece"], spread_by=["region", "start"])
    return joined.withColumn("run", F.explode("runs")).select(
        "region",
        (F.col("run.start") + F.col("start")).alias("start"),
        (F.col("run.end") + F.col("start")).alias("end"),
        (F.col("run.shift") - F.col("start")).alias("shift"),
    )


def _merge_adjacent_runs(runs: DataFrame, key_col: str) -> DataFrame:
    """Merge adjacent runs with the same shift within each ``key_col`` group."""
    window = Window.partitionBy(key_col).orderBy("start")

    def can_merge(neighbor_fn, neighbor_col: str, current_col: str) -> Column:
        is_adjacent = (
            neighbor_fn(neighbor_col).over(window).eqNullSafe(F.col(current_col))
        )
        return is_adjacent & (neighbor_fn("shift").over(window) == F.col("shift"))

    flagged = runs.select(key_col, *_RUN).withColumns(
        {
            "opens": ~can_merge(F.lag, "end", "start"),
            "closes": ~can_merge(F.lead, "start", "end"),
        }
    )
    end = F.when(F.col("closes"), F.col("end")).otherwise(F.lead("end").over(window))
    boundaries = flagged.filter("opens OR closes").withColumn("end", end)
    return boundaries.filter("opens").select(key_col, *_RUN)
