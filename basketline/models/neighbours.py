"""Adaptive approximate nearest-neighbour search by cosine similarity.

Uses random-hyperplane locality-sensitive hashing (LSH; Charikar, 2002), in which similar vectors
tend to share signature bits. Each signature defines an ordering of the vectors, which is split
into equal-sized blocks that are searched independently. Blocking by rank rather than by signature
avoids skew: a million identical series produce many normal-sized blocks, not one huge bucket.

The number of orderings required depends on the number of vectors and how they cluster. The search
therefore estimates recall on a small probe sample, whose exact neighbours are computed in one
scan, and doubles the number of orderings until it reaches the target recall.

LSH is slow to find low-similarity neighbours, so sparse vectors are also compared with all vectors
that share a rare dimension. If the remaining orderings would cost more than an exact search, it
falls back to brute force over tiles of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketline.models.vectors import (
    to_dense_matrix,
    build_change_profiles,
    make_series_udf,
)
from basketline.operators.skew import (
    repartition_by_keys,
    with_sequence_columns,
    near_batch,
    top_per_group,
)
from basketline.session import checkpoint, checkpoint_with_metrics

NEIGHBOURS = 5
BLOCK_SIZE = 2048
PROBES = 256
# Target recall: stop once this fraction of probe neighbours is within SLACK of the true similarity.
TARGET_SHARE = 0.97
SLACK = 0.05
# Size limits for each of a tile's two partitions. The matrix cell limit applies beyond one block.
PART_BLOCKS = 16
PART_CELLS = 2**22
_SEEKERS_AT_ONCE = 128
_IDENTITY = ["space", "item"]
_PAIRS = "space string, item string, partner string, similarity double"


def _splitmix64(seeds: np.ndarray) -> np.ndarray:
    """Hash each seed to 64 bits with the SplitMix64 output function, deterministic across tasks."""
    bits = (seeds + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> np.uint64(31))


def _compute_lsh_signatures(
    orderings: range, axes: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray]:
    seeds = (axes.astype(np.int64)[:, None] * 2**31 + np.array(orderings)).astype(
        np.uint64
    )
    hyperplane_bits = np.unpackbits(_splitmix64(seeds).view(np.uint8), axis=1)
    signature_bits = 2 * (weights.astype(np.float32) @ hyperplane_bits) > weights.sum()
    return (np.packbits(signature_bits).view(np.int64),)


def _find_top_k_neighbours(
    count: int, queries: pd.DataFrame, candidates: pd.DataFrame
) -> pd.DataFrame:
    """Return the ``count`` most similar candidates for each query."""
    combined = queries if queries is candidates else pd.concat([queries, candidates])
    _, vectors = to_dense_matrix(combined["axes"], combined["weights"])
    query_rows = slice(len(queries))
    candidate_rows = slice(-len(candidates), None)
    kinds = pd.factorize(combined["kind"])[0]
    spaces = pd.factorize(combined["space"])[0]
    # A dimension only contributes if it occurs in both inputs and in more than one kind.
    is_nonzero = vectors != 0
    is_shared = (is_nonzero & (kinds[:, None] != kinds[is_nonzero.argmax(axis=0)])).any(
        axis=0
    )
    is_shared &= is_nonzero[query_rows].any(axis=0) & is_nonzero[candidate_rows].any(
        axis=0
    )
    vectors = vectors.compress(is_shared, axis=1) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    similarity = vectors[query_rows] @ vectors[candidate_rows].copy().T
    is_excluded = (kinds[query_rows, None] == kinds[candidate_rows]) | (
        spaces[query_rows, None] != spaces[candidate_rows]
    )
    similarity[is_excluded] = -np.inf
    k = min(count, len(candidates))
    neighbour_idx = np.argpartition(similarity, -k, axis=1)[:, -k:].ravel()
    query_idx = np.repeat(np.arange(len(queries)), k)
    matches = {
        "partner": candidates["item"].to_numpy()[neighbour_idx],
        "similarity": similarity[query_idx, neighbour_idx],
    }
    pairs = queries[_IDENTITY].iloc[query_idx].assign(**matches)
    return pairs[np.isfinite(pairs["similarity"])]


def _find_top_k_in_tile(count: int, tile: pd.DataFrame) -> pd.DataFrame:
    """Return each row's top ``count`` neighbours from the tile's other (or only) partition."""
    _, vectors = to_dense_matrix(tile["axes"], tile["weights"])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    # Select neighbours in float32, which is twice as fast, then rescore them at full precision.
    vectors_f32 = vectors.astype(np.float32)
    kinds = pd.factorize(tile["kind"])[0].astype(np.int32)
    partitions = list(tile.groupby("part").indices.values())
    matches = []
    for query_rows, candidate_rows in zip(partitions, reversed(partitions)):
        candidate_matrix = vectors_f32[candidate_rows].T
        candidate_kinds = kinds[candidate_rows]
        has_same_kind = np.isin(kinds[query_rows], candidate_kinds).any()
        for batch in np.array_split(
            query_rows, math.ceil(len(query_rows) / _SEEKERS_AT_ONCE)
        ):
            scores = vectors_f32[batch] @ candidate_matrix
            if has_same_kind:
                scores[kinds[batch, None] == candidate_kinds] = -np.inf
            for _ in range(count):
                top_idx = np.arange(len(batch)), scores.argmax(axis=1)
                has_match, scores[top_idx] = np.isfinite(scores[top_idx]), -np.inf
                query_idx = batch[has_match]
                neighbour_idx = candidate_rows[top_idx[1][has_match]]
                matches.append(
                    (
                        query_idx,
                        neighbour_idx,
                        (vectors[query_idx] * vectors[neighbour_idx]).sum(axis=1),
                    )
                )
    query_idx, neighbour_idx, similarity = map(np.concatenate, zip(*matches))
    neighbours = tile["item"].to_numpy()[neighbour_idx]
    return (
        tile[_IDENTITY]
        .iloc[query_idx]
        .assign(partner=neighbours, similarity=similarity)
    )


def _select_top_k_pairs(pairs: DataFrame, count: int) -> DataFrame:
    """Deduplicate pairs and keep each item's top ``count``, with their rank in ``position``."""
    similarity = F.least(F.max("similarity"), F.lit(1.0)).alias("similarity")
    distinct_pairs = pairs.groupBy(*_IDENTITY, "partner").agg(similarity)
    return top_per_group(
        distinct_pairs, _IDENTITY, [F.desc("similarity"), "partner"], count, "position"
    )


def _search_blocks(
    vectors: DataFrame, count: int, block_size: int, orderings: range
) -> DataFrame:
    """Find each item's nearest neighbours within its block for each LSH ordering."""
    signature_udf = make_series_udf(
        partial(_compute_lsh_signatures, orderings), "bits array<bigint>"
    )
    signatures = signature_udf("axes", "weights")["bits"].alias("signatures")
    hashed = checkpoint(vectors.select(*_IDENTITY, signatures))
    ranked = with_sequence_columns(
        hashed.select(
            *_IDENTITY, F.posexplode("signatures").alias("ordering", "signature")
        ),
        ["space", "ordering"],
        ["signature", "item"],
    )
    block_count = F.ceil(F.col("group_size") / block_size)
    block_idx = F.floor((F.col("position") - 1) * block_count / F.col("group_size"))
    block_ids = F.collect_list(block_idx * len(orderings) + F.col("ordering")).alias(
        "blocks"
    )
    return _search_within_blocks(
        vectors, ranked.groupBy(*_IDENTITY).agg(block_ids), count
    )


def _search_within_blocks(
    vectors: DataFrame, assignments: DataFrame, count: int
) -> DataFrame:
    """Find each item's nearest neighbours within each of its ``blocks`` in ``assignments``."""
    block_vectors = vectors.join(assignments, _IDENTITY).select(
        *vectors.columns, F.explode("blocks").alias("block")
    )
    by_block = repartition_by_keys(block_vectors, "space", "block").groupBy(
        "space", "block"
    )
    return by_block.applyInPandas(
        lambda pdf: _find_top_k_neighbours(count, pdf, pdf), _PAIRS
    )


def _search_rare_dimensions(
    vectors: DataFrame, count: int, block_size: int
) -> DataFrame:
    """Find each item's nearest neighbours among vectors that share a rare dimension with it.

    Dimensions are hashed into blocks targeting a quarter of ``block_size``, to allow for skew.
    """
    target_size = math.ceil(block_size / 4)
    dim_key = ["space", "axis"]
    entries = vectors.select(*_IDENTITY, "kind", F.explode("axes").alias("axis"))
    is_shared = F.min(F.xxhash64("kind")) < F.max(F.xxhash64("kind"))
    dim_stats = entries.groupBy(*dim_key).agg(
        F.count("*").alias("holders"), is_shared.alias("is_shared")
    )
    rare_dims, counts = checkpoint_with_metrics(
        dim_stats.where(F.col("is_shared") & (F.col("holders") <= target_size)).drop(
            "is_shared"
        ),
        holders=F.zeroifnull(F.sum("holders")),
    )
    block_ids = F.collect_set(
        F.pmod(F.xxhash64("axis"), F.lit(counts["holders"] // target_size + 1))
    )
    rare_entries = near_batch(entries, rare_dims, dim_key, counts["rows"]).join(
        rare_dims, dim_key
    )
    return _search_within_blocks(
        vectors, rare_entries.groupBy(*_IDENTITY).agg(block_ids.alias("blocks")), count
    )


def required_partition_count(
    vectors: DataFrame, axes: str, block_size: int = BLOCK_SIZE
) -> int:
    """Return the number of partitions needed for a task to hold any two as a dense matrix."""
    num_dims = vectors.select(F.explode(axes)).distinct().count()
    partition_size = min(
        max(PART_CELLS // max(num_dims, 1), block_size), PART_BLOCKS * block_size
    )
    return math.ceil(vectors.count() / partition_size)


def _search_tiles(vectors: DataFrame, count: int, num_partitions: int) -> DataFrame:
    """Find each item's nearest neighbours in every partition of its space by brute force.

    The result includes the exact neighbours. Compute is quadratic, but a vector is shuffled only
    once per partition. Vectors are range-partitioned by kind, and single-kind tiles are skipped.
    """
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(num_partitions, math.ceil(2 * math.sqrt(parallelism)))
    # Range bounds are sampled, so checkpoint to give all consumers the same partition IDs.
    range_partitioned = vectors.repartitionByRange(
        num_partitions, "space", "kind", "item"
    )
    with_partition_id = checkpoint(
        range_partitioned.withColumn("part", F.spark_partition_id())
    )
    only_kind = F.when(F.min("kind") == F.max("kind"), F.min("kind")).alias("only_kind")
    partition_kinds = checkpoint(
        with_partition_id.groupBy("space", "part").agg(only_kind)
    )
    tile_assignments, counts = checkpoint_with_metrics(
        partition_kinds.join(
            partition_kinds.toDF("space", "other_part", "other_kind"), "space"
        )
        .where("coalesce(only_kind != other_kind, true)")
        .select(
            "space", "part", F.sort_array(F.array("part", "other_part")).alias("tile")
        )
    )
    tile_vectors = with_partition_id.join(
        F.broadcast(tile_assignments), ["space", "part"]
    )
    tiles = tile_vectors.repartition(counts["rows"] + 1, "space", "tile").groupBy(
        "space", "tile"
    )
    return tiles.applyInPandas(lambda tile: _find_top_k_in_tile(count, tile), _PAIRS)


def _find_exact_probe_neighbours(
    vectors: DataFrame, count: int, block_size: int
) -> DataFrame:
    """Compute ground-truth neighbour similarities for a hash-based sample of ``PROBES`` items."""
    probes = vectors.orderBy(F.xxhash64(*_IDENTITY)).limit(PROBES).toArrow().to_pandas()

    def search_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), block_size):
                yield _find_top_k_neighbours(
                    count, probes, batch.iloc[start : start + block_size]
                )

    pairs = vectors.mapInPandas(search_batches, _PAIRS)
    top_k = top_per_group(pairs, _IDENTITY, [F.desc("similarity")], count, "position")
    return checkpoint(
        top_k.select(*_IDENTITY, "position", F.col("similarity").alias("truth"))
    )


def nearest_neighbours(
    vectors: DataFrame,
    count: int = NEIGHBOURS,
    block_size: int = BLOCK_SIZE,
    target_recall: float = TARGET_SHARE,
) -> DataFrame:
    """Find each item's ``count`` nearest neighbours of a different ``kind`` in the same ``space``.

    Vectors are sparse and non-zero: ``axes`` lists integer dimensions and ``weights`` their values.
    The result has ``space``, ``item``, ``partner``, the exact ``similarity`` and a ``position``.
    Each space is searched until probe recall reaches ``target_recall``, or else by brute force.
    """
    vectors = checkpoint(vectors)
    ground_truth = _find_exact_probe_neighbours(vectors, count, block_size)
    is_hit = F.coalesce(F.col("similarity") >= F.col("truth") - SLACK, F.lit(False))

    def get_recalls_below_target() -> dict[str, float]:
        probe_results = ground_truth.join(top_k, [*_IDENTITY, "position"], "left")
        recalls = (
            probe_results.groupBy("space").agg(F.avg(is_hit.cast("int"))).collect()
        )
        return {space: recall for space, recall in recalls if recall < target_recall}

    top_k = checkpoint(
        _select_top_k_pairs(_search_blocks(vectors, count, block_size, range(1)), count)
    )
    probed_spaces = {row.space for row in ground_truth.select("space").collect()}
    orderings = range(1)
    has_searched_rare_dims = False
    while recalls := get_recalls_below_target():
        remaining = vectors.where(
            ~F.col("space").isin(list(probed_spaces - set(recalls)))
        )
        if has_searched_rare_dims:
            num_partitions = required_partition_count(remaining, "axes", block_size)
            # A partition costs about two orderings, and extra orderings have diminishing returns.
            if (1 - min(recalls.values())) ** (
                2 * num_partitions / orderings.stop
            ) > 1 - target_recall:
                pairs = _search_tiles(remaining, count, num_partitions)
                return checkpoint(
                    _select_top_k_pairs(pairs.union(top_k.drop("position")), count)
                )
            orderings = range(orderings.stop, max(2 * orderings.stop, 4))
            pairs = _search_blocks(remaining, count, block_size, orderings)
        else:
            pairs = _search_rare_dimensions(remaining, count, block_size)
            has_searched_rare_dims = True
        top_k = checkpoint(
            _select_top_k_pairs(pairs.union(top_k.drop("position")), count)
        )
    return top_k


def similar_series(levels: DataFrame, **search_options: int) -> DataFrame:
    """Find each series' nearest neighbours within its source by similarity of monthly changes."""
    vectors = (
        build_change_profiles(levels)
        .where("varies")
        .select(
            "source", "normalized_series", "normalized_series", "month_no", "profile"
        )
        .toDF("space", "item", "kind", "axes", "weights")
    )
    return (
        nearest_neighbours(vectors, **search_options)
        .select("space", "item", "position", "partner", "similarity")
        .toDF(
            "source", "normalized_series", "position", "neighbour_series", "similarity"
        )
    )
