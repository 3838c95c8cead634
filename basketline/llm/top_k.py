"""Exact top-k search by inner product, with MaxScore pruning inside each shard."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketline.llm import columnar
from basketline.llm.frames import materialize
from basketline.operators.skew import top_per_group
from basketline.session import shuffle_partitions

SHARD_ROWS = 16_384
BLOCK_ROWS = 16_384
WARMUP_ROWS = 256
_LONG = np.iinfo(np.int64)


class ImpactIndex:
    """Inverted index over a shard, with one posting list per term (vector dimension).

    Embeddings are dense, so each posting list is indexed by row number and stores zero for rows
    without the term. Probing a list takes a single lookup.
    """

    def __init__(self, vectors: np.ndarray):
        self.postings = np.ascontiguousarray(vectors.T)
        self.highest = self.postings.max(axis=1, initial=0)
        self.lowest = self.postings.min(axis=1, initial=0)

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` row indices and their scores, breaking ties by lowest index.

        Each term has an upper bound on its score contribution. Terms whose bounds sum to less
        than the threshold are non-essential: no row can qualify on those terms alone. Essential
        posting lists are scanned in full. The rest are probed in descending order of upper bound,
        and only for rows that can still reach the threshold.
        """
        k = min(k, self.postings.shape[1])
        upper_bounds = np.maximum(query * self.highest, query * self.lowest)
        terms = np.argsort(upper_bounds)
        cumulative_bounds = np.cumsum(upper_bounds[terms])
        threshold = self._threshold(query, terms[-1], k)
        n_nonessential = int(np.searchsorted(cumulative_bounds, threshold))

        essential_terms = terms[n_nonessential:]
        scores = query[essential_terms] @ self.postings[essential_terms]
        rows = np.arange(len(scores))
        for i in reversed(range(n_nonessential)):
            candidates = np.flatnonzero(scores >= threshold - cumulative_bounds[i])
            rows, term = rows[candidates], terms[i]
            scores = scores[candidates] + query[term] * self.postings[term][rows]
        qualified = np.flatnonzero(scores >= threshold)
        top_k = qualified[np.argsort(-scores[qualified], kind="stable")[:k]]
        return rows[top_k], scores[top_k]

    def _threshold(self, query: np.ndarray, term: int, k: int):
        """Return a lower bound on the k-th best score, from rows where ``term`` scores highest."""
        count = min(max(k, WARMUP_ROWS), self.postings.shape[1])
        candidates = np.argpartition(query[term] * self.postings[term], -count)[-count:]
        return np.sort(query @ self.postings[:, candidates])[-k]


def top_k_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: int = 256,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find the ``k`` vectors with the highest inner product for each query, or all if fewer exist.

    Both DataFrames need ``vec_id`` and ``embedding`` columns. Each component x is quantized to
    ``floor(scale * x)``, so scores are exact integers, clamped to the range of a long. Ties are
    broken by smallest id, and a query never matches its own id. Shorter vectors are zero-padded.
    Rows with a null id, a null embedding, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the lexicographically greatest embedding.

    Vectors are hash-partitioned into shards of about ``shard_rows`` rows and queries into blocks
    of about ``block_rows`` rows. Every (shard, block) pair is searched on the executors, and only
    each shard's top ``k`` results are merged. Returns ``query_id``, ``rank`` (1-based), ``vec_id``
    and ``score``.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = vectors.sparkSession
    vectors = _prepare_vectors(vectors, scale)
    queries = _prepare_vectors(queries, scale)
    n_shards = max(
        -(-vectors.count() // shard_rows), spark.sparkContext.defaultParallelism
    )
    n_blocks = max(-(-queries.count() // block_rows), 1)

    def hash_to_bucket(n_buckets: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets))

    def explode_buckets(n_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_buckets - 1)))

    def group_by_shard_and_block(df: DataFrame, shard: Column, block: Column):
        keyed = df.withColumn("shard", shard).withColumn("block", block)
        n_partitions = min(shuffle_partitions(spark), 4 * n_shards * n_blocks)
        return keyed.repartition(n_partitions, "shard", "block").groupBy(
            "shard", "block"
        )

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard.sort_by("vec_id"), block, k, scale)

    shards = group_by_shard_and_block(
        vectors, hash_to_bucket(n_shards), explode_buckets(n_blocks)
    )
    blocks = group_by_shard_and_block(
        queries, explode_buckets(n_shards), hash_to_bucket(n_blocks)
    )
    hits = shards.cogroup(blocks).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    top_k = top_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
    return top_k.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("embedding"),
    )
    # Spark orders NaN above infinity, so one comparison filters out both.
    is_finite = F.forall("embedding", lambda value: F.abs(value * scale) < float("inf"))
    valid_vectors = df.filter(F.col("vec_id").isNotNull() & is_finite)
    deduplicated = valid_vectors.groupBy("vec_id").agg(
        F.max("embedding").alias("embedding")
    )
    return materialize(deduplicated, "vectors")


def _search_shard(shard: pa.Table, block: pa.Table, k: int, scale: int) -> pa.Table:
    hits = {"query_id": [], "vec_id": [], "score": []}
    if shard.num_rows and block.num_rows:
        ids = shard["vec_id"].to_numpy()
        weights = _quantize(pa.concat_tables([shard, block])["embedding"], scale)
        index = ImpactIndex(weights[: len(ids)])
        for query_id, query in zip(block["vec_id"].to_pylist(), weights[len(ids) :]):
            rows, scores = index.search(query, k + 1)
            top_k = np.flatnonzero(ids[rows] != query_id)[:k]
            hits["query_id"] += [query_id] * len(top_k)
            hits["vec_id"] += ids[rows[top_k]].tolist()
            hits["score"] += [
                min(max(int(score), _LONG.min), _LONG.max) for score in scores[top_k]
            ]
    return pa.table(
        {name: pa.array(values, pa.int64()) for name, values in hits.items()}
    )


def _quantize(embeddings: pa.ChunkedArray, scale: int) -> np.ndarray:
    """Quantize embeddings into a zero-padded, integer-valued matrix.

    Uses doubles when inner products stay exact, and arbitrary-precision Python ints otherwise.
    """
    lengths = pc.list_value_length(embeddings).to_numpy()
    weights = np.zeros((len(lengths), lengths.max(initial=1)))
    rows = columnar.offsets_to_segment_ids(columnar.lengths_to_offsets(lengths))
    terms = columnar.concat_ranges(np.zeros(len(lengths), np.int64), lengths)
    weights[rows, terms] = np.floor(pc.list_flatten(embeddings).to_numpy() * scale)
    if np.abs(weights).max() < np.sqrt(2.0**52 / weights.shape[1]):
        return weights
    return np.frompyfunc(int, 1, 1)(weights)
