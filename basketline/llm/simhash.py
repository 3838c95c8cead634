"""Near-duplicate detection using SimHash fingerprints and Gray-order indexes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketline.llm import columnar
from basketline.llm.components import connected_components
from basketline.llm.frames import content_key, materialize, pack_columns, unpack_columns
from basketline.llm.gray_index import GrayIndex
from basketline.operators.skew import first_per_group, skew_aware_join, task_count

HASH_SEED = 42
MAX_BUCKET_ROWS = 20_000
_VOTE_BATCH_SIZE = 2**15


def hash_shingles(text: bytes | None, shingle_words: int) -> np.ndarray:
    """Return the XXH64 hash of each shingle of ``shingle_words`` consecutive words.

    A text with fewer words forms a single shingle. Words are split on ASCII whitespace,
    lowercased (ASCII only) and joined with a space.
    """
    words = (text or b"").lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    return np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )


def _majority_bits(hashes: np.ndarray) -> int:
    """Return the bits set in more than half of ``hashes``, as a signed integer."""
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view(np.int64)[0])


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text as a long, or zero if it has no words."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        shingle_hashes = (
            hash_shingles(value.as_py(), shingle_words) for value in texts
        )
        return pa.array(list(map(_majority_bits, shingle_hashes)), pa.int64())

    return compute_fingerprints(text.cast("binary"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Rows are connected if the Hamming distance between their fingerprints is at most
    ``max_distance``, so all texts without words are connected. ``component_id`` is the smallest
    ``doc_id`` in the connected component, and is null only if all of its ids are null.
    ``max_bucket_rows`` limits how many rows a task indexes at once; the result is exact for any
    value. Fingerprints are deduplicated before the search.
    """
    df = docs.select(
        "doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")
    )
    components = _assign_components(df, F.col("doc_id"), max_distance, max_bucket_rows)
    return components.select(
        "doc_id", "fingerprint", F.col("leader").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Keep exactly one unmodified row per component found by ``find_near_duplicates``.

    The row with the smallest ``doc_id`` is kept, with nulls last. Ties are broken by content hash.
    """
    key = content_key(F.col("doc_id"), F.col("text"))
    order = F.struct(
        F.isnull("doc_id").alias("nameless"), "doc_id", key["digest"].alias("digest")
    )
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    df = docs.select(order.alias("order"), key["salt"].alias("salt"), fingerprint)
    components = _assign_components(df, F.col("order"), max_distance, max_bucket_rows)
    leaders = components.filter(F.col("order") == F.col("leader")).select(
        "salt", "order.digest"
    )
    deduplicated = first_per_group(pack_columns(docs, **key), list(key), ["digest"])
    return unpack_columns(deduplicated.join(leaders, list(key), "left_semi"))


def _assign_components(
    df: DataFrame, sort_key: Column, max_distance: int, max_bucket_rows: int
) -> DataFrame:
    """Add a ``leader`` column with the minimum ``sort_key`` of each row's connected component."""
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be from 0 to 63 bits.")
    df = materialize(df, "fingerprints")
    nodes = df.groupBy("fingerprint").agg(F.min(sort_key).alias("leader"))
    nodes = materialize(nodes, "distinct-fingerprints")
    edges = find_fingerprint_edges(
        nodes.select("fingerprint"), max_distance, max_bucket_rows
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    labeled = nodes.join(roots, "fingerprint", "left")
    labeled = materialize(
        labeled.withColumn("root", F.coalesce("root", "fingerprint")), "roots"
    )
    leaders = labeled.groupBy("root").agg(F.min("leader").alias("leader"))
    lookup = skew_aware_join(
        labeled.drop("leader"), leaders, ["root"], spread_by=["fingerprint"]
    )
    return skew_aware_join(
        df, lookup.drop("root"), ["fingerprint"], spread_by=df.columns
    )


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Return (``node``, ``other``) edges that connect near-duplicate fingerprints.

    The edges yield the same connected components as all pairs within ``max_distance`` would.
    Each task builds a ``GrayIndex`` over a few thousand fingerprints at a time, never splitting a
    bucket, and emits at most one edge per indexed fingerprint.
    """

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in columnar.rebatch_by_key(batches, "bucket"):
            index = GrayIndex(shard["fingerprint"].to_numpy().view(np.uint64))
            nodes = index.leaves.view(np.int64)
            targets = nodes[index.groups(max_distance)]
            has_edge = nodes != targets
            yield pa.record_batch({"node": nodes[has_edge], "other": targets[has_edge]})

    buckets = _assign_buckets(fingerprints, max_distance, max_bucket_rows)
    partitioned = buckets.repartition(
        task_count(fingerprints), "bucket"
    ).sortWithinPartitions("bucket")
    return partitioned.mapInArrow(build_edges, "node long, other long")


def _assign_buckets(
    fingerprints: DataFrame, max_distance: int, max_bucket_rows: int
) -> DataFrame:
    """Replicate fingerprints into bounded buckets so each near-duplicate pair shares a ``bucket``.

    The bits that vary within a bucket are split into ``max_distance + 1`` bands. Two fingerprints
    within ``max_distance`` must match on at least one band, so each band and its value define a
    sub-bucket. The whole table is split once, then oversized buckets are split repeatedly.
    """
    n_bands = max_distance + 1
    masks = F.array(
        *(F.lit(mask).cast("long") for mask in _split_bits_round_robin(-1, n_bands))
    )
    members = _split_buckets(
        fingerprints.withColumns({"bucket": F.lit(0), "masks": masks})
    )

    @F.arrow_udf("array<long>")
    def build_masks(varying_bits: pa.Array) -> pa.Array:
        return pa.array(
            [
                _split_bits_round_robin(bits, n_bands)
                for bits in varying_bits.to_pylist()
            ]
        )

    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    is_oversized = (F.col("size") > max_bucket_rows) & (
        F.bit_count("varying") >= n_bands
    )
    final_buckets = []
    while True:
        stats = members.groupBy("bucket").agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized = materialize(stats.filter(is_oversized), "large-buckets")
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, final_buckets, members)
        oversized = oversized.select("bucket", build_masks("varying").alias("masks"))
        joined = skew_aware_join(
            members, oversized, ["bucket"], spread_by=["fingerprint"], how="left"
        )
        joined = materialize(joined, "buckets")
        final_buckets.append(joined.filter("masks IS NULL").drop("masks"))
        members = _split_buckets(joined)


def _split_bits_round_robin(bits: int, n_masks: int) -> list[int]:
    """Distribute the set bits of a long round-robin across ``n_masks`` signed 64-bit masks."""
    values = [1 << shift for shift in range(63) if bits >> shift & 1] + [-(2**63)] * (
        bits < 0
    )
    return [sum(values[i::n_masks]) for i in range(n_masks)]


def _split_buckets(members: DataFrame) -> DataFrame:
    bucket = F.xxhash64(
        "bucket", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    exploded = members.withColumn("mask", F.explode("masks"))
    return exploded.select("fingerprint", bucket.alias("bucket"))
