"""Tests for SimHash near-duplicate grouping against brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
import string

import numpy as np
import pytest
import xxhash

from basketline.llm import queries
from basketline.llm.components import connected_components
from basketline.llm.gray_index import GrayIndex, gray_rank
from basketline.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    find_fingerprint_edges,
)
from basketline.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, settings

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def label_connected_components(
    labels: np.ndarray, fingerprints: np.ndarray, max_distance: int = 2
) -> np.ndarray:
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, labels.max()).min(axis=1), labels
    ):
        labels = min_labels
    return labels


def clustered(count: int, seed: int) -> np.ndarray:
    """Generate distinct fingerprints, most within a small Hamming distance of another."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 2, 3, 30]))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return np.unique(np.array(fingerprints, np.uint64))


def test_consecutive_gray_ranks_differ_in_one_bit():
    codes = np.arange(256, dtype=np.uint64) << np.uint64(56)
    sorted_codes = codes[np.argsort(gray_rank(codes))]
    assert set(np.bitwise_count(sorted_codes[1:] ^ sorted_codes[:-1])) == {1}


@pytest.mark.parametrize(
    "count, distance", [(2, 2), (17, 0), (65, 2), (900, 2), (900, 9)]
)
def test_index_pairs_and_groups_match_brute_force(count, distance):
    index = GrayIndex(clustered(count, seed=count))
    pairs = [pair for batch in index.close_pairs(distance) for pair in zip(*batch)]
    within_distance = np.bitwise_count(index.leaves[:, None] ^ index.leaves) <= distance
    assert sorted(pairs) == list(zip(*np.nonzero(np.tril(within_distance, -1))))
    expected = label_connected_components(
        np.arange(len(index.leaves)), index.leaves, distance
    )
    assert np.array_equal(index.groups(distance), expected)


def test_each_bit_is_stored_once_per_root_to_leaf_path():
    index = GrayIndex(clustered(300, seed=1))
    leaf_indices = np.arange(len(index.leaves))
    masks = [
        level_masks[leaf_indices // 4**level]
        for level, level_masks in enumerate(index.masks)
    ]
    patterns = [
        level_patterns[leaf_indices // 4**level]
        for level, level_patterns in enumerate(index.patterns)
    ]
    assert set(np.bitwise_count(masks).sum(axis=0)) == {64}
    assert np.array_equal(np.bitwise_or.reduce(patterns), index.leaves)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_splitting_large_buckets_preserves_connected_components(spark):
    fingerprints = clustered(400, seed=3)
    signed_fingerprints = fingerprints.view(np.int64)
    df = create_small_df(spark, zip(signed_fingerprints.tolist()), "fingerprint long")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        roots = collect_sorted_rows(
            connected_components(find_fingerprint_edges(df, 2, max_bucket_rows=6))
        )
    expected = zip(
        signed_fingerprints.tolist(),
        label_connected_components(signed_fingerprints, fingerprints).tolist(),
    )
    assert roots == sorted((node, root) for node, root in expected if node != root)


def test_handles_edge_case_and_duplicate_rows(spark):
    long_text = generate_text(1, 40_000)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text, f"{long_text.upper()} more", "ONE"]),
        (4, "one"),
        (4, "two"),
    ]
    fingerprints = np.array([fingerprint(text) for _, text in rows], np.uint64)
    ids = np.array([doc_id for doc_id, _ in rows])
    expected = zip(
        ids, fingerprints.view(np.int64), label_connected_components(ids, fingerprints)
    )
    actual = collect_sorted_rows(
        find_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    )
    assert actual == sorted(expected)
    assert actual[-2][::2] == (10, 9)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_keeps_one_row_per_group_and_shuffles_text_once(spark):
    rows = [
        (5, "a b"),
        (3, "A  b"),
        (3, "A  b"),
        (None, "a b"),
        (None, "alone"),
        (8, None),
        (9, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, "alone"),
        (3, "A  b"),
        (8, None),
    ]
    plan_above_text_scan = get_physical_plan(deduplicated_df).partition(
        "LocalTableScan"
    )[0]
    assert plan_above_text_scan.count("Exchange") == 1


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_near_duplicates_query_on_sample_data(spark, sample_dir):
    ids, texts = zip(
        *collect_sorted_rows(
            queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    fingerprints = np.array(list(map(fingerprint, texts)), np.uint64)
    expected = zip(
        ids,
        map("{:016x}".format, fingerprints),
        label_connected_components(np.array(ids), fingerprints),
    )
    assert collect_sorted_rows(queries.near_duplicates(spark, sample_dir)) == list(
        expected
    )
