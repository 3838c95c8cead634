"""Tests for MaxScore top-k search against brute-force scoring of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from basketline.llm import queries, queries_sql
from basketline.llm.top_k import ImpactIndex, top_k_search
from basketline.session import create_small_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_matches_sql, collect_sorted_rows

SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize(
    "rows, spread, density", [(3, 9, 1), (900, 2, 1), (900, 99, 1), (900, 9, 0.1)]
)
def test_pruning_preserves_results_and_tie_order(rows, spread, density):
    rng = np.random.default_rng(rows)
    vectors = rng.integers(-spread, spread, (rows, 12)) * (
        rng.random((rows, 12)) < density
    )
    index = ImpactIndex(vectors.astype(float))
    for query in [*vectors[:60], np.zeros(12)]:
        scores = vectors @ query
        top_ids = np.argsort(-scores, kind="stable")[:5]
        actual_ids, actual_scores = index.search(query.astype(float), 5)
        assert (actual_ids.tolist(), actual_scores.tolist()) == (
            top_ids.tolist(),
            scores[top_ids].tolist(),
        )


def test_many_shards_and_blocks_with_heavily_duplicated_vector(spark):
    vectors = np.random.default_rng(1).normal(size=(300, 6)).astype(np.float32)
    vectors[::3] = vectors[0]
    df = create_small_df(spark, enumerate(vectors.tolist()), SCHEMA)
    result = top_k_search(
        df, df.filter("vec_id % 10 = 0"), 4, shard_rows=25, block_rows=8
    )
    quantized = np.floor(256 * vectors.astype(float)).astype(int)
    expected = []
    for query_id in range(0, 300, 10):
        scores = quantized @ quantized[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:4]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert collect_sorted_rows(result) == expected


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [None, [1.0, None], [float("nan"), 1.0], [float("-inf")]]
    rows = [
        (0, [1.0, -0.5]),
        (0, [1.0, -0.5]),
        (1, [2.0]),
        (2, []),
        (3, [-1e30, 0.0, 7.0]),
    ]
    rows += [(4, [2.0**60, 1.0]), (None, [9.0, 9.0]), *enumerate(invalid_vectors, 5)]
    df = with_conflicting_columns(create_small_df(spark, rows, SCHEMA))
    assert collect_sorted_rows(
        top_k_search(df, df.filter("vec_id IN (0, 5, 7)"), k=9, scale=1)
    ) == [
        (0, 1, 4, 2**60 - 1),
        (0, 2, 1, 2),
        (0, 3, 2, 0),
        (0, 4, 3, -(2**63)),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = create_small_df(spark, [], SCHEMA)
    assert (
        top_k_search(empty_df, create_small_df(spark, [(0, [1.0])], SCHEMA)).collect()
        == []
    )


def test_nearest_vectors_query_on_sample_data(spark, sample_dir):
    report = queries.nearest_vectors(spark, sample_dir)
    assert assert_matches_sql(report, queries_sql.NEAREST_VECTORS, sample_dir) > 0
