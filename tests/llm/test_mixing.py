"""Tests for source mixing against hand-computed targets and a reference water-filling algorithm."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from basketline.llm import mixing, queries
from basketline.llm.mixing import mix_sources, plan_mix
from basketline.session import create_small_df
from tests.llm.corpus import get_physical_plan, with_conflicting_columns
from tests.support import collect_sorted_rows

SCHEMA = "doc_id long, source string, text string"


def corpus(spark, sizes_by_source: dict):
    rows = [
        (source, "w " * size)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return create_small_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], SCHEMA
    )


def compute_water_filling_targets(
    sizes: list[int], weights: list[float]
) -> list[float]:
    capped = set()
    while True:
        remaining_budget = sum(sizes) - sum(3 * sizes[i] for i in capped)
        level = remaining_budget / sum(
            weight for i, weight in enumerate(weights) if i not in capped
        )
        over_cap = {
            i for i, weight in enumerate(weights) if weight * level > 3 * sizes[i]
        }
        if over_cap <= capped:
            return [
                min(weight * level, 3 * size) for size, weight in zip(sizes, weights)
            ]
        capped |= over_cap


def get_target_and_sampled_sizes(rows) -> tuple[dict, dict]:
    sampled_sizes = defaultdict(int)
    for row in rows:
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 3
        sampled_sizes[row.source] += row.taken
    return {row.source: row.target for row in rows}, sampled_sizes


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    # The weights are 5, 2, 1, 5. "B" hits its cap first, and its excess then pushes "a" to its cap.
    docs = corpus(spark, {"a": [10] * 6, "B": [5, 5], "é": [10] * 43, None: [10] * 50})
    plan = plan_mix(docs, [5, 2, 1])
    targets, sampled_sizes = get_target_and_sampled_sizes(plan.collect())
    assert targets == pytest.approx(
        {"B": 30, "a": 180, "é": 790 / 6, None: 790 * 5 / 6}
    )
    assert sampled_sizes == {"B": 30, "a": 180, "é": 130, None: 660}
    assert not any(
        keyword in get_physical_plan(plan)
        for keyword in ("Python", "InArrow", "Pandas")
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_skewed_source_split_into_buckets_meets_target_deterministically(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "MIN_LOT_DOCUMENTS", 10)
    sizes = {f"s{i}": [1 + j * 7 % 40 for j in range(15 * i + 2)] for i in range(7)}
    sizes["s1"] = [1 + i % 50 for i in range(1500)] + [3000]
    docs = corpus(spark, sizes)
    plan = plan_mix(docs, [5, 2, 1])
    targets, sampled_sizes = get_target_and_sampled_sizes(plan.collect())
    expected = compute_water_filling_targets(
        list(map(sum, sizes.values())), [5, 2, 1, 5, 2, 1, 5]
    )
    assert [targets[source] for source in sizes] == pytest.approx(expected)
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max(sizes[source]) / 2
        for source in sizes
    )
    assert collect_sorted_rows(
        plan_mix(docs.repartition(5), [5, 2, 1])
    ) == collect_sorted_rows(plan)


def test_named_weights_with_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", None),
        (2, "a", ""),
        (3, None, "x\ty\x0bz"),
    ]
    rows += [(4, "unweighted", "x " * 1000), (5, "wordless", " ")]
    docs = with_conflicting_columns(create_small_df(spark, rows, SCHEMA))
    mixed_df = mix_sources(
        docs, {"a": 1, None: 1, "wordless": 1, "absent": 9}, max_epochs=2
    )
    assert mixed_df.dtypes == docs.dtypes
    result = mixed_df.collect()
    assert Counter(row[:3] for row in result) == Counter(rows[:5] * 2)
    assert {value for row in result for value in row[3:]} == {"own"}


def test_mix_matches_plan_without_materializing_text(spark, monkeypatch):
    docs = corpus(spark, {"a": range(1, 40), "b": range(5, 90), None: [7] * 30})
    planned_copies = {
        row.doc_id: row.copies for row in plan_mix(docs, [5, 2, 1]).collect()
    }
    materialized_schemas = []
    original_materialize = mixing.materialize

    def materialize_spy(df, name):
        materialized_schemas.append(df.schema.simpleString())
        return original_materialize(df, name)

    monkeypatch.setattr(mixing, "materialize", materialize_spy)
    assert Counter(
        row.doc_id for row in mix_sources(docs, [5, 2, 1]).collect()
    ) == Counter(planned_copies)
    assert materialized_schemas and not any(
        "text" in schema for schema in materialized_schemas
    )


def test_accepts_empty_input_and_rejects_negative_weights(spark):
    assert plan_mix(corpus(spark, {}), [1]).collect() == []
    with pytest.raises(ValueError, match="weights"):
        plan_mix(corpus(spark, {}), [1, -1])


def test_source_mix_query_on_sample_data(spark, sample_dir):
    sources = queries.read_table(spark, sample_dir, "documents").select(
        "doc_id", "source"
    )
    rows = queries.source_mix(spark, sample_dir).join(sources, "doc_id").collect()
    assert len(rows) == sources.count()
    targets, sampled_sizes = get_target_and_sampled_sizes(rows)
    sizes = dict(sorted({row.source: row.source_size for row in rows}.items()))
    expected = compute_water_filling_targets(
        list(sizes.values()), ([5, 2, 1] * len(sizes))[: len(sizes)]
    )
    assert [targets[source] for source in sizes] == pytest.approx(expected)
    assert sampled_sizes == pytest.approx(targets, rel=0.02)
