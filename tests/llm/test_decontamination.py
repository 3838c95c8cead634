"""Tests for benchmark decontamination against a brute-force reference implementation."""

from __future__ import annotations

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketline.llm import queries, queries_sql
from basketline.llm.decontamination import (
    find_contamination,
    find_longest_matches,
    remove_contaminated,
)
from basketline.llm.suffix_array import sort_suffixes
from basketline.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, collect_sorted_rows

TEXTS = [
    *(generate_text(seed, 3 * seed, vocabulary=3) for seed in range(25)),
    "ba " * 60,
    *EDGE_CASE_TEXTS,
]
BENCHMARK_ITEMS = [
    generate_text(seed + 99, seed, vocabulary=3) for seed in (3, 6, 7, 12, 30)
]
BENCHMARK_ITEMS += ["BA, ba! " * 9, "in KÖLN", "in Köln…", "?!", None, TEXTS[20]]


def benchmark(spark, texts):
    return create_small_df(spark, enumerate(texts), "item_id long, text string")


def words_of(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def shared(left: list, right: list) -> int:
    matches = [a == b for a, b in zip(left, right)]
    return [*matches, False].index(False)


def find_overlaps_brute_force(text: str | None, window: int) -> tuple:
    words = words_of(text)
    matches = [
        (length, start, item_id)
        for item_id, item in enumerate(map(words_of, BENCHMARK_ITEMS))
        for item_start in range(len(item))
        for start in range(len(words))
        if (length := shared(words[start:], item[item_start:]))
        >= min(window, len(item))
    ]
    positions = {
        pos for length, start, _ in matches for pos in range(start, start + length)
    }
    longest = min(matches, key=lambda match: (-match[0], match[1]), default=(0, None))
    return (
        len(words),
        sorted(positions),
        sorted({match[2] for match in matches}),
        *longest[:2],
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffixes_are_sorted(tokens):
    tokens = [*tokens, 3]
    expected = sorted(range(len(tokens)), key=lambda start: tokens[start:])
    assert sort_suffixes(np.array(tokens)).tolist() == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 150, "block_bytes": 150}])
def test_contamination_matches_brute_force_across_shard_and_block_sizes(spark, sizes):
    rows = [(None, TEXTS[9]), *enumerate(TEXTS), (20, TEXTS[20])]
    docs = with_conflicting_columns(documents(spark, rows))
    result = collect_sorted_rows(
        find_contamination(docs, benchmark(spark, BENCHMARK_ITEMS), window=6, **sizes)
    )
    rows[1:] = sorted(rows[1:], key=lambda row: row[0])
    assert result == [
        (doc_id, *find_overlaps_brute_force(text, 6)) for doc_id, text in rows
    ]


def test_finds_longest_match_for_each_suffix(spark):
    docs = documents(spark, enumerate(TEXTS))
    result = collect_sorted_rows(
        find_longest_matches(docs, benchmark(spark, BENCHMARK_ITEMS), shard_bytes=300)
    )
    doc_words = list(map(words_of, TEXTS))
    items = list(map(words_of, BENCHMARK_ITEMS))
    suffixes = [words[start:] for words in doc_words for start in range(len(words))]
    expected = [
        (item_id, item_start, max_length)
        for item_id, item in enumerate(items)
        for item_start in range(len(item))
        if (max_length := max(shared(suffix, item[item_start:]) for suffix in suffixes))
    ]
    assert [row[:3] for row in result] == expected
    for item_id, item_start, length, doc_id, start in result:
        assert shared(doc_words[doc_id][start:], items[item_id][item_start:]) == length


def test_removes_only_contaminated_rows_without_cross_document_matches(spark):
    item = generate_text(1, 10).split()
    long_text = f"{generate_text(2, 100_000)} {'; '.join(item).upper()}"
    clean = [
        (None, None),
        (1, " ".join(item[:9])),
        (2, item[9]),
        (3, "same id"),
        (3, "same id"),
    ]
    rows = [*clean, (3, long_text), (None, " ".join(item))]
    docs = with_conflicting_columns(documents(spark, rows)).coalesce(1)
    result = remove_contaminated(docs, benchmark(spark, [" ".join(item)]))
    assert result.dtypes == docs.dtypes
    assert collect_sorted_rows(result, "doc_id", "text") == clean


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 150}, {"block_bytes": 150}])
def test_removal_matches_brute_force_and_joins_only_for_multiple_blocks(spark, sizes):
    docs = documents(spark, enumerate(TEXTS))
    result = remove_contaminated(
        docs, benchmark(spark, BENCHMARK_ITEMS), window=6, **sizes
    )
    assert ("Join" in get_physical_plan(result)) == ("block_bytes" in sizes)
    assert collect_sorted_rows(result) == [
        row for row in enumerate(TEXTS) if not find_overlaps_brute_force(row[1], 6)[1]
    ]


def test_empty_tables(spark):
    assert (
        remove_contaminated(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert (
        remove_contaminated(
            documents(spark, [(1, "a b")]), benchmark(spark, [])
        ).count()
        == 1
    )
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    result = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert collect_sorted_rows(result) == [(1, 2, [], [], 0, None)]


def test_benchmark_overlap_matches_sql_on_sample_data(spark, sample_dir):
    result = queries.benchmark_overlap(spark, sample_dir)
    assert assert_matches_sql(result, queries_sql.BENCHMARK_OVERLAP, sample_dir) > 0
