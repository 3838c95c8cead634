"""Tests for token counting against the tokenizers library."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from tokenizers import Tokenizer

from basketline.llm import queries
from basketline.llm.token_counts import TokenCounter, count_merges, count_tokens
from basketline.llm.vocabulary import WordCache, read_tokenizer
from tests.llm.corpus import (
    TEXT_LISTS_STRATEGY,
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(read_tokenizer())


def test_merges_lowest_rank_first_then_leftmost():
    assert count_merges("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    assert count_merges("abc", {("a", "b"): 0, ("b", "c"): 1, ("ab", "c"): 2}) == 2
    assert count_merges("aaa", {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert count_merges("", {}) == 0


@settings(max_examples=300, deadline=None)
@given(TEXT_LISTS_STRATEGY)
def test_counts_match_tokenizers_library(counter, expected, texts):
    assert counter.count(pa.array(texts, pa.string())).tolist() == list(
        map(expected, texts)
    )


def test_handles_edge_case_long_and_duplicate_rows_without_shuffle(spark, expected):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 100_000), "ab" * 50_000]),
        (None, "x y"),
        (4, "one"),
    ]
    counts_df = count_tokens(with_conflicting_columns(documents(spark, rows)))
    assert [row.n_tokens for row in counts_df.collect()] == [
        expected(text) for _, text in rows
    ]
    assert "Exchange" not in get_physical_plan(counts_df)


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, [])).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), path)


def test_word_cache_is_bounded_and_retains_frequent_words():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words)
        return pa.array(list(map(len, words)), pa.int64())

    cache = WordCache(compute_lengths, max_bytes=200)
    for i in range(200):
        words = [b"w%d" % i, b"the"]
        assert cache(pa.array(words)).to_pylist() == list(map(len, words))
    assert cache_misses.count("the") == 1
    assert len(cache.words) <= 15
    assert cache(pa.array([b"x" * 999])).to_pylist() == [999]


def test_token_counts_query_on_sample_data(spark, sample_dir, expected):
    doc_rows = collect_sorted_rows(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    counts = [(doc_id, len(text.encode()), expected(text)) for doc_id, text in doc_rows]
    assert collect_sorted_rows(queries.token_counts(spark, sample_dir)) == [
        (*row, row[2] > 512) for row in counts
    ]
