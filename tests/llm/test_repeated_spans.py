"""Tests for repeated span removal against brute-force substring counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st

from basketline.llm import columnar, minimizers, prefix_doubling, queries, queries_sql
from basketline.llm.repeated_spans import remove_repeated_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, settings


def remove_repeated_spans_brute_force(texts: list[str | None], length: int) -> dict:
    """Map each text to its removed byte spans and remaining bytes."""

    def get_substrings(data: bytes) -> list[bytes]:
        return [data[start : start + length] for start in range(len(data) - length + 1)]

    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        substring for data in encoded for substring in get_substrings(data)
    )
    results = {}
    for text, data in zip(texts, encoded):
        removal_mask = bytearray(len(data))
        for start, substring in enumerate(get_substrings(data)):
            if counts[substring] > 1:
                removal_mask[start : start + length] = b"x" * length
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[text] = [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ], remaining_bytes
    return results


def assert_matches_brute_force(docs, texts, length, **options):
    expected = remove_repeated_spans_brute_force(texts, length)
    rows = remove_repeated_spans(docs, length, **options).collect()
    assert Counter(row.text for row in rows) == Counter(texts)
    for row in rows:
        assert (list(map(tuple, row.removed)), bytes(row.kept)) == expected[row.text]


@hypothesis.settings(deadline=None)
@hypothesis.given(
    st.lists(st.text("ab", max_size=40)), st.integers(1, 9), st.integers(1, 9)
)
def test_spans_cover_each_substring_once_with_consistent_minimizers(
    texts, length, window_size
):
    data, offsets = columnar.as_bytes(pa.array(texts, pa.string()))
    positions, minimizer_by_substring = [], {}
    for spans in minimizers.find_minimizer_spans(
        data, offsets, length, min(window_size, length)
    ):
        for text_index, start, end, minimizer in zip(*map(np.ndarray.tolist, spans)):
            substrings = [texts[text_index][i : i + length] for i in range(start, end)]
            assert len(set(substrings)) == len(substrings)
            assert {
                minimizer_by_substring.setdefault(substring, minimizer)
                for substring in substrings
            } == {minimizer}
            positions += [(text_index, i) for i in range(start, end)]
    sizes = enumerate(map(len, texts))
    assert positions == [
        (text_index, i) for text_index, size in sizes for i in range(size - length + 1)
    ]


def test_handles_boundaries_edge_case_rows_and_long_texts(spark):
    at_limit = generate_text(1, 60)[:200]
    too_short = generate_text(2, 60)[:199]
    split_text = generate_text(3, 60)[:300]
    long_text = generate_text(4, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        f"A{at_limit}B",
        f"C{at_limit}D",
        f"E{too_short}F",
        f"G{too_short}H",
        at_limit,
    ]
    texts += [
        split_text,
        split_text[:150],
        split_text[150:],
        "xy" * 100 + "x",
        "uv" * 101,
    ]
    texts += [
        f"é{generate_text(5, 40)}é",
        f"è{generate_text(5, 40)}è",
        long_text,
        f"{long_text[9:70_000]}!",
    ]
    rows = [
        *enumerate(texts),
        *[(None, generate_text(6, 50))] * 2,
        (1, generate_text(7, 50)),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).coalesce(2)
    assert_matches_brute_force(docs, [text for _, text in rows], 200)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_overlapping_and_frequent_repeats_with_small_batches_and_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(prefix_doubling, "TILE_BITS", 4)
    rng = random.Random(5)
    texts = ["abcabbacbcacbbbaacbcabcc"]
    for _ in range(150):
        source = rng.choice([texts[0], *texts[-5:]])
        start = rng.randrange(len(source) // 2)
        noise = ["".join(rng.choices("abc", k=rng.randrange(1, 25))) for _ in range(2)]
        texts.append(source[start : start + rng.randrange(10, 40)].join(noise))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "200"}):
        assert_matches_brute_force(
            documents(spark, enumerate(texts)), texts, 19, seed_bytes=7
        )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []


def test_repeated_spans_query_on_sample_data(spark, sample_dir):
    report = queries.repeated_spans(spark, sample_dir)
    assert assert_matches_sql(report, queries_sql.REPEATED_SPANS, sample_dir) > 0
