"""Tests for Huffman codes against exhaustive search, and round-trip tests for token folders."""

from __future__ import annotations

import os
import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from basketline.llm import queries
from basketline.llm.huffman import (
    CHECKPOINT_INTERVAL,
    HuffmanCode,
    compute_code_lengths,
)
from basketline.llm.token_files import TextEncoder, TokenFolderReader, write_tokens
from basketline.llm.vocabulary import read_tokenizer
from tests.llm.corpus import (
    TEXT_LISTS_STRATEGY,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def make_encoder(path=None, end_id=0):
    tokenizer = Tokenizer.from_str(read_tokenizer(path))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


def read_stored_tokens(reader: TokenFolderReader) -> list[tuple]:
    rows = sorted(reader.documents().collect(), key=lambda row: row.start)
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    return [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]


@settings(deadline=None)
@given(st.lists(st.integers(1, 200), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_code_is_optimal(counts, max_bits):
    candidates = product(range(1, max_bits + 1), repeat=len(counts))
    min_cost = min(
        np.dot(candidate, counts)
        for candidate in candidates
        if sum(0.5**bits for bits in candidate) <= 1
    )
    lengths = compute_code_lengths(np.array(counts), max_bits).astype(int)
    assert lengths.max() <= max_bits
    assert (0.5**lengths).sum() == 1
    assert lengths @ counts == min_cost


def test_codes_are_canonical():
    code = HuffmanCode(np.array([2, 1, 3, 0, 3]))
    bits, _ = code.encode(np.array([1, 0, 2, 4]))
    assert bits == bytes([0b0_10_110_11, 0b1_0000000])


def test_rejects_too_many_symbols_for_code_length_limit():
    with pytest.raises(ValueError, match="limit"):
        compute_code_lengths(np.ones(9, np.int64), 3)


@pytest.mark.parametrize(
    "n_symbols, count", [(1, 1), (1, 700), (2, 256), (40, 257), (40, 5000)]
)
def test_decodes_from_any_checkpoint(n_symbols, count):
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(n_symbols), 24))
    symbols = np.random.default_rng(count).integers(n_symbols, size=count)
    bits, checkpoints = code.encode(symbols)
    for i in range(len(checkpoints)):
        remaining_symbols = symbols[i * CHECKPOINT_INTERVAL :]
        assert np.array_equal(
            code.decode(bits, checkpoints[i:], len(remaining_symbols)),
            remaining_symbols,
        )


def test_per_word_encoding_matches_full_text_encoding():
    word_encoder = TextEncoder(read_tokenizer())
    encode = make_encoder()

    @settings(max_examples=500, deadline=None)
    @given(TEXT_LISTS_STRATEGY)
    def assert_encodings_match(texts):
        ids, offsets = word_encoder.encode(pa.array(texts, pa.string()))
        actual = [[*ids[start:stop], 0] for start, stop in zip(offsets, offsets[1:])]
        assert actual == list(map(encode, texts))

    assert_encodings_match()


def test_edge_case_long_and_duplicate_rows_round_trip_in_order(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 50_000),
        *(generate_text(seed, 80) for seed in range(40)),
    ]
    rows = [(None, "nameless"), (-5, "twice"), (-5, "twice"), *enumerate(texts)]
    docs = with_conflicting_columns(documents(spark, rows[::-1]))
    write_tokens(docs, str(tmp_path), max_bits=10, block_bytes=1500)

    reader = TokenFolderReader(spark, str(tmp_path))
    encode = make_encoder()
    expected = [(doc_id, encode(text)) for doc_id, text in rows]
    assert read_stored_tokens(reader) == expected
    assert max(pq.read_table(tmp_path / "code")["bits"].to_pylist()) == 10
    stream = [token for _, ids in expected for token in ids]
    start = len(stream) - 9000
    assert (
        collect_sorted_rows(reader.between(start, len(stream) + 5))
        == list(enumerate(stream))[start:]
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(docs.limit(1), str(tmp_path))


def test_round_trip_with_full_text_tokenizer_and_large_end_id(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_tokens(
        documents(spark, enumerate(EDGE_CASE_TEXTS)), str(tmp_path), path, end_id=70_000
    )
    expected = list(enumerate(map(make_encoder(path, 70_000), EDGE_CASE_TEXTS)))
    assert read_stored_tokens(TokenFolderReader(spark, str(tmp_path))) == expected


def test_empty_input_returns_no_rows(spark):
    assert queries.stored_token_checksums(documents(spark, [])).collect() == []


def test_token_ids_query_on_sample_data(spark, sample_dir):
    encode, start, expected = make_encoder(), 0, []
    for doc_id, text in collect_sorted_rows(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        ids = np.array(encode(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_sorted_rows(queries.token_ids(spark, sample_dir)) == expected
