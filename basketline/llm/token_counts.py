"""Exact token counts for a byte-level BPE tokenizer, without producing any token ids."""

from __future__ import annotations

import json
import re
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from basketline.llm import columnar, vocabulary
from basketline.llm.frames import cache_per_worker


def count_merges(piece: str, ranks: dict[tuple[str, str], int]) -> int:
    """Count the BPE merges applied to ``piece``, where each character is an initial symbol.

    Symbols are stored in a linked list, and adjacent pairs in a heap ordered by rank, then
    position. Merges leave stale heap entries, which are skipped when popped. Runs in O(n log n)
    for n symbols.
    """
    get_rank = ranks.get
    symbols = [*piece, ""]
    next_index = list(range(1, len(symbols) + 1))
    prev_index = list(range(-1, len(symbols) - 1))
    pair_ranks = map(get_rank, zip(piece, piece[1:]))
    heap = [(rank, left) for left, rank in enumerate(pair_ranks) if rank is not None]
    heapify(heap)
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        n_merges += 1
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        predecessor = prev_index[left]
        successor = next_index[right]
        next_index[left], prev_index[successor] = successor, left
        if (rank := get_rank((symbols[predecessor], merged))) is not None:
            heappush(heap, (rank, predecessor))
        if (rank := get_rank((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


class TokenCounter:
    """Token counter for the tokenizer in ``tokenizer_json``. Each special token counts as one."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        merges = config["model"]["merges"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self.special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        self.split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self.cache = vocabulary.WordCache(
            lambda words: pa.array(list(map(self.count_one, words)), pa.int64())
        )

    def count_one(self, text: str) -> int:
        parts = self.special.split(text)
        n_tokens = len(parts) - 1
        for part in parts:
            for piece, _ in self.split(part):
                n_tokens += len(piece) - count_merges(piece, self.ranks)
        return n_tokens

    def count(self, texts: pa.Array) -> np.ndarray:
        counts = np.zeros(len(texts), np.int64)
        for row_slice in columnar.slice_by_bytes(texts):
            words = vocabulary.pretokenize(texts[row_slice])
            tokens_per_word = self.cache(words.distinct).to_numpy()[words.sequence]
            counts[row_slice] = np.diff(
                columnar.lengths_to_offsets(tokens_per_word)[words.offsets]
            )
        return counts


def _is_byte_level_bpe(config: dict) -> bool:
    model = config["model"]
    unsupported = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        model["type"] == "BPE"
        and not any(map(model.get, unsupported))
        and vocabulary.splits_into_words(config)
    )


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add an ``n_tokens`` column: the byte length of the full ``text`` minus its BPE merge count.

    No BOS or EOS token is added, so null and empty texts have zero tokens. Rows are processed
    independently, without a shuffle. Raises ``ValueError`` unless the tokenizer is plain
    byte-level BPE.
    """
    tokenizer_json = vocabulary.read_tokenizer(tokenizer_path)
    if not _is_byte_level_bpe(json.loads(tokenizer_json)):
        raise ValueError("Counting by merges needs a plain byte-level BPE tokenizer.")
    get_counter = cache_per_worker(docs.sparkSession, TokenCounter, tokenizer_json)

    @F.arrow_udf("long")
    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(get_counter().count(texts))

    return docs.withColumn("n_tokens", count_batch("text"))
