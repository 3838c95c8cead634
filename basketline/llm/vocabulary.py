"""Byte-level BPE tokenizer loading, pre-tokenization and per-word caching."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketline.llm import columnar

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
CACHE_BYTES = 2**25
# The second-to-last byte of every multi-byte UTF-8 whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.

    Only the submitting machine needs the file.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return file.read_text(encoding="utf-8")


def splits_into_words(config: dict) -> bool:
    """Check whether a tokenizer encodes each word, with its leading whitespace, independently."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    crosses_word_boundary = (
        any(map(token.get, ("lstrip", "rstrip", "single_word")))
        or re.search(r"[\s.,]", token["content"])
        for token in config["added_tokens"]
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config.get("normalizer")
        and not any(crosses_word_boundary)
    )


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: ``sequence`` indexes ``distinct``, ``offsets`` delimits the texts."""

    distinct: pa.Array
    sequence: np.ndarray
    offsets: np.ndarray


def pretokenize(texts: pa.Array) -> EncodedWords:
    """Split texts at boundaries that no token spans.

    These are where whitespace follows non-whitespace, and where a full stop or comma follows an
    ASCII letter.
    """
    data, offsets = columnar.as_bytes(texts)
    spaces = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    last_byte = data[spaces - 1]
    second_last_byte = data[spaces - 2]
    after_word = (last_byte > ord(" ")) & (
        (last_byte < 128) | ~np.isin(second_last_byte, _WIDE_SPACE_BYTES)
    )
    punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    after_letter = (data[punctuation - 1] | 0x20) - ord("a") < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[after_word]] = is_boundary[punctuation[after_letter]] = (
        is_boundary[offsets]
    ) = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = columnar.from_bytes(data, boundaries).dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


class WordCache:
    """Per-word cache of ``compute`` results. Evicts the least frequently used above ``max_bytes``."""

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], max_bytes: int = CACHE_BYTES
    ):
        self.compute = compute
        self.max_bytes = max_bytes
        self.words = pa.array([], pa.binary())
        self.results = compute([])
        self.uses = np.zeros(0, np.int64)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the results for ``words``, which must be distinct, computing any cache misses."""
        input_indices = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(new_words))

        texts = [
            word.decode(errors="replace")
            for word in new_words.to_numpy(zero_copy_only=False)
        ]
        self.results = pa.concat_arrays([self.results, self.compute(texts)])
        self.words = pa.concat_arrays([self.words, new_words])
        self.uses = np.append(self.uses, np.ones(len(new_words), np.int64))
        self.uses[hits] += 1
        results = self.results.take(cache_indices)
        while self.words.nbytes + self.results.nbytes > self.max_bytes:
            retained = np.argsort(self.uses, kind="stable")[len(self.uses) // 3 + 1 :]
            self.words, self.results = self.words.take(retained), self.results.take(
                retained
            )
            self.uses = (self.uses[retained] + 1) // 2
        return results
