"""A word-level suffix array over a shard of documents."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketline.llm import columnar


def sort_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``tokens`` by prefix doubling. The last token must be unique."""
    order = np.argsort(tokens)
    keys = tokens[order]
    unresolved = np.arange(len(tokens))
    ranks = np.empty(len(tokens), np.int64)
    offset = 1
    while len(unresolved):
        run_starts = columnar.find_run_starts(keys)
        run_lengths = np.diff(run_starts, append=len(keys))
        ranks[order[unresolved]] = np.repeat(unresolved[run_starts], run_lengths)
        unresolved = unresolved[np.repeat(run_lengths > 1, run_lengths)]
        tied_suffixes = order[unresolved]
        keys = ranks[tied_suffixes] * len(tokens) + ranks[tied_suffixes + offset]
        sort_indices = np.argsort(keys)
        keys, order[unresolved] = keys[sort_indices], tied_suffixes[sort_indices]
        offset *= 2
    return order


class Matches(NamedTuple):
    """Query ``suffixes`` whose first ``length`` words occur in the indexed texts.

    The occurrences of each one span the range ``[low, high)`` of the suffix array.
    """

    length: int
    suffixes: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def only(self, mask: np.ndarray) -> Matches:
        return Matches(
            self.length, self.suffixes[mask], self.low[mask], self.high[mask]
        )


class WordSuffixArray:
    """Word-level suffix array of ``texts``. Each text ends with a unique sentinel token."""

    def __init__(self, texts: pa.Array):
        words, offsets = columnar.split_words(texts)
        encoded = words.dictionary_encode()
        self.dictionary = encoded.dictionary
        self.n_words = np.diff(offsets)
        self.starts = offsets + np.arange(len(offsets))
        sentinels = len(self.dictionary) + np.arange(len(texts))
        self.tokens = np.insert(encoded.indices.to_numpy(), offsets[1:], sentinels)
        self.order = sort_suffixes(self.tokens)

    def tokens_of(self, words: pa.Array) -> np.ndarray:
        """Map words to token ids, using -1 for nulls and out-of-vocabulary words."""
        return pc.index_in(words, self.dictionary).fill_null(-1).to_numpy()

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, "right") - 1

    def search(self, query: np.ndarray) -> Iterator[Matches]:
        """Binary-search all suffixes of ``query`` at once, extending matches one word per step.

        ``query`` must contain token ids and end with -1. The last ``Matches`` that includes a
        suffix holds its longest match.
        """
        suffixes = np.flatnonzero(query >= 0)
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(self.order))
        matches = Matches(0, suffixes, low, high)
        while True:
            targets = query[matches.suffixes + matches.length]
            low = self._first(matches, targets)
            high = self._first(matches, targets + 1)
            matches = Matches(matches.length + 1, matches.suffixes, low, high).only(
                low < high
            )
            if not len(matches.suffixes):
                return
            yield matches

    def _first(self, matches: Matches, targets: np.ndarray) -> np.ndarray:
        """Return the first index in each range whose next token is >= its target (lower bound)."""
        low = matches.low.copy()
        high = matches.high.copy()
        active = np.arange(len(low))
        while len(active):
            mid = (low[active] + high[active]) // 2
            is_below = self.tokens[self.order[mid] + matches.length] < targets[active]
            low[active[is_below]] = mid[is_below] + 1
            high[active[~is_below]] = mid[~is_below]
            active = active[low[active] < high[active]]
        return low

    def occurrences(self, matches: Matches) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct positions of ``matches`` and the ``low`` of each position's range."""
        low, first_indices = np.unique(matches.low, return_index=True)
        sizes = matches.high[first_indices] - low
        return self.order[columnar.concat_ranges(low, sizes)], np.repeat(low, sizes)
