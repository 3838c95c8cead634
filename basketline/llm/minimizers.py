"""Content-defined grouping of a text's sliding windows using minimizers.

A window's minimizer is the smallest hash among its k-grams. Identical windows share a minimizer,
as do most adjacent windows, so a whole span of windows can be shuffled as a single row.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_POSITION_BITS = 20
_CHUNK_SIZE = 2**16
_HASH_BASE = 0x9E3779B97F4A7C15


class MinimizerSpans(NamedTuple):
    """Spans of windows that begin in ``[start, end)`` within a ``text`` and share a ``minimizer``."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    minimizer: np.ndarray


def find_minimizer_spans(
    data: np.ndarray, offsets: np.ndarray, window_size: int, choices: int
) -> Iterator[MinimizerSpans]:
    """Group all windows of ``window_size`` bytes within each text into spans by minimizer.

    Each window selects its minimizer from ``choices`` k-grams, so a span holds at most that many
    windows. Identical windows are never in the same span. ``data`` and ``offsets`` come from
    ``columnar.as_bytes``. Input is processed in chunks, so texts can be of any length.
    """
    size = min(len(data), _CHUNK_SIZE + window_size)
    powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
    inverses = np.cumprod(
        np.full(size, pow(_HASH_BASE, -1, 2**64), np.uint64)
    ) * np.uint64(_HASH_BASE)
    boundaries = np.sort(np.concatenate([offsets, offsets - window_size + 1]))
    kgram_size = window_size - choices + 1
    for chunk_start in range(0, len(data) - window_size + 1, _CHUNK_SIZE):
        chunk = data[chunk_start : chunk_start + _CHUNK_SIZE + window_size - 1]
        sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * powers[: len(chunk)], out=sums[1:])
        hashes = (sums[kgram_size:] - sums[:-kgram_size]) * inverses[
            : len(sums) - kgram_size
        ]
        argmins = _sliding_argmin(hashes, choices)

        low, high = np.searchsorted(
            boundaries, [chunk_start, chunk_start + len(argmins)]
        )
        is_span_start = np.append(True, argmins[1:] != argmins[:-1])
        is_span_start[boundaries[low:high] - chunk_start] = True
        starts = np.flatnonzero(is_span_start)
        ends = np.append(starts[1:], len(argmins))
        text_ids = np.searchsorted(offsets, chunk_start + starts, "right") - 1
        in_bounds = chunk_start + starts + window_size <= offsets[text_ids + 1]
        text_ids = text_ids[in_bounds]
        starts = starts[in_bounds]
        ends = ends[in_bounds]
        shift = chunk_start - offsets[text_ids]
        yield MinimizerSpans(
            text_ids,
            starts + shift,
            ends + shift,
            hashes[argmins[starts]].view(np.int64),
        )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each ``width``-hash window, comparing high bits only."""
    position_mask = np.uint64(2**_POSITION_BITS - 1)
    keys = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered += step
    return (keys & position_mask).view(np.int64)
