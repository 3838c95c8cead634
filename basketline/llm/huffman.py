"""Length-limited canonical Huffman codes with vectorised encoding and decoding."""

from __future__ import annotations

import numpy as np

MAX_CODE_BITS = 24
CHECKPOINT_INTERVAL = 256


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths up to ``max_bits`` using package-merge. Unused symbols get 0."""
    used = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used) > 2**max_bits:
        raise ValueError(
            f"Cannot code {len(used)} symbols with a limit of {max_bits} bits."
        )
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used]
    weights = counts[:0]
    leaf_masks = []
    for _ in range(max_bits):
        paired = weights[: len(weights) // 2 * 2]
        weights = np.concatenate([leaves, paired[::2] + paired[1::2]])
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        leaf_masks.append(order < len(leaves))
    n_selected = 2 * len(leaves) - 2
    for leaf_mask in reversed(leaf_masks):
        n_selected_leaves = int(leaf_mask[:n_selected].sum())
        lengths[used[:n_selected_leaves]] += 1
        n_selected = 2 * (n_selected - n_selected_leaves)
    return lengths


class HuffmanCode:
    """The canonical Huffman code for ``lengths``, with codes ordered by length, then by symbol.

    Codes are written most significant bit first. Encoding also returns the bit offset of every
    ``CHECKPOINT_INTERVAL``-th symbol, so decoding can start from any checkpoint, or all in parallel.
    """

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.width = int(self.lengths.max(initial=1))
        used = np.flatnonzero(self.lengths)
        used = used[np.argsort(self.lengths[used], kind="stable")]
        n_entries = 1 << (self.width - self.lengths[used])
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[used] = (np.cumsum(n_entries) - n_entries).astype(np.uint64) << (
            64 - self.width
        )
        # Both lookup tables are indexed by the next ``width`` bits of the data.
        self.symbol_table = np.repeat(used.astype(np.uint32), n_entries)
        self.length_table = np.repeat(self.lengths[used].astype(np.uint8), n_entries)

    def encode(self, symbols: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Encode one or more ``symbols`` and return the byte-padded bitstream and its checkpoints."""
        lengths = self.lengths[symbols]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        # A code starts in one 32-bit word and may spill into the next. Codes never overlap, so
        # summing them is equivalent to a bitwise OR.
        shifted_codes = self.codes[symbols] >> (starts & 31).view(np.uint64)
        word_starts = np.searchsorted(starts, np.arange(0, starts[-1] + 1, 32))
        sums = np.add.reduceat(shifted_codes, word_starts)
        words = np.append(sums >> 32, np.uint64(0))
        words[1:] |= sums & 0xFFFFFFFF
        bits = words.astype(">u4").tobytes()[: (int(ends[-1]) + 7) // 8]
        return bits, starts[::CHECKPOINT_INTERVAL]

    def decode(self, bits: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """Decode ``count`` symbols from the first checkpoint. ``checkpoints`` must be consecutive."""
        steps = min(count, CHECKPOINT_INTERVAL)
        padded = bits + bytes(steps * MAX_CODE_BITS // 8 + 4)
        word_at_byte = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        positions = np.array(checkpoints[: -(-count // CHECKPOINT_INTERVAL)], np.int64)
        symbols = np.empty((steps, len(positions)), np.uint32)
        for step in range(steps):
            lookahead = (word_at_byte[positions >> 3] << (positions & 7)) & 0xFFFFFFFF
            table_indices = lookahead >> (32 - self.width)
            symbols[step] = self.symbol_table[table_indices]
            positions += self.length_table[table_indices]
        return symbols.T.ravel()[:count]
