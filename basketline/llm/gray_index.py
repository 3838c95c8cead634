"""A hierarchical index of 64-bit fingerprints in Gray code order, for Hamming distance search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FAN_OUT = 4
FRONTIER_ROWS = 2**14


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Return the rank of each fingerprint in the reflected Gray code sequence."""
    rank = fingerprints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """A tree over the distinct ``fingerprints``, with leaves sorted by Gray rank.

    Adjacent leaves share many bits. Each node stores the mask and values of the bits common to all
    its leaves, excluding those already covered by its ancestors. Each fingerprint bit therefore
    appears exactly once on the root-to-leaf path, and the Hamming distance to a query accumulates
    along that path. A subtree is pruned as soon as the distance exceeds the limit.
    """

    def __init__(self, fingerprints: np.ndarray):
        distinct = np.unique(fingerprints)
        self.leaves = distinct[np.argsort(gray_rank(distinct))]
        self.masks, self.patterns = [], []
        and_bits = or_bits = self.leaves
        while len(and_bits) > 1:
            shared_mask = ~(and_bits ^ or_bits)
            pattern = and_bits
            group_starts = np.arange(0, len(and_bits), FAN_OUT)
            and_bits = np.bitwise_and.reduceat(and_bits, group_starts)
            or_bits = np.bitwise_or.reduceat(or_bits, group_starts)
            self._add_level(
                shared_mask
                & np.repeat(and_bits ^ or_bits, FAN_OUT)[: len(shared_mask)],
                pattern,
            )
        self._add_level(~(and_bits ^ or_bits), and_bits)

    def _add_level(self, masks: np.ndarray, patterns: np.ndarray) -> None:
        self.masks.append(masks)
        self.patterns.append(patterns & masks)

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (leaf, earlier leaf) index pairs differing by at most ``max_distance`` bits.

        The search is depth-first over bounded batches, so memory does not grow with the result size.
        """
        all_queries = np.arange(1, len(self.leaves))
        zeros = np.zeros(len(all_queries), np.int64)
        stack = [(len(self.masks) - 1, all_queries, zeros, zeros.astype(np.uint8))]
        while stack:
            level, queries, nodes, distances = stack.pop()
            masked = self.leaves[queries] & self.masks[level][nodes]
            distances = distances + np.bitwise_count(
                masked ^ self.patterns[level][nodes]
            )
            candidates = np.flatnonzero(distances <= max_distance)
            if level == 0:
                yield queries[candidates], nodes[candidates]
                continue
            for batch_start in range(0, len(candidates), FRONTIER_ROWS):
                parents = candidates[batch_start : batch_start + FRONTIER_ROWS]
                children = (nodes[parents, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                parents = np.repeat(parents, FAN_OUT)
                is_earlier = children * FAN_OUT ** (level - 1) < queries[parents]
                parents = parents[is_earlier]
                children = children[is_earlier]
                stack.append(
                    (level - 1, queries[parents], children, distances[parents])
                )

    def groups(self, max_distance: int) -> np.ndarray:
        """Return the lowest index in each leaf's connected component, linking within ``max_distance``."""
        roots = np.arange(len(self.leaves))
        for left, right in self.close_pairs(max_distance):
            while (unmerged := roots[left] != roots[right]).any():
                left = roots[left[unmerged]]
                right = roots[right[unmerged]]
                np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
                while not np.array_equal(grandparents := roots[roots], roots):
                    roots = grandparents
        return roots
