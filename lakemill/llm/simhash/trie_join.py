"""Hamming-distance self-join using binary tries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from lakemill.llm.ragged import bisect_ranges

_PAIR_BATCH_SIZE = 1 << 16


class BinaryTries:
    """Path-compressed binary tries, one for each run of distinct, ascending unsigned 64-bit keys.

    A node represents the keys that share the prefix above its ``open_bits`` mask. ``first`` is the index of the
    first such key, and ``child`` is the index of the left child; the right child is at ``child + 1``. For a leaf,
    ``open_bits`` is 0.
    """

    def __init__(self, keys: np.ndarray, offsets: np.ndarray):
        levels, num_nodes = [], 0
        starts, stops = offsets[:-1], offsets[1:]
        while len(starts):
            open_bits = _fill_below_highest_bit(keys[starts] ^ keys[stops - 1])
            is_internal = open_bits > 0
            num_nodes += len(starts)
            levels.append(
                (starts, open_bits, num_nodes + 2 * (np.cumsum(is_internal) - 1))
            )
            starts = starts[is_internal]
            stops = stops[is_internal]
            splits = bisect_ranges(
                keys.take,
                starts,
                stops,
                (keys[starts] | open_bits[is_internal] >> 1) + 1,
            )
            starts = np.column_stack([starts, splits]).ravel()
            stops = np.column_stack([splits, stops]).ravel()
        self.first, self.open_bits, self.child = map(np.concatenate, zip(*levels))
        self._prefix = keys[self.first]

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs for all keys in the same trie that differ in at most ``max_distance`` bits.

        Any two keys diverge at exactly one internal node, so traversal starts from the two children of every
        internal node. Each step expands the node with the shorter prefix, and a pair is pruned once more than
        ``max_distance`` of the bits fixed in both nodes differ.
        """
        left_children = self.child[self.open_bits > 0]
        stack = [(left_children, left_children + 1)]
        while stack:
            nodes_a, nodes_b = stack.pop()
            if len(nodes_a) > _PAIR_BATCH_SIZE:
                stack += zip(np.array_split(nodes_a, 2), np.array_split(nodes_b, 2))
                continue
            open_bits = self.open_bits[nodes_a] | self.open_bits[nodes_b]
            is_close = (
                np.bitwise_count(
                    (self._prefix[nodes_a] ^ self._prefix[nodes_b]) & ~open_bits
                )
                <= max_distance
            )
            leaf_pairs = np.flatnonzero(is_close & (open_bits == 0))
            if len(leaf_pairs):
                yield self.first[nodes_a[leaf_pairs]], self.first[nodes_b[leaf_pairs]]
            to_expand = np.flatnonzero(is_close & (open_bits > 0))
            if len(to_expand):
                stack.append(self._descend(nodes_a[to_expand], nodes_b[to_expand]))

    def _descend(
        self, nodes_a: np.ndarray, nodes_b: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        expand_a = self.open_bits[nodes_a] >= self.open_bits[nodes_b]
        left_children = self.child[np.where(expand_a, nodes_a, nodes_b)]
        others = np.where(expand_a, nodes_b, nodes_a)
        return np.append(left_children, left_children + 1), np.append(others, others)


def _fill_below_highest_bit(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | values >> shift
    return values
