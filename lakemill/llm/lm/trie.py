"""A single-file trie of word ids, with Elias-Fano encoded levels that are searched directly in mapped memory.

Each level has two sequences. ``pointers`` holds the offset of the first child of each node in the parent level.
``labels`` holds each child's word id, offset by the last label of the preceding contexts so that the whole level
is increasing. Child lookup is a successor search for that sum. Node values are quantised to one byte each.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lakemill.llm import shared_files
from lakemill.llm.lm.elias_fano import EliasFano
from lakemill.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    get_parent_indices,
    find_run_starts,
    stable_argsort,
)

NOT_FOUND = -1
QUANTISATION_STEPS = 256
_SEARCH_BATCH_SIZE = 1 << 15


class Level(NamedTuple):
    """One trie level: the ``parents`` and ``words`` of its sorted nodes, and the node ``reached`` by each path."""

    parents: np.ndarray
    words: np.ndarray
    reached: np.ndarray


def build_levels(paths: Sequence[np.ndarray]) -> Iterator[Level]:
    """Yield the trie levels for ``paths``, given as one array of word ids per depth."""
    path_nodes = np.zeros(len(paths[0]), np.int32)
    for words in paths:
        level = _build_next_level(path_nodes, words)
        path_nodes = level.reached
        yield level


def write_trie(
    path: str, levels: Sequence[Level], values: Mapping[str, np.ndarray]
) -> None:
    """Write a trie and its named ``values`` arrays, each holding one value per node of a single level."""
    arrays, parent_count = {}, 1
    for depth, (parents, words, _) in enumerate(levels):
        arrays |= _encode_elias_fano(
            f"pointers {depth}", np.bincount(parents, minlength=parent_count)
        )
        arrays |= _encode_elias_fano(
            f"labels {depth}", _compute_label_deltas(parents, words)
        )
        parent_count = len(words)
    for name, node_values in values.items():
        arrays[f"{name} codes"], arrays[f"{name} centres"] = _quantise(node_values)

    batch = pa.record_batch(
        {name: to_list_array(array, [0, len(array)]) for name, array in arrays.items()}
    )
    with shared_files.publishing(path) as file, pa.ipc.new_stream(
        file, batch.schema
    ) as stream:
        stream.write_batch(batch)


class MappedTrie:
    """A read-only view of a trie written by ``write_trie``."""

    def __init__(self, path: str):
        batch = pa.ipc.open_stream(shared_files.read_buffer(path)).read_next_batch()
        self._arrays = {
            name: batch[name].values.to_numpy(zero_copy_only=True)
            for name in batch.schema.names
        }

    def walk(self, paths: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield each path's node index, or ``NOT_FOUND``, at each depth. Shared prefixes are looked up once."""
        nodes = np.zeros(1, np.int64)
        for depth, (parents, words, path_nodes) in enumerate(build_levels(paths)):
            contexts = nodes[parents]
            nodes = np.full(len(words), NOT_FOUND)
            matched = np.flatnonzero(contexts != NOT_FOUND)
            pointers, labels = (
                self._sequence(f"{name} {depth}") for name in ("pointers", "labels")
            )
            for batch in np.array_split(
                matched, len(matched) // _SEARCH_BATCH_SIZE + 1
            ):
                nodes[batch] = _find_children(
                    pointers, labels, contexts[batch], words[batch]
                )
            yield nodes[path_nodes]

    def values(self, name: str, nodes: np.ndarray) -> np.ndarray:
        """Return the quantised values of ``nodes``, which must all exist in the trie."""
        return self._arrays[f"{name} centres"][self._arrays[f"{name} codes"][nodes]]

    def _sequence(self, name: str) -> EliasFano:
        low_bits, low, high = (
            self._arrays[f"{name} {part}"] for part in ("low_bits", "low", "high")
        )
        return EliasFano(int(low_bits[0]), low, high)


def _compute_label_deltas(parents: np.ndarray, words: np.ndarray) -> np.ndarray:
    deltas = np.diff(words, prepend=0)
    first_children = find_run_starts(parents)
    deltas[first_children] = words[first_children] + 1
    return deltas


def _encode_elias_fano(name: str, deltas: np.ndarray) -> dict[str, np.ndarray]:
    """Encode the prefix sums of ``deltas``, starting at 0, and return the component arrays by name."""
    encoded = EliasFano.encode(lengths_to_offsets(deltas))
    return {
        f"{name} low_bits": np.array([encoded.low_bits]),
        f"{name} low": encoded.low,
        f"{name} high": encoded.high,
    }


def _find_children(
    pointers: EliasFano, labels: EliasFano, contexts: np.ndarray, words: np.ndarray
) -> np.ndarray:
    starts = find_run_starts(contexts)
    distinct = contexts[starts]
    run_lengths = np.diff(starts, append=len(contexts))
    indices, is_exact = labels.successor(
        np.repeat(labels[pointers[distinct]], run_lengths) + words + 1
    )
    return np.where(
        is_exact & (indices <= np.repeat(pointers[distinct + 1], run_lengths)),
        indices - 1,
        NOT_FOUND,
    )


def _build_next_level(parents: np.ndarray, words: np.ndarray) -> Level:
    order = stable_argsort(parents * (words.max(initial=0) + 1) + words)
    starts = find_run_starts(parents[order], words[order])
    path_nodes = np.empty_like(parents)
    first_indices = order[starts]
    path_nodes[order] = get_parent_indices(np.append(starts, len(order)))
    return Level(parents[first_indices], words[first_indices], path_nodes)


def _quantise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Quantise values into equal-width bins. Each bin decodes to the mean of its values, so errors cancel out."""
    min_value, max_value = (values.min(), values.max()) if len(values) else (0, 0)
    codes = np.rint(
        (values - min_value) * ((QUANTISATION_STEPS - 1) / (max_value - min_value or 1))
    ).astype(np.uint8)
    return codes, np.bincount(codes, values) / np.maximum(np.bincount(codes), 1)
