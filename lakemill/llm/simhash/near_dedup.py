"""Group and remove near-duplicate documents using the SimHash of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemill.llm.components import connected_components
from lakemill.llm.ragged import lengths_to_offsets
from lakemill.llm.simhash.bits import build_shingles, compute_simhash
from lakemill.llm.simhash.block_tables import build_buckets
from lakemill.llm.simhash.trie_join import BinaryTries
from lakemill.llm.tasks import (
    TEXT_CHUNK_BYTES,
    Batches,
    Columns,
    map_batches,
    portions,
    select_texts,
    sanitize_text,
)
from lakemill.llm.words import tokenize_whitespace
from lakemill.operators.joins import lookup
from lakemill.operators.ordering import top_per_group
from lakemill.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_TRIE_SIZE = 1 << 16
HASH_SEED = 42
_ROW_KEY = ["unnamed", "number", "content"]
_SIGN_BIT = np.uint64(1 << 63)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_trie_size: int = MAX_TRIE_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the lowest id in its connected component).

    A fingerprint bit is set if it is set in the XXH64 hash of more than half the shingles, counting repeats. Text
    is split on ASCII whitespace with A-Z lowercased, and a text shorter than ``shingle_words`` is a single shingle.
    Fingerprints that differ in at most ``max_distance`` bits are connected by an edge.

    Fingerprints are deduplicated first, then bucketed into binary tries of at most ``max_trie_size`` keys so that
    every close pair shares a trie. Each trie is self-joined. Tasks emit one edge per fingerprint instead of all
    pairs, so a very large group costs no more than the same number of unrelated documents.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Duplicate input rows are kept.
    ``component_id`` is null only if every id in the group is null.
    """
    grouped = _assign_groups(documents, shingle_words, max_distance, max_trie_size)
    lowest_id = F.when(~F.col("keeper.unnamed"), F.col("keeper.number"))
    return grouped.select("doc_id", "fingerprint", lowest_id.alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_trie_size: int = MAX_TRIE_SIZE,
) -> DataFrame:
    """Keep only the row with the lowest id in each group from ``find_near_duplicate_groups``, with all its columns.

    Ties on id are broken deterministically by hash. The texts are shuffled only once.
    """
    canonical = _assign_groups(
        documents, shingle_words, max_distance, max_trie_size
    ).filter(F.col("key") == F.col("keeper"))
    key = _row_key(F.col("doc_id").cast("bigint"), F.xxhash64(sanitize_text()))
    keyed = documents.select(key.alias("key"), F.struct("*").alias("row")).select(
        "key.*", "row"
    )
    tiebreaker = F.xxhash64(F.col("row").dropFields("text").cast("string"))
    deduplicated = top_per_group(keyed, _ROW_KEY, [tiebreaker], 1, "place")
    # Avoid a semi-join: Spark would push it below the deduplication, where a heavily duplicated row is a hot key.
    return deduplicated.join(canonical.select("key.*").distinct(), _ROW_KEY).select(
        "row.*"
    )


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_distance: int, max_trie_size: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``key``, with the lowest key in its group as ``keeper``."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def fingerprint(batches: Batches) -> Iterator[Columns]:
        for chunk in portions(batches, "text", TEXT_CHUNK_BYTES):
            yield chunk["doc_id"], chunk["content"], _compute_fingerprints(
                chunk["text"], shingle_words
            )

    hashed = select_texts(documents).withColumn("content", F.xxhash64("text"))
    rows = materialize(
        map_batches(
            hashed, fingerprint, "doc_id bigint, content bigint, fingerprint bigint"
        ),
        "simhash",
    )
    rows = rows.withColumn("key", _row_key(F.col("doc_id"), F.col("content")))
    distinct = materialize(
        rows.groupBy("fingerprint").agg(F.min("key").alias("keeper")), "distinct"
    )

    buckets = build_buckets(
        distinct.select("fingerprint"), max_distance, max_trie_size
    ).select("entries.fingerprint")
    edges = map_batches(
        buckets,
        lambda batches: _find_spanning_edges(batches, max_distance),
        "node bigint, root bigint",
    )
    components = lookup(distinct, connected_components(edges), {"fingerprint": "node"})
    components = materialize(
        components.withColumn("root", F.coalesce("root", "fingerprint")), "rooted"
    )
    canonical_keys = lookup(
        components.drop("keeper"),
        components.groupBy("root").agg(F.min("keeper").alias("keeper")),
        ["root"],
    )
    return lookup(rows, canonical_keys, ["fingerprint"])


def _row_key(doc_id: Column, content_hash: Column) -> Column:
    """Build a key that sorts by id with nulls last and distinguishes different texts with the same id."""
    parts = doc_id.isNull(), F.zeroifnull(doc_id), content_hash
    return F.struct(*(part.alias(name) for part, name in zip(parts, _ROW_KEY)))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = tokenize_whitespace(texts)
    text_idx, first_words, lengths = build_shingles(words, shingle_words)
    spans = map(
        slice,
        memoryview(words.starts[first_words]),
        memoryview(words.starts[first_words + lengths] - 1),
    )
    hashes = map(
        xxhash.xxh64_intdigest,
        map(words.data.tobytes().__getitem__, spans),
        repeat(HASH_SEED),
    )
    return compute_simhash(
        np.fromiter(hashes, np.uint64, len(first_words)), text_idx, len(texts)
    )


def _find_spanning_edges(batches: Batches, max_distance: int) -> Iterator[Columns]:
    """Yield an edge from each non-root fingerprint to the lowest one in its connected component within the trie."""
    for batch in filter(len, batches):
        values = batch["fingerprint"].flatten().to_numpy()
        offsets = lengths_to_offsets(batch["fingerprint"].value_lengths().to_numpy())
        parents = np.arange(len(values))
        for left, right in BinaryTries(
            values.view(np.uint64) ^ _SIGN_BIT, offsets
        ).close_pairs(max_distance):
            _union(parents, left, right)
        non_roots = np.flatnonzero(parents != np.arange(len(values)))
        yield values[non_roots], values[_find(parents, non_roots)]


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find(parents, left)
        right = _find(parents, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _find(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while ((ancestors := parents[roots]) != roots).any():
        parents[nodes] = roots = ancestors
    return roots
