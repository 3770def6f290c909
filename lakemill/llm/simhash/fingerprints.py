"""Term-weighted document fingerprints and neighbour search within a Hamming radius."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.llm.ragged import lengths_to_offsets, get_parent_indices, find_run_starts
from lakemill.llm.simhash.bits import (
    as_hex,
    hamming_similarity,
    build_shingles,
    compute_simhash,
)
from lakemill.llm.simhash.block_tables import build_buckets, get_earlier_block_masks
from lakemill.llm.tasks import (
    Batches,
    Columns,
    make_arrow_udf,
    map_batches,
    chunk_texts,
    sanitize_text,
)
from lakemill.llm.words import hash_uint64, tokenize_whitespace
from lakemill.operators.joins import lookup
from lakemill.sources.scratch import materialize

TERM_WORDS = 2
RADIUS = 3
MAX_BUCKET_SIZE = 2048


def fingerprint_column(
    spark: SparkSession, column: str, term_words: int = TERM_WORDS
) -> Column:
    """Return the SimHash fingerprint of the full text in ``column``.

    Terms are n-grams of ``term_words`` words; a shorter text is a single term. A term that occurs n times has
    weight 1 + floor(log2 n), so a repeated phrase cannot dominate. The fingerprint depends only on the text and
    ignores differences in whitespace and ASCII case. Tied bits resolve to 0, so null, empty and blank texts have
    fingerprint 0.
    """
    if term_words < 1:
        raise ValueError("A term needs at least one word")

    def fingerprint(texts: pa.Array) -> np.ndarray:
        return np.concatenate(
            [_compute_fingerprints(chunk, term_words) for chunk in chunk_texts(texts)]
        )

    return make_arrow_udf(spark, fingerprint, "bigint")(sanitize_text(column))


def fingerprint_documents(
    documents: DataFrame, term_words: int = TERM_WORDS
) -> DataFrame:
    """Return each row's ``doc_id`` and ``fingerprint`` (see ``fingerprint_column``) without a shuffle."""
    return documents.select(
        "doc_id",
        fingerprint_column(documents.sparkSession, "text", term_words).alias(
            "fingerprint"
        ),
    )


def compare_revisions(revisions: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Compare each document's fingerprint before and after an edit, and count the original's neighbours.

    ``revisions`` contains documents with an ``edited`` text and the ``other_id`` of a document to compare against.
    The result has ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints in hexadecimal, the similarities
    ``near_edited`` and ``near_other``, and the number of ``neighbours`` within ``radius``. ``near_other`` is null
    if no row matches ``other_id``, and uses the lowest fingerprint if several do.
    """
    spark = revisions.sparkSession
    original = F.col("fingerprint")
    hashed = revisions.select(
        "doc_id",
        "other_id",
        F.length(sanitize_text()).cast("bigint").alias("n_chars"),
        F.sha2(sanitize_text("edited"), 256).alias("edited_sha256"),
        fingerprint_column(spark, "text").alias("fingerprint"),
        fingerprint_column(spark, "edited").alias("edited_fingerprint"),
    )
    hashed = materialize(hashed, "revisions")
    other_docs = hashed.groupBy(F.col("doc_id").alias("other_id")).agg(
        F.min(original).alias("other_fingerprint")
    )
    return lookup(
        lookup(hashed, other_docs, ["other_id"]),
        count_neighbours(hashed, radius),
        ["fingerprint"],
    ).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        *(as_hex(name).alias(name) for name in ("fingerprint", "edited_fingerprint")),
        *(
            hamming_similarity(original, F.col(f"{name}_fingerprint")).alias(
                f"near_{name}"
            )
            for name in ("edited", "other")
        ),
        "neighbours",
    )


def find_near_pairs(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return one row (``low``, ``high``, ``distance``) per pair of distinct fingerprints within ``radius`` bits.

    Documents with identical fingerprints are not paired, since the ``fingerprint`` column already groups them.
    Nulls are ignored.
    """

    def find_pairs(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            values = batch["entries"].flatten().field("fingerprint").to_numpy()
            for low, high in _scan_buckets(batch, radius):
                yield values[low], values[high], np.bitwise_count(
                    (values[low] ^ values[high]).view(np.uint64)
                )

    buckets = build_buckets(
        _count_by_fingerprint(fingerprints), radius, max_bucket_size
    )
    return map_batches(buckets, find_pairs, "low bigint, high bigint, distance int")


def count_neighbours(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Count the ``neighbours`` of each non-null ``fingerprint``: rows within ``radius`` bits, minus the row itself.

    Counts are pre-aggregated within each task, so exact duplicates and dense clusters of near duplicates are never
    expanded into one row per pair.
    """

    def count_matches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            values, row_counts = (
                field.to_numpy() for field in batch["entries"].flatten().flatten()
            )
            neighbour_counts = np.zeros(len(values), np.int64)
            for low, high in _scan_buckets(batch, radius):
                neighbour_counts[low] += row_counts[high]
                neighbour_counts[high] += row_counts[low]
            yield values[neighbour_counts > 0], neighbour_counts[neighbour_counts > 0]

    exact_counts = _count_by_fingerprint(fingerprints)
    near_counts = map_batches(
        build_buckets(exact_counts, radius, max_bucket_size),
        count_matches,
        "fingerprint bigint, count bigint",
    )
    return (
        near_counts.unionByName(exact_counts)
        .groupBy("fingerprint")
        .agg((F.sum("count") - 1).alias("neighbours"))
    )


def _count_by_fingerprint(fingerprints: DataFrame) -> DataFrame:
    return materialize(
        fingerprints.select("fingerprint").dropna().groupBy("fingerprint").count(),
        "fingerprints",
    )


def _scan_buckets(
    batch: pa.RecordBatch, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare all entries within each bucket and yield the index pairs that are within ``radius`` bits.

    To avoid duplicates, a pair is emitted only by the first table in which it shares a bucket.
    """
    values = batch["entries"].flatten().field("fingerprint").to_numpy().view(np.uint64)
    offsets = lengths_to_offsets(batch["entries"].value_lengths().to_numpy())
    bucket_idx = get_parent_indices(offsets)
    tables, table_idx = np.unique(batch["table"].to_numpy(), return_inverse=True)
    earlier_masks = [
        get_earlier_block_masks(table, radius) for table in tables.tolist()
    ]
    must_differ = np.full(
        (len(tables), max(map(len, earlier_masks), default=0)),
        np.iinfo(np.uint64).max,
        np.uint64,
    )
    for row, masks in zip(must_differ, earlier_masks):
        row[: len(masks)] = masks

    low, gap = np.arange(len(values)), 1
    while len(low := low[low + gap < offsets[bucket_idx[low] + 1]]):
        matches = low[np.bitwise_count(values[low] ^ values[low + gap]) <= radius]
        differences = values[matches] ^ values[matches + gap]
        matches = matches[
            (differences[:, None] & must_differ[table_idx[bucket_idx[matches]]]).all(
                axis=1
            )
        ]
        if len(matches):
            yield matches, matches + gap
        gap += 1


def _compute_fingerprints(texts: pa.Array, term_words: int) -> np.ndarray:
    words = tokenize_whitespace(texts)
    word_hashes = words.hashes()
    text_idx, starts, lengths = build_shingles(words, term_words)
    term_hashes = np.zeros(len(starts), np.uint64)
    for offset in range(term_words):
        term_hashes = hash_uint64(
            term_hashes
            + word_hashes.take(starts + offset, mode="clip") * (offset < lengths)
        )

    order = np.argsort(term_hashes + text_idx.view(np.uint64))
    term_hashes = term_hashes[order]
    text_idx = text_idx[order]
    run_starts = find_run_starts(term_hashes, text_idx)
    _, weights = np.frexp(np.diff(run_starts, append=len(term_hashes)))
    return compute_simhash(
        term_hashes[run_starts], text_idx[run_starts], len(texts), weights.astype(float)
    )
