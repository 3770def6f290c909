import random
from collections import Counter
from hashlib import sha256
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from lakemill.llm.simhash.block_tables import build_buckets
from lakemill.llm.simhash.fingerprints import (
    compare_revisions,
    fingerprint_documents,
    find_near_pairs,
    count_neighbours,
)
from lakemill.llm.words import hash_uint64
from lakemill.sources.tables import create_literal_table
from tests.helpers import collect_rows, collect_tuples
from tests.llm.corpus import documents, with_conflicting_columns, words_of


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text):
    words = words_of(text)
    term_counts = Counter(
        zip(words, words[1:]) if len(words) > 1 else [(word, None) for word in words]
    )
    hashes = np.zeros(len(term_counts), np.uint64)
    for column in zip(*term_counts):
        word_hashes = [
            xxhash.xxh3_64_intdigest(word.encode()) if word else 0 for word in column
        ]
        hashes = hash_uint64(hashes + np.array(word_hashes, np.uint64))
    weighted_hashes = [
        (value, count.bit_length())
        for value, count in zip(hashes.tolist(), term_counts.values())
    ]
    bit_sums = (
        sum(
            weight if value >> bit & 1 else -weight for value, weight in weighted_hashes
        )
        for bit in range(64)
    )
    return to_signed_int64(
        sum(1 << bit for bit, bit_sum in enumerate(bit_sums) if bit_sum > 0)
    )


@pytest.fixture(scope="module")
def crowd():
    """Return fingerprints clustered around two centres, including duplicates, plus unrelated random ones."""
    rng = random.Random(5)
    centres = [0, rng.getrandbits(64)] * 100 + [rng.getrandbits(64) for _ in range(50)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for _ in centres
    ]
    return [to_signed_int64(centre ^ mask) for centre, mask in zip(centres, flip_masks)]


def make_fingerprint_table(spark, values):
    return with_conflicting_columns(
        create_literal_table(
            spark, [(value,) for value in [*values, None]], "fingerprint long"
        )
    )


def test_fingerprints_match_reference_weighted_simhash(spark, odd_documents):
    expected = Counter(
        (doc_id, reference_fingerprint(text)) for doc_id, text, _ in odd_documents
    )
    assert (
        Counter(collect_tuples(fingerprint_documents(documents(spark, odd_documents))))
        == expected
    )


@pytest.mark.parametrize(("radius", "max_bucket_size"), [(0, 1), (3, 40), (5, 2048)])
def test_finds_each_pair_within_radius_once(spark, crowd, radius, max_bucket_size):
    pairs = [
        (a, b, distance(a, b))
        for a, b in combinations(sorted(set(crowd)), 2)
        if distance(a, b) <= radius
    ]
    assert (
        collect_tuples(
            find_near_pairs(
                make_fingerprint_table(spark, crowd), radius, max_bucket_size
            )
        )
        == pairs
    )


def test_neighbour_counts_include_duplicates(spark, crowd):
    expected = {
        value: sum(distance(value, other) <= 3 for other in crowd) - 1
        for value in crowd
    }
    assert (
        dict(
            collect_tuples(
                count_neighbours(make_fingerprint_table(spark, crowd), 3, 40)
            )
        )
        == expected
    )


def test_buckets_do_not_exceed_max_size(spark, crowd):
    distinct_df = create_literal_table(
        spark, [(value,) for value in set(crowd)], "fingerprint long"
    )
    assert (
        build_buckets(distinct_df, 3, 25).agg(F.max(F.size("entries"))).first()[0] <= 25
    )


def test_compares_revisions_of_edge_case_documents(spark, odd_documents):
    revised_df = documents(spark, odd_documents).withColumns(
        {"edited": F.upper("source"), "other_id": F.lit(2)}
    )
    rows = collect_rows(compare_revisions(revised_df))
    digests = [
        (doc_id, len(text or ""), sha256((source or "").upper().encode()).hexdigest())
        for doc_id, text, source in odd_documents
    ]
    assert Counter(
        (row["doc_id"], row["n_chars"], row["edited_sha256"]) for row in rows
    ) == Counter(digests)
    for row in rows:
        assert (
            row["near_edited"]
            == 1
            - distance(int(row["fingerprint"], 16), int(row["edited_fingerprint"], 16))
            / 64
        )
        assert (row["near_other"] == 1) == (row["doc_id"] in (1, 2))
        assert row["neighbours"] == (2 if row["doc_id"] in (1, 2, 3, 4, 5) else 0)
