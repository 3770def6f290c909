import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from lakemill.llm import queries
from lakemill.llm.components import connected_components
from lakemill.llm.simhash.bits import as_hex
from lakemill.llm.simhash.near_dedup import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from lakemill.llm.simhash.trie_join import BinaryTries
from lakemill.sources.tables import create_literal_table, read_table
from tests.helpers import get_physical_plan, collect_tuples
from tests.llm.corpus import documents, words_of

BIT_SETS = st.sets(
    st.sampled_from([1 << bit for bit in (0, 1, 2, 17, 31, 32, 40, 62, 63)])
)
CLUSTERED_KEYS = st.sets(BIT_SETS.map(sum), min_size=1)


def simhash(text):
    words = words_of(text)
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_groups(rows):
    hashed = [(doc_id, simhash(text)) for doc_id, text, *_ in rows]
    fingerprints = {value for _, value in hashed}
    roots = reference_connected_components(
        fingerprints,
        [(a, b) for a, b in combinations(fingerprints, 2) if (a ^ b).bit_count() <= 3],
    )
    min_id_by_root = {
        roots[value]: doc_id
        for doc_id, value in sorted(
            (row for row in hashed if row[0] is not None), reverse=True
        )
    }
    return sorted(
        (
            (doc_id, f"{value:016x}", min_id_by_root.get(roots[value]))
            for doc_id, value in hashed
        ),
        key=repr,
    )


def collect_duplicate_groups(table, **options):
    groups_df = find_near_duplicate_groups(table, **options).withColumn(
        "fingerprint", as_hex("fingerprint")
    )
    return sorted(collect_tuples(groups_df), key=repr)


@settings(deadline=None)
@given(st.lists(CLUSTERED_KEYS, min_size=1, max_size=3), st.integers(0, 4))
def test_trie_join_finds_each_pair_within_distance_once(tries, max_distance):
    keys = [
        (trie_id, key) for trie_id, trie in enumerate(tries) for key in sorted(trie)
    ]
    forest = BinaryTries(
        np.array([key for _, key in keys], np.uint64), np.cumsum([0, *map(len, tries)])
    )
    actual = [
        tuple(sorted((keys[a], keys[b])))
        for indices in forest.close_pairs(max_distance)
        for a, b in zip(*indices)
    ]
    same_trie_pairs = [(a, b) for a, b in combinations(keys, 2) if a[0] == b[0]]
    assert sorted(actual) == [
        (a, b) for a, b in same_trie_pairs if (a[1] ^ b[1]).bit_count() <= max_distance
    ]


def test_sample_matches_brute_force(spark, sample_dir, sample_documents):
    assert sorted(
        collect_tuples(queries.near_duplicates(spark, sample_dir)), key=repr
    ) == brute_force_groups(sample_documents)


def test_edge_case_documents_match_brute_force(spark, odd_documents):
    assert collect_duplicate_groups(
        documents(spark, odd_documents)
    ) == brute_force_groups(odd_documents)


def test_splitting_near_duplicates_across_small_tries_preserves_groups(spark):
    rng = random.Random(3)
    words = [f"word{i}" for i in range(150)]
    rows = [
        (
            doc_id,
            " ".join(f"x{doc_id}" if rng.random() < 0.01 else word for word in words),
        )
        for doc_id in range(300)
    ]
    assert collect_duplicate_groups(
        documents(spark, rows), max_trie_size=40
    ) == brute_force_groups(rows)


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark, odd_documents):
    corpus_df = documents(spark, odd_documents)
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    expected = {row for row in odd_documents if row[0] not in (2, 4, 5)}
    assert sorted(
        collect_tuples(deduplicated_df, "doc_id", "text", "source"), key=repr
    ) == sorted(expected, key=repr)


def test_text_is_shuffled_once_after_map_side_deduplication(
    spark, sample_dir, as_on_a_cluster
):
    plan = get_physical_plan(
        drop_near_duplicates(read_table(spark, sample_dir, "documents"))
    )
    plan_above_scan = plan[: re.search(r"FileScan parquet \[[^]]*text#", plan).start()]
    assert (
        plan_above_scan.count("Exchange") == 1
        and "WindowGroupLimit" in plan_above_scan.partition("Exchange")[2]
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_connected_components_of_shuffled_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (70, 71),
        (71, 72),
        (72, 70),
        (80, 80),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        create_literal_table(spark, edges, "a long, b long")
    )
    assert collect_tuples(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
