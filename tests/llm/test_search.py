import math

import numpy as np
import pytest

from lakemill.llm import queries
from lakemill.llm.search import annuli
from lakemill.llm.search.annuli import Vectors, search_annuli
from lakemill.llm.search.pivot_index import PivotIndex, to_fixed_point
from lakemill.sources.tables import create_literal_table
from tests.helpers import assert_same_rows, evaluate, run_sql, collect_tuples
from tests.llm.corpus import with_conflicting_columns

INVALID_VECTORS = [(90, None), (91, [1, None]), (None, [1, 1]), (92, [2**62, 2**62])]
EDGE_CASE_VECTORS = [
    (1, [3, 4]),
    (2, [3, 4]),
    (2, [3, 4]),
    (3, []),
    (4, [0, 0]),
    (5, [-7]),
    (6, [1, 2, 9]),
]
HUGE_VECTORS = [(vec_id, [2**31 - 1, vec_id]) for vec_id in range(7, 12)]


def vectors(spark, rows):
    return with_conflicting_columns(
        create_literal_table(spark, rows, "vec_id long, vector array<long>")
    ).repartition(3)


def brute_force_search(indexed_rows, query_rows, k):
    results = []
    for query_id, query in query_rows:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vec)), id_)
            for id_, vec in indexed_rows
            if id_ != query_id
        )
        results += [
            (query_id, rank, id_, -score)
            for rank, (score, id_) in enumerate(scores[:k], 1)
        ]
    return sorted(results)


def test_nearest_vectors_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.nearest_vectors(spark, sample_dir),
        run_sql(sample_dir, queries.NEAREST_VECTORS_SQL),
    )


def test_search_matches_brute_force_on_skewed_clusters_with_unequal_norms(
    spark, as_on_a_cluster
):
    rng = np.random.default_rng(1)
    centroids = rng.integers(-300, 300, (8, 6)) * rng.integers(1, 4, (8, 1))
    matrix = centroids[rng.integers(0, 8, 900)] + rng.integers(-9, 9, (900, 6))
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    index = PivotIndex.build(
        vectors(spark, rows), pivots=6, sample_size=100, segment_bytes=10_000
    )
    assert max(len(ids) for (ids,) in collect_tuples(index.segments, "ids")) < 60
    result_df = index.search(
        vectors(spark, rows[::10]), 7, annulus_size=8, block_size=40
    )
    assert collect_tuples(result_df) == brute_force_search(rows, rows[::10], 7)


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_VECTORS + HUGE_VECTORS, EDGE_CASE_VECTORS[:2], []],
    ids=["odd", "too few", "empty"],
)
def test_search_matches_brute_force_on_edge_cases_and_ignores_invalid_vectors(
    spark, rows
):
    query_rows = [*rows, (50, [1, 1, 1, 1])]
    result_df = PivotIndex.build(vectors(spark, rows + INVALID_VECTORS)).search(
        vectors(spark, query_rows + INVALID_VECTORS), 4
    )
    assert collect_tuples(result_df) == brute_force_search(rows, query_rows, 4)


def test_index_preserves_values_at_integer_type_boundaries(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    boundaries = [
        value
        for bits in (7, 15, 31)
        for value in (2**bits - 1, 2**bits, -(2**bits), -(2**bits) - 1)
    ]
    rows = [(vec_id, [value, vec_id]) for vec_id, value in enumerate(boundaries)]
    result_df = PivotIndex.build(vectors(spark, rows), pivots=2).search(
        vectors(spark, rows), len(rows)
    )
    assert collect_tuples(result_df) == brute_force_search(rows, rows, len(rows))


def test_saved_index_can_be_reloaded(spark, tmp_path):
    PivotIndex.build(vectors(spark, EDGE_CASE_VECTORS), folder=str(tmp_path))
    result_df = PivotIndex.load(spark, str(tmp_path)).search(
        vectors(spark, HUGE_VECTORS), 3
    )
    assert collect_tuples(result_df) == brute_force_search(
        EDGE_CASE_VECTORS, HUGE_VECTORS, 3
    )


def test_search_prunes_annuli_that_cannot_reach_top_k(monkeypatch):
    matrix = np.arange(1000)[:, None] * np.ones((1, 2), np.int64)
    indexed = Vectors(np.arange(1000), matrix, np.linalg.norm(matrix, axis=1))
    scored_counts = []
    inner_products = annuli._inner_products
    monkeypatch.setattr(
        annuli,
        "_inner_products",
        lambda left, rows: scored_counts.append(len(rows))
        or inner_products(left, rows),
    )
    _, ids, _ = search_annuli(
        indexed,
        Vectors(*(column[-1:] for column in indexed)),
        np.array([-(2**63)]),
        3,
        10,
    )
    assert ids.tolist() == [998, 997, 996] and sum(scored_counts) == 10


def test_to_fixed_point_rounds_down_and_maps_non_finite_values_to_null(spark):
    embeddings = [[0.999, -0.001, math.nan, -math.inf, None], None]
    converted = evaluate(
        spark,
        lambda embedding: to_fixed_point(embedding, 256),
        embeddings,
        "array<float>",
    )
    assert converted == [[255, -1, None, None, None], None]
