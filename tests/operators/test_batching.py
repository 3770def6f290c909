import random

import pytest

from lakemill.operators.batching import assign_batches
from lakemill.sources.tables import create_literal_table
from tests.helpers import collect_tuples
from tests.models.feeds import greedy_batches

MIXED_SIZES = random.Random(3).choices([0, 0, 1, 2, 5, 9, 10, 11, 40], k=400)


@pytest.mark.parametrize(
    ("sizes", "limit"),
    [
        pytest.param(MIXED_SIZES, 10, id="empty, exact and oversized rows"),
        pytest.param(MIXED_SIZES, 0, id="no room at all"),
        pytest.param(MIXED_SIZES, 1100, id="batches longer than a range"),
        pytest.param(
            [3] * 400, 22, id="equal sizes, whose boundaries never line up again"
        ),
        pytest.param(
            [0] * 150 + [99] + [0] * 150 + [99, 99, 1],
            10,
            id="whole ranges of empty rows",
        ),
    ],
)
def test_assign_batches_matches_sequential_greedy_batching(
    spark, as_on_a_cluster, sizes, limit
):
    df = create_literal_table(
        spark, enumerate(sizes), "place long, size long"
    ).repartition(3)
    batched_df = assign_batches(df, ["place"], "size", limit, "batch")
    assert [
        batch for _, batch in collect_tuples(batched_df, "place", "batch")
    ] == greedy_batches(sizes, limit)
