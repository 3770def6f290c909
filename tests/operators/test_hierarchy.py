from lakemill.operators import hierarchy
from lakemill.sources.scratch import materialize
from lakemill.sources.tables import create_literal_table
from tests.helpers import collect_tuples


def find_root_rows(spark, parents):
    edges_df = create_literal_table(spark, parents.items(), "node long, parent long")
    return collect_tuples(hierarchy.find_roots(edges_df, "node", "parent"))


def test_deep_hierarchy_resolves_in_few_passes(spark, monkeypatch):
    passes = []
    monkeypatch.setattr(
        hierarchy,
        "materialize",
        lambda df, label: passes.append(label) or materialize(df, label),
    )
    assert find_root_rows(
        spark, {0: None} | {node: node - 1 for node in range(1, 1000)}
    ) == [(n, 0, n) for n in range(1000)]
    assert len(passes) == 6


def test_cycle_nodes_and_their_descendants_have_no_root(spark, as_on_a_cluster):
    cycles = {1: 1, 2: 3, 3: 4, 4: 2, 5: 4}
    unresolved_rows = [(node, None, None) for node in cycles]
    assert find_root_rows(spark, cycles) == unresolved_rows
    assert find_root_rows(spark, cycles | {6: None, 7: 6, 8: 6}) == [
        *unresolved_rows,
        (6, 6, 0),
        (7, 6, 1),
        (8, 6, 1),
    ]
