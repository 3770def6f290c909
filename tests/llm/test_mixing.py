import re
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from lakemill.llm import queries, stages
from lakemill.llm.mixing import mix_sources, weight_by_name, weight_round_robin
from tests.helpers import get_physical_plan, collect_rows, collect_tuples
from tests.llm.corpus import documents, words_of
from tests.models.values import group_rows


def reference_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((1, 2, 3))
        )
    )
    targets, budget = {}, Fraction(sizes.total())
    while over_cap := [
        name
        for name in weights
        if budget * weights[name] / sum(weights.values()) > 3 * sizes[name]
    ]:
        for source in over_cap:
            targets[source] = 3 * sizes[source]
            budget -= targets[source]
            del weights[source]
    return sizes, targets | {
        source: budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }


def assert_mix_matches_targets(report, rows):
    sizes, targets = reference_targets(rows)
    expected = Counter((doc_id, len(words_of(text))) for doc_id, text, _ in rows)
    assert Counter((row["doc_id"], row["size"]) for row in report) == expected
    for (source,), source_rows in group_rows(report, "source").items():
        ((source_size, target),) = group_rows(source_rows, "source_size", "target")
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert abs(sum(row["taken"] for row in source_rows) - targets[source]) <= max(
            row["size"] for row in source_rows
        )
        copies = [row["copies"] for row in source_rows]
        assert max(copies) <= min(min(copies) + 1, 3)
        assert all(row["taken"] == row["size"] * row["copies"] for row in source_rows)


def test_sample_mix_meets_targets_without_python_udfs(
    spark, sample_dir, sample_documents, scalable_plans_only
):
    report_df = queries.source_mix(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD", get_physical_plan(report_df)
    )
    assert_mix_matches_targets(collect_rows(report_df), sample_documents)


def test_edge_case_document_copy_counts_match_report(spark, odd_documents):
    corpus_df = documents(spark, odd_documents)
    mix = stages.plan_standard_mix(corpus_df)
    report = collect_rows(mix.report())
    assert_mix_matches_targets(report, odd_documents)
    assert mix.rows().columns == corpus_df.columns
    expected_copies = Counter(
        (row["doc_id"],) for row in report for _ in range(row["copies"])
    )
    assert Counter(collect_tuples(mix.rows(), "doc_id")) == expected_copies


@pytest.mark.parametrize(
    ("share", "expected"),
    [
        (1, {"tiny": 20, "small": 60, "large": 170, "unwanted": 0}),
        (9, {"tiny": 20, "small": 60, "large": 400, "unwanted": 0}),
    ],
)
def test_redistributes_excess_until_no_source_exceeds_cap(spark, share, expected):
    sources = ["tiny"] * 10 + ["small"] * 30 + ["large"] * 200 + ["unwanted"] * 10
    rows = [(doc_id, "word", source) for doc_id, source in enumerate(sources)]
    corpus_df = documents(spark, [*rows, (999, " ", "blank")])
    weights = weight_by_name({"tiny": 8, "small": 1, "large": 1, "blank": 5})
    report_df = mix_sources(corpus_df, weights, share=share, max_epochs=2).report()
    assert dict(
        collect_tuples(report_df.groupBy("source").sum("taken"))
    ) == expected | {"blank": 0}


def test_sampling_depends_on_seed_not_partitioning(spark, sample_documents):
    def collect_report(num_partitions, seed):
        corpus_df = documents(spark, sample_documents[:200], num_partitions)
        return collect_tuples(
            mix_sources(
                corpus_df, weight_by_name({}, otherwise=1), share=0.5, seed=seed
            ).report()
        )

    assert (
        collect_report(1, seed=7)
        == collect_report(5, seed=7)
        != collect_report(5, seed=8)
    )


@pytest.mark.parametrize("seed", [0, 1])
def test_short_documents_fill_budget_when_long_ones_do_not_fit(spark, seed):
    sizes = [5000, 10] * 30
    corpus_df = documents(
        spark, [(doc_id, "word " * size) for doc_id, size in enumerate(sizes)]
    )
    mix = mix_sources(
        corpus_df, weight_round_robin([1]), share=100 / sum(sizes), seed=seed
    )
    assert (
        sum(sampled_words for (sampled_words,) in collect_tuples(mix.report(), "taken"))
        == 100
    )
    assert [len(text.split()) for (text,) in collect_tuples(mix.rows(), "text")] == [
        10
    ] * 10
