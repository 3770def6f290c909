"""Tests for the toxicity classifier chain. The rude and threatening words are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lakemill.llm import queries, stages
from lakemill.llm.toxicity.chain import ClassifierChain
from lakemill.llm.toxicity.features import TermBags
from lakemill.llm.toxicity.linear import LinearModel
from lakemill.sources.tables import create_literal_table, read_table
from tests.helpers import get_physical_plan, table, collect_tuples, values
from tests.llm.corpus import LONG_TEXT, documents, with_conflicting_columns


def generate_text(rng, *extra_words):
    return " ".join(
        [
            *(f"plain{rng.randrange(300)}" for _ in range(rng.choice([5, 50, 500]))),
            *extra_words,
        ]
    )


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(2)
    return [
        (doc_id, generate_text(rng, *["Zorblat!"] * (doc_id % 4 == 0)))
        for doc_id in range(200)
    ]


def make_labels_table(spark, rows):
    return with_conflicting_columns(
        create_literal_table(spark, rows, "doc_id long, rude int, toxic int")
    )


def test_classifies_held_out_documents_in_larger_sample(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    corpus_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    chain = stages.train_toxicity_chain(corpus_df, labels_df.filter("doc_id % 5 > 0"))
    ratings = dict(collect_tuples(chain.rate(corpus_df), "doc_id", "toxic"))
    held_out = [row for row in table(data_dir, "labels") if row["doc_id"] % 5 == 0]
    confusion = Counter(
        (row["toxic"], ratings[row["doc_id"]] > 0.5) for row in held_out
    )
    assert (
        confusion[1, True] > 4 * confusion[1, False]
        and confusion[0, False] > 100 * confusion[0, True]
    )


def test_scores_all_documents_without_shuffle_and_drops_flagged(
    spark, sample_dir, sample_documents
):
    ratings_df = queries.toxicity_ratings(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(
        ratings_df
    ) and ratings_df.count() == len(sample_documents)
    clean_df = stages.remove_toxic(
        spark, read_table(spark, sample_dir, "documents"), sample_dir
    )
    assert (
        values(clean_df, "doc_id")
        == values(ratings_df.filter("NOT toxic"), "doc_id")
        != values(ratings_df, "doc_id")
    )


def test_downstream_model_trains_on_out_of_fold_predictions(monkeypatch, examples):
    bags = TermBags.of(pa.array(text for _, text in examples))
    fit_calls = []
    original_fit = LinearModel.fit

    def spy_fit(bags, inputs, labels):
        fit_calls.append((inputs, labels, original_fit(bags, inputs, labels)))
        return fit_calls[-1][-1]

    monkeypatch.setattr(LinearModel, "fit", spy_fit)
    rude = (np.arange(200) % 4 == 0).astype(float)
    ClassifierChain.fit(bags, {"rude": rude, "toxic": rude}, folds=3)
    _, *folds, (last_inputs, _, _) = fit_calls
    assert sum(np.isnan(labels) for _, labels, _ in folds).tolist() == [1] * 200
    for inputs, labels, model in folds:
        assert (last_inputs[:, -1] == model.probabilities(bags, inputs))[
            np.isnan(labels)
        ].all()


def test_chaining_improves_category_with_few_labels():
    rng = random.Random(4)
    insults = [f"{i:03}grob" for i in range(30)]
    texts = [generate_text(rng, *[insults[i // 2 % 30]] * (i % 2)) for i in range(900)]
    rude = np.arange(900) % 2.0
    toxic = np.where(np.arange(900) < 30, rude, np.nan)
    bags = TermBags.of(pa.array(texts))
    held_out = pa.array([generate_text(rng, insult) for insult in insults[15:]])
    chained = ClassifierChain.fit(bags, {"rude": rude, "toxic": toxic}, folds=3)
    baseline = ClassifierChain.fit(bags, {"toxic": toxic}, folds=3)
    assert (
        chained.probabilities(held_out)[:, -1].min()
        > 0.9
        > baseline.probabilities(held_out)[:, -1].max()
    )


def test_chain_handles_edge_case_labels_and_documents(spark, examples, odd_documents):
    labels = [
        (doc_id, None if doc_id % 3 else int(doc_id % 4 == 0), int(doc_id % 4 == 0))
        for doc_id, _ in examples
    ]
    edge_case_labels = [
        (0, 0, 0),
        (None, 1, 1),
        (999, 1, 1),
        (500, None, None),
        (501, 0, 0),
    ]
    train_df = documents(
        spark,
        [*examples, examples[0], (500, "unlabelled"), (501, None), (None, "nameless")],
    )
    chain = ClassifierChain.train(
        train_df, make_labels_table(spark, labels + edge_case_labels), ["rude", "toxic"]
    )

    corpus_df = documents(
        spark, [*odd_documents, (20, f"{LONG_TEXT} zorblats")][: 2 * len(odd_documents)]
    )
    clean_df = chain.drop_flagged(corpus_df, "toxic")
    assert clean_df.columns == corpus_df.columns
    assert Counter(collect_tuples(clean_df, "doc_id", "text", "source")) == Counter(
        odd_documents
    )
    assert all(
        (toxic == 0) == (doc_id in (3, 4, 5))
        for doc_id, _, toxic in collect_tuples(chain.rate(corpus_df))
    )


def test_training_respects_sample_limits_and_untrained_chain_drops_nothing(
    spark, examples, monkeypatch
):
    corpus_df = documents(spark, examples)
    labels_df = make_labels_table(spark, [(id_, 0, 0) for id_, _ in examples])
    untrained = ClassifierChain.train(corpus_df, labels_df.limit(0), ["rude", "toxic"])
    assert untrained.drop_flagged(corpus_df, "toxic").count() == 200
    monkeypatch.setattr(ClassifierChain, "fit", lambda bags, labels, folds: bags)
    assert (
        len(
            ClassifierChain.train(
                corpus_df, labels_df, ["toxic"], max_examples=7
            ).lengths
        )
        == 7
    )
    assert (
        500
        < len(
            ClassifierChain.train(
                corpus_df, labels_df, ["toxic"], max_example_terms=1000
            ).terms
        )
        <= 1000
    )


def test_save_preserves_model_order_and_probabilities_and_rejects_overwrite(
    spark, examples, tmp_path
):
    texts = pa.array(text for _, text in examples)
    path = str(tmp_path / "chain.json")
    labels = {
        "toxic": (np.arange(200) % 4 == 0).astype(float),
        "never labelled": np.full(200, np.nan),
    }
    chain = ClassifierChain.fit(TermBags.of(texts), labels, folds=3)
    chain.save(spark, path)
    loaded = ClassifierChain.load(spark, path)
    assert (
        list(loaded.models) == list(labels)
        and (loaded.probabilities(texts) == chain.probabilities(texts)).all()
    )
    with pytest.raises(FileExistsError):
        chain.save(spark, path)
