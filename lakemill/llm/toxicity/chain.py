"""Classifier chain in which each category's model also uses the probabilities of earlier categories as features."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.llm.ragged import to_list_array, lengths_to_offsets
from lakemill.llm.sampling import sample_distinct_keys
from lakemill.llm.tasks import (
    Columns,
    make_arrow_udf,
    map_texts,
    chunk_texts,
    select_texts,
    sanitize_text,
)
from lakemill.llm.toxicity.features import TermBags
from lakemill.llm.toxicity.linear import LinearModel
from lakemill.operators.ordering import top_per_group
from lakemill.sources.filesystem import HadoopPath
from lakemill.sources.scratch import materialize

MAX_EXAMPLES = 20_000
MAX_EXAMPLE_TERMS = 10_000_000
FOLDS = 3
THRESHOLD = 0.5
# Reference word count: the length feature is the log ratio of a text's length to this value.
_TYPICAL_LENGTH = 150


@dataclass(frozen=True)
class ClassifierChain:
    """One linear model per category, in chain order. Model size is bounded regardless of corpus size."""

    models: dict[str, LinearModel]

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        *,
        max_examples: int = MAX_EXAMPLES,
        max_example_terms: int = MAX_EXAMPLE_TERMS,
        folds: int = FOLDS,
    ) -> ClassifierChain:
        """Train the chain on ``labels``, which has a ``doc_id`` and one 0/1 column per category.

        The models are fitted on a deterministic random sample of at most ``max_examples`` full documents with at
        most ``max_example_terms`` terms in total. A null label excludes a document for that category only. Duplicate
        ids are resolved by taking the maximum label and keeping one text. A model with no training examples predicts
        0.5, which ``drop_flagged`` keeps at the default threshold.
        """
        if folds < 2 or not categories:
            raise ValueError("A chain needs at least one category and two folds")
        bags, targets = _sample_training_examples(
            documents, labels, categories, max_examples, max_example_terms
        )
        return cls.fit(bags, dict(zip(categories, targets)), folds)

    @classmethod
    def fit(
        cls, bags: TermBags, labels: dict[str, np.ndarray], folds: int
    ) -> ClassifierChain:
        """Fit the models in chain order.

        Later models are trained on out-of-fold predictions for earlier categories. In-sample predictions would leak
        the labels, causing later models to give them more weight than is warranted on unseen texts.
        """
        features, models = _build_base_features(bags), {}
        fold_ids = np.random.default_rng(0).permutation(len(features)) % folds
        for category, targets in labels.items():
            models[category] = LinearModel.fit(bags, features, targets)
            if len(models) < len(labels):
                out_of_fold = np.empty(len(features))
                for is_held_out in (fold_ids == fold for fold in range(folds)):
                    model = LinearModel.fit(
                        bags, features, np.where(is_held_out, np.nan, targets)
                    )
                    out_of_fold[is_held_out] = model.probabilities(bags, features)[
                        is_held_out
                    ]
                features = np.column_stack([features, out_of_fold])
        return cls(models)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClassifierChain:
        """Load a saved chain. Its predictions are identical to the original's."""
        serialized = json.loads(HadoopPath(spark, path).read_text())
        return cls(
            {
                category: LinearModel.from_lists(**params)
                for category, params in serialized.items()
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the chain to a new JSON file, so that later jobs can score documents with the same models."""
        serialized = {
            category: model.as_lists() for category, model in self.models.items()
        }
        HadoopPath(spark, path).create_text(json.dumps(serialized))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return predicted probabilities with one row per text and one column per category."""
        bags = TermBags.of(
            texts,
            np.unique(np.concatenate([model.terms for model in self.models.values()])),
        )
        features = _build_base_features(bags)
        for model in self.models.values():
            features = np.column_stack([features, model.probabilities(bags, features)])
        return features[:, -len(self.models) :] * (bags.lengths > 0)[:, None]

    def rate(self, documents: DataFrame) -> DataFrame:
        """Score documents without a shuffle, returning ``doc_id`` and a probability column named for each category.

        Texts are never truncated, and term position is ignored. Texts with no words, including nulls, score 0.
        """
        return documents.select(
            "doc_id", self._ratings(documents.sparkSession).alias("by")
        ).select("doc_id", "by.*")

    def drop_flagged(
        self, documents: DataFrame, category: str, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Keep rows whose probability for ``category`` is at most ``threshold``, preserving all columns."""
        return documents.filter(
            self._ratings(documents.sparkSession)[category] <= threshold
        )

    def _ratings(self, spark: SparkSession) -> Column:
        def score_texts(texts: pa.Array) -> pa.Array:
            scores = np.concatenate(
                [self.probabilities(chunk) for chunk in chunk_texts(texts)]
            )
            return pa.StructArray.from_arrays(list(scores.T), list(self.models))

        fields = ",".join(f"`{category}`:double" for category in self.models)
        return make_arrow_udf(spark, score_texts, f"struct<{fields}>")(sanitize_text())


def _build_base_features(bags: TermBags) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(bags.lengths)), np.log((bags.lengths + 1) / _TYPICAL_LENGTH)]
    )


def _sample_training_examples(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int,
    max_terms: int,
) -> tuple[TermBags, np.ndarray]:
    """Return the sampled texts' term bags in random order, and one row of labels per category (NaN if missing)."""
    texts = select_texts(documents)
    sort_key = F.xxhash64("doc_id").alias("draw")
    typed_labels = labels.select(
        F.col("doc_id").cast("bigint"),
        *(F.col(name).cast("double") for name in categories),
    )
    eligible_df = typed_labels.dropna("all", subset=list(categories)).join(
        texts.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = typed_labels.join(
        F.broadcast(sample_distinct_keys(eligible_df, "doc_id", max_examples)), "doc_id"
    )
    targets = F.array(*map(F.max, categories)).alias("answers")
    targets_df = F.broadcast(
        materialize(sampled_labels.groupBy("doc_id").agg(targets), "chosen")
    )

    features_df = map_texts(
        texts.join(targets_df, "doc_id", "left_semi"),
        _extract_feature_columns,
        "terms array<int>, length bigint",
    )
    examples_df = materialize(
        top_per_group(features_df, ["doc_id"], ["length", "terms"], 1, "place"),
        "examples",
    )
    term_counts = (
        examples_df.select(sort_key, F.size("terms").alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    overflow_keys = term_counts["draw"].filter(
        np.cumsum(term_counts["size"].to_numpy()) > max_terms
    )
    capped_df = (
        examples_df.filter(sort_key < overflow_keys[0].as_py())
        if len(overflow_keys)
        else examples_df
    )

    sample = (
        capped_df.join(targets_df, "doc_id")
        .select(sort_key, "terms", "length", "answers")
        .toArrow()
        .sort_by("draw")
    )
    _, terms, lengths, targets = (column.combine_chunks() for column in sample.columns)
    offsets = lengths_to_offsets(terms.value_lengths().to_numpy())
    bags = TermBags(
        terms.flatten().to_numpy().view(np.uint32), offsets, lengths.to_numpy()
    )
    return (
        bags,
        targets.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(categories)).T,
    )


def _extract_feature_columns(texts: pa.Array) -> Columns:
    bags = TermBags.of(texts)
    return to_list_array(bags.terms.view(np.int32), bags.offsets), bags.lengths
