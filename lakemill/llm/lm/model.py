"""Train the trigram model and score documents with it.

For consecutive tokens u, v, w, with counts c and context prior strength a::

    P(w | v)    = (c(v w)   + a(v)   P(w))     / (c(v)   + a(v))
    P(w | u v)  = (c(u v w) + a(u v) P(w | v)) / (c(u v) + a(u v))

This is hierarchical Dirichlet smoothing (MacKay and Peto, 1995). The backoff weight a(u v) / (c(u v) + a(u v)) is
applied one token early, where u v are the last two words. Everything needed to score a token is then keyed by the
bigram that ends with it, so the model is sharded by bigram hash, spreading the most frequent word over all shards.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.llm.lm import varints
from lakemill.llm.lm.parcels import (
    TRIGRAM_COLUMNS,
    CHUNK_BYTES,
    TrigramCounts,
    ScoreRequests,
    PartialScores,
    partition_records,
    shuffle_by_destination,
)
from lakemill.llm.lm.trie import NOT_FOUND, Level, MappedTrie, build_levels, write_trie
from lakemill.llm.lm.vocabulary import END, Unigrams, Vocabulary
from lakemill.llm.ragged import find_run_starts
from lakemill.llm.tasks import Batches, Columns, map_groups, portions
from lakemill.sources.filesystem import HadoopPath
from lakemill.sources.scratch import freeing_shuffle_space

SHARD_TOKENS = 1_000_000
# Scores are summed as integer multiples of this unit, so that totals do not depend on summation order.
_SCORE_UNIT = 2.0**-12
_PACKED_COUNTS = (*TRIGRAM_COLUMNS, "counts")


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters. A context's prior has a pseudocount of ``strength * (1 + n) ** growth``.

    Here n is the context's expected count under the unigram model. The prior grows like the number of distinct words
    that follow a context (Heaps' law).
    """

    strength: float = 3.0
    growth: float = 0.8

    def prior(self, expected_counts: np.ndarray) -> np.ndarray:
        """Return the prior strength for contexts with the given expected counts."""
        return self.strength * (1 + expected_counts) ** self.growth


@dataclass(frozen=True)
class TrigramModel:
    """An unpruned trigram model, stored as ``shards`` trie files in a shared ``folder``."""

    vocabulary: Vocabulary
    folder: str
    shards: int
    smoothing: Smoothing

    @classmethod
    def train(
        cls,
        vocabulary: Vocabulary,
        encoded_df: DataFrame,
        folder: str,
        smoothing: Smoothing = Smoothing(),
        shard_tokens: int = SHARD_TOKENS,
    ) -> TrigramModel:
        """Train on ``encoded_df``, the encoded rows the vocabulary was built from, and write to a new folder.

        Trigram counts are pre-aggregated before the shuffle and merged incrementally after it, so a shard's memory
        scales with its number of distinct trigrams, about ``shard_tokens``, regardless of their frequency. Counts
        for a shard skewed by a very frequent bigram are salted and first merged across many tasks.
        """
        spark = encoded_df.sparkSession
        unigrams = vocabulary.unigrams
        if HadoopPath(spark, folder).exists():
            raise FileExistsError(folder)
        folder, num_shards = HadoopPath(spark, folder).qualified(), max(
            math.ceil(unigrams.value.tokens / shard_tokens), 1
        )

        def count_trigrams(batches: Batches) -> Iterator[TrigramCounts]:
            for paths, offsets in (
                _extract_trigrams(chunk["ids"])
                for chunk in portions(batches, "ids", CHUNK_BYTES)
            ):
                yield TrigramCounts(paths, np.ones(offsets[-1], np.uint8))

        def build_shard(batches: Batches, shard: int, *_: int) -> Iterator[Columns]:
            counts, is_partial = _merge_counts(batches)
            if is_partial:
                destinations, *payload = counts.parcels(shards=1, span=1)
                yield destinations + shard, *payload
            else:
                _write_shard(
                    _get_shard_path(folder, shard), counts, unigrams.value, smoothing
                )

        shard_placeholders = spark.range(num_shards).select(
            "id", F.lit(False), *(F.lit(b"") for _ in _PACKED_COUNTS)
        )
        counts_df = partition_records(
            encoded_df.select("ids"), count_trigrams, TrigramCounts, num_shards
        ).union(shard_placeholders)
        schema = counts_df.schema.toDDL()
        partial_counts = map_groups(
            _salt_skewed_shards(counts_df, math.isqrt(num_shards)),
            ["destination", "salt"],
            build_shard,
            schema,
        )
        with freeing_shuffle_space(spark):
            map_groups(
                partial_counts, ["destination"], build_shard, schema
            ).write.format("noop").mode("append").save()
        HadoopPath(spark, f"{folder}/model.json").create_text(
            json.dumps({"shards": num_shards, **asdict(smoothing)})
        )
        return cls(vocabulary, folder, num_shards, smoothing)

    @classmethod
    def load(cls, vocabulary: Vocabulary, folder: str) -> TrigramModel:
        """Load a model previously trained with this vocabulary."""
        spark = vocabulary.words.sparkSession
        settings = json.loads(HadoopPath(spark, f"{folder}/model.json").read_text())
        return cls(
            vocabulary,
            HadoopPath(spark, folder).qualified(),
            settings.pop("shards"),
            Smoothing(**settings),
        )

    def score(self, encoded_df: DataFrame) -> DataFrame:
        """Replace the token ids of each vocabulary-encoded row with ``score``, the log10 probability of its text.

        Trigrams are shuffled to their shards, which return a partial sum per document. Any number of tasks can
        memory-map the same shard, so requests for a hot shard are split across tasks.

        The first word uses the start of the text as its context, and a text without words scores only its end token.
        Duplicate rows get the same score. A model trained on no rows scores every text as 0.
        """
        folder = self.folder
        num_shards = self.shards
        smoothing = self.smoothing
        unigrams = self.vocabulary.unigrams

        def build_requests(batches: Batches) -> Iterator[ScoreRequests]:
            for chunk in portions(batches, "ids", CHUNK_BYTES):
                paths, offsets = _extract_trigrams(chunk["ids"])
                yield ScoreRequests(
                    paths, np.repeat(chunk["row"].to_numpy(), np.diff(offsets))
                )

        def score_requests(batches: Batches) -> Iterator[PartialScores]:
            for chunk in portions(batches, ScoreRequests.measured_by, CHUNK_BYTES):
                starts = find_run_starts(chunk["destination"].to_numpy())
                for start, stop in zip(starts, [*starts[1:], len(chunk)]):
                    trie = MappedTrie(
                        _get_shard_path(folder, chunk["destination"][start].as_py())
                    )
                    shard_requests = ScoreRequests.unpack(chunk[start:stop])
                    scores = _compute_log_probabilities(
                        shard_requests.paths, trie, unigrams.value, smoothing
                    )
                    yield PartialScores(
                        shard_requests.rows,
                        np.rint(scores / _SCORE_UNIT).astype(np.int64),
                    )

        num_groups = math.ceil(
            (encoded_df.agg(F.sum("n_tokens")).first()[0] or 1) / SHARD_TOKENS
        )
        requests = partition_records(
            encoded_df.select("row", "ids"), build_requests, ScoreRequests, num_shards
        )
        partial_scores = partition_records(
            shuffle_by_destination(requests), score_requests, PartialScores, num_groups
        )
        totals = map_groups(
            partial_scores, ["destination"], _sum_scores, "row bigint, score double"
        )
        return encoded_df.join(totals, "row").drop("row", "ids")


def _get_shard_path(folder: str, shard: int) -> str:
    return f"{folder}/{shard // 1000}/trie-{shard}"


def _extract_trigrams(packed_ids: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each token's trie path and the text offsets. The end token also serves as the start token."""
    words, offsets = varints.unpack(packed_ids)
    previous = np.roll(words, 1)
    second_previous = np.roll(previous, 1)
    second_previous[offsets[:-1]] = END
    return [previous, words, second_previous], offsets


def _salt_skewed_shards(counts_df: DataFrame, num_salts: int) -> DataFrame:
    """Salt the counts of skewed shards. An empty marker row at salt 0 defers the shard's write to the final merge."""
    salts = F.when(
        F.col("crowded"), F.array(F.lit(0), 1 + F.spark_partition_id() % num_salts)
    ).otherwise(F.lit([0]))
    is_marker = F.col("crowded") & (F.col("salt") == 0)
    payload_columns = {
        name: F.when(is_marker, F.lit(b"")).otherwise(F.col(name))
        for name in _PACKED_COUNTS
    }
    return counts_df.withColumn("salt", F.explode(salts)).withColumns(payload_columns)


def _merge_counts(batches: Batches) -> tuple[TrigramCounts, bool]:
    """Return a group's counts and whether its shard is skewed, re-aggregating whenever the buffer doubles in size."""
    parts, is_skewed = [], False
    for chunk in portions(batches, TrigramCounts.measured_by, CHUNK_BYTES):
        if parts and sum(len(part.counts) for part in parts) > 2 * len(parts[0].counts):
            parts = [TrigramCounts.joined(parts).summed()]
        parts.append(TrigramCounts.unpack(chunk))
        is_skewed |= chunk["crowded"].true_count > 0
    return TrigramCounts.joined(parts), is_skewed


def _write_shard(
    path: str, trigrams: TrigramCounts, unigrams: Unigrams, smoothing: Smoothing
) -> None:
    levels = list(build_levels(trigrams.paths))
    bigram_probs, backoff_weights = _compute_bigram_values(
        levels, trigrams.counts, unigrams, smoothing
    )
    trigram_values = _compute_trigram_values(
        levels, trigrams.counts, bigram_probs, unigrams, smoothing
    )
    values = {
        "bigram": bigram_probs,
        "backoff": backoff_weights,
        "trigram": trigram_values,
    }
    write_trie(
        path,
        levels,
        {name: np.log10(array, out=array) for name, array in values.items()},
    )


def _compute_bigram_values(
    levels: Sequence[Level],
    counts: np.ndarray,
    unigrams: Unigrams,
    smoothing: Smoothing,
) -> tuple[np.ndarray, np.ndarray]:
    """Return P(w | v) and the next token's backoff weight for each bigram v w."""
    contexts, bigrams, _ = levels
    context_counts = unigrams.count(contexts.words)
    word_counts = unigrams.count(bigrams.words)
    prior = smoothing.prior(context_counts)[bigrams.parents]
    context_counts = context_counts[bigrams.parents]
    bigram_counts = np.bincount(bigrams.reached, counts)
    bigram_probs = (bigram_counts + prior * unigrams.probability(word_counts)) / (
        context_counts + prior
    )
    prior = smoothing.prior(context_counts * word_counts / max(unigrams.tokens, 1))
    return bigram_probs, np.where(
        bigrams.words == END, 1, prior / (bigram_counts + prior)
    )


def _compute_trigram_values(
    levels: Sequence[Level],
    counts: np.ndarray,
    bigram_probs: np.ndarray,
    unigrams: Unigrams,
    smoothing: Smoothing,
) -> np.ndarray:
    """Return P(w | u v) for each trigram u v w, divided by the backoff weight already applied at u v.

    There is no u at the start of a text, so only the bigram probability is used there.
    """
    contexts, bigrams, trigrams = levels
    context_idx = bigrams.parents[trigrams.parents]
    context_probs = unigrams.count(contexts.words) / max(unigrams.tokens, 1)
    prior = smoothing.prior(context_probs[context_idx] * unigrams.count(trigrams.words))
    return (
        bigram_probs[trigrams.parents]
        + (contexts.words != END)[context_idx]
        * np.bincount(trigrams.reached, counts)
        / prior
    )


def _compute_log_probabilities(
    paths: Sequence[np.ndarray],
    trie: MappedTrie,
    unigrams: Unigrams,
    smoothing: Smoothing,
) -> np.ndarray:
    """Return each token's log10 score: the value of its longest matching n-gram plus the next token's backoff."""
    previous, words, _ = paths
    _, bigram_nodes, trigram_nodes = trie.walk(paths)
    scores = np.empty(len(words))
    unseen, bigram_hits, trigram_hits = map(
        np.flatnonzero,
        (
            bigram_nodes == NOT_FOUND,
            bigram_nodes != NOT_FOUND,
            trigram_nodes != NOT_FOUND,
        ),
    )

    context_counts = unigrams.count(previous[unseen])
    prior = smoothing.prior(context_counts)
    scores[unseen] = np.log10(
        prior
        * unigrams.probability(unigrams.count(words[unseen]))
        / (context_counts + prior)
    )
    scores[bigram_hits] = trie.values("bigram", bigram_nodes[bigram_hits])
    scores[trigram_hits] = trie.values("trigram", trigram_nodes[trigram_hits])
    scores[bigram_hits] += trie.values("backoff", bigram_nodes[bigram_hits])
    return scores


def _sum_scores(batches: Batches, _: int) -> Iterator[Columns]:
    """Sum partial scores per row, capped at 0 because quantisation could give a near-certain text a positive score."""
    scores = PartialScores.unpack(pa.concat_batches(list(batches)))
    row_ids, inverse_indices = np.unique(scores.rows, return_inverse=True)
    yield row_ids, np.minimum(
        np.bincount(inverse_indices, scores.sums) * _SCORE_UNIT, 0
    )
