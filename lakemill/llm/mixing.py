"""Mix data sources to target weights with a cap on epochs per source. No Python runs on the executors."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemill.operators.joins import lookup
from lakemill.operators.ordering import running_total, top_per_group
from lakemill.sources.scratch import materialize

# Adds a ``weight`` column to a DataFrame with one row per source and the columns ``source`` and ``source_size``.
WeightingStrategy = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Number of candidate documents considered for filling the last few words of a source's target.
_TOP_UP_CANDIDATES = 64


def weight_by_name(
    weights: Mapping[str | None, float], otherwise: float = 0.0
) -> WeightingStrategy:
    """Return a strategy that looks up weights by source name, defaulting to ``otherwise``."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(float(otherwise)))
    )


def weight_round_robin(weights: Sequence[float]) -> WeightingStrategy:
    """Return a strategy that assigns ``weights`` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        with_ones = sources.withColumn("one", F.lit(1))
        numbered = running_total(
            with_ones, ["one"], [F.asc_nulls_last("source")], "one", "place"
        )
        index = ((F.col("place") - 1) % len(weights)).cast("int")
        return numbered.select(
            *sources.columns,
            F.get(F.lit(list(map(float, weights))), index).alias("weight"),
        )

    return assign_weights


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan that determines the number of copies of each document in a corpus.

    ``sources`` has one row per source: ``source_size``, ``weight``, ``target`` and the full epoch count ``passes``.
    A document gets one extra copy if its seeded sample key is below the source's ``cut`` or listed in ``closing``.
    """

    documents: DataFrame
    sizes: DataFrame
    sources: DataFrame
    seed: int

    def report(self) -> DataFrame:
        """Return one row per document with its ``size``, source size and ``target``, words ``taken`` and ``copies``."""
        sampled_words = (F.col("size") * F.col("copies")).alias("taken")
        with_copies = self._with_copies(self.sizes)
        return with_copies.select(
            "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
        )

    def rows(self) -> DataFrame:
        """Return the sampled documents with all their columns, one row per copy."""
        keyed_df = self.documents.select(
            F.struct("*").alias("row"), *_source_and_sample_key(self.seed)
        )
        repeats = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
        return self._with_copies(keyed_df).select("row", repeats).select("row.*")

    def _with_copies(self, keyed_df: DataFrame) -> DataFrame:
        sample_key = F.col("draw")
        extra_copy = F.when(
            (sample_key < F.col("cut")) | F.array_contains("closing", sample_key), 1
        ).otherwise(0)
        joined_df = lookup(keyed_df, self.sources, ["source"], match_nulls=True)
        return joined_df.withColumn("copies", F.col("passes") + extra_copy)


def mix_sources(
    documents: DataFrame,
    weighting: WeightingStrategy,
    *,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus word count, allocated to each ``source`` by weight.

    Each source is capped at ``max_epochs`` times its word count, and any excess is redistributed to the others by
    weight. A target is met with full epochs followed by documents in seeded random order. If the last document is
    too long, later shorter ones fill the gap, so the result is within half a document of the target. Only sizes
    are shuffled, using range partitioning, so neither the size nor the number of sources is limited.

    A null source is its own group. Null or empty text has size 0. A source with no words or no positive weight
    contributes nothing. Rows with the same id and text share a sample key and count as one larger document. If
    the sources cannot reach the total together, each contributes its maximum.
    """
    if share < 0 or max_epochs <= 0:
        raise ValueError(
            "The share must not be negative, and max_epochs must be positive"
        )
    size = F.regexp_count(
        F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(_WORD_PATTERN)
    ).cast("bigint")
    sizes = documents.select(
        F.col("doc_id").cast("bigint"),
        size.alias("size"),
        *_source_and_sample_key(seed),
    )
    sizes = materialize(sizes, "sizes")
    source_sizes = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sources"
    )
    targets = _allocate_capped_targets(
        materialize(weighting(source_sizes), "weights"), share, max_epochs
    )
    epochs = targets.withColumn(
        "passes", F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    )
    sources = lookup(
        epochs, _plan_partial_epochs(sizes, epochs), ["source"], match_nulls=True
    )
    return MixPlan(
        documents, sizes, materialize(sources.hint("rebalance"), "mix"), seed
    )


def _source_and_sample_key(seed: int) -> tuple[Column, Column]:
    return F.col("source").cast("string"), F.xxhash64(
        F.lit(seed), "doc_id", "text"
    ).alias("draw")


def _allocate_capped_targets(
    sources: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit of weight until no more sources hit their cap."""
    weight = F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = weight * scale > cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.zeroifnull(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_scale = (
            (share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn("target", F.least(weight * scale, cap))
        scale = next_scale


def _plan_partial_epochs(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute each source's cutoff (``cut``) and top-up keys (``closing``) for the remainder after full epochs."""
    remainder = (F.col("target") - F.col("passes") * F.col("source_size")).alias(
        "left_open"
    )
    # Candidates are within this many words of the cutoff, so a large source's other range partitions emit none.
    lookaheads = sizes.groupBy("source").agg(
        (F.max("size") + F.avg("size") * _TOP_UP_CANDIDATES).alias("reach")
    )
    remainders = lookup(
        sources.select("source", remainder), lookaheads, ["source"], match_nulls=True
    )
    sizes_by_key = sizes.groupBy("source", "draw").agg(F.sum("size").alias("size"))
    cumulative = running_total(sizes_by_key, ["source"], ["draw"], "size", "so_far")
    joined_df = lookup(
        cumulative,
        materialize(remainders.hint("rebalance"), "needs"),
        ["source"],
        match_nulls=True,
    )
    near_cutoff = joined_df.filter(
        "so_far >= left_open AND so_far - size <= left_open + reach"
    )
    candidates = top_per_group(
        near_cutoff, ["source"], ["draw"], _TOP_UP_CANDIDATES, "place"
    )
    gaps = candidates.groupBy("source").agg(
        F.min("draw").alias("cut"),
        F.max(F.col("left_open") - (F.col("so_far") - F.col("size"))).alias("gap"),
        F.sort_array(F.collect_list(F.struct("draw", "size"))).alias("candidates"),
    )
    return gaps.select(
        "source",
        "cut",
        _select_top_up_samples(F.col("candidates"), F.col("gap")).alias("closing"),
    )


def _select_top_up_samples(candidates: Column, gap: Column) -> Column:
    """Greedily fill ``gap`` and return the sample keys of the closest selection found, which may overshoot."""

    def make_selection(sample_keys: Column, remaining: Column) -> Column:
        return F.struct(sample_keys.alias("draws"), remaining.alias("rest"))

    def make_state(greedy: Column, best: Column) -> Column:
        return F.struct(greedy.alias("fitting"), best.alias("nearest"))

    def merge_candidate(acc: Column, candidate: Column) -> Column:
        greedy, best = acc["fitting"], acc["nearest"]
        remaining = greedy["rest"] - candidate["size"]
        extended = make_selection(
            F.array_append(greedy["draws"], candidate["draw"]), remaining
        )
        is_closer = F.abs(remaining) < F.abs(best["rest"])
        return make_state(
            F.when(remaining >= 0, extended).otherwise(greedy),
            F.when(is_closer, extended).otherwise(best),
        )

    empty_selection = make_selection(F.array().cast("array<bigint>"), gap)
    return F.aggregate(
        candidates, make_state(empty_selection, empty_selection), merge_candidate
    )["nearest"]["draws"]
