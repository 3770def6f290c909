"""Build a corpus vocabulary with word counts and ids, and encode documents as lists of those ids."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.llm.lm import varints
from lakemill.llm.ragged import to_list_array
from lakemill.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_cogroups,
    portions,
    select_texts,
)
from lakemill.llm.words import tokenize_whitespace
from lakemill.operators.ordering import number_rows
from lakemill.sources.scratch import (
    freeing_shuffle_space,
    materialize,
    materialized_meanwhile,
)

UNKNOWN, END = 0, 1
BLOCK_TEXT_BYTES = 12 << 20
# Words are never empty, so the empty string is safe to use as the end-of-text token.
_END_TOKEN = ""
_BLOCK_SCHEMA = (
    "block bigint, doc_ids array<bigint>, tokens array<binary>, words array<string>"
)
_ENCODED_SCHEMA = "row bigint, doc_id bigint, n_tokens bigint, n_known bigint, base_score double, ids binary"


@dataclass(frozen=True)
class Unigrams:
    """Run-length encoded unigram counts: ``first_ids`` starts each run of ids that share an entry in ``counts``.

    Ids are assigned by descending count, and n tokens have at most sqrt(2 n) distinct counts. The table is therefore
    small enough to broadcast: at most a few million entries for tens of trillions of tokens.
    """

    first_ids: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int

    def count(self, ids: np.ndarray) -> np.ndarray:
        """Return the corpus count of each id."""
        return self.counts[np.searchsorted(self.first_ids, ids, side="right") - 1]

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """Return add-one smoothed probabilities for ``counts``. All unknown words share one vocabulary entry."""
        return (counts + 1) / (self.tokens + self.distinct + 1)


@dataclass(frozen=True)
class Vocabulary:
    """A table of every ``word`` with its ``count`` and ``id``.

    Text is split on ASCII whitespace and A-Z are lowercased. An end token is appended to each text, so a null,
    empty or blank text consists of that token only.
    """

    words: DataFrame
    unigrams: Broadcast[Unigrams]

    @classmethod
    def learn(
        cls, documents: DataFrame, path: str, block_text_bytes: int = BLOCK_TEXT_BYTES
    ) -> Vocabulary:
        """Count the tokens in all rows and write the vocabulary to a new directory. Count ties are ordered by word."""

        def count_words(batches: Batches) -> Iterator[Columns]:
            for block in portions(batches, "text", block_text_bytes):
                words, indices, _ = _tokenize(block["text"])
                yield words, np.bincount(indices)

        partial_counts = map_batches(
            select_texts(documents), count_words, "word string, count bigint"
        )
        word_counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        with freeing_shuffle_space(documents.sparkSession):
            sort_key = F.when(
                F.col("word") != _END_TOKEN, F.col("count")
            ).desc_nulls_first()
            number_rows(word_counts, [sort_key, "word"], "id").write.parquet(path)
        return cls.load(documents.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Load a vocabulary written by ``learn``."""
        words = spark.read.parquet(path)
        runs = words.groupBy("count", F.col("id") == END).agg(
            F.min("id").alias("first"), F.count("*")
        )
        counts, _, first_ids, sizes = (
            column.to_numpy() for column in runs.toArrow().sort_by("first").columns
        )
        unigrams = Unigrams(
            np.append(UNKNOWN, first_ids),
            np.append(0.0, counts),
            int(counts @ sizes),
            int(sizes.sum()),
        )
        return cls(words, spark.sparkContext.broadcast(unigrams))

    def encode(
        self, documents: DataFrame, block_text_bytes: int = BLOCK_TEXT_BYTES
    ) -> DataFrame:
        """Encode each row as ``doc_id``, a unique ``row`` id and packed ``ids``, materialized in scratch storage.

        Also returns ``n_tokens``, the in-vocabulary count ``n_known`` and the add-one log10 probability ``base_score``.
        Words are deduplicated per block of documents before the vocabulary join, so frequent words do not cause skew.
        """
        unigrams = self.unigrams

        def tokenize_blocks(batches: Batches) -> Iterator[Columns]:
            for block in portions(batches, "text", block_text_bytes):
                words, indices, offsets = _tokenize(block["text"])
                arrays = (
                    block["doc_id"],
                    varints.pack(indices, offsets),
                    words.cast(pa.string()),
                )
                yield block["row"][:1], *(
                    to_list_array(values, [0, len(values)]) for values in arrays
                )

        def encode_group(block: pa.Table, matches: pa.Table) -> Columns:
            return _encode_block(block, matches, unigrams.value)

        numbered = select_texts(documents).withColumn(
            "row", F.monotonically_increasing_id()
        )
        with (
            freeing_shuffle_space(documents.sparkSession),
            materialized_meanwhile(
                map_batches(numbered, tokenize_blocks, _BLOCK_SCHEMA), "blocks"
            ) as blocks,
        ):
            block_words = blocks.select(
                "block", F.posexplode("words").alias("place", "word")
            )
            matches = block_words.join(self.words, "word").select(
                "block", "place", "id"
            )
            return materialize(
                map_cogroups(
                    blocks.drop("words"),
                    matches,
                    "block",
                    encode_group,
                    _ENCODED_SCHEMA,
                ),
                "encoded",
            )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize and dictionary-encode texts. Return the dictionary, the token indices and the per-text offsets."""
    words = tokenize_whitespace(texts)
    dictionary, indices = words.coded()
    dictionary = pa.concat_arrays([pa.array([_END_TOKEN], dictionary.type), dictionary])
    return (
        dictionary,
        np.insert(indices + 1, words.firsts[1:], 0),
        words.firsts + np.arange(len(words.firsts)),
    )


def _encode_block(block: pa.Table, matches: pa.Table, unigrams: Unigrams) -> Columns:
    indices, offsets = varints.unpack(block["tokens"][0].values)
    ids = np.full(indices.max() + 1, UNKNOWN)
    ids[matches["place"].to_numpy()] = matches["id"].to_numpy()
    counts = unigrams.count(ids)
    return (
        block["block"][0].as_py() + np.arange(len(offsets) - 1),
        block["doc_ids"][0].values,
        np.diff(offsets),
        np.add.reduceat((counts > 0)[indices], offsets[:-1], dtype=np.int64),
        np.add.reduceat(np.log10(unigrams.probability(counts))[indices], offsets[:-1]),
        varints.pack(ids[indices], offsets),
    )
