"""Predefined queries that run the operators over the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.llm import stages
from lakemill.llm.licenses.scan import scan_licenses
from lakemill.llm.lm.model import TrigramModel
from lakemill.llm.lm.vocabulary import Vocabulary
from lakemill.llm.search.pivot_index import PivotIndex, to_fixed_point
from lakemill.llm.simhash.bits import as_hex
from lakemill.llm.simhash.near_dedup import find_near_duplicate_groups
from lakemill.llm.token_files import read_token_documents, write_token_files
from lakemill.llm.tokenizing import TokenizerConfig
from lakemill.llm.toxicity.chain import THRESHOLD
from lakemill.sources.scratch import new_scratch_path
from lakemill.sources.tables import read_table

FIXED_POINT_SCALE = 256
QUERY_SPACING = 50
NEIGHBOURS = 5

# DuckDB SQL equivalent of nearest_vectors.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT asking.vec_id AS query_id, stored.vec_id, list_dot_product(asking.vector, stored.vector)::BIGINT AS score
    FROM vectors AS asking JOIN vectors AS stored ON asking.vec_id <> stored.vec_id WHERE asking.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 50, return the top five others by fixed-point inner product."""
    vector = to_fixed_point(F.col("embedding"), FIXED_POINT_SCALE).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return PivotIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % QUERY_SPACING == 0), NEIGHBOURS
    )


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's position and the CRC-32 of its ids."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        _read_documents(spark, data_dir),
        output_dir,
        TokenizerConfig.load(spark),
        stages.SEQUENCE_LENGTH,
    )
    return read_token_documents(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per license text or notice in each document, or one row with null match columns if it has none."""
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id", F.inline_outer("matches")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    return find_near_duplicate_groups(_read_documents(spark, data_dir)).withColumn(
        "fingerprint", as_hex("fingerprint")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a trigram model and its unigram base model, both trained on a 6/7 split."""
    documents = _read_documents(spark, data_dir)
    model_dir = new_scratch_path(spark, "language-model")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    vocabulary = Vocabulary.learn(
        documents.filter(~held_out), f"{model_dir}/vocabulary"
    )
    encoded = vocabulary.encode(documents)
    scores = TrigramModel.train(
        vocabulary, encoded.filter(~held_out), f"{model_dir}/trigrams"
    ).score(encoded)
    train_tokens = (
        F.lit(vocabulary.unigrams.value.tokens).cast("bigint").alias("train_tokens")
    )
    count_columns = "n_tokens", "n_known", train_tokens
    return scores.select(
        "doc_id", held_out.alias("held_out"), *count_columns, "base_score", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens and return the position of each segment."""
    return stages.pack(spark, _read_documents(spark, data_dir), data_dir).drop(
        "doc_row", "ids"
    )


def toxicity_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``toxic`` flag and its probability for each category in the classifier chain."""
    documents = _read_documents(spark, data_dir)
    ratings = stages.train_toxicity_chain(
        documents, read_table(spark, data_dir, "labels")
    ).rate(documents)
    probabilities = (
        F.col(category).alias(f"{category}_probability")
        for category in ("toxic", "low_quality")
    )
    return ratings.select(
        "doc_id", (F.col("toxic") > THRESHOLD).alias("toxic"), *probabilities
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix with round-robin source weights of 1, 2 and 3."""
    return stages.plan_standard_mix(_read_documents(spark, data_dir)).report()


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
