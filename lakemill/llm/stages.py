"""Pipeline stages that turn a raw corpus into training sequences, using default settings.

Each stage takes the Spark session, the previous stage's output, and the data directory for any other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.llm.mixing import MixPlan, mix_sources, weight_round_robin
from lakemill.llm.packing import pack_documents, build_segment_report
from lakemill.llm.simhash.near_dedup import drop_near_duplicates
from lakemill.llm.tokenizing import TokenizerConfig
from lakemill.llm.toxicity.chain import ClassifierChain
from lakemill.sources.tables import read_table

SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
SEQUENCE_LENGTH = 1024


def remove_toxic(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose toxicity probability exceeds 0.5, using the model from ``train_toxicity_chain``."""
    return train_toxicity_chain(
        documents, read_table(spark, data_dir, "labels")
    ).drop_flagged(documents, "toxic")


def remove_near_duplicates(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group, using 3-word shingles and a maximum Hamming distance of 3."""
    return drop_near_duplicates(documents)


def mix(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents according to ``plan_standard_mix``. Repeated documents keep their original id."""
    return plan_standard_mix(documents).rows()


def pack(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return one row per segment, with its position and ids."""
    return build_segment_report(
        pack_documents(documents, TokenizerConfig.load(spark), SEQUENCE_LENGTH)
    )


def train_toxicity_chain(documents: DataFrame, labels: DataFrame) -> ClassifierChain:
    """Train a chain that predicts ``low_quality`` and then ``toxic``, using the ``quality`` and ``toxic`` labels."""
    targets = labels.select(
        "doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic"
    )
    return ClassifierChain.train(documents, targets, ("low_quality", "toxic"))


def plan_standard_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix that targets the input's total word count, assigning ``SOURCE_WEIGHTS`` to sources round-robin."""
    return mix_sources(
        documents, weight_round_robin(SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS
    )
