"""Build training sequences from raw documents: toxicity filtering, near-deduplication, source mixing and packing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemill.llm import stages
from lakemill.sources.scratch import materialize
from lakemill.sources.tables import read_table

STAGES = [
    ("toxicity", stages.remove_toxic),
    ("near_dedup", stages.remove_near_duplicates),
    ("mixing", stages.mix),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return one row per segment of the packed sequences.

    Each stage's output is materialized as Parquet in shared storage, so losing an executor only requires
    recomputing some tasks of a single stage.
    """
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir), name)
    return df
