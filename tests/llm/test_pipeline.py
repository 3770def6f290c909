from collections import Counter

import corpus_pipeline
from lakemill.llm import queries
from lakemill.sources.tables import read_table
from tests.helpers import collect_rows, collect_tuples, values
from tests.llm.corpus import documents, ids_of
from tests.llm.test_near_dedup import brute_force_groups
from tests.llm.test_packing import assert_gapless


def run_stages(spark, rows, data_dir, output_dir):
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, rows, data_dir).write.parquet(str(output_dir / name))
        rows = spark.read.parquet(str(output_dir / name))
        yield rows


def assert_fully_packed(segments, mixed_df):
    assert_gapless(segments, 1024)
    expected_counts = Counter()
    packed_counts = Counter()
    for doc_id, text in collect_tuples(mixed_df, "doc_id", "text"):
        expected_counts[doc_id] += len(ids_of(text))
    for segment in segments:
        packed_counts[segment["doc_id"]] += segment["length"]
    assert packed_counts == expected_counts


def test_each_stage_consumes_previous_stage_output(spark, sample_dir, tmp_path):
    corpus_df = read_table(spark, sample_dir, "documents")
    non_toxic_df, deduped_df, mixed_df, segments_df = run_stages(
        spark, corpus_df, sample_dir, tmp_path
    )
    assert (
        non_toxic_df.schema == deduped_df.schema == mixed_df.schema == corpus_df.schema
    )
    ratings_df = queries.toxicity_ratings(spark, sample_dir)
    assert values(non_toxic_df, "doc_id") == values(
        ratings_df.filter("NOT toxic"), "doc_id"
    )
    groups = brute_force_groups(collect_tuples(non_toxic_df, "doc_id", "text"))
    assert values(deduped_df, "doc_id") == sorted(
        {min_doc_id for *_, min_doc_id in groups}
    )
    row_counts = Counter(collect_tuples(mixed_df))
    assert (
        set(row_counts) < set(collect_tuples(deduped_df))
        and 1 < max(row_counts.values()) <= 3
    )
    assert_fully_packed(collect_rows(segments_df), mixed_df)
    assert_fully_packed(collect_rows(corpus_pipeline.run(spark, sample_dir)), mixed_df)


def test_pipeline_handles_edge_cases_and_preserves_extra_columns(
    spark, sample_dir, odd_documents, tmp_path
):
    df = documents(
        spark,
        [
            (id_ + 10**6 if id_ and 0 < id_ < 99 else id_, *rest)
            for id_, *rest in odd_documents
        ],
    )
    non_toxic_df, deduped_df, mixed_df, segments_df = run_stages(
        spark, df, sample_dir, tmp_path
    )
    assert non_toxic_df.columns == deduped_df.columns == mixed_df.columns == df.columns
    assert (non_toxic_df.count(), deduped_df.count()) == (
        (15, 11) if odd_documents else (0, 0)
    )
    assert_fully_packed(collect_rows(segments_df), mixed_df)
