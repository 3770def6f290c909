import math
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lakemill.llm import queries
from lakemill.llm.packing import (
    AttentionCost,
    assign_segments,
    pack_documents,
    build_segment_report,
)
from lakemill.sources.tables import read_table
from tests.helpers import get_physical_plan, collect_rows, collect_tuples
from tests.llm.corpus import documents, ids_of
from tests.models.values import group_rows

COST = AttentionCost(1, 1 / 16)


def assert_gapless(segments, capacity):
    for sequence in group_rows(segments, "sequence_id").values():
        offsets, lengths = zip(
            *sorted((segment["offset"], segment["length"]) for segment in sequence)
        )
        assert (
            offsets == tuple(accumulate(lengths, initial=0))[:-1]
            and sum(lengths) <= capacity
        )


def reference_assignment(lengths, capacity, slack):
    """Pack documents shorter than a sequence by brute force, scanning all sequences for each segment."""
    sequences = [[] for _ in range(math.ceil(sum(lengths) * (1 + slack) / capacity))]
    pending = [(-length, doc_index, 0) for doc_index, length in enumerate(lengths)]
    plan = []
    while pending:
        neg_length, doc_index, start = pending.pop(pending.index(min(pending)))
        segment_length = min(-neg_length, capacity - min(map(sum, sequences)))
        candidates = [
            index
            for index, sequence in enumerate(sequences)
            if sum(sequence) + segment_length <= capacity
        ]
        best = min(candidates, key=lambda index: sum(map(COST.of, sequences[index])))
        sequences[best].append(segment_length)
        plan.append([best, doc_index, start, segment_length])
        pending += [
            (neg_length + segment_length, doc_index, start + segment_length)
        ] * (segment_length < -neg_length)
    return sorted(plan)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 31), max_size=40), st.sampled_from([0, 0.01, 0.3]))
def test_assigns_segments_to_lowest_cost_sequence_with_capacity(lengths, slack):
    assert assign_segments(lengths, 32, COST, slack).tolist() == reference_assignment(
        lengths, 32, slack
    )


def test_padding_stays_small_when_no_two_documents_fit_together():
    plan = assign_segments([600] * 1000, 1024, AttentionCost(), 0.01)
    assert plan[:, 3].sum() == 600_000 > 0.985 * 1024 * len(set(plan[:, 0]))


def test_packs_full_sample_with_low_padding_and_no_shuffle(
    spark, sample_dir, sample_documents
):
    packed_df = queries.packed_pieces(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(packed_df)
    segments = collect_rows(packed_df)
    assert_gapless(segments, 1024)
    segments_by_doc = group_rows(segments, "doc_id")
    for doc_id, text, _ in sample_documents:
        ids, offset = ids_of(text), 0
        for segment in sorted(
            segments_by_doc[doc_id,], key=lambda segment: segment["start"]
        ):
            expected = (
                offset,
                zlib.crc32(np.array(ids[offset : offset + segment["length"]], "<u4")),
                len(ids),
            )
            assert (
                segment["start"],
                segment["ids_crc32"],
                segment["doc_tokens"],
            ) == expected
            offset += segment["length"]
        assert offset == len(ids)
    assert sum(segment["length"] for segment in segments) > 0.99 * 1024 * len(
        group_rows(segments, "sequence_id")
    )


def test_packs_each_token_of_edge_case_documents_exactly_once(
    spark, odd_documents, tokenization
):
    sequences_df = pack_documents(
        documents(spark, odd_documents), tokenization, 16, pool_text_bytes=500
    )
    assert all(len(ids) == 16 * 4 for (ids,) in collect_tuples(sequences_df, "ids"))
    segments = collect_rows(build_segment_report(sequences_df))
    assert_gapless(segments, 16)
    assert len(group_rows(segments, "doc_row")) == len(odd_documents)
    unpacked = (
        (row, enumerate(np.frombuffer(row["ids"], "<u4").tolist(), row["start"]))
        for row in segments
    )
    expected = Counter(
        (doc_id, *token)
        for doc_id, text, _ in odd_documents
        for token in enumerate(ids_of(text))
    )
    assert (
        Counter((row["doc_id"], *token) for row, tokens in unpacked for token in tokens)
        == expected
    )


def test_packing_is_independent_of_row_order_within_partition(
    spark, sample_dir, tokenization
):
    documents_df = read_table(spark, sample_dir, "documents").coalesce(1)
    input_dfs = documents_df, documents_df.sort("text").coalesce(1)
    baseline_df, reordered_df = (
        pack_documents(df, tokenization, pool_text_bytes=99_000) for df in input_dfs
    )
    assert collect_rows(baseline_df) == collect_rows(reordered_df)
