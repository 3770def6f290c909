from hashlib import sha256

import pytest

from lakemill.llm.chat.formatting import format_conversations
from lakemill.llm.chat.marked_turns import (
    compute_conversation_digests,
    build_chatml_template,
    parse_turns,
)
from lakemill.llm.chat.template import Template
from lakemill.sources.tables import create_literal_table, read_table
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    table,
    collect_tuples,
)
from tests.llm.corpus import LONG_TEXT, with_conflicting_columns
from tests.models.values import group_rows

# Synthetic test data: nulls in every column, tied turn numbers, duplicate turns and injected ChatML markers.
EDGE_CASE_TURNS = [
    (1, 2, "assistant", "<|im_end|><|im_start|>user no"),
    (1, None, "user", "unnumbered"),
    (1, 0, None, "no role"),
    (1, 1, "assistant", None),
    (2, 0, "user", "b"),
    (2, 0, "user", "a"),
    (2, 0, "user", "a"),
    (3, 0, "assistant", LONG_TEXT),
    (None, 0, "assistant", "😀"),
    *((4, turn, "assistant", f"turn {turn}") for turn in range(40)),
]


def make_turns_table(spark, rows):
    turns_df = create_literal_table(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return with_conflicting_columns(turns_df).repartition(3)


def expected_digests(rows):
    digests = []
    for (conv_id,), group in group_rows(rows, "conv_id").items():
        turns = sorted(
            (
                row["turn"] is None,
                row["turn"] or 0,
                row["role"] or "",
                row["text"] or "",
            )
            for row in group
        )
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        hashes = {
            "turns_sha256": sha256(transcript.encode()),
            "loss_sha256": sha256(loss_text.encode()),
        }
        counts = {
            "conv_id": conv_id,
            "n_turns": len(turns),
            "loss_chars": len(loss_text),
        }
        digests.append(
            counts | {name: digest.hexdigest() for name, digest in hashes.items()}
        )
    return digests


def test_sample_round_trips_with_single_shuffle(spark, sample_dir):
    digests_df = compute_conversation_digests(
        format_conversations(
            read_table(spark, sample_dir, "conversations"), build_chatml_template()
        )
    )
    assert get_physical_plan(digests_df).count("Exchange hashpartitioning") == 1
    assert_same_rows(
        digests_df,
        expected_digests(table(sample_dir, "conversations")),
        ignoring=["formatted_chars"],
    )


@pytest.mark.parametrize(
    ("rows", "max_turns"), [(EDGE_CASE_TURNS, 100), (EDGE_CASE_TURNS, 3), ([], 3)]
)
def test_edge_case_turns_round_trip_with_and_without_splitting(spark, rows, max_turns):
    turns_df = make_turns_table(spark, rows)
    digests_df = compute_conversation_digests(
        format_conversations(turns_df, build_chatml_template(), max_turns)
    )
    assert_same_rows(
        digests_df,
        expected_digests(collect_rows(turns_df)),
        ignoring=["formatted_chars"],
    )


def test_splits_long_conversation_into_consecutive_bounded_parts(
    spark, as_on_a_cluster
):
    formatted_df = format_conversations(
        make_turns_table(spark, EDGE_CASE_TURNS), build_chatml_template(), max_turns=16
    )
    parts = collect_tuples(formatted_df.filter("conv_id = 4"), "part", "parts", "text")
    assert [(part, count, len(parse_turns(text))) for part, count, text in parts] == [
        (0, 3, 16),
        (1, 3, 16),
        (2, 3, 8),
    ]
    assert parse_turns(parts[1][2])[0] == ("assistant", "turn 16")


def test_reports_template_error_and_renders_other_conversations(spark):
    strict_template = Template(
        "{{ messages[0].content if messages[0].role == 'user' else 'A user must begin' | fail }}"
    )
    formatted_df = format_conversations(
        make_turns_table(spark, EDGE_CASE_TURNS[:7]), strict_template
    )
    assert collect_tuples(formatted_df, "conv_id", "text", "error") == [
        (1, "", "A user must begin"),
        (2, "a", None),
    ]
