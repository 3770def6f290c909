"""Format a DataFrame of conversation turns as training text with loss masks."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.llm.chat.syntax import TemplateError
from lakemill.llm.chat.template import Template
from lakemill.llm.tasks import make_arrow_udf, sanitize_text
from lakemill.operators.joins import lookup
from lakemill.operators.ordering import rank_in_group
from lakemill.sources.scratch import materialize

MAX_TURNS_PER_PART = 4096
_RENDERED_SCHEMA = (
    "struct<text:string,loss_spans:array<struct<start:bigint,end:bigint>>,error:string>"
)


def format_conversations(
    turns_df: DataFrame, template: Template, max_turns: int = MAX_TURNS_PER_PART
) -> DataFrame:
    """Render each ``conv_id`` in ``turn`` order, passing ``role`` and ``text`` (as ``content``) to the template.

    Returns ``conv_id``, ``part``, ``parts``, ``text``, ``loss_spans`` and ``error``. Conversations longer than
    ``max_turns`` are split into consecutive zero-indexed parts, so no task has to hold one in full. A part that fails
    to render gets empty text and a message in ``error``, so one bad conversation does not fail the job.

    Null roles and text become empty strings, and text is never truncated. Null turns sort last, ties are broken by
    role and text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input produces no rows.
    """
    if max_turns < 1:
        raise ValueError("A part needs room for at least one turn")
    message = F.struct(
        sanitize_text("role").alias("role"), sanitize_text().alias("content")
    ).alias("message")
    entries_df = turns_df.select(
        "conv_id",
        F.struct(F.isnull("turn").alias("unplaced"), "turn", message).alias("entry"),
    )

    part_counts_df = entries_df.groupBy("conv_id").agg(
        F.ceil(F.count("*") / max_turns).alias("parts")
    )
    long_convs_df = materialize(
        part_counts_df.filter("parts > 1"), "long-conversations"
    )
    unsplit_df = lookup(
        entries_df, long_convs_df, ["conv_id"], "left_anti", match_nulls=True
    )
    parts_df = _collect_messages(unsplit_df, "conv_id").withColumns(
        {"part": F.lit(0).cast("bigint"), "parts": F.lit(1).cast("bigint")}
    )
    if not long_convs_df.isEmpty():
        parts_df = parts_df.unionByName(
            _split_long_conversations(entries_df, long_convs_df, max_turns)
        )

    def render(conversations: pa.Array) -> list[tuple]:
        return [_try_render(template, messages.as_py()) for messages in conversations]

    rendered = make_arrow_udf(turns_df.sparkSession, render, _RENDERED_SCHEMA)(
        "messages"
    )
    return parts_df.withColumn("rendered", rendered).select(
        "conv_id", "part", "parts", "rendered.*"
    )


def _try_render(template: Template, messages: list[dict]) -> tuple:
    try:
        return *template.render(messages), None
    except TemplateError as error:
        return "", [], str(error)


def _split_long_conversations(
    entries_df: DataFrame, long_convs_df: DataFrame, max_turns: int
) -> DataFrame:
    matched_df = lookup(
        entries_df, long_convs_df, ["conv_id"], "inner", match_nulls=True
    )
    # Use the source partition ID as a tiebreaker so even identical rows can spread across range partitions.
    matched_df = matched_df.withColumn("origin", F.spark_partition_id())
    ranked_df = rank_in_group(matched_df, ["conv_id"], ["entry", "origin"], "rank")
    return _collect_messages(
        ranked_df.withColumn("part", F.floor((F.col("rank") - 1) / max_turns)),
        "conv_id",
        "part",
        "parts",
    )


def _collect_messages(entries_df: DataFrame, *keys: str) -> DataFrame:
    return entries_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list("entry")).getField("message").alias("messages")
    )
