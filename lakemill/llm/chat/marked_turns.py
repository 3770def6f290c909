"""Rendering and parsing for ChatML, which wraps each turn in ``<|im_start|>`` and ``<|im_end|>``."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame

from lakemill.llm.chat.syntax import unescape_line, unescape_markers
from lakemill.llm.chat.template import Template
from lakemill.llm.tasks import Batches, Columns, map_batches

CHATML_SOURCE = r"""
{%- set start = '<|im_start|>' -%}
{%- set end = '<|im_end|>' -%}
{%- for message in messages -%}
    {{ start ~ message.role | escape_line ~ '\n' }}
    {%- if message.role == 'assistant' -%}
        {% generation %}{{ message.content | escape_markers }}{{ end if learn_to_stop }}{% endgeneration %}
        {{- end if not learn_to_stop }}
    {%- else -%}
        {{ message.content | escape_markers ~ end }}
    {%- endif -%}
    {{ '\n' }}
{%- endfor -%}
{{ start ~ 'assistant\n' if add_generation_prompt -}}
"""

_TURN_PATTERN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_DIGESTS_PER_BATCH = 4096
_DIGEST_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def build_chatml_template(
    *, learn_to_stop: bool = False, add_generation_prompt: bool = False
) -> Template:
    """Build the ChatML template. Roles and content are losslessly escaped to prevent special token injection.

    Loss is computed on assistant content and, if ``learn_to_stop`` is set, on the end-of-turn token that follows it.
    """
    return Template(
        CHATML_SOURCE,
        learn_to_stop=learn_to_stop,
        add_generation_prompt=add_generation_prompt,
    )


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse a rendered conversation into ``(role, content)`` pairs."""
    return [
        (unescape_line(role), unescape_markers(content))
        for role, content in _TURN_PATTERN.findall(text)
    ]


def compute_conversation_digests(df: DataFrame) -> DataFrame:
    """Compute counts and checksums of formatted conversations for reconciliation against the source.

    For each ``conv_id``, returns ``n_turns``, the SHA-256 of all newline-terminated roles and contents, the length
    and SHA-256 of the unescaped text in the loss spans, and ``formatted_chars``. Hashing is order-dependent, so the
    parts of a long conversation are shuffled to one partition, sorted and hashed incrementally.
    """

    def digest_batches(batches: Batches) -> Iterator[Columns]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        digests = (
            (conv_id, *_compute_digest(parts))
            for conv_id, parts in groupby(rows, itemgetter("conv_id"))
        )
        while digest_batch := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield [list(column) for column in zip(*digest_batch)]

    sorted_df = (
        df.filter("parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    schema = f"{df.select('conv_id').schema.toDDL()}, {_DIGEST_SCHEMA}"
    single_part_df, multi_part_df = (
        map_batches(parts_df, digest_batches, schema)
        for parts_df in (df.filter("parts = 1"), sorted_df)
    )
    return single_part_df.union(multi_part_df)


def _compute_digest(parts: Iterable[dict]) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, content in parse_turns(part["text"]):
            turns_hash.update(f"{role}\n{content}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = unescape_markers(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
