"""Small test corpora and reference implementations of word splitting and tokenization."""

import os
import re
import string
from functools import cache

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakemill.sources.tables import create_literal_table

LONG_TEXT = " ".join(f"w{i * i % 5003}" for i in range(60_000)) + " last"

# Synthetic test data: null, empty, blank, very long and duplicate texts, plus null, extreme and duplicate IDs.
EDGE_CASE_DOCUMENTS = [
    (1, "The quick brown fox jumps over the lazy dog", "web"),
    (1, "The quick brown fox jumps over the lazy dog", "web"),
    (2, "the  QUICK\tbrown fox\r\njumps over the lazy dog ", "web"),
    (3, None, "web"),
    (4, "", "books"),
    (5, " \n\t\x0b\x0c ", None),
    (6, "one", "books"),
    (7, "two words", None),
    (8, "Größe ÄÖÜ naïve   東京 😀 a\x00b \x1c <|endoftext|> it's", "Ünï"),
    (9, LONG_TEXT, "books"),
    (10, "the same id with a first text in it", "web"),
    (10, "and quite another one under that number", "web"),
    (None, "a document that has lost its id somewhere", "web"),
    (-(2**63), "the lowest id of all", "empty"),
    (2**63 - 1, "the highest id of all", "Web"),
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row key draw copies passes target size place fingerprint content origin keeper root toxic by ids block "
    "sequence_id start count entry part parts vector _range _lookup_source"
).split()


def documents(spark, rows, num_partitions=3):
    """Build a (doc_id, text, source) DataFrame, adding every conflicting column and one with a dotted name."""
    df = create_literal_table(
        spark,
        [(*row, "web")[:3] for row in rows],
        "doc_id long, text string, source string",
    )
    return with_conflicting_columns(df).repartition(num_partitions)


def with_conflicting_columns(table):
    return table.withColumns(
        {
            name: F.lit(name)
            for name in (*CONFLICTING_COLUMN_NAMES, "a.b")
            if name not in table.columns
        }
    )


def words_of(text):
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def get_vocabulary_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name="byte_bpe_50k.json"):
    return Tokenizer.from_file(get_vocabulary_path(name))


@cache
def ids_of(text):
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, 0]
