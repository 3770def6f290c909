import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakemill.llm.tasks import portions
from lakemill.llm.tokenizing import Encoder
from lakemill.llm.words import tokenize_alphanumeric, tokenize_whitespace
from tests.llm.corpus import tokenizer, words_of

FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\u0085",
    "　",
    "\x1c",
    "'s",
    "The",
    "é",
    "7",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
        "".join
    ),
    max_size=6,
)


def unpack_words(words):
    vocabulary, indices = words.coded()
    flat_words = vocabulary.take(indices).to_pylist()
    return [
        flat_words[start:stop] for start, stop in zip(words.firsts, words.firsts[1:])
    ]


@settings(deadline=None)
@given(TEXTS)
def test_tokenize_whitespace_splits_on_ascii_whitespace(texts):
    sliced = pa.array(["skipped", *texts, None], pa.string())[1:]
    assert unpack_words(tokenize_whitespace(sliced)) == [*map(words_of, texts), []]


def test_tokenize_alphanumeric_extracts_unicode_letters_and_digits():
    words = tokenize_alphanumeric(pa.array(["“Größe”—ÜBER_all, v2.0!", "…"]))
    assert unpack_words(words) == [["größe", "über", "all", "v2", "0"], []]


@settings(deadline=None)
@given(st.lists(st.integers(0, 900), max_size=30), st.integers(1, 7))
def test_chunking_is_independent_of_input_batch_size(lengths, batch_size):
    table = pa.table(
        {"text": pa.array(["x" * length for length in lengths], pa.string())}
    )
    inputs = table.to_batches(batch_size), table.to_batches()
    actual, expected = (
        [chunk.to_pylist() for chunk in portions(batches, "text", 1000)]
        for batches in inputs
    )
    assert actual == expected and sum(actual, []) == table.to_pylist()
    assert all(sum(len(row["text"]) for row in chunk[:-1]) < 1000 for chunk in actual)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_cache_does_not_change_token_ids(name):
    encoder = Encoder(tokenizer(name).to_str(), remembered_words=20)

    @settings(deadline=None, max_examples=400)
    @given(TEXTS)
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer(name).encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
        ] == expected

    assert_matches_tokenizer()
