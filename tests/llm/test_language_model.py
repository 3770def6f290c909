import math
import zlib
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakemill.llm import queries
from lakemill.llm.lm import parcels, varints
from lakemill.llm.lm.elias_fano import EliasFano
from lakemill.llm.lm.model import Smoothing, TrigramModel
from lakemill.llm.lm.trie import NOT_FOUND, MappedTrie, build_levels, write_trie
from lakemill.llm.lm.vocabulary import Vocabulary
from tests.helpers import collect_rows, collect_tuples, values
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, words_of

END_TOKEN = ""
NUMBERS = st.integers(0, 40) | st.integers(0, 2**20) | st.integers(0, 2**62)
PATHS = st.lists(
    st.tuples(*[st.integers(0, 4) | st.integers(0, 2**34)] * 3), max_size=30
)


class ReferenceModel:
    """Dictionary-based reference implementation of the trigram model, without quantisation."""

    def __init__(self, texts):
        trigrams = [trigram for text in texts for trigram in self.trigrams(text)]
        self.counts = Counter(
            trigram[start:] for trigram in trigrams for start in range(3)
        )
        self.tokens = len(trigrams)
        self.distinct = len({word for *_, word in trigrams})

    @staticmethod
    def trigrams(text):
        tokens = [END_TOKEN, END_TOKEN, *words_of(text), END_TOKEN]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def base(self, word):
        return (self.counts[word,] + 1) / (self.tokens + self.distinct + 1)

    def probability(self, u, v, w):
        counts = self.counts
        prior = Smoothing().prior(self.counts[v,])
        bigram_prob = (counts[v, w] + prior * self.base(w)) / (counts[v,] + prior)
        prior = Smoothing().prior(counts[u,] * counts[v,] / max(self.tokens, 1))
        return (
            bigram_prob
            if v == END_TOKEN
            else (counts[u, v, w] + prior * bigram_prob) / (counts[u, v] + prior)
        )

    def check(self, row, text):
        trigrams = self.trigrams(text)
        known_words = [word for *_, word in trigrams if self.counts[word,]]
        assert (row["n_tokens"], row["n_known"]) == (len(trigrams), len(known_words))
        assert row["base_score"] == pytest.approx(
            sum(math.log10(self.base(word)) for *_, word in trigrams)
        )
        exact_score = sum(
            math.log10(self.probability(*trigram)) for trigram in trigrams
        )
        assert row["score"] == pytest.approx(
            exact_score, abs=0.03 + 0.004 * len(trigrams)
        )


@settings(deadline=None)
@given(st.lists(st.lists(NUMBERS, max_size=6), max_size=5))
def test_varints_round_trip(lists):
    flat = np.array(sum(lists, []), np.int64)
    offsets = np.cumsum([0, *map(len, lists)])
    assert [part.tolist() for part in varints.unpack(varints.pack(flat, offsets))] == [
        flat.tolist(),
        offsets.tolist(),
    ]
    assert (
        varints.unpack_signed(varints.pack_signed(20 - flat // 2, offsets))[0].tolist()
        == (20 - flat // 2).tolist()
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(NUMBERS, min_size=1, max_size=60).map(sorted), st.lists(NUMBERS))
def test_elias_fano_supports_random_access_and_successor_queries(
    numbers, extra_targets
):
    encoded = EliasFano.encode(np.array(numbers))
    targets = [*numbers, *extra_targets, numbers[-1] + 1]
    assert encoded[np.arange(len(numbers))].tolist() == numbers
    indices, is_exact = encoded.successor(np.array(targets))
    assert list(zip(indices, is_exact)) == [
        (bisect_left(numbers, target), target in numbers) for target in targets
    ]


def test_elias_fano_bits_per_value_are_within_two_of_log_mean_gap():
    encoded = EliasFano.encode(np.arange(10_000) * 300)
    assert 8 * (encoded.low.nbytes + encoded.high.nbytes) / 10_000 < math.log2(300) + 2


@settings(deadline=None)
@given(stored=PATHS, others=PATHS)
def test_mapped_trie_finds_exactly_the_stored_prefixes(
    tmp_path_factory, stored, others
):
    shard_path = str(tmp_path_factory.mktemp("trie") / "shard")
    query_keys = [*stored, *others, (0, 0, 0)]
    write_trie(
        shard_path, list(build_levels(np.array(stored, np.int64).reshape(-1, 3).T)), {}
    )
    for depth, nodes in enumerate(
        MappedTrie(shard_path).walk(np.array(query_keys).T), 1
    ):
        node_ids = {
            prefix: node_id
            for node_id, prefix in enumerate(sorted({key[:depth] for key in stored}))
        }
        assert nodes.tolist() == [
            node_ids.get(key[:depth], NOT_FOUND) for key in query_keys
        ]


def test_sample_scores_match_reference_and_beat_baseline_on_held_out_texts(
    spark, sample_dir, sample_documents
):
    texts = {doc_id: text for doc_id, text, _ in sample_documents}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceModel(
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    )
    rows = collect_rows(queries.language_model_scores(spark, sample_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        assert (row["held_out"], row["train_tokens"]) == (
            row["doc_id"] in held_out_ids,
            reference.tokens,
        )
        reference.check(row, texts[row["doc_id"]])
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0


def test_reloaded_sharded_model_scores_edge_case_and_unseen_texts(
    spark, odd_documents, tmp_path, as_on_a_cluster
):
    train_df = documents(spark, odd_documents)
    vocabulary = Vocabulary.learn(
        train_df, str(tmp_path / "words"), block_text_bytes=300
    )
    TrigramModel.train(
        vocabulary,
        vocabulary.encode(train_df),
        str(tmp_path / "model"),
        shard_tokens=5000,
    )
    model = TrigramModel.load(
        Vocabulary.load(spark, str(tmp_path / "words")), str(tmp_path / "model")
    )

    texts = [text for _, text, _ in EDGE_CASE_DOCUMENTS] + [
        "the quick unheard fox jumps",
        "dog the quick",
    ]
    rows = collect_rows(
        model.score(
            vocabulary.encode(
                documents(spark, list(enumerate(texts))), block_text_bytes=300
            )
        )
    )
    reference = ReferenceModel(text for _, text, _ in odd_documents)
    assert sorted(row["doc_id"] for row in rows) == list(range(len(texts)))
    for row in rows:
        reference.check(row, texts[row["doc_id"]])
    assert values(model.score(vocabulary.encode(train_df)), "doc_id") == values(
        train_df, "doc_id"
    )


@pytest.mark.parametrize("fan_out", [parcels.FAN_OUT, 5])
def test_hot_bigram_is_fully_counted_for_any_fan_out(
    spark, tmp_path, as_on_a_cluster, monkeypatch, fan_out
):
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    monkeypatch.setattr("lakemill.llm.lm.model.SHARD_TOKENS", 1000)
    texts = [
        " ".join(f"w{(doc_id * 7 + step) % 900} of the" for step in range(30))
        for doc_id in range(200)
    ]
    corpus_df = documents(spark, list(enumerate(texts)))
    vocabulary = Vocabulary.learn(corpus_df, str(tmp_path / "words"))
    encoded = vocabulary.encode(corpus_df)
    model = TrigramModel.train(
        vocabulary, encoded, str(tmp_path / "model"), shard_tokens=200
    )
    reference = ReferenceModel(texts)
    rows = sorted(collect_rows(model.score(encoded)), key=lambda row: row["doc_id"])
    for row, text in zip(rows, texts, strict=True):
        reference.check(row, text)


def test_only_hot_bigram_shard_is_skewed_and_counts_are_combined_before_shuffle():
    word_ids = np.arange(3000)
    ones = np.ones(3000, np.int64)
    hot_counts = parcels.TrigramCounts([ones, ones, word_ids // 3], ones)
    other_counts = parcels.TrigramCounts([word_ids + 2, ones, ones], ones)
    _, is_skewed, *_, counts = parcels.TrigramCounts.joined(
        [hot_counts, other_counts]
    ).parcels(shards=50, span=1)
    assert is_skewed.sum() == 1 and Counter(varints.unpack(counts)[0].tolist()) == {
        3: 1000,
        1: 3000,
    }


def test_reference_probabilities_sum_to_one_in_every_context():
    reference = ReferenceModel(["a b a b c", "b c", "", "a"])
    for context in [
        (END_TOKEN, END_TOKEN),
        (END_TOKEN, "a"),
        ("a", "b"),
        ("c", "a"),
        ("new", "b"),
        ("a", "new"),
    ]:
        assert sum(
            reference.probability(*context, word)
            for word in ("a", "b", "c", END_TOKEN, "new")
        ) == pytest.approx(1)


def test_vocabulary_ids_are_ordered_by_descending_count_then_word(spark, tmp_path):
    vocabulary = Vocabulary.learn(
        documents(spark, [(1, "c B b a c")]), str(tmp_path / "words")
    )
    assert collect_tuples(vocabulary.words, "id", "word", "count") == [
        (1, END_TOKEN, 1),
        (2, "b", 2),
        (3, "c", 2),
        (4, "a", 1),
    ]
    assert vocabulary.unigrams.value.count(np.arange(5)).tolist() == [0, 1, 2, 2, 1]
