"""Encode full texts as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers, processors

from lakemill.llm.ragged import (
    to_binary_array,
    get_byte_buffers,
    to_list_array,
    lengths_to_offsets,
)
from lakemill.sources.filesystem import HadoopPath

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
WORD_CACHE_SIZE = 1_000_000
_WORDS_PER_STRING = 256
_STRINGS_PER_CALL = 64
# UTF-8 lead bytes above 0x20 that can start a whitespace character.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


@dataclass(frozen=True)
class TokenizerConfig:
    """A tokenizer definition broadcast to executors, and the end-of-document token id."""

    definition: Broadcast
    end_id: int

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, end_id: int = 0
    ) -> TokenizerConfig:
        """Load and broadcast a vocabulary file. Defaults to the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
        path = (
            path
            or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_VOCABULARY}"
        )
        return cls(
            spark.sparkContext.broadcast(HadoopPath(spark, path).read_text()), end_id
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets, with the end token appended to each text."""
        ids, offsets = _get_encoder(self.definition.value).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def encode_marked(
        self, texts: pa.Array, spans: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like ``encode``, but also return a mask of tokens that overlap a code point span. End tokens are false."""
        encoder = _get_encoder(self.definition.value)
        ids = []
        masks = []
        for text, text_spans in zip(texts.to_pylist(), spans.to_pylist()):
            token_ids, starts, ends = encoder.locate(text)
            in_span = np.zeros(len(text), bool)
            for span in text_spans:
                in_span[max(span["start"], 0) : max(span["end"], 0)] = True
            in_span_cumsum = lengths_to_offsets(in_span)
            ids.append(np.append(token_ids, self.end_id))
            masks.append(
                np.append(in_span_cumsum[ends] > in_span_cumsum[starts], False)
            )
        return (
            np.concatenate(ids),
            lengths_to_offsets(list(map(len, ids))),
            np.concatenate(masks),
        )

    def highest_id(self) -> int:
        """Return the maximum possible token id, including the end token."""
        return max(self.end_id, _get_encoder(self.definition.value).highest_id)


class Encoder:
    """Tokenizer wrapper that caches token ids per word when doing so cannot change the output.

    Byte-level BPE never merges across a space that precedes a word. Texts are split at these boundaries and the ids
    of the most frequently used words are cached, which is several times faster. Other tokenizers encode full texts.
    """

    def __init__(self, definition: str, remembered_words: int = WORD_CACHE_SIZE):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Disable the post-processor: it adds no tokens here, but could trim whitespace from token offsets.
        tokenizer.post_processor = processors.Sequence([])
        vocabulary = tokenizer.get_vocab()
        self.highest_id = max(vocabulary.values())
        self._works_by_word = _works_by_word(tokenizer, vocabulary)

        self._token_bytes = np.zeros(self.highest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._begins_word = np.arange(256) > ord(" ")
        self._begins_word[list(_WHITESPACE_LEAD_BYTES)] = False
        for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
            content_bytes = added_token.content.encode()
            self._token_bytes[token_id] = len(content_bytes)
            self._begins_word[content_bytes[0]] = False

        self._capacity = remembered_words
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Texts must be non-null."""
        data, offsets = get_byte_buffers(texts)
        if not (self._works_by_word and len(data)):
            return self._ask_tokenizer(texts)
        is_boundary = np.append(self._may_cut_before(data), True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids = self._ids_of_distinct(words.dictionary).take(words.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(boundaries, offsets)
        ].astype(np.int64)

    def locate(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids of a single text with their start and end code point offsets."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return (
            np.array(encoding.ids, np.uint32),
            *np.array(encoding.offsets, np.int64).reshape(-1, 2).T,
        )

    def _may_cut_before(self, data: np.ndarray) -> np.ndarray:
        is_boundary = data == ord(" ")
        is_boundary[-1] = False
        space_positions = np.flatnonzero(is_boundary)
        is_boundary[space_positions] = self._begins_word[data[space_positions + 1]]
        return is_boundary

    def _ids_of_distinct(self, words: pa.Array) -> pa.Array:
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[hits]] = hits
        self._uses[hits] += 1

        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = words.take(misses)
            self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
            self._words = pa.concat_arrays([self._words, new_words])
            self._uses = np.append(self._uses, np.ones(len(misses), np.int32))
        ids = self._ids.take(cache_indices)

        if len(self._words) > self._capacity:
            top_k = np.argsort(-self._uses, kind="stable")[: self._capacity * 3 // 4]
            self._words, self._ids, self._uses = (
                self._words.take(top_k),
                self._ids.take(top_k),
                self._uses[top_k],
            )
        return ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words concatenated into longer strings, then split the ids per word using token byte lengths."""
        data, offsets = get_byte_buffers(words)
        is_string_start = ~self._may_cut_before(data)[offsets[:-1]] | (
            np.diff(offsets) == 1
        )
        is_string_start[::_WORDS_PER_STRING] = True
        strings = to_binary_array(data, offsets[np.append(is_string_start, True)])
        ids, _ = self._ask_tokenizer(strings.cast(pa.large_string()))
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _ask_tokenizer(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        chunks = (
            texts[start : start + _STRINGS_PER_CALL]
            for start in range(0, len(texts), _STRINGS_PER_CALL)
        )
        encodings = (
            self._tokenizer.encode_batch_fast(
                chunk.to_pylist(), add_special_tokens=False
            )
            for chunk in chunks
        )
        ids = [
            np.array(encoding.ids, np.uint32)
            for encoding in chain.from_iterable(encodings)
        ]
        return np.concatenate([np.zeros(0, np.uint32), *ids]), lengths_to_offsets(
            [len(token_ids) for token_ids in ids]
        )


def _works_by_word(tokenizer: Tokenizer, vocabulary: dict[str, int]) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(byte in vocabulary for byte in pre_tokenizer.alphabet())
        and not any(
            " " in added_token.content or added_token.lstrip or added_token.rstrip
            for added_token in tokenizer.get_added_tokens_decoder().values()
        )
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    """Return this Python worker's cached encoder. Parallelism is off by default because each task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
