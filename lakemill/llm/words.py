"""Vectorized word tokenization that avoids allocating a Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lakemill.llm.ragged import to_binary_array, get_byte_buffers

_SPACE = ord(" ")
# The odd multipliers of the SplitMix64 finalizer.
_HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    from_chars = string.ascii_uppercase + separators
    to_chars = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(from_chars.encode(), to_chars.encode())


_WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace)
_NON_ALNUM_TRANSLATION = _build_translation_table(
    "".join(char for char in map(chr, range(128)) if not char.isalnum())
)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored in a flat buffer.

    ``data`` holds their UTF-8 bytes, with one space after each word. Word ``i`` starts at byte ``starts[i]``, and
    text ``t`` starts at word ``firsts[t]``. Both offset arrays have a final entry holding the total.
    """

    data: np.ndarray
    starts: np.ndarray
    firsts: np.ndarray

    def coded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index into them."""
        encoded = to_binary_array(self.data, self.starts).dictionary_encode()
        return (
            pc.binary_slice(encoded.dictionary, 0, -1).cast(pa.large_string()),
            encoded.indices.to_numpy(),
        )

    def places_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in ``vocabulary``, or -1 if it is absent."""
        padded_vocabulary = pa.array(
            [f"{word} " for word in vocabulary.to_pylist()], pa.large_binary()
        )
        return (
            pc.index_in(to_binary_array(self.data, self.starts), padded_vocabulary)
            .fill_null(-1)
            .to_numpy()
        )

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word."""
        dictionary, codes = self.coded()
        return hash_strings(dictionary)[codes]


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and lowercase A-Z."""
    return _tokenize(texts, _WHITESPACE_TRANSLATION)


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Split texts into lowercase runs of Unicode letters and digits."""
    return _tokenize(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "),
        _NON_ALNUM_TRANSLATION,
    )


def hash_strings(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    byte_strings = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers. Used to combine the hashes or ids of adjacent words."""
    values = (values ^ values >> 30) * _HASH_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _HASH_MULTIPLIERS[1]
    return values ^ values >> 31


def _tokenize(texts: pa.Array, translation_table: bytes) -> Words:
    empty, space = (pa.scalar(text, texts.type) for text in ("", " "))
    raw, offsets = get_byte_buffers(
        pc.binary_join_element_wise(texts.fill_null(empty), empty, space)
    )
    data = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
    keep_mask = data != _SPACE
    word_ends = np.flatnonzero(keep_mask[:-1] > keep_mask[1:]) + 1
    keep_mask[word_ends] = True
    data = data[keep_mask]
    return Words(
        data,
        np.append(0, np.flatnonzero(data == _SPACE) + 1),
        np.searchsorted(word_ends, offsets),
    )
