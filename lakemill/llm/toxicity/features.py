"""Hashed bag-of-words feature extraction."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakemill.llm.ragged import get_parent_indices, find_run_starts
from lakemill.llm.words import hash_strings, tokenize_alphanumeric

# Word prefixes serve as language-agnostic stems, so that unseen inflections still match.
STEM_LENGTHS = (4, 6)
_TERM_BITS = 32
_PREFILTER_SIZE = 1 << 20


@dataclass(frozen=True)
class TermBags:
    """Distinct hashed ``terms`` for each text in a batch, with per-text ``offsets`` and ``lengths`` in words."""

    terms: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: np.ndarray | None = None) -> TermBags:
        """Extract hashed words and stems from full texts, optionally limited to a sorted ``vocabulary`` of hashes."""
        words = tokenize_alphanumeric(texts)
        dictionary, codes = words.coded()
        text_indices = get_parent_indices(words.firsts)
        keys = []
        for word_forms in (
            dictionary,
            *(
                pc.utf8_slice_codeunits(dictionary, 0, length)
                for length in STEM_LENGTHS
            ),
        ):
            terms = hash_strings(word_forms).astype(np.uint32)
            selected = (
                slice(None)
                if vocabulary is None
                else np.flatnonzero(is_in_sorted(terms, vocabulary)[codes])
            )
            keys.append(text_indices[selected] << _TERM_BITS | terms[codes[selected]])
        keys = np.sort(np.concatenate(keys))
        keys = keys[find_run_starts(keys)]
        offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << _TERM_BITS)
        return cls(keys.astype(np.uint32), offsets, np.diff(words.firsts))

    def occurrences(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and the index into ``terms`` for each occurrence. ``terms`` must be sorted."""
        matches = np.flatnonzero(is_in_sorted(self.terms, terms))
        return np.searchsorted(
            self.offsets, matches, side="right"
        ) - 1, np.searchsorted(terms, self.terms[matches])

    def frequencies(self, text_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted terms and their document frequencies over the texts selected by ``text_mask``."""
        return np.unique(
            self.terms[np.repeat(text_mask, np.diff(self.offsets))], return_counts=True
        )


def is_in_sorted(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Test hashes for membership in a small sorted array. A low-bit lookup table prefilters most non-matches."""
    prefilter = np.zeros(_PREFILTER_SIZE, bool)
    prefilter[vocabulary % _PREFILTER_SIZE] = True
    is_member = prefilter[hashes % _PREFILTER_SIZE]
    candidates = hashes[is_member]
    is_member[np.flatnonzero(is_member)] = (
        vocabulary[np.searchsorted(vocabulary[:-1], candidates)] == candidates
    )
    return is_member
