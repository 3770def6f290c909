"""Scan documents for passages that match license templates."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakemill.llm.licenses.patience import align
from lakemill.llm.licenses.templates import COMMON_LICENSES, LicenseTemplate
from lakemill.llm.ragged import lengths_to_offsets, find_run_starts, stable_argsort
from lakemill.llm.tasks import map_texts
from lakemill.llm.words import tokenize_alphanumeric

_MATCHES_SCHEMA = "matches array<struct<license:string,coverage:double,first_word:bigint,last_word:bigint,words:bigint>>"


class Match(NamedTuple):
    """A matched span of a text. ``words`` counts the aligned words; ``coverage`` is their fraction of the template."""

    license: str
    coverage: float
    first_word: int
    last_word: int
    words: int


class _EncodedTemplate(NamedTuple):
    license: str
    words: np.ndarray
    required: np.ndarray
    needed: int
    reach: int


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_LICENSES,
    min_coverage: float = 0.8,
    max_stretch: float = 1.5,
) -> DataFrame:
    """Return each row's ``doc_id`` and its license ``matches`` in text order, without a shuffle.

    A passage matches if patience alignment covers ``min_coverage`` of a template's words within ``max_stretch``
    times its length. Case, punctuation and whitespace are ignored, and word positions are zero-based. The full text
    is searched: a passage is skipped only if it has too few of the template's words to match in any order.

    Every occurrence is reported. Overlaps are resolved in favour of the match with the most aligned words, then the
    highest coverage, then the first license name. Null and empty texts have no matches.
    """
    scanner = LicenseScanner(templates, min_coverage, max_stretch)
    return map_texts(documents, lambda texts: [scanner.scan(texts)], _MATCHES_SCHEMA)


class LicenseScanner:
    """Matches license templates against one batch of texts at a time for ``scan_licenses``."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        min_coverage: float,
        max_stretch: float,
    ):
        if not 0 < min_coverage <= 1 <= max_stretch:
            raise ValueError(
                "The coverage must be above 0 and at most 1, and the stretch at least 1"
            )
        words = tokenize_alphanumeric(
            pa.array(
                [text for t in templates for text in (t.text, t.required)], pa.string()
            )
        )
        self._vocabulary, word_ids = words.coded()
        encoded_texts = np.split(word_ids, words.firsts[1:-1])
        self._wordings = []
        for template, template_words, required_words in zip(
            templates, encoded_texts[::2], encoded_texts[1::2]
        ):
            if (
                not len(template_words)
                or not np.isin(required_words, template_words).all()
            ):
                raise ValueError(
                    f"A template of {template.license} has no words, or lacks a required one"
                )
            min_words, max_span = (
                math.ceil(round(len(template_words) * ratio, 9))
                for ratio in (min_coverage, max_stretch)
            )
            self._wordings.append(
                _EncodedTemplate(
                    template.license,
                    template_words,
                    required_words,
                    min_words,
                    max_span,
                )
            )

    def scan(self, texts: pa.Array) -> list[list[Match]]:
        """Return the license matches in each text."""
        words = tokenize_alphanumeric(texts)
        word_ids = words.places_in(self._vocabulary)
        hits = np.flatnonzero(word_ids >= 0)
        hits_by_word = hits[stable_argsort(word_ids[hits])]
        postings = np.split(
            hits_by_word,
            lengths_to_offsets(
                np.bincount(word_ids[hits], minlength=len(self._vocabulary))
            )[1:-1],
        )

        matches = defaultdict(list)
        for template in self._wordings:
            text_indices, starts, stops, upper_bounds = _find_candidate_passages(
                template, postings, words.firsts
            )
            for group in np.split(
                np.arange(len(text_indices)), find_run_starts(text_indices)
            )[1:]:
                text_idx = text_indices[group[0]]
                passages = zip(
                    starts[group].tolist(),
                    stops[group].tolist(),
                    upper_bounds[group].tolist(),
                )
                matches[text_idx] += _align_passages(
                    template, word_ids, passages, int(words.firsts[text_idx])
                )
        return [
            _remove_overlaps(matches[text_idx]) if text_idx in matches else []
            for text_idx in range(len(texts))
        ]


def _find_candidate_passages(
    template: _EncodedTemplate, postings: list[np.ndarray], text_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each candidate passage's text index, start, stop and upper bound on the number of aligned words."""
    unique_words, counts = np.unique(template.words, return_counts=True)
    hits = np.sort(np.concatenate([postings[word] for word in unique_words]))
    window_ends = hits[template.needed - 1 :]
    starts = hits[: len(window_ends)][
        window_ends - hits[: len(window_ends)] < template.reach
    ]
    text_indices = np.searchsorted(text_offsets, starts, side="right") - 1
    stops = np.minimum(starts + template.reach, text_offsets[text_indices + 1])
    upper_bounds, is_candidate = np.zeros(len(starts), np.int64), np.ones(
        len(starts), bool
    )
    for word, count in zip(unique_words, counts) if len(starts) else ():
        occurrences = np.searchsorted(postings[word], stops) - np.searchsorted(
            postings[word], starts
        )
        upper_bounds += np.minimum(occurrences, count)
        is_candidate &= (occurrences > 0) | (word not in template.required)
    is_candidate &= upper_bounds >= template.needed
    return tuple(
        values[is_candidate] for values in (text_indices, starts, stops, upper_bounds)
    )


def _align_passages(
    template: _EncodedTemplate,
    word_ids: np.ndarray,
    passages: Iterator[tuple[int, int, int]],
    text_start: int,
) -> Iterator[Match]:
    """Align one text's passages in order, skipping those that start in the previous match and cannot improve on it."""
    template_words = template.words.tolist()
    required_words = set(template.required.tolist())
    match_end, best_count = 0, 0
    for start, stop, upper_bound in passages:
        if start < match_end and upper_bound <= best_count:
            continue
        pairs = align(word_ids[start:stop].tolist(), template_words)
        if len(pairs) >= template.needed and required_words <= {
            template_words[position] for _, position in pairs
        }:
            first = start + pairs[0][0]
            last = start + pairs[-1][0]
            if first >= match_end or len(pairs) > best_count:
                match_end, best_count = last + 1, len(pairs)
            yield Match(
                template.license,
                len(pairs) / len(template_words),
                first - text_start,
                last - text_start,
                len(pairs),
            )


def _remove_overlaps(matches: list[Match]) -> list[Match]:
    selected, covered_positions = [], set()
    for match in sorted(
        matches, key=lambda match: (-match.words, -match.coverage, match)
    ):
        span = range(match.first_word, match.last_word + 1)
        if covered_positions.isdisjoint(span):
            selected.append(match)
            covered_positions.update(span)
    return sorted(selected, key=lambda match: match.first_word)
