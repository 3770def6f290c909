import random
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakemill.llm import queries
from lakemill.llm.licenses.patience import align, longest_increasing_subsequence
from lakemill.llm.licenses.scan import LicenseScanner, scan_licenses
from lakemill.llm.licenses.templates import COMMON_LICENSES, LicenseTemplate
from tests.helpers import get_physical_plan, collect_rows, collect_tuples
from tests.llm.corpus import LONG_TEXT, documents

SAMPLE_NOTICES = {
    "GNU General Public License, version 3": "GPL-3.0",
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "under the MIT License": "MIT",
    "under the Apache License, Version 2.0": "Apache-2.0",
}
WORDS = st.lists(st.integers(0, 6), max_size=14)


def scan(*texts, templates=COMMON_LICENSES):
    return LicenseScanner(templates, 0.8, 1.5).scan(pa.array(texts))


def scan_license_ids(text):
    return [match.license for match in scan(text)[0]]


@settings(deadline=None)
@given(st.permutations(range(8)))
def test_longest_increasing_subsequence_matches_brute_force(positions):
    increasing = [
        subseq
        for size in range(9)
        for subseq in combinations(positions, size)
        if list(subseq) == sorted(subseq)
    ]
    actual = tuple(
        position
        for _, position in longest_increasing_subsequence(list(enumerate(positions)))
    )
    assert actual in increasing and len(actual) == len(increasing[-1])


@settings(deadline=None)
@given(WORDS, WORDS)
def test_alignment_pairs_equal_words_in_order_and_fully_covers_identical_text(
    text, template
):
    pairs = align(text, template)
    assert all(
        text[text_index] == template[template_index]
        for text_index, template_index in pairs
    )
    assert all(
        previous[0] < current[0] and previous[1] < current[1]
        for previous, current in pairwise(pairs)
    )
    assert len(align(text, text)) == len(text)


def test_aligns_repeated_words_between_unique_anchors():
    assert align("the x the a the b".split(), "the a the b".split()) == [
        (0, 0),
        (3, 1),
        (4, 2),
        (5, 3),
    ]


def test_each_template_matches_only_its_own_license():
    results = scan(
        *(
            f"some code\n# {template.text.upper()} more code"
            for template in COMMON_LICENSES
        )
    )
    for template, (match,) in zip(COMMON_LICENSES, results, strict=True):
        assert (match.license, match.coverage, match.first_word) == (
            template.license,
            1,
            2,
        )


def test_edited_license_partially_matches_but_shuffled_or_truncated_does_not():
    words = COMMON_LICENSES[0].text.split()
    # Deliberately corrupt the license text.
    edited_text = " ".join(
        "changed words" if index % 10 == 5 else word for index, word in enumerate(words)
    )
    shuffled_text = " ".join(random.Random(0).sample(words, len(words)))
    (match,), shuffled_matches, truncated_matches = scan(
        edited_text, shuffled_text, " ".join(words[:40])
    )
    assert (
        match.license == "MIT"
        and 0.85 < match.coverage < 0.95
        and not shuffled_matches
        and not truncated_matches
    )


def test_matches_every_occurrence_and_ignores_near_misses():
    repeated_notices = "Released under the MIT License. Released under the MIT License. Licensed under CC BY-SA 3.0"
    assert scan_license_ids(repeated_notices) == ["MIT", "MIT", "CC-BY-SA-3.0"]
    assert (
        scan_license_ids(
            "Released under the BSD License, and all rights to it were sold"
        )
        == []
    )
    assert scan("ends with all rights", "reserved is how the next begins") == [[], []]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from("abcdex"), max_size=25))
def test_window_pruning_preserves_best_match(text):
    template = list("abcade")
    windows = [
        text[start : start + 9] for start, word in enumerate(text) if word in template
    ]
    max_aligned = max((len(align(window, template)) for window in windows), default=0)
    (matches,) = scan(
        " ".join(text), templates=[LicenseTemplate("own", " ".join(template))]
    )
    assert max((match.words for match in matches), default=0) == (
        max_aligned if max_aligned >= 5 else 0
    )


def test_rejects_template_without_words():
    with pytest.raises(ValueError, match="no words"):
        scan("text", templates=[LicenseTemplate("own", "...")])


def test_finds_sample_notices_without_false_positives(
    spark, sample_dir, sample_documents
):
    matches_df = queries.license_matches(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(matches_df)
    actual = set(collect_tuples(matches_df, "doc_id", "license"))
    notices = SAMPLE_NOTICES.items()
    positives = {
        (doc_id, name)
        for doc_id, text, _ in sample_documents
        for notice, name in notices
        if notice in text
    }
    negatives = {
        (doc_id, None)
        for doc_id, text, _ in sample_documents
        if " under " not in text and "rights" not in text
    }
    assert positives and positives | negatives <= actual


def test_returns_one_row_per_edge_case_document_and_scans_long_text_to_end(
    spark, odd_documents
):
    rows = [
        (doc_id, f"{text} All rights reserved." if text == LONG_TEXT else text)
        for doc_id, text, _ in odd_documents
    ]
    scanned_rows = collect_rows(scan_licenses(documents(spark, rows)))
    assert len(scanned_rows) == len(rows)
    actual = [
        (row["doc_id"], match["first_word"])
        for row in scanned_rows
        for match in row["matches"]
    ]
    assert actual == ([(9, 60_001)] if rows else [])
