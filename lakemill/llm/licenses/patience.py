"""Patience alignment of two word sequences."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return the (text, template) positions of matching words, ascending in both sequences.

    Words that occur exactly once in both are anchors. The longest order-preserving subsequence of anchors is
    matched, and each gap between them is aligned the same way, since more words are unique within a gap. A gap
    without unique words anchors on its rarest shared words, pairing their occurrences in order.
    """
    matches = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_span, template_span = gaps.pop()
        anchors = longest_increasing_subsequence(
            _find_anchors(
                _index_word_positions(text, text_span),
                _index_word_positions(template, template_span),
            )
        )
        matches += anchors
        boundaries = (
            [
                (text_span.start - 1, template_span.start - 1),
                *anchors,
                (text_span.stop, template_span.stop),
            ]
            if anchors
            else []
        )
        new_gaps = (
            tuple(range(start + 1, stop) for start, stop in zip(*bounds))
            for bounds in pairwise(boundaries)
        )
        gaps += filter(all, new_gaps)
    return sorted(matches)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence whose second elements strictly increase, using patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple | None] = [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    longest, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        longest.append(pair)
    return longest[::-1]


def _index_word_positions(
    words: Sequence[Hashable], span: range
) -> dict[Hashable, list[int]]:
    positions = defaultdict(list)
    for position in span:
        positions[words[position]].append(position)
    return positions


def _find_anchors(
    text_index: dict[Hashable, list[int]], template_index: dict[Hashable, list[int]]
) -> list[Pair]:
    counts = {
        word: len(text_index[word]) + len(template_index[word])
        for word in text_index.keys() & template_index.keys()
    }
    min_count = min(counts.values(), default=0)
    rarest_words = (word for word, count in counts.items() if count == min_count)
    return sorted(
        pair
        for word in rarest_words
        for pair in zip(text_index[word], template_index[word])
    )
