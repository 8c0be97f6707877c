"""Patience alignment of two word sequences."""

from __future__ import annotations

import bisect
import itertools
from collections import defaultdict
from collections.abc import Sequence


def patience_alignment(
    text: Sequence[str], template: Sequence[str]
) -> list[tuple[int, int]]:
    """Return the (text, template) positions of matching words, increasing in both sequences.

    Words that occur exactly once in each sequence are candidate anchors, and their longest increasing subsequence
    is kept. The gaps between anchors are then aligned the same way, since more words are unique within a gap.
    """
    alignment = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_range, template_range = gaps.pop()
        anchors = longest_increasing_subsequence(
            _find_anchors(
                _index_word_positions(text, text_range),
                _index_word_positions(template, template_range),
            )
        )
        alignment += anchors
        boundaries = [
            (text_range.start - 1, template_range.start - 1),
            *anchors,
            (text_range.stop, template_range.stop),
        ]
        for left, right in itertools.pairwise(boundaries if anchors else []):
            gap = range(left[0] + 1, right[0]), range(left[1] + 1, right[1])
            if all(gap):
                gaps.append(gap)
    return _compact_alignment(sorted(alignment), text, template)


def longest_increasing_subsequence(
    pairs: Sequence[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return a longest subsequence of pairs with strictly increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    top_nodes: list[tuple] = []
    for pair in pairs:
        pile = bisect.bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        top_nodes[pile : pile + 1] = [(pair, top_nodes[pile - 1] if pile else None)]
    reversed_pairs = []
    node = top_nodes[-1] if top_nodes else None
    while node:
        pair, node = node
        reversed_pairs.append(pair)
    return reversed_pairs[::-1]


def _compact_alignment(
    alignment: list[tuple[int, int]], text: Sequence[str], template: Sequence[str]
) -> list[tuple[int, int]]:
    """Shift matches toward the center where possible, so a title is not aligned to similar text further away."""
    middle = len(alignment) // 2
    for outward_indices in (range(middle, -1, -1), range(middle, len(alignment))):
        for inner, outer in itertools.pairwise(outward_indices):
            (inner_text_pos, inner_template_pos), (text_pos, template_pos) = (
                alignment[inner],
                alignment[outer],
            )
            candidate_pos = inner_text_pos + template_pos - inner_template_pos
            if (
                abs(candidate_pos - inner_text_pos) < abs(text_pos - inner_text_pos)
                and text[candidate_pos] == template[template_pos]
            ):
                alignment[outer] = candidate_pos, template_pos
    return alignment


def _index_word_positions(words: Sequence[str], span: range) -> dict[str, list[int]]:
    positions_by_word = defaultdict(list)
    for position in span:
        positions_by_word[words[position]].append(position)
    return positions_by_word


def _find_anchors(
    text_positions: dict[str, list[int]], template_positions: dict[str, list[int]]
) -> list[tuple[int, int]]:
    """Return the position pairs of words that occur exactly once in each sequence.

    Falls back to the first shared word if there are none, e.g. when a notice appears twice.
    """
    shared_words = [word for word in template_positions if word in text_positions]
    unique_words = [
        word
        for word in shared_words
        if len(text_positions[word]) == len(template_positions[word]) == 1
    ]
    return sorted(
        (text_positions[word][0], template_positions[word][0])
        for word in unique_words or shared_words[:1]
    )
