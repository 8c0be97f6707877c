"""Detect license texts and notices by aligning the passages around keywords against templates."""

from __future__ import annotations

import itertools
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hemalake.llm.alignment import patience_alignment
from hemalake.llm.documents import batch_function, text_or_empty, with_struct_fields
from hemalake.llm.license_templates import TEMPLATES, Template

WORD_PATTERN = re.compile(r"[^\W_]+(?:(?<=\d)\.\d+)*")
# Spelling variants, mapped to their normalized form.
VARIANTS = {
    "licence": "license",
    "licenced": "licensed",
    "noderivs": "noderivatives",
    "2.0": "2",
    "3.0": "3",
}
# Extra passage length allowed on each side of the keyword, as a percentage of the template length.
SLACK_PERCENT = 30
# A long run of words with no template n-gram is an insertion. Only its margins count against the slack.
PHRASE_WORDS = 4
MIN_INSERTION = 20
INSERTION_MARGIN = 4
# A machine-readable tag: license IDs joined by AND or OR, each with an optional WITH exception.
SPDX_TAG = re.compile(
    r"SPDX-License-Identifier:[ \t(]*([\w.+-]+(?:[ )]+(?:AND|OR|WITH)[ (]+[\w.+-]+)*)"
)
SPDX_ID = re.compile(
    r"WITH +\S+|AND\b|OR\b|(\w[\w.-]*?)(?:-only|-or-later|\+)?(?![\w.-]*\w)"
)
MATCHES_SCHEMA = """licenses array<struct<
    license: string, coverage: double, start: int, end: int, full_coverage: double, is_notice: boolean>>"""


class _CompiledTemplate(NamedTuple):
    license: str
    required: frozenset[str]
    words: list[str]
    counts: Counter
    n_omitted: int
    name: list[str]

    @classmethod
    def of(cls, template: Template) -> _CompiledTemplate:
        required = _words(template.required)
        words = _words(template.text)
        if not required or not set(required) <= set(words):
            raise ValueError(
                "Every template needs required words, and they must be among its own"
            )
        n_omitted = len(_words(template.omitted))
        return cls(
            template.license,
            frozenset(required),
            words,
            Counter(words),
            n_omitted,
            _words(template.name),
        )


class _Match(NamedTuple):
    """A template match. ``places`` holds word indices from the first to the last aligned word, excluding long insertions."""

    wording: _CompiledTemplate
    n_aligned: int
    places: list[int]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add a ``licenses`` column with each match's ``license``, ``coverage``, ``start`` and ``end``, in text order.

    Coverage is the fraction of template words that align, ignoring case, punctuation, layout and insertions of any
    length within a license text. ``full_coverage`` is measured against the whole license, so it is lower when only
    the opening is found. It is 0 when ``is_notice`` is true, meaning the match only references the license.
    SPDX tags also count as notices.

    Spans are zero-based, end-exclusive code point offsets. If several templates match one passage, the one with the
    highest score (aligned minus missing words) is reported, with ties broken by license ID. Null or empty text has
    no matches. No shuffle is required.

    Texts are never truncated. Duplicate rows are preserved, an existing column with the output name is overwritten,
    and empty input produces empty output.
    """
    compiled_templates = list(map(_CompiledTemplate.of, templates))

    def scan_text(text: str) -> list[tuple]:
        return sorted(
            [
                *_find_licenses(text, compiled_templates, min_coverage),
                *_find_spdx_tags(text),
            ],
            key=lambda match: match[2],
        )

    def scan_batch(texts: pa.Array) -> tuple:
        return (list(map(scan_text, texts.to_pylist())),)

    return with_struct_fields(
        docs,
        batch_function(docs.sparkSession, lambda: scan_batch, MATCHES_SCHEMA)(
            text_or_empty()
        ),
    )


def _words(text: str) -> list[str]:
    return [
        VARIANTS.get(word, word) for word in map(str.lower, WORD_PATTERN.findall(text))
    ]


def _word_ngrams(words: Sequence[str], size: int) -> Iterator[tuple[str, ...]]:
    return zip(*(words[start:] for start in range(size)))


def _find_spdx_tags(text: str) -> Iterator[tuple]:
    for tag in SPDX_TAG.finditer(text):
        id_matches = (
            match for match in SPDX_ID.finditer(text, *tag.span(1)) if match[1]
        )
        yield from ((match[1], 1.0, *match.span(), 0.0, True) for match in id_matches)


def _find_licenses(
    text: str, templates: list[_CompiledTemplate], min_coverage: float
) -> Iterator[tuple]:
    words = _words(text)
    vocabulary = set(words)

    def can_reach_coverage(template: _CompiledTemplate) -> bool:
        return (
            sum(map(template.counts.get, vocabulary & template.counts.keys()))
            / len(template.words)
            >= min_coverage
        )

    def rank_key(match: _Match) -> tuple:
        return (
            len(match.wording.words) - 2 * match.n_aligned,
            match.wording.license,
            match.places[0],
        )

    candidates = (
        template
        for template in templates
        if template.required <= vocabulary and can_reach_coverage(template)
    )
    matches = [
        match
        for template in candidates
        for match in _match_template(words, template, min_coverage)
    ]
    spans = [word.span() for word in WORD_PATTERN.finditer(text)] if matches else []
    is_matched = np.zeros(len(spans), bool)
    for template, n_aligned, positions in sorted(matches, key=rank_key):
        if is_matched[positions].mean() < 0.5:
            is_matched[positions] = True
            full_coverage = (
                0.0
                if template.name
                else n_aligned / (len(template.words) + template.n_omitted)
            )
            span = spans[positions[0]][0], spans[positions[-1]][1]
            yield template.license, n_aligned / len(
                template.words
            ), *span, full_coverage, bool(template.name)


def _match_template(
    all_words: list[str], template: _CompiledTemplate, min_coverage: float
) -> Iterator[_Match]:
    """Align the template with the passage around each occurrence of the text's rarest required keyword."""
    template_words = template.words
    kept_positions = (
        range(len(all_words))
        if template.name
        else _drop_insertions(all_words, template_words)
    )
    words = [all_words[position] for position in kept_positions]
    keyword_positions = defaultdict(list)
    for position, word in enumerate(words):
        if word in template.required:
            keyword_positions[word].append(position)
    keyword = min(
        sorted(template.required), key=lambda word: len(keyword_positions[word])
    )
    keyword_offset = template_words.index(keyword)
    slack = len(template_words) * SLACK_PERCENT // 100
    prev_end = 0
    for anchor in keyword_positions[keyword]:
        start = max(prev_end, anchor - keyword_offset - slack)
        passage = (
            words[start : anchor - keyword_offset + len(template_words) + slack]
            if anchor >= prev_end
            else []
        )
        if (
            sum(word in template.counts for word in passage) / len(template_words)
            < min_coverage
        ):
            continue
        aligned = patience_alignment(passage, template_words)
        if len(aligned) / len(template_words) >= min_coverage and template.required <= {
            template_words[i] for _, i in aligned
        }:
            match_start = start + aligned[0][0]
            match_end = start + aligned[-1][0] + 1
            if not template.name or tuple(template.name) in _word_ngrams(
                words[match_start:match_end], len(template.name)
            ):
                prev_end = match_end
                yield _Match(
                    template, len(aligned), list(kept_positions[match_start:match_end])
                )


def _drop_insertions(words: list[str], template_words: list[str]) -> list[int]:
    """Return the word indices that remain after trimming long insertions down to their margins."""
    ngram_size = min(PHRASE_WORDS, len(template_words))
    template_ngrams = set(_word_ngrams(template_words, ngram_size))
    keep_mask = np.ones(len(words), bool)
    starts = [
        start
        for start, ngram in enumerate(_word_ngrams(words, ngram_size))
        if ngram in template_ngrams
    ]
    for prev_start, next_start in itertools.pairwise(
        [-ngram_size, *starts, len(words)]
    ):
        if next_start - prev_start - ngram_size >= MIN_INSERTION:
            keep_mask[
                prev_start
                + ngram_size
                + INSERTION_MARGIN : next_start
                - INSERTION_MARGIN
            ] = False
    return np.flatnonzero(keep_mask).tolist()
