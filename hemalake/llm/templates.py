"""Tokenize texts into templates, with typed placeholders for numbers, names and units."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hemalake.llm.arrays import (
    WordBatch,
    count_per_list,
    list_offsets,
    run_start_mask,
    hash_strings,
)

LITERAL, NUMBER, NAME, UNIT, PRONOUN = range(5)
TOKEN = re.compile(r"[^\W\d_]+|\d+(?:[.,]\d+)*|[%$€£¥°]")

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
    billion dozen""".split()
UNIT_SIGNS = list("%$€£¥°")
# Words treated as units when they follow a number, with or without a plural "s".
UNIT_WORDS = """
    mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch inches foot feet
    ft yard mile mph kph mg g kg milligram gram kilogram ounce oz pound lb ton tonne ml l milliliter liter
    millilitre litre gallon quart pint cup teaspoon tablespoon acre hectare second minute hour day week month
    year dollar cent euro yen rupee peso percent degree watt volt joule calorie byte kb mb gb""".split()
# Gendered pronouns are placeholders too, because they change when a name is substituted.
PRONOUNS = "he she him her his hers himself herself".split()
# Common sentence starters, which are not treated as names even when capitalized.
FUNCTION_WORDS = """
    a an the this that these those there it its i we you they their our my your what which who whom whose when
    where why how if then so but and or not no in on at of to for from by with as after before during each every
    all some both is are was were do does did can could will would should has have had find calculate compute
    solve suppose given let assume""".split()


@dataclass(frozen=True)
class TokenBatch:
    """A batch of tokenized texts: case-insensitive token hashes, token types, and the token count per text."""

    values: np.ndarray
    types: np.ndarray
    counts: np.ndarray

    @property
    def canonical(self) -> np.ndarray:
        """Token hashes, with each placeholder replaced by its type code."""
        return np.where(
            self.types == LITERAL, self.values, self.types.astype(np.uint64)
        )


def tokenize_variants(texts: pa.Array) -> dict[str, TokenBatch]:
    """Return template and verbatim tokenizations. The verbatim variant also matches lowercased copies."""
    words = WordBatch.matching(texts, TOKEN)
    lowercased = pc.utf8_lower(words.distinct)

    def is_in(word_list: list[str]) -> np.ndarray:
        return np.asarray(pc.is_in(lowercased, pa.array(word_list)))

    is_number = is_in(NUMBER_WORDS) | np.asarray(
        pc.utf8_is_digit(pc.utf8_slice_codeunits(lowercased, 0, 1))
    )
    is_name = np.asarray(pc.utf8_is_title(words.distinct)) & ~is_in(FUNCTION_WORDS)
    word_types = np.select(
        [is_number, is_in(UNIT_SIGNS), is_in(PRONOUNS), is_name],
        [NUMBER, UNIT, PRONOUN, NAME],
        LITERAL,
    )
    types = word_types.astype(np.uint8)[words.codes]
    hashes = hash_strings(lowercased)[words.codes]

    is_text_start = np.zeros(len(types), bool)
    is_text_start[list_offsets(words.counts)[:-1][words.counts > 0]] = True
    is_unit_word = is_in(
        [unit + suffix for unit in UNIT_WORDS for suffix in ("", "s")]
    )[words.codes]
    types[is_unit_word & (np.roll(types, 1) == NUMBER) & ~is_text_start] = UNIT

    # Merge adjacent placeholders of the same type, so "Mary Jane" and "twenty five" are one token each.
    is_token_start = (types == LITERAL) | run_start_mask(types) | is_text_start
    starts = np.flatnonzero(is_token_start)
    return {
        "template": TokenBatch(
            np.add.reduceat(hashes, starts),
            types[starts],
            count_per_list(is_token_start, words.counts),
        ),
        "verbatim": TokenBatch(hashes, np.zeros_like(types), words.counts),
    }
