"""Fill-in-the-middle (FIM) transformation for training autoregressive models to infill (Bavarian et al., 2022).

Each text is split at two points and its middle is moved to the end, with a sentinel before each segment. Random
draws come from a hash of the seed and document id, so they are reproducible across task retries and other tools.
Python computes the byte offsets of the cuts; slicing and concatenation run in the JVM. No shuffle is required.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemalake.llm.arrays import flatten_bytes, list_offsets
from hemalake.llm.boundary_set import BoundarySet
from hemalake.llm.documents import (
    batch_function,
    text_or_empty,
    unused_column_name,
    with_struct_fields,
)
from hemalake.llm.expressions import let

PLAIN = "plain"
# Segment order for each FIM format.
FORMS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}

_CUTS_SCHEMA = "n_units bigint, first int, second int"
_MEASURED_PARTS = ("prefix", "middle")


def _code_point_starts(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _word_starts(data: np.ndarray) -> np.ndarray:
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    return np.roll(is_space, 1) & ~is_space


def _line_starts(data: np.ndarray) -> np.ndarray:
    return np.roll(data == 0x0A, 1)


# Each function returns a mask of the bytes that start a unit; a text's first byte is handled separately.
# Words and lines include their trailing delimiters.
UNITS: dict[str, Callable[[np.ndarray], np.ndarray]] = {
    "code_point": _code_point_starts,
    "word": _word_starts,
    "line": _line_starts,
}


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: ``percent`` of texts are transformed, and ``spm_percent`` of those put the suffix first.

    ``prefix``, ``suffix`` and ``middle`` are the sentinels. They must not be able to overlap; otherwise a sentinel
    and its adjacent text could form another sentinel.
    """

    unit: str = "code_point"
    percent: int = 90
    spm_percent: int = 20
    seed: int = 1
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        if self.unit not in UNITS:
            raise ValueError(f"The unit must be one of {', '.join(UNITS)}.")
        is_nested = any(
            inner in outer for inner, outer in itertools.permutations(self.sentinels, 2)
        )
        suffixes = tuple(
            sentinel[start:]
            for sentinel in self.sentinels
            for start in range(1, len(sentinel))
        )
        if is_nested or any(
            sentinel.startswith(suffixes) for sentinel in self.sentinels
        ):
            raise ValueError(
                f"The sentinels {self.sentinels} can overlap, so a text could not be restored."
            )

    @property
    def sentinels(self) -> tuple[str, str, str]:
        return self.prefix, self.suffix, self.middle


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Add ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and the transformed ``output``.

    Each cut is sampled uniformly from 0 to ``n_units`` inclusive; equal cuts give an empty middle. A text stays
    ``plain``, with null lengths, if it is not sampled, is null or empty, or contains a sentinel. Rows with the
    same id get the same random draws, and a null id is treated as an empty string.

    Texts are never truncated. Duplicate rows are preserved, existing columns with an output column's name are
    overwritten, and empty input gives empty output.
    """
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{config.seed}:"), F.col("doc_id").cast("string")), 256
    )
    *cut_draws, sample_draw, form_draw = (
        F.conv(digest.substr(1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)
    )
    text = text_or_empty()
    cuts_col = unused_column_name(docs)

    has_sentinel = F.greatest(
        *(text.contains(sentinel) for sentinel in config.sentinels)
    )
    form = (
        F.when(
            (text == "") | has_sentinel | (sample_draw % 100 >= config.percent), PLAIN
        )
        .when(form_draw % 100 < config.spm_percent, "spm")
        .otherwise("psm")
    )

    def build_output(inputs: Column) -> Column:
        form, segments = inputs["form"], inputs["pieces"]
        outputs = (
            F.when(
                form == name,
                F.concat(
                    *(
                        F.concat(F.lit(getattr(config, key)), segments[key])
                        for key in order
                    )
                ),
            )
            for name, order in FORMS.items()
        )
        return F.struct(
            F.col(cuts_col)["n_units"].alias("n_units"),
            form.alias("form"),
            *(
                F.when(form != PLAIN, F.length(segments[key]).cast("bigint")).alias(
                    f"{key}_chars"
                )
                for key in _MEASURED_PARTS
            ),
            F.coalesce(*outputs, text).alias("output"),
        )

    segments = let(
        text.cast("binary"),
        lambda data: _split_at_cuts(
            data, F.col(cuts_col)["first"], F.col(cuts_col)["second"]
        ),
    )
    cuts_udf = batch_function(
        docs.sparkSession,
        lambda: partial(_cut_offsets, UNITS[config.unit]),
        _CUTS_SCHEMA,
    )
    with_cuts = docs.withColumn(
        cuts_col, cuts_udf(F.struct(text, F.array(*cut_draws).alias("draws")))
    )
    return with_struct_fields(
        with_cuts,
        let(F.struct(form.alias("form"), segments.alias("pieces")), build_output),
    ).drop(cuts_col)


def restore_text(
    output: Column, form: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Reconstruct the original text from `fill_in_middle` output. Null texts are restored as empty strings."""

    def reassemble(order: tuple[str, ...]) -> Column:
        segments = {}
        for key, next_key in itertools.zip_longest(order, order[1:]):
            remainder = F.substring_index(output, getattr(config, key), -1)
            segments[key] = (
                F.substring_index(remainder, getattr(config, next_key), 1)
                if next_key
                else remainder
            )
        return F.concat(segments["prefix"], segments["middle"], segments["suffix"])

    return F.coalesce(
        *(F.when(form == name, reassemble(order)) for name, order in FORMS.items()),
        output,
    )


def _cut_offsets(
    unit_starts: Callable[[np.ndarray], np.ndarray], rows: pa.StructArray
) -> tuple[np.ndarray, ...]:
    """Return each text's unit count and the byte offsets of its cuts, using one boundary set for the whole batch."""
    data, lengths = flatten_bytes(rows.field("text"))
    text_offsets = list_offsets(lengths)
    is_boundary = np.append(unit_starts(data), False)
    is_boundary[text_offsets] = True
    boundaries = BoundarySet(is_boundary)
    ranks = boundaries.rank(text_offsets)
    n_units = np.diff(ranks)
    cut_idx = np.sort(
        rows.field("draws").flatten().to_numpy().reshape(-1, 2).T % (n_units + 1),
        axis=0,
    )
    return n_units, *(
        boundaries.select(ranks[:-1] + cut_idx) - text_offsets[:-1]
    ).astype(np.int32)


def _split_at_cuts(data: Column, first_cut: Column, second_cut: Column) -> Column:
    spans = {
        "prefix": (F.lit(0), first_cut),
        "middle": (first_cut, second_cut),
        "suffix": (second_cut, F.length(data)),
    }
    segments = (
        data.substr(start + 1, end - start).cast("string").alias(key)
        for key, (start, end) in spans.items()
    )
    return F.struct(*segments)
