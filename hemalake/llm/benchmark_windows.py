"""Build the distinctive token windows used to search for benchmark items.

Benchmarks repeat their instructions in every item and often reuse a question with different values. Items with the
same template are therefore grouped into a family, and text shared by many items or families is excluded as common
boilerplate. The remaining tokens are each family's distinctive tokens. Only windows containing at least one of them
are used in the join, so each join key is shared by few families.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemalake.llm.arrays import to_list_array, list_offsets, ranges, rolling_hashes
from hemalake.llm.documents import map_batches, text_or_empty
from hemalake.llm.staging import settle
from hemalake.llm.templates import LITERAL, TokenBatch, tokenize_variants


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for deciding whether a document contains a benchmark item.

    A window spans ``window`` tokens, or the entire item if it is shorter, and needs at least ``min_literals``
    non-placeholder tokens. An item with fewer words than that, but at least ``min_words``, must match exactly and
    in full. A window is common if more than ``max_sharing`` items share it verbatim, or more than ``max_sharing``
    families share its template.

    Matching windows must cover ``min_tokens`` of the item's distinctive tokens (those outside any common window),
    or a ``min_coverage`` fraction of them. A ``min_consistency`` fraction of the item's repeated slots must also
    repeat consistently in the document.
    """

    window: int = 8
    min_literals: int = 4
    min_words: int = 3
    max_sharing: int = 4
    min_tokens: int = 13
    min_coverage: float = 0.5
    min_consistency: float = 0.7


def build_windows(benchmark_df: DataFrame, rules: MatchRules) -> DataFrame:
    """Build each item's sliding windows and a full-item window (``is_whole``) for both tokenization variants."""

    def extract_windows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for variant, tokens in tokenize_variants(batch["text"]).items():
            rows, starts, widths, is_whole = _window_spans(tokens, rules)
            offsets, canonical = (
                list_offsets(tokens.counts)[rows] + starts,
                tokens.canonical,
            )
            hashes = np.zeros((2, len(rows)), np.uint64)
            for width in np.unique(widths).tolist():
                mask = widths == width
                token_indices = ranges(offsets[mask], widths[mask])
                hashes[:, mask] = [
                    rolling_hashes(values[token_indices], width)[::width]
                    for values in (canonical, tokens.values)
                ]
            token_cols = (
                to_list_array(values[ranges(offsets, widths)], widths)
                for values in _token_values_and_slot_mask(tokens)
            )
            key_cols = (*_item_fingerprints(tokens)[:, rows], *hashes.view(np.int64))
            item_cols = (
                pa.repeat(variant, len(rows)),
                batch["item_id"].take(rows),
                tokens.counts[rows],
            )
            yield *item_cols, *key_cols, starts, is_whole, *token_cols

    items_df = benchmark_df.select("item_id", text_or_empty())
    schema = f"""reading string, item_id {items_df.schema["item_id"].dataType.simpleString()}, n_tokens bigint,
        family bigint, item bigint, hash bigint, wording bigint, start bigint, is_whole boolean,
        item_values array<bigint>, is_slot array<boolean>"""
    return map_batches(items_df, extract_windows, schema)


def select_key_windows(windows_df: DataFrame, rules: MatchRules) -> DataFrame:
    """Select the windows of each family's first item that contain distinctive tokens.

    Expects the checkpointed output of `build_windows`. ``n_own`` is the item's distinctive token count, and
    ``[own_start, own_end)`` is the range of those tokens that a window covers. An item with no distinctive tokens
    falls back to its full-item window.
    """
    family_keys = ["reading", "family"]
    first_items_df = (
        windows_df.groupBy(*family_keys)
        .agg(F.min(F.struct("item_id", "item")).alias("first"))
        .select(*family_keys, "first.*")
    )
    candidates_df = windows_df.drop("item_id").join(
        first_items_df.hint("merge"), [*family_keys, "item"]
    )
    for key, count_col in (("hash", "family"), ("wording", "item")):
        counts_df = windows_df.groupBy("reading", key).agg(
            F.count_distinct(count_col).alias(f"n_by_{key}")
        )
        common_df = counts_df.filter(F.col(f"n_by_{key}") > rules.max_sharing)
        candidates_df = candidates_df.join(
            common_df.hint("merge"), ["reading", key], "left"
        )

    over_family = "OVER (PARTITION BY reading, family"
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    over_preceding, over_following = (
        f"{over_family} ORDER BY start {direction} {frame})"
        for direction in ("ASC", "DESC")
    )
    return settle(
        candidates_df.repartition(*family_keys)
        .distinct()
        .selectExpr(
            "*",
            "NOT is_whole AND greatest(n_by_hash, n_by_wording) IS NOT NULL AS is_common",
            "start + size(item_values) AS end",
        )
        .selectExpr(
            "*",
            f"if(is_whole, start, greatest(start, max(if(is_common, end, NULL)) {over_preceding})) AS own_start",
            f"if(is_whole, end, least(end, min(if(is_common, start, NULL)) {over_following})) AS own_end",
        )
        .withColumn(
            "n_own",
            F.expr(f"n_tokens - sum(if(is_common, end - own_start, 0)) {over_family})"),
        )
        .filter("if(is_whole, n_own = 0, NOT is_common AND own_start < own_end)")
        .selectExpr(
            *(
                *family_keys,
                "hash",
                "item_id",
                "start",
                "item_values",
                "is_slot",
                "own_start",
                "own_end",
            ),
            "if(is_whole, n_tokens, n_own) AS n_own",
        )
    )


def _window_spans(tokens: TokenBatch, rules: MatchRules) -> tuple[np.ndarray, ...]:
    """Return the item index, start, width and full-item flag of each window that has enough literal tokens."""
    item_indices = np.arange(len(tokens.counts))
    sliding_widths = np.minimum(tokens.counts, rules.window)
    n_windows = tokens.counts - sliding_widths + 1
    rows = np.concatenate([item_indices, np.repeat(item_indices, n_windows)])
    starts = np.concatenate(
        [np.zeros_like(item_indices), ranges(np.zeros_like(item_indices), n_windows)]
    )
    widths = np.concatenate([tokens.counts, np.repeat(sliding_widths, n_windows)])
    offsets = list_offsets(tokens.counts)[rows] + starts
    literal_prefix_sums = list_offsets(tokens.types == LITERAL)
    n_literals = literal_prefix_sums[offsets + widths] - literal_prefix_sums[offsets]
    is_valid = n_literals >= np.maximum(
        np.minimum(widths, rules.min_literals), rules.min_words
    )
    return (
        rows[is_valid],
        starts[is_valid],
        widths[is_valid],
        (np.arange(len(rows)) < len(item_indices))[is_valid],
    )


def _token_values_and_slot_mask(tokens: TokenBatch) -> tuple[np.ndarray, np.ndarray]:
    return tokens.values.view(np.int64), tokens.types != LITERAL


def _item_fingerprints(tokens: TokenBatch) -> np.ndarray:
    """Return two hashes per item: one of its template, including which slots repeat a value, and one of its words."""
    canonical, hashes = tokens.canonical, []
    for start, end in itertools.pairwise(list_offsets(tokens.counts).tolist()):
        _, first_indices, inverse = np.unique(
            tokens.values[start:end], return_index=True, return_inverse=True
        )
        template = canonical[start:end].tobytes() + first_indices[inverse].tobytes()
        hashes.append(
            list(
                map(
                    xxhash.xxh3_64_intdigest,
                    (template, tokens.values[start:end].tobytes()),
                )
            )
        )
    return np.array(hashes, np.uint64).reshape(-1, 2).T.view(np.int64)
