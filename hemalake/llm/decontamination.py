"""Detect benchmark items in documents, even when their numbers, names and units have been changed.

Items and documents are normalized to templates, and their token windows are joined by hash. A Bloom filter built
from the `benchmark_windows` prunes corpus windows before the join. A match must also fill the item's slots
consistently: where the item repeats a name, number or unit, the document must repeat its corresponding value.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemalake.llm import bloom
from hemalake.llm.arrays import (
    to_list_array,
    list_offsets,
    ranges,
    splitmix64_mix,
    rolling_hashes,
)
from hemalake.llm.benchmark_windows import MatchRules, build_windows, select_key_windows
from hemalake.llm.documents import (
    ROW_KEY_TYPE,
    map_batches,
    row_key,
    text_or_empty,
    join_sparse_results,
)
from hemalake.llm.staging import settle
from hemalake.llm.templates import tokenize_variants
from hemalake.operators.lookup import Lookup

log = logging.getLogger(__name__)

# Every corpus window probes the Bloom filter, so oversize it by this factor to limit false positives.
FILTER_HEADROOM = 32


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Add ``contaminated`` and ``matches`` columns, given a benchmark with ``item_id`` and ``text`` columns.

    Each entry in ``matches`` has the ``coverage`` of the item's own tokens, the ``slot_consistency``, the number of
    ``changed`` slot values, and the ``item_id``. Entries are sorted best first, with ties broken by fewer changes
    and then by larger id. Items with the same text or template are deduplicated, keeping the smallest id.
    Case, punctuation and whitespace are ignored, and boilerplate shared by many items does not count as evidence.

    Null and empty texts are never flagged. Items that are null or have fewer than ``min_words`` words would match
    everywhere, so they are skipped and their count is logged as a warning. Duplicate items count once.

    Texts are never truncated. Duplicate rows are preserved, existing columns with an output column's name are
    overwritten, and empty input gives empty output.
    """
    candidates = settle(build_windows(benchmark, rules))
    if (
        n_skipped := benchmark.count()
        - candidates.filter("is_whole AND reading = 'verbatim'").count()
    ):
        log.warning(
            "%d benchmark items have under %d words and are not searched for.",
            n_skipped,
            rules.min_words,
        )
    item_windows = select_key_windows(candidates, rules)
    width_counts = dict(item_windows.groupBy(F.size("item_values")).count().collect())
    bloom_filter = bloom.build_bloom_filter(
        item_windows.select("hash"), FILTER_HEADROOM * sum(width_counts.values())
    )
    doc_windows = _candidate_windows(
        docs.select(row_key(), text_or_empty()), sorted(width_counts), bloom_filter
    )
    shared_windows = Lookup.measured(item_windows).join(
        doc_windows, ["reading", "hash"], "inner", match_nulls=False
    )
    sort_key = F.struct(
        "coverage", "slot_consistency", (-F.col("changed")).alias("sameness"), "item_id"
    )
    ranked = F.struct(
        sort_key,
        F.struct("coverage", "slot_consistency", "changed", "item_id").alias("match"),
    )
    matches = (
        _score_matches(shared_windows, rules)
        .groupBy("row_key", "item_id")
        .agg(F.max(ranked).alias("ranked"))
    )
    sorted_matches = F.sort_array(F.collect_list("ranked"), asc=False)["match"]
    results = settle(matches.groupBy("row_key").agg(sorted_matches.alias("matches")))

    def build_output(result: Column) -> Column:
        return F.struct(
            result.isNotNull().alias("contaminated"),
            F.coalesce(result["matches"], F.array()).alias("matches"),
        )

    return join_sparse_results(docs, results, build_output)


def _candidate_windows(
    texts: DataFrame, widths: list[int], bloom_filter: Broadcast
) -> DataFrame:
    """Return each document's distinct windows that pass the Bloom filter, with their token values."""

    def extract_windows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for variant, tokens in tokenize_variants(batch["text"]).items():
            doc_ends = list_offsets(tokens.counts)[1:]
            canonical = tokens.canonical
            for width in widths:
                hashes = rolling_hashes(canonical, width)
                starts = np.flatnonzero(bloom.might_contain(bloom_filter, hashes))
                starts = starts[
                    starts + width
                    <= doc_ends[np.searchsorted(doc_ends, starts, side="right")]
                ]
                row_idx = np.searchsorted(doc_ends, starts, side="right")
                dedup_keys = rolling_hashes(tokens.values, width)[
                    starts
                ] + splitmix64_mix(hashes[starts] + row_idx.view(np.uint64))
                unique_idx = np.unique(dedup_keys, return_index=True)[1]
                yield (
                    batch["row_key"].take(row_idx[unique_idx]),
                    pa.repeat(variant, len(unique_idx)),
                    hashes[starts[unique_idx]].view(np.int64),
                    _slice_windows(
                        tokens.values.view(np.int64), starts[unique_idx], width
                    ),
                )

    return map_batches(
        texts,
        extract_windows,
        f"row_key {ROW_KEY_TYPE}, reading string, hash bigint, doc_values array<bigint>",
    )


def _slice_windows(values: np.ndarray, starts: np.ndarray, width: int) -> pa.ListArray:
    widths = np.full(len(starts), width)
    return to_list_array(values[ranges(starts, widths)], widths)


def _score_matches(shared_windows: DataFrame, rules: MatchRules) -> DataFrame:
    """Score shared windows per document, family and tokenization variant, keeping matches that satisfy ``rules``.

    Each item value is bound to the document value that occupies most of its positions, so a document with
    several versions of one question is scored on the most consistent one. All aggregations reuse a single
    shuffle by document.
    """
    match_keys = ["row_key", "reading", "family", "item_id", "n_own"]
    exploded = F.posexplode(F.arrays_zip("item_values", "doc_values", "is_slot")).alias(
        "step", "token"
    )
    tokens = shared_windows.repartition("row_key").select(
        *match_keys, "start", "own_start", "own_end", exploded
    )
    pos = F.col("start") + F.col("step")
    bindings = tokens.groupBy(
        *match_keys, "token.item_values", "token.is_slot", "token.doc_values"
    ).agg(
        F.collect_set(pos).alias("places"),
        F.collect_set(
            F.when((pos >= F.col("own_start")) & (pos < F.col("own_end")), pos)
        ).alias("owned"),
    )
    value_stats = bindings.groupBy(*match_keys, "item_values", "is_slot").agg(
        *(
            F.size(F.array_distinct(F.flatten(F.collect_list(name)))).alias(f"n_{name}")
            for name in ("places", "owned")
        ),
        F.max(F.size("places")).alias("n_agreeing"),
        F.bool_and(F.col("doc_values") != F.col("item_values")).alias("is_changed"),
    )
    n_repeats, n_consistent = (
        F.sum(F.when(F.col("is_slot"), F.col(name) - 1))
        for name in ("n_places", "n_agreeing")
    )
    scores = value_stats.groupBy(*match_keys).agg(
        F.sum("n_owned").alias("n_covered"),
        (F.sum("n_owned") / F.col("n_own")).alias("coverage"),
        F.coalesce(F.try_divide(n_consistent, n_repeats), F.lit(1.0)).alias(
            "slot_consistency"
        ),
        F.count_if("is_changed").alias("changed"),
    )
    is_covered = (F.col("n_covered") >= rules.min_tokens) | (
        F.col("coverage") >= rules.min_coverage
    )
    return scores.filter(
        is_covered & (F.col("slot_consistency") >= rules.min_consistency)
    )
