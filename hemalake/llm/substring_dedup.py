"""Exact substring deduplication: remove all long repeated byte strings using suffix arrays of bounded size.

1. Split texts into segments so that all occurrences of a window fall in segments with the same anchor.
2. Drop anchors that occur once, since they have no repeats. Read and deduplicate only the remaining segments.
3. Shuffle the segments by anchor and build one suffix array per batch. Adjacent suffixes with a long enough
   common prefix are repeats.
4. Reprocess skewed anchors (shared by too many segments, e.g. at the edges of a common passage) with longer
   anchors. In the base case the anchor is the whole window, so deduplication leaves one segment per anchor.

The same search finds passages shared between documents. In that mode, each word is encoded as a short hash and
each segment has an owner document. Repeats within a single owner count once.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemalake.llm import bloom, minimizers
from hemalake.llm.arrays import (
    WordBatch,
    flatten_bytes,
    list_offsets,
    list_parent_indices,
    ranges,
    run_start_mask,
    hash_strings,
)
from hemalake.llm.documents import (
    ROW_KEY_TYPE,
    map_batches,
    map_partitions,
    row_key,
    text_or_empty,
    join_sparse_results,
)
from hemalake.llm.expressions import let
from hemalake.llm.staging import settle, staged
from hemalake.llm.suffix_array import SuffixArray
from hemalake.operators.lookup import Lookup
from hemalake.operators.unions import union_sources

# Each recursion level divides the number of candidate anchors per window by this factor.
NARROWING_FACTOR = 16
# Size of a word hash. Two distinct words collide with a probability of about 1 in 17 million.
CODE_BYTES = 3


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    max_group_size: int = 512,
    passage_words: int | None = None,
) -> DataFrame:
    """Add ``removed_spans`` (the ``start`` and exclusive ``end`` of each run of repeated bytes) and ``kept_bytes``.

    A byte of the UTF-8 text is removed if it falls in a window of ``min_bytes`` bytes that also occurs elsewhere
    in the input, including in the same text (overlapping or not) or in a duplicate row. All occurrences are
    removed, and matches never span texts. A span boundary may split a character, so the remaining content is
    returned as binary; it is empty for a null text.

    Setting ``passage_words`` also adds ``shared_passages``: the spans, in word offsets, covered by runs of that
    many words that occur in another document. These spans are only reported, not removed. Words are split on
    ASCII whitespace and ASCII-lowercased. Rows with the same id and text count as the same document.

    ``max_group_size`` limits the number of segments per anchor processed in one task and does not affect the
    result. Texts without repeats are never shuffled.

    Texts are never truncated. Duplicate rows are preserved, existing columns named like an output column are
    overwritten, and empty input produces empty output.
    """
    content = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    piece_key = row_key().alias("piece")
    copies = F.lit(1).cast("bigint").alias("copies")
    texts = docs.select(
        piece_key,
        content.alias("bytes"),
        copies,
        F.lit(None).cast("bigint").alias("owner"),
    )
    # Run the searches sequentially: each needs scratch space of about twice the corpus size.
    span_dfs = {
        "removed_spans": _find_repeated_spans(
            texts, min_bytes, _initial_anchor_choices(min_bytes), max_group_size
        )
    }
    if passage_words:
        span_dfs["shared_passages"] = _find_shared_passages(
            docs.select(piece_key, text_or_empty()), passage_words, max_group_size
        )
    spans = (
        df.selectExpr("piece AS row_key", f"struct(start, end) AS {name}")
        for name, df in span_dfs.items()
    )
    span_aggs = (F.sort_array(F.collect_list(name)).alias(name) for name in span_dfs)
    spans_by_row = settle(union_sources(spans).groupBy("row_key").agg(*span_aggs))

    def remove_spans(spans: Column, text: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(text))
        parts = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(text, start + 1, end - start).cast("string"),
        )
        return F.array_join(parts, "").cast("binary")

    def build_output(row_spans: Column) -> Column:
        removed, *shared = (
            F.coalesce(row_spans[name], F.array()).alias(name) for name in span_dfs
        )
        return F.struct(
            removed,
            let(content, lambda text: remove_spans(removed, text)).alias("kept_bytes"),
            *shared,
        )

    return join_sparse_results(docs, spans_by_row, build_output)


def _find_shared_passages(
    texts: DataFrame, min_words: int, max_group_size: int
) -> DataFrame:
    """Return ``piece`` and the ``start`` and ``end`` word offsets of each passage shared with another piece."""

    def encode_words(batch: pa.RecordBatch) -> Iterator[tuple]:
        words = WordBatch.split(batch["text"])
        codes = (
            hash_strings(words.distinct)
            .view(np.uint8)
            .reshape(-1, 8)[:, :CODE_BYTES]
            .take(words.codes, axis=0)
        )
        bounds = itertools.pairwise(list_offsets(words.counts))
        yield batch["piece"], [codes[start:end].tobytes() for start, end in bounds]

    window = CODE_BYTES * min_words
    with staged(
        map_batches(texts, encode_words, f"piece {ROW_KEY_TYPE}, bytes binary")
    ) as encoded:
        pieces = encoded.selectExpr("*", "1L AS copies", "xxhash64(piece) AS owner")
        spans = _find_repeated_spans(
            pieces, window, _initial_anchor_choices(window), max_group_size
        )
    word_offsets = (
        f"(start + {CODE_BYTES - 1}) DIV {CODE_BYTES} AS start",
        f"end DIV {CODE_BYTES} AS end",
    )
    return spans.selectExpr("piece", *word_offsets).filter(
        f"end - start >= {min_words}"
    )


def _initial_anchor_choices(window: int) -> int:
    return max(1, window * 2 // 3)


def _find_repeated_spans(
    pieces: DataFrame, window: int, anchor_choices: int, max_group_size: int
) -> DataFrame:
    """Return the ``piece``, ``start`` and ``end`` of each repeated span.

    ``pieces`` must have the columns ``piece``, ``bytes``, ``copies`` and ``owner``.
    """
    with staged(_candidate_segments(pieces, window, anchor_choices)) as segments:
        repeats = _find_segment_repeats(
            segments, window, anchor_choices, max_group_size
        )
        segment_offsets = segments.select(
            "piece", "digest", F.col("start").alias("offset")
        )
        spans = segment_offsets.join(repeats.toDF("digest", "start", "end"), "digest")
        return settle(
            _merge_spans(
                spans.selectExpr(
                    "piece", "offset + start AS start", "offset + end AS end"
                )
            )
        )


def _find_segment_repeats(
    segments: DataFrame, window: int, anchor_choices: int, max_group_size: int
) -> DataFrame:
    """Return the segment digest, ``start`` and ``end`` of each repeated span in the distinct segments."""
    if anchor_choices == 1:
        # Each segment is a single window, so deduplication alone counts all of its occurrences.
        return (
            _deduplicate_segments(segments)
            .filter("copies > 1")
            .select("piece", F.lit(0), F.lit(window))
        )
    group_sizes = segments.groupBy("anchor").agg(
        F.count_distinct("digest").alias("n_distinct")
    )
    skewed_anchors = settle(group_sizes.filter(F.col("n_distinct") > max_group_size))
    if not skewed_anchors.count():
        return _search_suffix_arrays(_deduplicate_segments(segments), window)
    anchors = Lookup.measured(skewed_anchors).hinted
    repeats = _search_suffix_arrays(
        _deduplicate_segments(segments.join(anchors, "anchor", "anti")), window
    )
    with staged(
        _deduplicate_segments(segments.join(anchors, "anchor", "semi")).drop("anchor")
    ) as skewed_segments:
        return repeats.union(
            _find_repeated_spans(
                skewed_segments,
                window,
                max(1, anchor_choices // NARROWING_FACTOR),
                max_group_size,
            )
        )


def _candidate_segments(
    pieces: DataFrame, window: int, anchor_choices: int
) -> DataFrame:
    """Return the segments whose anchor occurs more than once. Anchors are counted before any text is shuffled."""

    def split_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        rows, anchors, starts, sizes, is_periodic = minimizers.split_segments(
            *flatten_bytes(batch["bytes"]), window, anchor_choices
        )
        owners = batch["owner"].take(rows)
        copies = batch["copies"].to_numpy()[rows] + (
            is_periodic & np.asarray(owners.is_null())
        )
        yield batch["piece"].take(rows), copies, owners, anchors, starts.astype(
            np.int32
        ), sizes.astype(np.int32)

    def extract_segments(text: Column) -> Column:
        return F.transform(
            "cuts",
            lambda seg: seg.withField(
                "bytes", F.substring(text, seg["start"] + 1, seg["size"])
            ),
        )

    key_type = pieces.schema["piece"].dataType.simpleString()
    schema = f"piece {key_type}, copies bigint, owner bigint, anchor bigint, start int, size int"
    with staged(map_batches(pieces, split_batch, schema)) as bounds:
        repeated_anchors = settle(
            bounds.groupBy("anchor").agg(_total_copies()).filter("copies > 1")
        )
        bounds_agg = F.collect_set(F.struct("anchor", "start", "size")).alias("cuts")
        candidate_bounds = settle(
            bounds.join(repeated_anchors, "anchor", "semi")
            .groupBy("piece")
            .agg(bounds_agg)
        )
    # Nearly all re-split segments are candidates, so the Bloom filter only pays off on whole texts.
    if anchor_choices == _initial_anchor_choices(window):
        pieces, _ = bloom.split_by_keys(
            pieces, F.col("piece"), candidate_bounds.select("piece")
        )
    candidates = pieces.join(candidate_bounds.hint("merge"), "piece")
    segments = candidates.select(
        "piece", "copies", "owner", F.inline(let(F.col("bytes"), extract_segments))
    )
    return segments.withColumn("digest", _digest())


def _total_copies() -> Column:
    """Return an aggregate that sums ``copies``, or takes the maximum if the whole group has the same owner."""
    return F.expr("if(min(owner) = max(owner), max(copies), sum(copies)) AS copies")


def _digest() -> Column:
    return F.unhex(F.substring(F.sha2("bytes", 256), 1, 32))


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    deduplicated = segments.groupBy("anchor", "bytes").agg(
        _total_copies(), F.min("owner").alias("owner")
    )
    return deduplicated.withColumn("piece", _digest())


def _search_suffix_arrays(segments: DataFrame, window: int) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_anchor(batches):
            # If every segment of an anchor has a duplicate, all of their windows are repeats and need no search.
            anchors = batch["anchor"].to_numpy()
            needs_search = np.isin(anchors, anchors[batch["copies"].to_numpy() == 1])
            duplicates = batch.filter(~needs_search)
            batch = batch.filter(needs_search)
            ends = pc.binary_length(duplicates["bytes"]).cast(pa.int32())
            yield pa.record_batch(
                {
                    "piece": duplicates["piece"],
                    "start": np.zeros(len(duplicates), np.int32),
                    "end": ends,
                }
            )

            copies = batch["copies"].to_numpy()
            owners = None if batch["owner"].null_count else batch["owner"].to_numpy()
            rows, starts, ends = find_repeated_runs(
                *flatten_bytes(batch["bytes"]), copies, owners, window
            )
            yield pa.record_batch(
                {"piece": batch["piece"].take(rows), "start": starts, "end": ends}
            )

    by_anchor = segments.repartition("anchor").sortWithinPartitions("anchor")
    return map_partitions(
        by_anchor, search_partition, "piece binary, start int, end int"
    )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign batch boundaries so that no anchor spans two batches. The input must be sorted by anchor."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        anchors = rows["anchor"].to_numpy()
        last_anchor_start = np.searchsorted(anchors, anchors[-1])
        yield rows.slice(0, last_anchor_start)
        pending = [rows.slice(last_anchor_start)]
    yield from pending


def find_repeated_runs(
    data: np.ndarray,
    lengths: np.ndarray,
    copies: np.ndarray,
    owners: np.ndarray | None,
    window: int,
) -> tuple[np.ndarray, ...]:
    """Return the segment index, start and end of each run of repeated windows.

    ``copies`` is the occurrence count of each segment. If ``owners`` is given, identical windows count as repeats
    of each other only when they have more than one owner.
    """
    bounds = list_offsets(lengths)
    n_windows = lengths - window + 1
    segment_at = np.full(len(data), -1, np.int32)
    segment_at[ranges(bounds[:-1], n_windows)] = list_parent_indices(n_windows)

    suffixes = SuffixArray(data, window)
    windows = suffixes.order[segment_at[suffixes.order] >= 0]
    segments = segment_at[windows]
    is_new = np.ones(len(windows), bool)
    is_new[1:] = suffixes.common_prefixes(windows[1:], windows[:-1]) < window
    is_duplicate = (
        ~is_new if owners is None else ~is_new & run_start_mask(owners[segments])
    )
    group_ids = np.cumsum(is_new)
    repeated = np.zeros(len(data), np.int8)
    repeated[windows] = (
        np.bincount(group_ids, is_duplicate | (copies[segments] > 1))[group_ids] > 0
    )

    continues_run = np.roll(repeated, 1) & repeated
    continues_run[bounds[:-1]] = 0
    first_windows = np.flatnonzero(repeated - continues_run)
    last_windows = np.flatnonzero(repeated - np.roll(continues_run, -1))
    rows = np.searchsorted(bounds, first_windows, side="right") - 1
    return (
        rows,
        (first_windows - bounds[rows]).astype(np.int32),
        (last_windows + window - bounds[rows]).astype(np.int32),
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans within each piece."""
    window_spec = Window.partitionBy("piece").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.distinct().withColumn("after_gap", F.col("start") > prev_max_end)
    runs = flagged.withColumn("run", F.count_if("after_gap").over(window_spec))
    return (
        runs.groupBy("piece", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )
