"""Deduplicate lines that occur in many documents.

A pair of Bloom filters, for hashes seen once and seen twice, filters out lines that occur in only one document.
Only the candidate duplicates are shuffled, then counted exactly by their text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemalake.llm import bloom
from hemalake.llm.arrays import (
    to_list_array,
    list_parent_indices,
    positions_in_list,
    run_start_mask,
    hash_strings,
)
from hemalake.llm.documents import (
    ROW_KEY_TYPE,
    map_batches,
    row_key,
    text_or_empty,
    join_sparse_results,
)
from hemalake.llm.expressions import let
from hemalake.llm.staging import settle, staged


def dedup_lines(
    docs: DataFrame,
    min_length: int = 40,
    min_documents: int = 5,
    keep: Literal["first", "last"] = "first",
) -> DataFrame:
    """Deduplicate lines across documents, adding ``kept_text``, ``n_lines`` and ``n_dropped`` columns.

    Lines are split on line feeds and compared after ASCII whitespace trimming and ASCII lowercasing.
    A line of at least ``min_length`` code points found in at least ``min_documents`` documents is kept only in the
    one with the smallest (``keep="first"``) or largest (``keep="last"``) ID, which retains all its occurrences.

    Null or empty text counts as one empty line. Rows with the same ID count as one document, as do all rows
    with a null ID, which keep a duplicate line only if no row with a non-null ID contains it.

    Texts are never truncated. Duplicate rows are preserved, existing columns with the output names are overwritten,
    and empty input produces empty output.
    """
    candidates = _candidate_duplicate_lines(
        docs.select(row_key(), text_or_empty()), min_length
    )
    with staged(candidates) as lines:
        doc_id = F.col("row_key.doc_id")
        line_docs = lines.select("line", doc_id).distinct()
        retained_doc_id = {"first": F.min, "last": F.max}[keep]("doc_id")
        duplicates = line_docs.groupBy("line").agg(
            F.count("*").alias("n_documents"), retained_doc_id.alias("keeper")
        )
        duplicates = settle(duplicates.filter(F.col("n_documents") >= min_documents))
        lines_to_drop = lines.join(duplicates.hint("merge"), "line").filter(
            ~doc_id.eqNullSafe(F.col("keeper"))
        )
        drops_by_row = settle(
            lines_to_drop.groupBy("row_key").agg(
                F.flatten(F.collect_set("numbers")).alias("numbers")
            )
        )

    def drop_lines(drops: Column, lines: Column) -> Column:
        drop_indices = F.coalesce(drops["numbers"], F.array())
        kept_lines = F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), drop_indices),
            lambda i: lines[i],
        )
        return F.struct(
            F.array_join(kept_lines, "\n").alias("kept_text"),
            F.size(lines).cast("bigint").alias("n_lines"),
            F.size(drop_indices).cast("bigint").alias("n_dropped"),
        )

    all_lines = F.split(text_or_empty(), "\n")
    return join_sparse_results(
        docs,
        drops_by_row,
        lambda drops: let(all_lines, lambda lines: drop_lines(drops, lines)),
    )


def _candidate_duplicate_lines(texts: DataFrame, min_length: int) -> DataFrame:
    """Return each row's lines that may also occur in another row, along with their line numbers."""

    def hash_lines(batch: pa.RecordBatch) -> Iterator[tuple]:
        _, lines, _ = _distinct_lines(batch["text"], min_length)
        yield (hash_strings(lines).view(np.int64),)

    n_line_feeds = F.octet_length("text") - F.octet_length(
        F.replace("text", F.lit("\n"))
    )
    n_lines = texts.agg(F.sum(n_line_feeds + 1)).first()[0] or 0
    duplicate_filter = bloom.build_duplicate_filter(
        map_batches(texts.select("text"), hash_lines, "hash bigint"), n_lines
    )

    def find_candidates(batch: pa.RecordBatch) -> Iterator[tuple]:
        row_indices, lines, line_numbers = _distinct_lines(batch["text"], min_length)
        is_candidate = bloom.might_contain(duplicate_filter, hash_strings(lines))
        yield batch["row_key"].take(row_indices[is_candidate]), lines.filter(
            is_candidate
        ), line_numbers.filter(is_candidate)

    return map_batches(
        texts,
        find_candidates,
        f"row_key {ROW_KEY_TYPE}, line string, numbers array<int>",
    )


def _distinct_lines(
    texts: pa.Array, min_length: int
) -> tuple[np.ndarray, pa.Array, pa.ListArray]:
    """Return the row index, normalized line and line numbers for each text's distinct lines that meet ``min_length``."""
    line_lists = pc.split_pattern(texts, "\n")
    counts = line_lists.value_lengths().to_numpy()
    lines = pc.ascii_lower(pc.ascii_trim_whitespace(line_lists.flatten()))
    eligible = np.flatnonzero(pc.utf8_length(lines).to_numpy() >= min_length)
    encoded = lines.take(eligible).dictionary_encode()
    packed_keys = (
        list_parent_indices(counts)[eligible] << 32 | encoded.indices.to_numpy()
    )
    order = np.argsort(packed_keys, kind="stable")
    run_starts = np.flatnonzero(run_start_mask(packed_keys[order]))
    line_numbers = to_list_array(
        positions_in_list(counts)[eligible[order]].astype(np.int32),
        np.diff(run_starts, append=len(order)),
    )
    row_indices, codes = np.divmod(packed_keys[order[run_starts]], 2**32)
    return row_indices, encoded.dictionary.take(codes), line_numbers
