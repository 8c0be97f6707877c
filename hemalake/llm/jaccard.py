"""Group near duplicates by the exact Jaccard similarity of their word shingles.

1. Build a parity sketch per size band for each shingle set, and count the signatures of all blocks.
2. By the pigeonhole principle, a fixed quota of a set's blocks is enough to find all its matches. Select the rarest,
   so shared boilerplate generates no candidates, and prune sets whose rarest blocks are unique.
3. Bucket sets by signature and verify each against the bucket's most central set, its anchor.
4. Compare only the sets that fail verification with the anchor's other members, in tiles of bounded size.
5. Compute the groups as connected components of the verified links.

Identical sets are deduplicated from step 2 on. Near duplicates that all match their anchor cost one comparison each,
regardless of group size. Step 4 is evenly partitioned, but compares each unmatched member's sketch with those of
all other members.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hemalake.llm import bloom
from hemalake.llm.arrays import to_list_array, count_per_list, list_parent_indices
from hemalake.llm.components import connected_components
from hemalake.llm.documents import (
    ROW_KEY_TYPE,
    map_batches,
    row_key,
    text_or_empty,
    unused_column_name,
    join_results,
    join_sparse_results,
)
from hemalake.llm.parity import BandSketches, ShingleSets, Similarity
from hemalake.llm.staging import settle, staged
from hemalake.llm.tiles import link_unmatched_members, count_linked_rows


class _Candidates(NamedTuple):
    """The mapping from row key to set id, the shingles of candidate sets, and their anchor assignments."""

    keys: DataFrame
    sets: DataFrame
    members: DataFrame


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest id in the document's connected component.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text shorter than ``shingle_words`` forms one
    shingle. Two texts are linked if their similarity is at least ``threshold``, with no false negatives. Null texts
    and texts without words are never linked. ``component_id`` is null if every id in the group is null.

    ``count_links`` adds ``n_links``, the number of other rows linked to each row. Unlike grouping, this requires
    comparing every pair of distinct near duplicates.

    Texts are never truncated. Duplicate rows are preserved, existing columns with an output column's name are
    overwritten, and empty input gives empty output.
    """
    similarity = Similarity.of(shingle_words, threshold)
    candidates = _find_candidates(docs, similarity)
    groups = _assign_components(candidates, similarity).select(
        "row_key", "n_shingles", "component_id"
    )
    if count_links:
        groups = settle(groups.join(_count_links(candidates, similarity), "row_key"))
    return join_results(docs, groups, lambda result: result.dropFields("row_key"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate each `group_near_duplicates` group to exactly one row, keeping the smallest id.

    Ties between rows with the same id and text go to the row whose JSON representation sorts first.
    """
    similarity = Similarity.of(shingle_words, threshold)
    groups = _assign_components(_find_candidates(docs, similarity), similarity)
    duplicate_keys = groups.filter("NOT is_keeper OR n_rows > 1").select(
        "row_key", "is_keeper"
    )
    keep_col = unused_column_name(docs)
    with_placeholder = docs.withColumn(keep_col, F.lit(None))
    flagged = join_sparse_results(
        with_placeholder,
        duplicate_keys,
        lambda result: F.struct(result["is_keeper"].alias(keep_col)),
    )
    first_row = F.min_by(F.struct("*"), F.to_json(F.struct("*"))).alias("first")
    deduplicated = (
        flagged.filter(F.col(keep_col))
        .groupBy("doc_id", "text")
        .agg(first_row)
        .select("first.*")
    )
    return flagged.filter(F.col(keep_col).isNull()).union(deduplicated).drop(keep_col)


def _find_candidates(docs: DataFrame, similarity: Similarity) -> _Candidates:
    texts = docs.select(row_key(), text_or_empty())
    signature_counts = _shared_signatures(texts, similarity)
    bloom_filter = bloom.build_bloom_filter(
        signature_counts.select("signature"), signature_counts.count()
    )
    with staged(_prefilter_sets(texts, similarity, bloom_filter)) as prefiltered:
        sets = settle(
            prefiltered.filter("size(shingles) > 0")
            .select("set_id", "shingles")
            .dropDuplicates(["set_id"])
        )
        keys = settle(
            prefiltered.groupBy("row_key", "set_id", "n_shingles").agg(
                F.count("*").alias("n_rows")
            )
        )
    members = _verify_against_anchors(
        _select_rarest_blocks(sets, signature_counts, similarity, bloom_filter),
        sets,
        similarity,
    )
    return _Candidates(keys, sets, members)


def _assign_components(candidates: _Candidates, similarity: Similarity) -> DataFrame:
    """Return ``n_rows``, ``n_shingles`` and ``component_id`` per row key. ``is_keeper`` marks one key per group."""
    keys, sets, members = candidates
    anchor_links = members.filter("is_linked").select("anchor", "set_id")
    links = anchor_links.union(link_unmatched_members(members, sets, similarity))
    roots = connected_components(links).withColumnRenamed("node", "set_id")

    with_roots = keys.filter("n_shingles > 0").join(roots, "set_id", "left")
    with_roots = settle(with_roots.withColumn("root", F.coalesce("root", "set_id")))
    nulls_last_key = F.struct(F.col("row_key.doc_id").isNull(), "row_key")
    canonical_keys = settle(
        with_roots.groupBy("root").agg(F.min(nulls_last_key)["row_key"].alias("keeper"))
    )
    empty_docs = keys.filter("n_shingles = 0").withColumn("keeper", F.col("row_key"))
    assignments = (
        with_roots.join(canonical_keys, "root").drop("root").unionByName(empty_docs)
    )
    return settle(
        assignments.selectExpr(
            "row_key",
            "n_rows",
            "n_shingles",
            "keeper.doc_id AS component_id",
            "row_key = keeper AS is_keeper",
        )
    )


def _count_links(candidates: _Candidates, similarity: Similarity) -> DataFrame:
    keys, sets, members = candidates
    row_counts = (
        keys.filter("n_shingles > 0")
        .groupBy("set_id")
        .agg(F.sum("n_rows").alias("n_copies"))
    )
    link_counts = count_linked_rows(
        members, sets.join(row_counts, "set_id"), similarity
    )
    with_counts = keys.join(
        settle(row_counts.join(link_counts, "set_id", "left")), "set_id", "left"
    )
    return with_counts.selectExpr(
        "row_key", "coalesce(n_copies - 1, 0) + coalesce(n_linked, 0) AS n_links"
    )


def _shared_signatures(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the signatures shared by multiple rows, with their ``frequency``."""

    def compute_signatures(batch: pa.RecordBatch) -> Iterator[tuple]:
        yield (
            BandSketches.of(
                ShingleSets.of_texts(batch["text"], similarity.shingle_words),
                similarity,
            ).signatures,
        )

    blocks = map_batches(texts.select("text"), compute_signatures, "signature bigint")
    return settle(
        blocks.groupBy("signature")
        .agg(F.count("*").alias("frequency"))
        .filter("frequency > 1")
    )


def _remaining_quotas(
    sketches: BandSketches, bloom_filter: Broadcast
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of possibly shared blocks, and each sketch's quota minus its known unique (rarest) blocks."""
    maybe_shared = bloom.might_contain(bloom_filter, sketches.signatures)
    return maybe_shared, sketches.quotas - count_per_list(
        ~maybe_shared, sketches.n_blocks
    )


def _prefilter_sets(
    texts: DataFrame, similarity: Similarity, bloom_filter: Broadcast
) -> DataFrame:
    """Return the digest and size of each row's shingle set, including the shingles only for candidate sets."""

    def prefilter_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        sets = ShingleSets.of_texts(batch["text"], similarity.shingle_words)
        sketches = BandSketches.of(sets, similarity)
        _, quotas = _remaining_quotas(sketches, bloom_filter)
        is_candidate = (
            np.bincount(sketches.owners[quotas > 0], minlength=len(batch)) > 0
        )
        shingles = sets.shingles[np.repeat(is_candidate, sets.sizes)].view(np.int64)
        yield batch["row_key"], sets.digests(), sets.sizes, to_list_array(
            shingles, sets.sizes * is_candidate
        )

    schema = f"row_key {ROW_KEY_TYPE}, set_id binary, n_shingles bigint, shingles array<bigint>"
    return map_batches(texts, prefilter_batch, schema)


def _select_rarest_blocks(
    sets: DataFrame,
    signature_counts: DataFrame,
    similarity: Similarity,
    bloom_filter: Broadcast,
) -> DataFrame:
    """Return the rarest shared signatures within each sketch's quota. ``centrality`` sums the sketch's frequencies."""

    def extract_blocks(batch: pa.RecordBatch) -> Iterator[tuple]:
        sketches = BandSketches.of(ShingleSets.of_lists(batch["shingles"]), similarity)
        maybe_shared, quotas = _remaining_quotas(sketches, bloom_filter)
        is_candidate = maybe_shared & np.repeat(quotas > 0, sketches.n_blocks)
        sketch_idx = list_parent_indices(sketches.n_blocks)[is_candidate]
        set_ids = batch["set_id"].take(sketches.owners[sketch_idx])
        yield set_ids, sketches.bands[sketch_idx], quotas[
            sketch_idx
        ], sketches.signatures[is_candidate]

    blocks = map_batches(
        sets,
        extract_blocks,
        "set_id binary, band bigint, quota bigint, signature bigint",
    ).join(signature_counts.hint("merge"), "signature", "left")
    rank_window = Window.partitionBy("set_id", "band").orderBy(
        F.asc_nulls_first("frequency"), "signature"
    )
    sketch_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = blocks.withColumns(
        {
            "rank": F.row_number().over(rank_window),
            "centrality": F.sum("frequency").over(sketch_window),
        }
    )
    return settle(
        ranked.filter("rank <= quota AND frequency IS NOT NULL").select(
            "signature", "set_id", "centrality"
        )
    )


def _verify_against_anchors(
    blocks: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return distinct (``anchor``, ``set_id``) pairs, excluding self-pairs. ``is_linked`` marks verified matches."""
    anchors = settle(
        blocks.groupBy("signature")
        .agg(
            F.max(F.struct("centrality", "set_id"))["set_id"].alias("anchor"),
            F.count("*").alias("n_sets"),
        )
        .filter("n_sets > 1")
    )
    members = (
        blocks.join(anchors, "signature")
        .filter("set_id <> anchor")
        .select("anchor", "set_id")
        .distinct()
    )
    pairs = members.join(sets, "set_id").join(
        sets.toDF("anchor", "anchor_shingles"), "anchor"
    )
    size, anchor_size, n_shared = (
        F.size(shingles).cast("bigint")
        for shingles in (
            "shingles",
            "anchor_shingles",
            F.array_intersect("shingles", "anchor_shingles"),
        )
    )
    is_linked = similarity.holds(n_shared, size + anchor_size)
    return settle(
        pairs.select(
            "anchor", "set_id", size.alias("size"), is_linked.alias("is_linked")
        )
    )
