"""Pairwise comparison of shingle sets that share an anchor, split into tiles of bounded size.

``members`` has one row per set per anchor group, with ``anchor``, ``set_id``, ``size`` and ``is_linked`` (whether the
set is linked to the anchor). ``sets`` has the ``shingles`` of each ``set_id``. No tile emits more rows than it has sets.

A member of a large group is replicated to many tiles, so only its sketch (about 1/30 of its size) is shuffled at first.
Full shingles are then joined in only for tiles where the sketch prefilter finds a candidate match for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from hemalake.llm.arrays import to_list_array
from hemalake.llm.documents import map_batches
from hemalake.llm.parity import (
    ShingleSets,
    Similarity,
    find_all_links,
    build_bit_sketches,
    candidate_mask,
    find_spanning_links,
)
from hemalake.llm.staging import settle

# Approximate limits on the sets and shingles per chunk. Each tile compares two chunks.
CHUNK_SETS = 256
CHUNK_SHINGLES = 2**20

_TILE_KEY = ("anchor", "first", "second")
_SKETCH_SCHEMA = "set_id binary, sketch array<bigint>"


def link_unmatched_members(
    members: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return spanning edges (set id pairs) connecting members not linked to their anchor with all their matches."""

    def find_tile_links(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        components = np.where(tile["is_linked"].to_numpy(), -1, np.arange(len(tile)))
        links = list(
            find_spanning_links(
                _to_shingle_sets(tile), *_chunk_masks(key, tile), components, similarity
            )
        )
        left, right = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table(
            {"one": tile["set_id"].take(left), "other": tile["set_id"].take(right)}
        )

    return _group_by_tile(members, sets, similarity).applyInArrow(
        find_tile_links, "one binary, other binary"
    )


def count_linked_rows(
    members: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compute ``n_linked`` for each ``set_id``: the sum of ``n_copies`` over its matching sets.

    ``sets`` must also have an ``n_copies`` column. A pair sharing several anchors is counted only at the smallest.
    """

    def count_tile_links(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        lower_anchors = [
            {anchor for anchor in ids if anchor < key[0].as_py()}
            for ids in tile["anchors"].to_pylist()
        ]
        n_copies = tile["n_copies"].to_numpy()
        n_linked = np.zeros(len(tile), np.int64)
        for i, matches in find_all_links(
            _to_shingle_sets(tile), *_chunk_masks(key, tile), similarity
        ):
            new_matches = [
                j
                for j in matches.tolist()
                if lower_anchors[i].isdisjoint(lower_anchors[j])
            ]
            n_linked[i] += n_copies[new_matches].sum()
            n_linked[new_matches] += n_copies[i]
        return pa.table({"set_id": tile["set_id"], "n_linked": n_linked})

    memberships = members.select("anchor", "set_id").union(
        members.select("anchor", "anchor").distinct()
    )
    anchors = memberships.groupBy("set_id").agg(
        F.collect_list("anchor").alias("anchors")
    )
    anchored = settle(sets.join(anchors, "set_id"))
    unlinked = anchored.selectExpr(
        "explode(anchors) AS anchor",
        "set_id",
        "size(shingles) AS size",
        "false AS is_linked",
    )
    counts = _group_by_tile(unlinked, anchored, similarity).applyInArrow(
        count_tile_links, "set_id binary, n_linked bigint"
    )
    return counts.groupBy("set_id").agg(F.sum("n_linked").alias("n_linked"))


def _group_by_tile(
    members: DataFrame, sets: DataFrame, similarity: Similarity
) -> GroupedData:
    """Filter each tile to members with a candidate match, join them with ``sets``, and group by tile."""

    def build_sketches(batch: pa.RecordBatch) -> Iterator[tuple]:
        words, n_words = build_bit_sketches(ShingleSets.of_lists(batch["shingles"]))
        yield batch["set_id"], to_list_array(words.view(np.int64), n_words)

    def filter_candidates(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        sizes = tile["size"].to_numpy().astype(np.int64)
        sketches = tile["sketch"].combine_chunks()
        return tile.drop_columns("sketch").filter(
            candidate_mask(sizes, sketches, *_chunk_masks(key, tile), similarity)
        )

    assignments = _assign_tiles(
        members,
        map_batches(sets.select("set_id", "shingles"), build_sketches, _SKETCH_SCHEMA),
    )
    candidates = assignments.groupBy(*_TILE_KEY).applyInArrow(
        filter_candidates, assignments.drop("sketch").schema
    )
    return candidates.join(sets.hint("merge"), "set_id").groupBy(*_TILE_KEY)


def _assign_tiles(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Hash members into chunks and replicate each member to every tile that includes its chunk.

    Unlinked members take the lowest chunk indices and linked members the rest. A tile's first chunk is always unlinked.
    """

    def count_chunks(condition: Column) -> Column:
        load = F.greatest(
            F.count_if(condition) / CHUNK_SETS,
            F.sum(F.when(condition, F.col("size"))) / CHUNK_SHINGLES,
        )
        return F.ceil(load)

    linked = F.col("is_linked")
    layouts = settle(
        members.groupBy("anchor")
        .agg(
            count_chunks(~linked).alias("n_loose"),
            count_chunks(linked).alias("n_linked"),
            F.count("*").alias("n_members"),
        )
        .filter("n_loose > 0 AND n_members > 1")
    )
    chunk = F.expr(
        "if(is_linked, n_loose + pmod(xxhash64(set_id), n_linked), pmod(xxhash64(set_id), n_loose))"
    )
    paired_chunk = F.expr(
        "explode(sequence(0L, n_loose + if(is_linked, 0, n_linked) - 1))"
    )
    return (
        members.join(layouts, "anchor")
        .join(sketches.hint("merge"), "set_id")
        .select(
            "anchor",
            "is_linked",
            "size",
            *sketches.columns,
            chunk.alias("chunk"),
            paired_chunk.alias("opposite"),
        )
        .withColumns(
            {
                "first": F.least("chunk", "opposite"),
                "second": F.greatest("chunk", "opposite"),
            }
        )
    )


def _to_shingle_sets(tile: pa.Table) -> ShingleSets:
    return ShingleSets.of_lists(tile["shingles"].combine_chunks())


def _chunk_masks(key: tuple[pa.Scalar, ...], tile: pa.Table) -> list[np.ndarray]:
    """Return the row indices of the tile's first and second chunks."""
    return [
        np.flatnonzero(tile["chunk"].to_numpy() == chunk.as_py()) for chunk in key[1:]
    ]
