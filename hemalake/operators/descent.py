"""One iteration of NN-Descent (Dong, Charikar and Li, 2011): a neighbor's neighbor is likely to be a neighbor.

A row's neighborhood consists of its neighbors and reverse neighbors. Each iteration compares the members of every
neighborhood pairwise and proposes pairs that are closer than a current neighbor of either member. Neighborhoods
are bounded in size and processed in blocks, and a point is shuffled at most once per block. The work therefore
scales linearly with the row count, and no task holds more than one block, even if a third of all rows share a
neighbor.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from hemalake.operators import cells

# Limits the points in one block to 128 MiB.
COORDINATES_PER_BLOCK = 2**24
MIN_BLOCKS = 16
_DISTANCE_BATCH_SIZE = 2**18

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def nearer_pairs(
    graph_df: DataFrame,
    points_df: DataFrame,
    k: int,
    max_degree: int,
    n_codes: int,
    n_coordinates: int,
) -> DataFrame:
    """Return edges ``(id, neighbor_id, distance)`` that would improve the graph, up to ``2 * k`` per id and block.

    ``graph_df`` is checkpointed and has up to ``max_degree`` rows ``(id, neighbor_id, distance, is_new)`` per id.
    Pairs in which neither member is new have already been compared. ``n_coordinates`` is the total number of
    coordinates in ``points_df``.
    """
    n_blocks = max(
        MIN_BLOCKS, math.ceil(2 * max_degree * n_coordinates / COORDINATES_PER_BLOCK)
    )
    neighborhoods_df = _build_neighborhoods(graph_df, max_degree).withColumn(
        "block", F.expr(f"pmod(xxhash64(center), {n_blocks})")
    )
    bounds_df = graph_df.groupBy("id").agg(F.max("distance").alias("bound"))
    member_ids_df = neighborhoods_df.selectExpr(
        "block", "explode(members) AS id"
    ).distinct()
    members_df = member_ids_df.join(bounds_df.hint("merge"), "id").join(
        points_df.hint("merge"), "id"
    )

    def group_by_block(df: DataFrame) -> GroupedData:
        # Both sides of the cogroup share lineage, so re-alias the columns to avoid ambiguous references.
        return df.toDF(*df.columns).repartition(2 * n_blocks, "block").groupBy("block")

    def search_block(
        block_neighborhoods: pa.Table, block_members: pa.Table
    ) -> pa.Table:
        return search_neighborhoods(block_neighborhoods, block_members, k, n_codes)

    output_schema = "id bigint, neighbor_id bigint, distance double"
    return (
        group_by_block(neighborhoods_df)
        .cogroup(group_by_block(members_df))
        .applyInArrow(search_block, output_schema)
    )


def _build_neighborhoods(graph_df: DataFrame, max_degree: int) -> DataFrame:
    """Collect the ``members`` of each ``center``, with the ``n_new`` new ones first. Skip centers with no new members.

    Only the nearest ``max_degree`` reverse neighbors are included. The rest still have their own neighborhoods.
    """
    forward_df = graph_df.selectExpr("id AS center", "neighbor_id AS member", "is_new")
    rank_sql = (
        "row_number() OVER (PARTITION BY neighbor_id ORDER BY distance, id) AS place"
    )
    reverse_df = (
        graph_df.selectExpr("neighbor_id", "id", "is_new", rank_sql)
        .filter(f"place <= {max_degree}")
        .drop("place")
    )
    return (
        forward_df.union(reverse_df)
        .groupBy("center")
        .agg(
            F.expr("collect_set(if(is_new, member, NULL)) AS recent"),
            F.collect_list("member").alias("everyone"),
        )
        .selectExpr(
            "center",
            "array_union(sort_array(recent), sort_array(everyone)) members",
            "size(recent) n_new",
        )
        .filter("n_new > 0")
    )


def search_neighborhoods(
    circles: pa.Table, members: pa.Table, k: int, n_codes: int
) -> pa.Table:
    """Return one block's best candidate edges, from each member's ``k`` nearest within ``bound`` per neighborhood."""
    members = members.sort_by("id")
    ids = members["id"].to_numpy()
    points = cells.to_matrix(members["point"])[:, :-1]
    bounds = members["bound"]
    sq_bounds = np.square(np.maximum(bounds.to_numpy() - cells.TIE_MARGIN, 0))
    flat_indices = np.searchsorted(ids, pc.list_flatten(circles["members"]).to_numpy())
    sizes = pc.list_value_length(circles["members"]).to_numpy()
    n_new = circles["n_new"].to_numpy()
    starts = np.cumsum(sizes) - sizes

    matches = []
    for size in np.unique(sizes):
        same_size_idx = np.flatnonzero(sizes == size)
        batch_size = max(1, _DISTANCE_BATCH_SIZE // int(size) ** 2)
        for batch in np.split(
            same_size_idx, range(batch_size, len(same_size_idx), batch_size)
        ):
            member_idx = flat_indices[starts[batch, None] + np.arange(size)]
            matches.append(
                _nearest_in_neighborhoods(
                    member_idx, n_new[batch], points, sq_bounds, k, n_codes
                )
            )
    query_idx, neighbor_idx, approx_sq_dists = map(np.concatenate, zip(*matches))

    unique_idx = np.unique(query_idx * len(ids) + neighbor_idx, return_index=True)[1]
    distance_order = unique_idx[
        np.lexsort((approx_sq_dists[unique_idx], query_idx[unique_idx]))
    ]
    query_idx, neighbor_idx = query_idx[distance_order], neighbor_idx[distance_order]
    keep_mask = (
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < 2 * k
    )
    query_idx, neighbor_idx = query_idx[keep_mask], neighbor_idx[keep_mask]
    edge_batches = zip(
        *(
            np.array_split(
                idx, 1 + len(query_idx) * points.shape[1] // _DISTANCE_BATCH_SIZE
            )
            for idx in (query_idx, neighbor_idx)
        )
    )
    distances = np.concatenate(
        [cells.lengths(points[src] - points[dst], n_codes) for src, dst in edge_batches]
    )
    return pa.table(
        {"id": ids[query_idx], "neighbor_id": ids[neighbor_idx], "distance": distances}
    )


def squared_distances(circles: np.ndarray, n_codes: int) -> np.ndarray:
    """Compute approximate pairwise squared distances within each of a batch of equal-sized neighborhoods."""
    numeric, codes = np.split(circles, [circles.shape[2] - n_codes], axis=2)
    numeric = numeric - numeric[:, :1]
    sq_norms = np.einsum("cpx,cpx->cp", numeric, numeric)
    sq_dists = (
        numeric @ (-2 * numeric).transpose(0, 2, 1)
        + sq_norms[:, :, None]
        + sq_norms[:, None, :]
    )
    for code in np.moveaxis(codes, 2, 0):
        sq_dists += cells.CATEGORY_MISMATCH_DISTANCE**2 * (
            code[:, :, None] != code[:, None, :]
        )
    return sq_dists


def _nearest_in_neighborhoods(
    member_idx: np.ndarray,
    n_new: np.ndarray,
    points: np.ndarray,
    sq_bounds: np.ndarray,
    k: int,
    n_codes: int,
) -> tuple[np.ndarray, ...]:
    """Return both point indices and the squared distance of each match. ``member_idx`` has one row per neighborhood."""
    size = member_idx.shape[1]
    sq_dists = squared_distances(points[member_idx], n_codes)
    is_old = np.arange(size) >= n_new[:, None]
    sq_dists[(is_old[:, :, None] & is_old[:, None, :]) | np.eye(size, dtype=bool)] = (
        np.inf
    )
    kth = min(k, size) - 1
    kth_sq_dist = np.nextafter(np.partition(sq_dists, kth, axis=2)[:, :, kth], np.inf)
    neighborhood, src, dst = np.nonzero(
        sq_dists < np.minimum(kth_sq_dist, sq_bounds[member_idx])[:, :, None]
    )
    return (
        member_idx[neighborhood, src],
        member_idx[neighborhood, dst],
        sq_dists[neighborhood, src, dst],
    )
