"""Distributed k-nearest-neighbor search without an all-pairs comparison.

1. Partition the space into cells of bounded size, using split thresholds fitted on samples.
2. Search each row's own (home) cell. The k-th distance there is an upper bound on the true k-th distance.
3. Send the row only to the other cells within that bound, and merge the results.

With low intrinsic dimensionality a row queries only a few cells, so the cost is linear in the row count. With high
dimensionality it queries nearly all. The approximate search therefore skips step 3 and builds several random
projection trees instead (Dasgupta and Freund, 2008): its work per row is the same at any size and dimensionality.
Its recall is not, so the verified search measures recall and refines the graph with `descent` until it meets the target.
"""

from __future__ import annotations

import itertools
import logging
import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from hemalake.functions.hashing import uniform_fraction
from hemalake.operators import cells, descent, piles
from hemalake.operators.lookup import Lookup
from hemalake.runtime import materialize, run_concurrently, settle

log = logging.getLogger(__name__)

ROWS_PER_CELL = 2048
N_RANDOM_TREES = 8
ROWS_PER_RANDOM_CELL = 256
# The cell tree is broadcast and takes about 50 bytes per cell. Past this limit, the cell size grows instead.
MAX_CELLS = 2_000_000
SAMPLE_PER_CELL = 32
MAX_FAN_OUT = 512
CELLS_PER_TASK = 64
# The points and search results for one bucket of random-tree cells take about 32 MiB.
VALUES_PER_BUCKET = 2**22
VISITORS_PER_SHIFT = 200_000
MIN_RECALL = 0.9
N_PROBES = 1000
# A descent round has stalled if it finds less than this fraction of the missing neighbors.
MIN_PROGRESS = 0.1
WIDTH_GROWTH_FACTOR = 1.5

_NEIGHBOR_LIST_SCHEMA = "id bigint, neighbor_id array<bigint>, distance array<double>"
# Fibonacci hashing multiplier: distributes regularly spaced ids evenly.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Pickle these modules by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(cells)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class _SearchConfig:
    """Parameters shared by the tasks of a search. If ``n_random_trees`` is 0, one axis-aligned tree is used."""

    k: int
    n_rows: int
    n_numbers: int
    n_codes: int
    n_cores: int
    min_rows_per_cell: int
    n_random_trees: int
    seed: int = 0

    @property
    def n_trees(self) -> int:
        return max(1, self.n_random_trees)

    @property
    def rows_per_cell(self) -> int:
        return max(
            self.min_rows_per_cell, math.ceil(self.n_trees * self.n_rows / MAX_CELLS)
        )

    @property
    def n_tasks(self) -> int:
        n_cells = self.n_trees * max(1, math.ceil(self.n_rows / self.rows_per_cell))
        n_tasks_by_size = math.ceil(n_cells * self.rows_per_cell / ROWS_PER_CELL)
        return max(min(n_tasks_by_size, self.n_cores), n_cells // CELLS_PER_TASK)

    @property
    def n_piles(self) -> int:
        n_values = (
            self.n_trees
            * self.n_rows
            * (self.n_numbers + self.n_codes + 1 + 3 * self.k)
        )
        return min(
            self.n_tasks,
            self.n_cores * (1 + n_values // (VALUES_PER_BUCKET * self.n_cores)),
        )

    def at_roots(self, points: DataFrame) -> DataFrame:
        """Replicate each point once per tree, with ``cell`` set to that tree's root."""
        return points.selectExpr(
            "*", f"explode(sequence(0, {self.n_trees - 1})) AS cell"
        )

    def cut_along(self, points: pa.Array | pa.ChunkedArray) -> np.ndarray:
        matrix = cells.to_matrix(points)
        return cells.projected(matrix, self.n_codes) if self.n_random_trees else matrix


def nearest_neighbors(
    rows: DataFrame,
    row_id: str,
    numbers: str,
    k: int,
    categories: str | None = None,
    n_rows: int | None = None,
    rows_per_cell: int = ROWS_PER_CELL,
) -> DataFrame:
    """Return each row's exact ``k`` nearest neighbors as ``(id, rank_no, neighbor_id, distance)``.

    Distances are Euclidean. ``numbers`` is an array of doubles. ``categories`` is an array with one integer code
    per categorical column, treated as if one-hot encoded. Ids must be unique integers. Identical rows are
    neighbors at distance 0.
    """
    points, config = _prepare_search(
        rows, row_id, numbers, categories, k, n_rows, rows_per_cell, 0
    )
    return _rank_neighbors(
        _explode_pairs(_search_cells(config.at_roots(points), config)), config.k
    )


def approximate_neighbors(
    rows: DataFrame,
    row_id: str,
    numbers: str,
    k: int,
    categories: str | None = None,
    n_rows: int | None = None,
    rows_per_cell: int = ROWS_PER_RANDOM_CELL,
    n_trees: int = N_RANDOM_TREES,
) -> DataFrame:
    """Like `nearest_neighbors`, but only compare rows that share a cell in at least one random projection tree."""
    points, config = _prepare_search(
        rows, row_id, numbers, categories, k, n_rows, rows_per_cell, n_trees
    )
    return _explode_ranked_lists(_search_random_trees(points, config)).filter(
        F.col("rank_no") <= config.k
    )


def verified_neighbors(
    rows: DataFrame,
    row_id: str,
    numbers: str,
    k: int,
    categories: str | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Like `approximate_neighbors`, but refine the result until its recall reaches `MIN_RECALL`.

    The results of all trees form a neighbor graph. Its recall is estimated by brute-force search on about `N_PROBES`
    rows, and rounds of `descent` run while it is below the target. When they stall, the neighbor lists are widened
    and new trees with larger cells add fresh candidates. A neighbor is only ever replaced by a nearer one.
    """
    points, config = _prepare_search(
        rows,
        row_id,
        numbers,
        categories,
        k,
        n_rows,
        ROWS_PER_RANDOM_CELL,
        N_RANDOM_TREES,
    )
    is_probe = uniform_fraction("id", 0, "probe") < N_PROBES / max(1, config.n_rows)
    width = config.n_trees * config.k
    n_coordinates = config.n_rows * (config.n_numbers + config.n_codes + 1)
    kth_distances, graph = run_concurrently(
        rows.sparkSession,
        lambda: _exact_kth_distances(points.filter(is_probe).toArrow(), points, config),
        lambda: _explode_ranked_lists(
            settle(_search_random_trees(points, config))
        ).withColumn("is_new", F.lit(True)),
    )
    prev_miss_rate = math.inf
    for n_rounds in itertools.count():
        recall = _recall_lower_bound(
            graph.filter(is_probe & (F.col("rank_no") <= config.k)),
            kth_distances,
            config.k,
        )
        log.info(
            "After %d rounds with lists of %d, at least %.3f of the neighbors are true.",
            n_rounds,
            width,
            recall,
        )
        if recall >= MIN_RECALL:
            return graph.filter(F.col("rank_no") <= config.k).drop("is_new")
        pairs = descent.nearer_pairs(
            graph, points, config.k, width, config.n_codes, n_coordinates
        )
        if 1 - recall > (1 - MIN_PROGRESS) * prev_miss_rate:
            config = replace(
                config, min_rows_per_cell=2 * config.rows_per_cell, seed=config.seed + 1
            )
            pairs = pairs.union(_explode_pairs(_search_random_trees(points, config)))
            width = math.ceil(WIDTH_GROWTH_FACTOR * width)
            prev_miss_rate = math.inf
        else:
            prev_miss_rate = 1 - recall
        graph = _merge_neighbor_graph(pairs, width, graph)


def _search_random_trees(points: DataFrame, config: _SearchConfig) -> DataFrame:
    """Find each row's ``k`` nearest neighbors in its cell of every random tree and merge them into one ranked list.

    Each point is projected once for all trees. Points are shuffled by cell, and results by query id, in packed
    buckets (see `piles`).
    """
    trees = _fit_cell_tree(config.at_roots(points), config)
    n_buckets = config.n_piles

    def partition_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            projections, forest = config.cut_along(batch["point"]), cells.CellTree(
                *trees.value
            )
            cell_ids = np.concatenate(
                [forest.locate(projections, root) for root in range(config.n_trees)]
            )
            ids = batch["id"].to_numpy()
            coords = cells.to_matrix(batch["point"])
            yield piles.partition_arrays(
                cell_ids % n_buckets,
                cell_ids,
                np.tile(ids, config.n_trees),
                np.tile(coords, (config.n_trees, 1)),
            )

    def search_bucket(bucket: pa.Table) -> pa.Table:
        cell_ids, ids, coords = piles.concat_arrays(bucket)
        order = np.argsort(cell_ids)
        sizes = np.unique(cell_ids, return_counts=True)[1]
        offsets = np.arange(0, coords.size + 1, coords.shape[1], np.int32)
        sorted_points = pa.table(
            {
                "id": ids[order],
                "point": pa.ListArray.from_arrays(offsets, coords[order].ravel()),
            }
        )
        cell_tables = map(
            sorted_points.slice, (np.cumsum(sizes) - sizes).tolist(), sizes.tolist()
        )
        neighbors = pa.concat_tables(
            [cells.search(cell, cell, config.k, config.n_codes) for cell in cell_tables]
        )
        query_ids = np.repeat(
            neighbors["id"].to_numpy(),
            pc.list_value_length(neighbors["distance"]).to_numpy(),
        )
        flattened = (
            pc.list_flatten(neighbors[name]).to_numpy()
            for name in ("neighbor_id", "distance")
        )
        return pa.table(
            piles.partition_arrays(
                (query_ids.astype(np.uint64) * _HASH_MULTIPLIER >> 32) % n_buckets,
                query_ids,
                *flattened,
            )
        )

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        return cells.merge_neighbor_pairs(*piles.concat_arrays(bucket))

    def group_by_bucket(rows: DataFrame) -> GroupedData:
        return rows.repartitionById(n_buckets, "pile").groupBy("pile")

    pairs = group_by_bucket(
        points.mapInArrow(partition_points, piles.SCHEMA)
    ).applyInArrow(search_bucket, piles.SCHEMA)
    return group_by_bucket(pairs).applyInArrow(merge_bucket, _NEIGHBOR_LIST_SCHEMA)


def _merge_neighbor_graph(pairs: DataFrame, width: int, graph: DataFrame) -> DataFrame:
    """Merge ``pairs`` into ``graph`` and checkpoint each row's ``width`` nearest. ``is_new`` flags the added pairs."""
    existing_pairs = graph.select("id", "neighbor_id", "distance", F.lit(False))
    return settle(
        _rank_neighbors(
            pairs.withColumn("is_new", F.lit(True)).union(existing_pairs), width
        )
    )


def _exact_kth_distances(
    probes: pa.Table, points: DataFrame, config: _SearchConfig
) -> dict[int, float]:
    """Compute the distance from each probe to its true k-th neighbor in one pass over the points."""
    broadcast_probes = points.sparkSession.sparkContext.broadcast(probes)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from cells.search(
                broadcast_probes.value, pa.table(batch), config.k, config.n_codes
            ).to_batches()

    return dict(
        _rank_neighbors(
            _explode_pairs(points.mapInArrow(search_batches, _NEIGHBOR_LIST_SCHEMA)),
            config.k,
        )
        .groupBy("id")
        .max("distance")
        .collect()
    )


def _recall_lower_bound(
    neighbors: DataFrame, kth_distances: dict[int, float], k: int
) -> float:
    """Return mean probe recall minus three standard errors. A hit is any neighbor within the true k-th distance."""
    if not kth_distances:
        return 1.0
    hit_counts = dict.fromkeys(kth_distances, 0)
    for probe_id, distance in neighbors.select("id", "distance").collect():
        hit_counts[probe_id] += distance <= kth_distances[probe_id] + cells.TIE_MARGIN
    recalls = np.array(list(hit_counts.values())) / k
    return recalls.mean() - 3 * recalls.std() / math.sqrt(len(recalls))


def _prepare_search(
    rows: DataFrame,
    row_id: str,
    numbers: str,
    categories: str | None,
    k: int,
    n_rows: int | None,
    rows_per_cell: int,
    n_random_trees: int,
) -> tuple[DataFrame, _SearchConfig]:
    """Convert the rows to ``id`` and ``point`` columns and build the search config."""
    n_rows = rows.count() if n_rows is None else n_rows
    codes = F.col(categories) if categories else F.array().cast("array<int>")
    scaled_codes = F.transform(codes, lambda code: code * float(cells.CODE_SPACING))
    points = rows.select(
        F.col(row_id).cast("bigint").alias("id"),
        F.concat(
            numbers, scaled_codes, F.array(uniform_fraction(row_id, 0, "spread"))
        ).alias("point"),
    )
    feature_counts = rows.select(F.size(numbers), F.size(codes)).first() or (0, 0)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return points, _SearchConfig(
        max(0, min(k, n_rows - 1)),
        n_rows,
        *feature_counts,
        n_cores,
        rows_per_cell,
        n_random_trees,
    )


def _explode_pairs(neighbor_lists: DataFrame) -> DataFrame:
    return neighbor_lists.selectExpr("id", "inline(arrays_zip(neighbor_id, distance))")


def _explode_ranked_lists(neighbor_lists: DataFrame) -> DataFrame:
    """Explode already ranked neighbor lists into the output schema of `_rank_neighbors`."""
    exploded = neighbor_lists.selectExpr(
        "id", "posexplode(arrays_zip(neighbor_id, distance)) AS (place, find)"
    )
    return exploded.selectExpr("id", "place + 1 AS rank_no", "find.*")


def _rank_neighbors(pairs: DataFrame, k: int) -> DataFrame:
    """Deduplicate the pairs and keep each id's ``k`` nearest. Extra columns take their minimum per pair."""
    window_spec = (
        f"PARTITION BY id ORDER BY rint(distance * 1e{cells.TIE_DECIMALS}), neighbor_id"
    )
    return (
        pairs.repartition("id")
        .groupBy("id", "neighbor_id")
        .agg(*(F.min(name).alias(name) for name in pairs.columns[2:]))
        .selectExpr(
            "id", f"row_number() OVER ({window_spec}) AS rank_no", *pairs.columns[1:]
        )
        .filter(f"rank_no <= {k}")
        # Tied distances can differ by floating-point error, so use a running max to keep them non-decreasing by rank.
        .withColumn(
            "distance", F.expr("max(distance) OVER (PARTITION BY id ORDER BY rank_no)")
        )
    )


def _search_cells(points: DataFrame, config: _SearchConfig) -> DataFrame:
    home_results = materialize(
        _search_home_cells(points, _fit_cell_tree(points, config), config)
    )
    queries_df = home_results.selectExpr(
        "explode(visits) AS cell", "0L AS shift", "id", "point", "bound"
    )
    candidates_df = home_results.selectExpr("cell", "0L AS shift", "id", "point")
    if config.n_rows > VISITORS_PER_SHIFT:
        queries_df, candidates_df = _salt_skewed_cells(queries_df, candidates_df)

    def search_cell(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return cells.search(
            queries,
            candidates,
            config.k,
            config.n_codes,
            queries["bound"].to_numpy() + cells.TIE_MARGIN,
        )

    def group_by_salted_cell(df: DataFrame) -> GroupedData:
        # Both sides derive from the same DataFrame, so re-alias the columns to avoid ambiguous references.
        return (
            df.toDF(*df.columns)
            .repartition(config.n_tasks, "cell", "shift")
            .groupBy("cell", "shift")
        )

    cross_cell_results = (
        group_by_salted_cell(queries_df)
        .cogroup(group_by_salted_cell(candidates_df))
        .applyInArrow(search_cell, _NEIGHBOR_LIST_SCHEMA)
    )
    return home_results.select(*cross_cell_results.columns).union(cross_cell_results)


def _search_home_cells(
    points: DataFrame, tree: Broadcast, config: _SearchConfig
) -> DataFrame:
    """Find each point's neighbors in its own cell, its distance ``bound``, and other cells to search (``visits``)."""

    def search_cell(cell_points: pa.Table) -> pa.Table:
        neighbors = cells.search(cell_points, cell_points, config.k, config.n_codes)
        bound = cells.to_matrix(neighbors["distance"]).max(axis=1, initial=0)
        radius = np.where(bound > 0, bound + cells.TIE_MARGIN, -1.0)
        coords = cells.to_matrix(cell_points["point"])
        row_indices, cell_ids = cells.CellTree(*tree.value).cells_within(
            coords, radius, config.n_codes
        )
        is_other_cell = cell_ids != cell_points["cell"][0].as_py()
        cells_to_search = cells.to_lists(
            row_indices[is_other_cell], cell_ids[is_other_cell], len(bound)
        )
        columns = [
            *neighbors.columns,
            cell_points["cell"],
            cell_points["point"],
            bound,
            cells_to_search,
        ]
        return pa.table(
            columns, names=[*neighbors.column_names, "cell", "point", "bound", "visits"]
        )

    schema = f"{_NEIGHBOR_LIST_SCHEMA}, cell int, point array<double>, bound double, visits array<int>"
    return _group_by_cell(points, tree, config).applyInArrow(search_cell, schema)


def _salt_skewed_cells(
    queries_df: DataFrame, candidates_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt the queries of each skewed cell and replicate its candidates for every salt value (``shift``)."""
    salt_counts = queries_df.groupBy("cell").agg(
        F.expr(f"ceil(count(*) / {VISITORS_PER_SHIFT}) AS n_shifts")
    )
    skewed_cells = Lookup.measured(materialize(salt_counts.filter("n_shifts > 1")))

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            skewed_cells.join(df, ["cell"])
            .fillna({"n_shifts": 1})
            .withColumn("shift", F.expr(salt_expr))
            .drop("n_shifts")
        )

    return add_salt(queries_df, "pmod(hash(id), n_shifts)"), add_salt(
        candidates_df, "explode(sequence(0, n_shifts - 1))"
    )


def _fit_cell_tree(points: DataFrame, config: _SearchConfig) -> Broadcast:
    """Fit and broadcast the cell tree. Each pass samples every cell, and a task splits it up to `MAX_FAN_OUT` ways.

    Every cell retains more than ``k`` sampled points, so that each row has ``k`` neighbors in its own cell.
    """
    sample_per_cell = max(SAMPLE_PER_CELL, 2 * (config.k + 1))

    def fit_subtree(sample: pa.Table) -> pa.Table:
        seed = sample["cell"][0].as_py() + (config.seed << 32)
        split_kwargs = (
            {"seed": seed} if config.n_random_trees else {"n_codes": config.n_codes}
        )
        subtree = cells.grow_tree(
            config.cut_along(sample.sort_by("id")["point"]),
            sample_per_cell,
            config.k + 1,
            **split_kwargs,
        )
        return pa.table(
            {
                "cell": sample["cell"][:1],
                **{name: [array] for name, array in subtree._asdict().items()},
            }
        )

    sc = points.sparkSession.sparkContext
    tree = initial_tree = cells.CellTree.uncut(max(1, config.n_random_trees))
    cell_size = config.n_rows
    while cell_size > config.rows_per_cell:
        cell_size = max(config.rows_per_cell, cell_size // MAX_FAN_OUT)
        sample = points.filter(
            uniform_fraction(F.struct("id", "cell"), 0, "sample")
            < sample_per_cell / cell_size
        )
        if tree is not initial_tree:
            sample = _assign_cells(sample, sc.broadcast(tuple(tree)), config)
        schema = "cell int, axis array<int>, border array<double>, left array<int>"
        tree = _attach_subtrees(
            tree,
            sample.groupBy("cell")
            .applyInArrow(fit_subtree, schema)
            .toArrow()
            .sort_by("cell"),
        )
    return sc.broadcast(tuple(tree))


def _attach_subtrees(tree: cells.CellTree, subtrees: pa.Table) -> cells.CellTree:
    """Append the subtrees to the tree, replacing each split cell with a copy of its subtree's root."""
    axis, threshold, left = (subtrees[name].combine_chunks() for name in tree._fields)
    sizes = axis.value_lengths().to_numpy()
    roots = (len(tree.axis) + np.cumsum(sizes) - sizes).astype(np.int32)
    merged_tree = cells.CellTree(
        np.concatenate([tree.axis, axis.flatten()]),
        np.concatenate([tree.border, threshold.flatten()]),
        np.concatenate(
            [tree.left, left.flatten().to_numpy() + np.repeat(roots, sizes)]
        ),
    )
    for array in merged_tree:
        array[subtrees["cell"].to_numpy()] = array[roots]
    return merged_tree


def _group_by_cell(
    points: DataFrame, tree: Broadcast, config: _SearchConfig
) -> GroupedData:
    return (
        _assign_cells(points, tree, config)
        .repartition(config.n_tasks, "cell")
        .groupBy("cell")
    )


def _assign_cells(
    points: DataFrame, tree: Broadcast, config: _SearchConfig
) -> DataFrame:
    """Replace each point's root ``cell`` with the leaf cell that contains the point."""

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf_ids = cells.CellTree(*tree.value).locate(
                config.cut_along(batch["point"]), batch["cell"].to_numpy()
            )
            yield batch.drop_columns("cell").append_column("cell", pa.array(leaf_ids))

    return points.mapInArrow(assign_leaves, "id bigint, point array<double>, cell int")
