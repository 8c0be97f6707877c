"""Deep decision trees: MLlib fits the top levels, then tasks fit the subtrees in parallel (Panda et al., 2009).

MLlib scans all rows and shuffles full histograms for every few hundred nodes. A deep tree's node count is
proportional to its row count, so that cost is quadratic. Here MLlib splits only until a node's rows fit in one task.
A single shuffle then co-locates those rows, and the task fits the remaining subtree with the same greedy algorithm.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import Model
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hemalake.ml import splits
from hemalake.ml.features import FEATURES_COL
from hemalake.ml.regrowth import TreeFitter, fit_unpruned_tree
from hemalake.ml.training_sets import WEIGHT
from hemalake.ml.tree_nodes import saved_tree, with_leaf_numbers
from hemalake.operators.unions import union_sources
from hemalake.registry import LABEL, SEED
from hemalake.runtime import map_concurrently, materialize, run_concurrently, settle

# A task uses about 150 bytes of memory per stored feature value in its branch.
VALUES_PER_BRANCH = 3_000_000
# Splits are unbalanced, so the top tree gets this many more levels than balanced splits would need.
SPARE_LEVELS = 5
MAX_TOP_DEPTH = 10
MIN_BIN_SAMPLE = 10_000


def fit_tree_in_branches(
    fit_tree: TreeFitter,
    df: DataFrame,
    n_rows: int,
    row_width: int,
    depth: int,
    bins: int,
) -> Model:
    """Fit a tree of up to ``depth`` levels, using ``fit_tree`` for the top levels.

    ``df`` has about ``n_rows`` sparse rows with ``row_width`` stored values each.
    """
    spark = df.sparkSession
    max_task_rows = max(1, VALUES_PER_BRANCH // max(1, row_width))

    def fit_top_levels(train_df: DataFrame, row_count: int, max_depth: int) -> Model:
        balanced_depth = math.ceil(math.log2(max(1, row_count / max_task_rows)))
        tree = fit_tree(
            train_df, min(balanced_depth + SPARE_LEVELS, MAX_TOP_DEPTH, max_depth)
        )
        may_be_pruned = (
            balanced_depth and tree.numNodes == 1 and tree.getImpurity() == "entropy"
        )
        return fit_unpruned_tree(fit_tree, train_df, 1) if may_be_pruned else tree

    def expand_leaves(
        tree: Model, nodes: DataFrame, train_df: DataFrame, max_depth: int
    ) -> DataFrame:
        nodes = materialize(nodes)
        assigned_df = with_leaf_numbers(tree, train_df)
        # If the root is too large for one task but is still a leaf, no split has any information gain.
        is_unsplittable = f"depth = 0 AND rawCount > {max_task_rows}"
        is_expandable = F.expr(
            f"leftChild < 0 AND impurity > 0 AND depth < {max_depth} AND NOT ({is_unsplittable})"
        )
        leaves = (
            nodes.filter(is_expandable)
            .select("leaf_no", "node_id", "depth", "rawCount")
            .collect()
        )

        def split_large_leaf(leaf: Row) -> DataFrame:
            leaf_df = assigned_df.filter(F.col("leaf_no") == leaf.leaf_no).drop(
                "leaf_no"
            )
            leaf_df = materialize(
                leaf_df.coalesce(math.ceil(2 * leaf.rawCount / max_task_rows))
            )
            subtree = fit_top_levels(leaf_df, leaf.rawCount, max_depth - leaf.depth)
            with saved_tree(spark, subtree) as saved:
                subtree_nodes = expand_leaves(
                    subtree, saved.nodes, leaf_df, max_depth - leaf.depth
                )
            rebased_node_id = F.expr(f"node_id + shiftleft({leaf.node_id - 1}, depth)")
            return subtree_nodes.withColumns(
                {"node_id": rebased_node_id, "depth": F.col("depth") + leaf.depth}
            )

        subtrees = map_concurrently(
            spark,
            split_large_leaf,
            [leaf for leaf in leaves if leaf.rawCount > max_task_rows],
        )
        if small_leaves := [leaf for leaf in leaves if leaf.rawCount <= max_task_rows]:
            n_tasks = math.ceil(
                4 * sum(leaf.rawCount for leaf in small_leaves) / max_task_rows
            )
            subtrees.append(
                _fit_branches(
                    tree, assigned_df, small_leaves, max_depth, thresholds, n_tasks
                )
            )
        return union_sources([nodes.filter(~is_expandable), *subtrees])

    top_tree, bin_edges = run_concurrently(
        spark,
        lambda: fit_top_levels(df, n_rows, depth),
        lambda: compute_bin_edges(df, n_rows, bins),
    )
    thresholds = spark.sparkContext.broadcast(bin_edges)
    with saved_tree(spark, top_tree) as saved:
        return saved.rebuilt(expand_leaves(top_tree, saved.nodes, df, depth), depth)


def compute_bin_edges(df: DataFrame, n_rows: int, bins: int) -> dict[int, list[float]]:
    """Compute each feature's bin edges from a sample of the same size that MLlib uses for binning."""
    sample = materialize(
        unpack_sparse_vectors(
            df.sample(min(1.0, max(bins**2, MIN_BIN_SAMPLE) / max(n_rows, 1)), SEED)
        )
    )
    total_weight = sample.select(F.sum(WEIGHT)).first()[0]

    def compute_feature_edges(feature: pa.Table) -> pa.Table:
        edges = splits.bin_borders(
            feature["values"].to_numpy(), feature["mass"].to_numpy(), total_weight, bins
        )
        return pa.table(
            {
                "feature_no": feature["indices"][:1],
                "borders": pa.array([edges], pa.list_(pa.float64())),
            }
        )

    values_df = sample.selectExpr(
        "inline(arrays_zip(indices, values))", f"{WEIGHT} AS mass"
    ).filter("values != 0")
    edges_df = values_df.groupBy("indices").applyInArrow(
        compute_feature_edges, "feature_no int, borders array<double>"
    )
    return dict(edges_df.collect())


def _fit_branches(
    tree: Model,
    assigned_df: DataFrame,
    leaves: list[Row],
    max_depth: int,
    thresholds: Broadcast,
    n_tasks: int,
) -> DataFrame:
    """Fit a subtree to replace each of ``leaves``, and return the nodes in the saved tree's schema."""
    roots = {leaf.leaf_no: (leaf.node_id, leaf.depth) for leaf in leaves}
    impurity = tree.getImpurity()
    min_gain = tree.getMinInfoGain()
    n_features = tree.numFeatures

    def fit_subtree(leaf_rows: pa.Table) -> pa.Table:
        bins = splits.Bins(thresholds.value, n_features)
        root = roots[leaf_rows["leaf_no"][0].as_py()]
        return splits.grow_subtree(
            splits.BinnedRows.of(leaf_rows, bins),
            bins,
            *root,
            max_depth,
            impurity,
            min_gain,
        )

    df = unpack_sparse_vectors(
        assigned_df.filter(f"leaf_no IN ({', '.join(map(str, roots))})")
    )
    df = df.selectExpr(
        "leaf_no",
        "indices",
        "values",
        f"{WEIGHT} AS mass",
        f"{WEIGHT} * {LABEL} AS positive",
    )
    nodes = settle(
        df.repartition(n_tasks, "leaf_no")
        .groupBy("leaf_no")
        .applyInArrow(fit_subtree, splits.NODE_SCHEMA)
    )
    if impurity == "variance":
        prediction = "positive / mass"
        statistics = "mass, positive, positive"
    else:
        prediction = "double(positive > mass - positive)"
        statistics = "mass - positive, positive"
    return nodes.selectExpr(
        *("node_id", "depth", "impurity", "gain", "n_rows AS rawCount"),
        f"{prediction} AS prediction",
        f"array({statistics}) AS impurityStats",
        "if(feature_no < 0, -1, 0) AS leftChild",
        """struct(feature_no AS featureIndex,
                  if(feature_no < 0, array(), array(threshold)) AS leftCategoriesOrThreshold,
                  -1 AS numCategories) AS split""",
    )


def unpack_sparse_vectors(df: DataFrame) -> DataFrame:
    """Replace the sparse feature vector column with ``indices`` and ``values`` columns."""
    vector = F.unwrap_udt(FEATURES_COL)
    return df.withColumns({name: vector[name] for name in ("indices", "values")}).drop(
        FEATURES_COL
    )
