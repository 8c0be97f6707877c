"""Unpruned decision trees with entropy impurity.

MLlib's classifier prunes sibling leaves that predict the same class, so a split is retained only if two leaves below
it differ. Training a few levels past the target depth and then truncating preserves most splits. A subtree that is
still pruned is refitted on just its own rows, in a way that guarantees its root split is retained.

To do this, each row is duplicated into a dummy third class, weighted by the subtree's majority-class fraction. Dummy
rows form the same fraction of every node, so they scale all gains equally and change no split. They outweigh the
majority class exactly where it is rarer than in the whole subtree, as on one side of every split with positive gain.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Model
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hemalake.ml.training_sets import WEIGHT
from hemalake.ml.tree_nodes import saved_tree, with_leaf_numbers
from hemalake.operators.unions import union_sources
from hemalake.registry import LABEL
from hemalake.runtime import map_concurrently, materialize

# MLlib's maximum supported depth, used here to mean "no limit".
MAX_TREE_DEPTH = 30
LOOKAHEAD_DEPTH = 5
# With fewer rows than this in a class, the class fractions in a pruned leaf's children would be noise.
MIN_CLASS_ROWS = 10
DUMMY_CLASS = 2

TreeFitter = Callable[[DataFrame, int], Model]


def fit_unpruned_tree(fit_tree: TreeFitter, df: DataFrame, max_depth: int) -> Model:
    """Fit an unpruned tree. ``fit_tree(df, depth)`` fits an entropy tree and runs only once on the full dataset."""
    tree = fit_tree(df, min(max_depth + LOOKAHEAD_DEPTH, MAX_TREE_DEPTH))
    with saved_tree(df.sparkSession, tree) as saved:
        return saved.rebuilt(
            _expand_pruned_leaves(fit_tree, tree, saved.nodes, df, max_depth), max_depth
        )


def _expand_pruned_leaves(
    fit_tree: TreeFitter,
    tree: Model,
    nodes_df: DataFrame,
    df: DataFrame,
    max_depth: int,
) -> DataFrame:
    """Return the tree's nodes down to ``max_depth``, replacing each pruned leaf with a refitted subtree."""
    nodes_df = materialize(nodes_df.filter(F.col("depth") <= max_depth))
    is_impure = (
        f"size(impurityStats) > 1 AND array_min(impurityStats) >= {MIN_CLASS_ROWS}"
    )
    # A root that remains a leaf even with dummy rows has no split with positive gain.
    min_depth = int(tree.numClasses > DUMMY_CLASS)
    is_pruned = F.expr(
        f"leaf_no IS NOT NULL AND depth BETWEEN {min_depth} AND {max_depth - 1} AND {is_impure}"
    )
    pruned = (
        nodes_df.filter(is_pruned)
        .select("node_id", "leaf_no", "depth", "impurityStats")
        .collect()
    )
    if not pruned:
        return nodes_df
    refit_df = materialize(
        with_leaf_numbers(tree, df).filter(
            F.col("leaf_no").isin([leaf.leaf_no for leaf in pruned])
        )
    )

    def expand_leaf(leaf: Row) -> DataFrame:
        leaf_df = refit_df.filter(F.col("leaf_no") == leaf.leaf_no).drop("leaf_no")
        subtree_df = _fit_subtree(
            fit_tree,
            leaf_df,
            max(leaf.impurityStats) / sum(leaf.impurityStats),
            max_depth - leaf.depth,
        )
        global_node_id = F.expr(f"node_id + shiftleft({leaf.node_id - 1}, depth)")
        return subtree_df.withColumns(
            {"node_id": global_node_id, "depth": F.col("depth") + leaf.depth}
        )

    return union_sources(
        [
            nodes_df.filter(~is_pruned),
            *map_concurrently(df.sparkSession, expand_leaf, pruned),
        ]
    )


def _fit_subtree(
    fit_tree: TreeFitter, df: DataFrame, majority_fraction: float, max_depth: int
) -> DataFrame:
    """Fit a subtree with dummy rows and return its nodes, with statistics corrected to exclude those rows."""
    dummy_df = df.withColumns(
        {LABEL: F.lit(DUMMY_CLASS), WEIGHT: F.col(WEIGHT) * majority_fraction}
    )
    tree = fit_tree(
        df.union(dummy_df),
        min(max_depth + LOOKAHEAD_DEPTH, MAX_TREE_DEPTH) if max_depth > 1 else 1,
    )
    counts = [F.col("impurityStats")[label] for label in (0, 1)]
    class_fractions = [count / sum(counts) for count in counts]
    corrected_stats = {
        "prediction": (counts[1] > counts[0]).cast("double"),
        "impurity": sum(
            F.when(p > 0, -p * F.log2(p)).otherwise(0.0) for p in class_fractions
        ),
        "impurityStats": F.array(*counts),
        "rawCount": F.expr("rawCount DIV 2"),
        "gain": F.col("gain") * (1 + majority_fraction),
    }
    with saved_tree(df.sparkSession, tree) as saved:
        return _expand_pruned_leaves(
            fit_tree, tree, saved.nodes.withColumns(corrected_stats), df, max_depth
        )
