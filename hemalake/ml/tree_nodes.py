"""Access to the nodes of fitted decision trees. MLlib does not expose them, so they are read from the saved model."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.regression import RegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hemalake.operators.unions import union_sources
from hemalake.runtime import map_concurrently, materialize, run_concurrently
from hemalake.sources.folders import glob_escaped, temporary_folder

_SAVED_NODE_SCHEMA = """id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint, gain double,
    leftChild int, rightChild int,
    split struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>"""
_POSITION_COLUMN_TYPES = {
    "node_id": "int",
    "depth": "int",
    "leaf_no": "bigint",
    "path_predictions": "int",
}


@dataclass(frozen=True)
class SavedTree:
    """A decision tree model saved to a temporary directory."""

    spark: SparkSession
    kind: type[Model]
    folder: str

    @property
    def nodes(self) -> DataFrame:
        """Return MLlib's node columns plus each node's position in the tree.

        The traversal runs in a single task, since the training parameters bound the size of the tree.
        The children of ``node_id`` i are 2i and 2i + 1, and ``leaf_no`` matches MLlib's leaf index.
        Bit d of ``path_predictions`` is the class that the node's ancestor at ``depth`` d would predict as a leaf.
        """

        def add_node_positions(unsorted_nodes: pa.Table) -> pa.Table:
            tree = unsorted_nodes.sort_by("id")
            left = tree["leftChild"].to_numpy()
            right = tree["rightChild"].to_numpy()
            ids = np.ones(len(tree), np.int32)
            depths = np.zeros(len(tree), np.int32)
            paths = (tree["prediction"].to_numpy() > 0.5).astype(np.int32)
            level = np.zeros(1, np.int32)
            while len(split_nodes := level[left[level] >= 0]):
                level = np.concatenate([left[split_nodes], right[split_nodes]])
                parents = np.tile(split_nodes, 2)
                ids[level], depths[level] = (
                    2 * ids[parents] + (level == right[parents]),
                    depths[parents] + 1,
                )
                paths[level] = paths[parents] | paths[level] << depths[level]
            leaf_ids = pa.array(np.cumsum(left < 0) - 1, mask=left >= 0)
            return pa.table(
                [*tree.columns, ids, depths, leaf_ids, paths],
                [*tree.column_names, *_POSITION_COLUMN_TYPES],
            )

        schema = ", ".join(
            [
                _SAVED_NODE_SCHEMA,
                *(f"{name} {dtype}" for name, dtype in _POSITION_COLUMN_TYPES.items()),
            ]
        )
        nodes_df = self.spark.read.schema(_SAVED_NODE_SCHEMA).parquet(
            glob_escaped(f"{self.folder}/whole/data")
        )
        return nodes_df.groupBy().applyInArrow(add_node_positions, schema)

    def rebuilt(self, nodes_df: DataFrame, max_depth: int) -> Model:
        """Build a standard MLlib tree from this model's metadata and ``nodes_df``, truncated at ``max_depth``."""
        # In level order, the children of the k-th internal node are nodes 2k - 1 and 2k.
        level_order = Window.orderBy("node_id")
        is_internal = (F.col("leftChild") >= 0) & (F.col("depth") < max_depth)
        right_child = (2 * F.count_if(is_internal).over(level_order)).cast("int")
        renumbered_columns = {
            "id": F.row_number().over(level_order) - 1,
            "leftChild": F.when(is_internal, right_child - 1).otherwise(-1),
            "rightChild": F.when(is_internal, right_child).otherwise(-1),
        }
        pruned_df = (
            nodes_df.filter(F.col("depth") <= max_depth)
            .withColumns(renumbered_columns)
            .drop(*_POSITION_COLUMN_TYPES)
        )
        metadata_df = self.spark.read.text(
            glob_escaped(f"{self.folder}/whole/metadata")
        )
        run_concurrently(
            self.spark,
            lambda: pruned_df.write.parquet(f"{self.folder}/rebuilt/data"),
            lambda: metadata_df.write.text(f"{self.folder}/rebuilt/metadata"),
        )
        return self.kind.load(f"{self.folder}/rebuilt")


@contextmanager
def saved_tree(spark: SparkSession, tree: Model) -> Iterator[SavedTree]:
    """Save the tree to a temporary directory for the duration of the context."""
    with temporary_folder(spark, "trees") as temp_dir:
        tree.save(f"{temp_dir}/whole")
        yield SavedTree(spark, type(tree), temp_dir)


def read_nodes(spark: SparkSession, trees: Sequence[Model]) -> DataFrame:
    """Return one row per ``tree_no`` and node, with its split condition and training row counts.

    The nodes are not collected to the driver.
    """

    def read_tree_nodes(tree_idx: int) -> DataFrame:
        # impurityStats holds the label count and sum for a regressor, and one count per class for a classifier.
        positives_sql = "coalesce(get(impurityStats, 1), 0)"
        remaining_count_sql = (
            "0" if isinstance(trees[tree_idx], RegressionModel) else positives_sql
        )
        with saved_tree(spark, trees[tree_idx]) as saved_model:
            return materialize(
                saved_model.nodes.selectExpr(
                    *(f"{tree_idx} AS tree_no", "node_id", "leaf_no", "depth"),
                    "if(leftChild < 0, NULL, split.featureIndex) AS feature_no",
                    "if(leftChild < 0, NULL, get(split.leftCategoriesOrThreshold, 0)) AS threshold",
                    f"impurityStats[0] + {remaining_count_sql} AS n_rows",
                    f"{positives_sql} AS n_positive",
                    "int(prediction > 0.5) AS prediction",
                )
            )

    return union_sources(map_concurrently(spark, read_tree_nodes, range(len(trees))))


def with_leaf_numbers(tree: Model, df: DataFrame) -> DataFrame:
    """Add a ``leaf_no`` column with the index of the leaf that each row reaches."""
    return tree.transform(df, {tree.leafCol: "leaf_no"}).selectExpr(
        *df.columns, "bigint(leaf_no) AS leaf_no"
    )
