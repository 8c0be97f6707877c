"""Tests for approximate nearest neighbor search: projection reuse across random trees and exact result merging."""

import numpy as np
from pyspark.sql import functions as F

from hemalake.operators import cells, neighbors
from tests.compare import collect_sorted_rows


def test_trees_share_projections_and_neighbors_are_independent_of_bucket_count(
    spark, monkeypatch
):
    n_projected = spark.sparkContext.accumulator(0)
    original_projected = cells.projected

    def spy_projected(points, n_codes):
        n_projected.add(len(points))
        return original_projected(points, n_codes)

    monkeypatch.setattr(cells, "projected", spy_projected)
    df = spark.range(-75_000, 75_000, 100, 2).withColumn(
        "x", F.expr("array(hash(id, 1) / 1e9, hash(id, 2) / 1e9)")
    )
    neighbor_rows = collect_sorted_rows(
        neighbors.approximate_neighbors(df, "id", "x", 5)
    )
    # The samples used to build the trees add about one extra projection per point.
    assert len(neighbor_rows) == 5 * 1500 and n_projected.value < 3 * 1500
    monkeypatch.setattr(neighbors._SearchConfig, "n_piles", 1)
    assert (
        collect_sorted_rows(neighbors.approximate_neighbors(df, "id", "x", 5))
        == neighbor_rows
    )


def test_merge_neighbor_pairs_deduplicates_breaks_ties_by_lower_id_and_keeps_distances_sorted():
    pairs = [(7, 3, 1.0), (-2, 7, 0.5), (7, 1, 1 + 1e-12), (7, 3, 1.0), (7, 9, 0.25)]
    assert cells.merge_neighbor_pairs(*map(np.array, zip(*pairs))).to_pydict() == {
        "id": [-2, 7],
        "neighbor_id": [[7], [9, 1, 3]],
        "distance": [[0.5], [0.25, 1 + 1e-12, 1 + 1e-12]],
    }
