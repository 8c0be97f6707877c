"""Tests for nearest neighbor search and oversampling against brute-force pairwise distances."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hemalake.ml.features import (
    INDICATORS_COL,
    SCALED_NUMERIC_COL,
    FeatureEstimator,
    assemble_features,
    to_dense_array,
)
from hemalake.ml.oversampling import find_minority_neighbors, smote
from hemalake.operators import cells, descent, neighbors
from hemalake.runtime import materialize
from tests import brute_force
from tests.compare import collect_sorted_rows
from tests.tables import read_pandas

RNG = np.random.default_rng(7)
POINT_CLOUDS = {
    "gaussian": RNG.normal(size=(1500, 4)),
    "grid with ties": RNG.integers(0, 9, size=(1500, 3)) / 10,
    "a third identical": np.vstack([np.zeros((600, 3)), RNG.normal(size=(1200, 3))]),
    "all identical": np.ones((500, 2)),
    "outliers": np.vstack(
        [RNG.normal(size=(900, 2)) * 1e-3, [[1e4, 0], [0, -50], [1e4, 1]]]
    ),
}


def create_points_df(spark, points, target=1):
    pdf = pd.DataFrame(
        {
            "row_id": range(len(points)),
            "target": target,
            SCALED_NUMERIC_COL: np.asarray(points).tolist(),
        }
    )
    df = spark.createDataFrame(
        pdf, f"row_id bigint, target int, {SCALED_NUMERIC_COL} array<double>"
    )
    return df.withColumn(
        INDICATORS_COL,
        F.array().cast("array<struct<indicator_no: int, value: double>>"),
    )


def run_neighbor_search(spark, points, **options) -> pd.DataFrame:
    neighbors_df = neighbors.nearest_neighbors(
        create_points_df(spark, points), "row_id", SCALED_NUMERIC_COL, 5, **options
    )
    return neighbors_df.toPandas().rename(columns={"id": "row_id"})


def validate_and_get_distances(
    neighbors_pdf: pd.DataFrame, points: pd.DataFrame
) -> np.ndarray:
    """Validate the neighbor pairs and return their distances by row and rank."""
    assert (
        neighbors_pdf.row_id != neighbors_pdf.neighbor_id
    ).all() and not neighbors_pdf.duplicated(["row_id", "neighbor_id"]).any()
    expected = np.linalg.norm(
        points.loc[neighbors_pdf.row_id].to_numpy()
        - points.loc[neighbors_pdf.neighbor_id].to_numpy(),
        axis=1,
    )
    np.testing.assert_allclose(neighbors_pdf.distance, expected, atol=1e-9)
    distances = (
        neighbors_pdf.pivot(index="row_id", columns="rank_no", values="distance")
        .loc[points.index]
        .to_numpy()
    )
    assert (np.diff(distances) >= 0).all()
    return distances


def read_minority_points(data_dir: str, table_name: str) -> pd.DataFrame:
    cohort = read_pandas(data_dir, table_name).set_index("row_id")
    return brute_force.prepared(cohort)[
        cohort.target == int(cohort.target.mean() <= 0.5)
    ]


@pytest.mark.parametrize("cloud", POINT_CLOUDS)
def test_exact_search_matches_brute_force_across_cells(spark, cloud):
    points = POINT_CLOUDS[cloud]
    distances = validate_and_get_distances(
        run_neighbor_search(spark, points, rows_per_cell=100), pd.DataFrame(points)
    )
    np.testing.assert_allclose(
        distances, brute_force.neighbor_distances(points, 5), atol=1e-9
    )


@pytest.mark.parametrize(
    "limit, value", [("MAX_FAN_OUT", 3), ("VISITORS_PER_SHIFT", 25), ("MAX_CELLS", 6)]
)
def test_large_input_limits_do_not_change_neighbors(spark, monkeypatch, limit, value):
    points = POINT_CLOUDS["grid with ties"]
    single_cell_pdf = run_neighbor_search(spark, points)
    monkeypatch.setattr(neighbors, limit, value)
    multi_cell_pdf = run_neighbor_search(spark, points, rows_per_cell=60)
    assert sorted(multi_cell_pdf.itertuples(index=False)) == sorted(
        single_cell_pdf.itertuples(index=False)
    )


def test_duplicate_points_do_not_cause_cell_skew_or_high_fan_out():
    points = np.column_stack(
        [np.vstack([np.zeros((2000, 2)), RNG.normal(size=(4000, 2))]), RNG.random(6000)]
    )
    tree = cells.grow_tree(points[::2], max_leaf=32, min_leaf=6)
    cell_sizes = np.bincount(tree.locate(points))
    assert cell_sizes.max() < 120
    query_indices, _ = tree.cells_within(
        points[2000:], brute_force.neighbor_distances(points[2000:, :2], 5)[:, -1]
    )
    assert len(query_indices) < 3 * 4000 < np.count_nonzero(cell_sizes) * 4000 / 30


@pytest.mark.parametrize("n_minority", [0, 1, 3])
def test_exact_search_returns_all_neighbors_for_tiny_minority_class(spark, n_minority):
    df = create_points_df(
        spark,
        [[float(value)] for value in range(10)],
        [1] * n_minority + [0] * (10 - n_minority),
    )
    assert find_minority_neighbors(df).count() == n_minority * max(0, n_minority - 1)


def test_approximate_search_reaches_90_percent_recall_in_high_dimensions(spark):
    points = np.random.default_rng(11).normal(size=(3000, 44))
    neighbors_df = find_minority_neighbors(
        create_points_df(spark, [*points, *points], [1] * 3000 + [0] * 3000),
        approximate=True,
    )
    distances = validate_and_get_distances(
        neighbors_df.toPandas(), pd.DataFrame(points)
    )
    assert (
        np.mean(distances <= brute_force.neighbor_distances(points, 5)[:, -1:] + 1e-9)
        >= 0.9
    )


@pytest.mark.parametrize("n_minority", [0, 1, 3])
def test_approximate_search_returns_all_neighbors_for_tiny_minority_class(
    spark, n_minority
):
    df = create_points_df(
        spark,
        [[float(value)] for value in range(10)],
        [1] * n_minority + [0] * (10 - n_minority),
    )
    assert find_minority_neighbors(df, approximate=True).count() == n_minority * max(
        0, n_minority - 1
    )


def test_approximate_search_scales_linearly_in_high_dimensions(spark, monkeypatch):
    """Stub the per-cell search to count the pairs it would compare."""
    n_pairs = spark.sparkContext.accumulator(0)
    empty_result = pa.schema(
        {
            "id": pa.int64(),
            "neighbor_id": pa.list_(pa.int64()),
            "distance": pa.list_(pa.float64()),
        }
    ).empty_table()

    def count_pairs(queries, candidates, *_):
        n_pairs.add(len(queries) * len(candidates))
        return empty_result

    monkeypatch.setattr(cells, "search", count_pairs)
    pairs_per_row = []
    for n_rows in (20_000, 80_000):
        pairs_before = n_pairs.value
        df = spark.range(n_rows).withColumn(
            "x", F.array(*map(F.randn, range(0, 4400, 100)))
        )
        neighbors.approximate_neighbors(df, "id", "x", 5).collect()
        pairs_per_row.append((n_pairs.value - pairs_before) / n_rows)
    assert pairs_per_row[1] == pytest.approx(pairs_per_row[0], rel=0.15)
    assert (
        0
        < max(pairs_per_row)
        < neighbors.N_RANDOM_TREES * neighbors.ROWS_PER_RANDOM_CELL
    )


def test_verified_search_reaches_target_recall_in_high_dimensions_at_subquadratic_cost(
    spark, monkeypatch
):
    """Count every distance computation: recall probes, per-cell searches and NN-descent local joins."""
    n_pairs = spark.sparkContext.accumulator(0)
    original_search = cells.search
    original_distances = descent.squared_distances

    def counting_search(queries, candidates, *args):
        n_pairs.add(len(queries) * len(candidates))
        return original_search(queries, candidates, *args)

    def counting_distances(neighborhoods, n_codes):
        n_pairs.add(neighborhoods.shape[0] * neighborhoods.shape[1] ** 2)
        return original_distances(neighborhoods, n_codes)

    monkeypatch.setattr(cells, "search", counting_search)
    monkeypatch.setattr(descent, "squared_distances", counting_distances)
    pairs_per_row = []
    for n_rows in (5_000, 20_000):
        points = np.random.default_rng(n_rows).normal(size=(n_rows, 44))
        pairs_before = n_pairs.value
        arrow_table = pa.table({"id": np.arange(n_rows), "x": pa.array(list(points))})
        df = materialize(spark.createDataFrame(arrow_table).repartition(8))
        neighbors_pdf = (
            neighbors.verified_neighbors(df, "id", "x", 5)
            .toPandas()
            .sort_values(["id", "rank_no"])
        )
        squared_norms = np.square(points).sum(axis=1)
        fifth_nearest = np.sqrt(
            np.partition(
                squared_norms[:500, None] + squared_norms - 2 * points[:500] @ points.T,
                5,
            )[:, 5:6]
        )
        recall = np.mean(
            neighbors_pdf.distance.to_numpy().reshape(n_rows, 5)[:500]
            <= fifth_nearest + 1e-9
        )
        pairs_per_row.append((n_pairs.value - pairs_before) / n_rows)
        assert recall >= 0.9
    assert pairs_per_row[1] < 3 * pairs_per_row[0] and pairs_per_row[1] < 20_000 / 2


def test_search_expands_to_reach_target_recall_when_nn_descent_stalls(
    spark, monkeypatch
):
    """Stub NN-descent to find no new neighbors, simulating a disconnected graph."""
    monkeypatch.setattr(
        descent,
        "nearer_pairs",
        lambda graph_df, *_: graph_df.select("id", "neighbor_id", "distance"),
    )
    points = np.random.default_rng(12).normal(size=(900, 44))
    neighbors_pdf = neighbors.verified_neighbors(
        create_points_df(spark, points), "row_id", SCALED_NUMERIC_COL, 5
    ).toPandas()
    distances = validate_and_get_distances(
        neighbors_pdf.rename(columns={"id": "row_id"}), pd.DataFrame(points)
    )
    assert (
        np.mean(distances <= brute_force.neighbor_distances(points, 5)[:, -1:] + 1e-9)
        >= 0.9
    )


def test_nn_descent_iteration_matches_brute_force_local_join(spark):
    """Row 0 is a neighbor of every other row. Each point ends with a category code followed by a tie-breaker."""
    rng, k = np.random.default_rng(13), 4
    points = np.column_stack(
        [
            rng.normal(size=(60, 3)),
            cells.CODE_SPACING * rng.integers(0, 3, 60),
            np.zeros(60),
        ]
    )
    distances = np.array(
        [cells.lengths(points[:, :-1] - point[:-1], 1) for point in points]
    )
    adjacency = {
        node: {0, *rng.integers(1, 60, k - 1).tolist()} - {node} for node in range(60)
    }
    edges = [
        (src, dst, float(distances[src, dst]), (src + dst) % 3 > 0)
        for src in adjacency
        for dst in adjacency[src]
    ]
    expected = set()
    for center in adjacency:
        reverse_neighbors = sorted(
            (distance, src, is_new)
            for src, dst, distance, is_new in edges
            if dst == center
        )
        neighborhood = [(dst, is_new) for src, dst, _, is_new in edges if src == center]
        neighborhood += [entry[1:] for entry in reverse_neighbors[:k]]
        nodes = {node for node, _ in neighborhood}
        new_nodes = {node for node, is_new in neighborhood if is_new}
        for node in nodes:
            nearest = min(
                (nodes if node in new_nodes else new_nodes) - {node},
                key=distances[node].item,
                default=None,
            )
            if (
                nearest is not None
                and distances[node, nearest]
                < distances[node, list(adjacency[node])].max()
            ):
                expected.add((node, nearest))

    graph_df = materialize(
        spark.createDataFrame(
            edges, "id bigint, neighbor_id bigint, distance double, is_new boolean"
        )
    )
    points_df = spark.createDataFrame(
        enumerate(points.tolist()), "id bigint, point array<double>"
    )
    candidates_pdf = descent.nearer_pairs(
        graph_df, points_df, 1, k, 1, points.size
    ).toPandas()
    np.testing.assert_allclose(
        candidates_pdf.distance,
        distances[candidates_pdf.id, candidates_pdf.neighbor_id],
    )
    candidate_pairs = set(zip(candidates_pdf.id, candidates_pdf.neighbor_id))
    assert candidate_pairs <= expected and len(candidate_pairs) > 0.9 * len(expected)
    min_distances = {
        node: min(distances[pair] for pair in expected if pair[0] == node)
        for node, _ in expected
    }
    assert dict(candidates_pdf.groupby("id").distance.min()) == pytest.approx(
        min_distances
    )


def test_categorical_distances_and_interpolation_match_one_hot_encoding(spark):
    df = spark.range(2500).selectExpr(
        "id AS row_id",
        "int(id < 900) AS target",
        "hash(id) / 1e9 AS x",
        "string(id % 300) AS many",
        "string(id % 7) AS few",
    )
    model = FeatureEstimator().fit(df)
    points = brute_force.prepared(df.toPandas())[:900]
    assembled_df = assemble_features(model, df)
    codes_col = f"{INDICATORS_COL}.indicator_no"
    neighbors_df = neighbors.nearest_neighbors(
        assembled_df.filter("target = 1"),
        "row_id",
        SCALED_NUMERIC_COL,
        5,
        codes_col,
        rows_per_cell=60,
    )
    distances = validate_and_get_distances(
        neighbors_df.toPandas().rename(columns={"id": "row_id"}), points
    )
    np.testing.assert_allclose(
        distances, brute_force.neighbor_distances(points.to_numpy(), 5), atol=1e-9
    )

    synthetic_pdf = (
        smote(assembled_df)
        .synthetic.withColumn("features", to_dense_array(model))
        .toPandas()
    )
    parent = points.loc[synthetic_pdf.parent_id].to_numpy()
    neighbor = points.loc[synthetic_pdf.neighbor_id].to_numpy()
    np.testing.assert_allclose(
        np.stack(synthetic_pdf.features),
        parent + synthetic_pdf[["gap"]].to_numpy() * (neighbor - parent),
        atol=1e-9,
    )


def test_smote_balances_negative_minority_class_regardless_of_row_order(spark):
    df = create_points_df(spark, POINT_CLOUDS["gaussian"][:26], [0] * 6 + [1] * 20)
    result = smote(df)
    assert (
        collect_sorted_rows(result.balanced.groupBy("target").count())
        == [(0, 20), (1, 20)]
        and result.n_rows == 40
    )
    assert collect_sorted_rows(
        result.balanced.filter("synthetic_no IS NULL"), *df.columns
    ) == collect_sorted_rows(df)
    assert collect_sorted_rows(result.synthetic) == collect_sorted_rows(
        smote(df.orderBy(F.desc("row_id")).repartition(3)).synthetic
    )


def test_smote_skips_balanced_classes_and_rejects_too_few_minority_rows(spark):
    assert (
        smote(
            create_points_df(spark, POINT_CLOUDS["gaussian"][:12], [0, 1] * 6)
        ).synthetic.count()
        == 0
    )
    with pytest.raises(ValueError, match="more than 5 minority rows"):
        smote(
            create_points_df(spark, POINT_CLOUDS["gaussian"][:25], [0] * 20 + [1] * 5)
        )
