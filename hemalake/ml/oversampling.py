"""SMOTE: oversample the minority class by interpolating between its rows (Chawla, Bowyer, Hall and Kegelmeyer, 2002).

Input rows must have a unique ``row_id``, a 0/1 ``target`` and the columns added by `assemble_features`, using a
model fitted on the same rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemalake.functions.hashing import uniform_fraction, uniform_index
from hemalake.ml.features import INDICATORS_COL, SCALED_NUMERIC_COL
from hemalake.operators.neighbors import nearest_neighbors, verified_neighbors
from hemalake.operators.sampling import ShuffledClasses, count_by_class
from hemalake.registry import LABEL, ROW_ID, SEED
from hemalake.runtime import settle

DEFAULT_K_NEIGHBORS = 5
SAMPLES_PER_TASK = 1_000_000

_INTERPOLATE_INDICATORS_SQL = """(x, z) -> if(x = z, array(x), sort_array(array(
    named_struct('indicator_no', x.indicator_no, 'value', 1 - gap),
    named_struct('indicator_no', z.indicator_no, 'value', gap))))"""


@dataclass(frozen=True)
class SmoteResult:
    """``synthetic`` records how each new row was generated; ``balanced`` holds all ``n_rows`` original and new rows."""

    synthetic: DataFrame
    balanced: DataFrame
    n_rows: int


def get_minority_class(class_counts: Mapping[int, int]) -> int:
    """Return the minority class label, or 1 on a tie."""
    return int(class_counts[1] <= class_counts[0])


def find_minority_neighbors(
    df: DataFrame, k: int = DEFAULT_K_NEIGHBORS, approximate: bool = False
) -> DataFrame:
    """Find the ``k`` nearest minority-class neighbors of each minority row. Row IDs must be integers."""
    class_counts = count_by_class(df, LABEL)
    label = get_minority_class(class_counts)
    neighbors_df = _find_neighbors(
        df.filter(F.col(LABEL) == label), ROW_ID, k, approximate, class_counts[label]
    )
    return neighbors_df.withColumnRenamed("id", ROW_ID)


def smote(
    df: DataFrame,
    k: int = DEFAULT_K_NEIGHBORS,
    seed: int = SEED,
    approximate: bool = False,
) -> SmoteResult:
    """Add synthetic minority rows until the classes are balanced.

    Each new row is ``parent + gap * (neighbor - parent)``, where ``parent`` is a minority row sampled with replacement,
    ``neighbor`` is one of its ``k`` nearest minority neighbors, and ``gap`` is drawn from [0, 1) once for all features.
    """
    original_df = df.select(ROW_ID, LABEL, SCALED_NUMERIC_COL, INDICATORS_COL)
    shuffled = ShuffledClasses(original_df, LABEL, ROW_ID, seed, "parents")
    minority_class = get_minority_class(shuffled.sizes)
    n_minority = shuffled.sizes[minority_class]
    n_majority = shuffled.sizes[1 - minority_class]
    if n_minority <= k:
        raise ValueError(
            f"Oversampling needs more than {k} minority rows, but class {minority_class} has {n_minority}."
        )

    minority_df = settle(shuffled.numbered(minority_class, "id"))
    neighbor_ids_df = (
        _find_neighbors(minority_df, "id", k, approximate, n_minority)
        .groupBy("id")
        .agg(
            F.array(
                *(
                    F.expr(f"max(if(rank_no = {rank + 1}, neighbor_id, NULL))")
                    for rank in range(k)
                )
            ).alias("near")
        )
    )
    n_synthetic = n_majority - n_minority
    samples_df = df.sparkSession.range(
        1, n_synthetic + 1, numPartitions=1 + n_synthetic // SAMPLES_PER_TASK
    ).select(
        F.col("id").alias("synthetic_no"),
        uniform_index("id", n_minority, seed, "parent").alias("id"),
        uniform_index("id", k, seed, "neighbor").alias("choice"),
        uniform_fraction("id", seed, "gap").alias("gap"),
    )
    features_sql = f"struct({SCALED_NUMERIC_COL}, {INDICATORS_COL})"
    parents_df = minority_df.selectExpr(
        "id", f"{ROW_ID} AS parent_id", f"{features_sql} AS parent"
    )
    neighbors_df = minority_df.selectExpr(
        "id AS chosen", f"{ROW_ID} AS neighbor_id", f"{features_sql} AS neighbor"
    )
    # Spark underestimates array sizes, so hint sort-merge joins to avoid broadcasting tables that grow with the data.
    synthetic_df = (
        samples_df.join(neighbor_ids_df.hint("merge"), "id")
        .join(parents_df.hint("merge"), "id")
        .withColumn("chosen", F.expr("near[choice]"))
        .join(neighbors_df.hint("merge"), "chosen")
        .selectExpr(
            "synthetic_no",
            f"{minority_class} AS {LABEL}",
            "parent_id",
            "neighbor_id",
            "gap",
            *_interpolation_sql(
                minority_df.select(F.size(SCALED_NUMERIC_COL)).first()[0]
            ),
        )
    )
    balanced_df = original_df.unionByName(synthetic_df, allowMissingColumns=True)
    return SmoteResult(synthetic_df, balanced_df, 2 * n_majority)


def _interpolation_sql(n_numeric: int) -> list[str]:
    """Return SQL that interpolates a synthetic row. Lambdas lack codegen, so one is used only if indicators differ."""
    endpoints = (
        (f"parent.{SCALED_NUMERIC_COL}[{i}]", f"neighbor.{SCALED_NUMERIC_COL}[{i}]")
        for i in range(n_numeric)
    )
    numeric_sql = ", ".join(
        f"{start} + gap * ({end} - {start})" for start, end in endpoints
    )
    parent = f"parent.{INDICATORS_COL}"
    neighbor = f"neighbor.{INDICATORS_COL}"
    return [
        f"CAST(array({numeric_sql}) AS array<double>) AS {SCALED_NUMERIC_COL}",
        f"if({parent} = {neighbor}, {parent}, flatten(zip_with({parent}, {neighbor}, {_INTERPOLATE_INDICATORS_SQL}))) AS {INDICATORS_COL}",
    ]


def _find_neighbors(
    df: DataFrame, id_col: str, k: int, approximate: bool, n_rows: int
) -> DataFrame:
    search = verified_neighbors if approximate else nearest_neighbors
    return search(
        df,
        id_col,
        SCALED_NUMERIC_COL,
        k,
        categories=f"{INDICATORS_COL}.indicator_no",
        n_rows=n_rows,
    )
