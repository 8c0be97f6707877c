"""Category indexing for string columns. Supports any cardinality, as categories are never collected to the driver."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemalake.functions.literals import constant_array
from hemalake.operators.lookup import Lookup
from hemalake.runtime import materialize

CATEGORY_SCHEMA = "column_no int, category string, indicator_no int"


class CategoryIndex(NamedTuple):
    """Per-column cardinalities and a category lookup table, indexed in column order and then code point order."""

    widths: dict[str, int]
    lookup: Lookup | None


def index_categories(
    values_df: DataFrame, columns: Sequence[str], n_models: int
) -> list[CategoryIndex]:
    """Build a category index for each model from rows of ``model_no``, ``column_no`` and ``category``.

    All models share one distributed sort. A category's index is derived from its position within its partition
    and the sizes of the preceding partitions.
    """
    keys = ["model_no", "column_no", "category"]
    position_exprs = (
        "spark_partition_id() AS part",
        f"monotonically_increasing_id() % {2**33} AS place",
    )
    sorted_df = materialize(
        values_df.select(*keys)
        .distinct()
        .orderBy(*keys)
        .selectExpr("*", *position_exprs)
    )
    partition_sizes = Counter()
    cardinalities = Counter()
    for partition_id, model_no, column_no, size in (
        sorted_df.groupBy("part", "model_no", "column_no").count().collect()
    ):
        partition_sizes[partition_id] += size
        cardinalities[model_no, column_no] += size
    partition_offsets = accumulate(
        (partition_sizes[i] for i in range(max(partition_sizes, default=0))), initial=0
    )
    rank = constant_array(partition_offsets, "bigint")[F.col("part")] + F.col("place")
    shared_lookup = Lookup.measured(sorted_df)

    def build_model_index(model_no: int) -> CategoryIndex:
        model_offset = sum(
            size for (i, _), size in cardinalities.items() if i < model_no
        )
        index_cols = (
            "column_no",
            "category",
            (rank - model_offset).cast("int").alias("indicator_no"),
        )
        model_lookup = shared_lookup.reduced(
            lambda df: df.filter(f"model_no = {model_no}").select(*index_cols)
        )
        return CategoryIndex(
            {name: cardinalities[model_no, i] for i, name in enumerate(columns)},
            model_lookup,
        )

    return list(map(build_model_index, range(n_models)))
