"""Report how many documents each filter removes under every possible filter order.

The filters that a document fails are encoded as a bitmask, which determines its outcome at every step of every
order. Each mask is therefore mapped to one big integer that packs all those outcomes. The integers are weighted
by document count and summed per group, and the sum is unpacked into the report.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hemalake.llm.documents import map_batches, unused_column_name
from hemalake.llm.packed_counters import PackedCounters

OUTCOMES = ("kept", "removed", "redundant", "unique_fails", "shapley")
# Seven filters already produce 35,280 rows per group.
MAX_FILTERS = 7


def audit_filters(
    docs: DataFrame,
    failures: Mapping[str, Column],
    part: Column,
    losses: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per group (``part``), ``filter_order`` and ``step``, with these document counts:

    - ``kept``: remaining after the step. ``removed``: removed by the step.
    - ``redundant``: failing the step's filter, but removed earlier. ``unique_fails``: failing that filter only.
    - One column per entry of ``losses``: removed by the step and meeting the entry's condition.
    - ``shapley``: removed by the step's filter, summed over all orders. Dividing by the number of orders gives
      the filter's Shapley value for the total loss.

    ``failures`` maps each one-character filter name to its failure condition. ``filter_order`` concatenates the
    names in the order applied. Null conditions are treated as false, a null ``part`` becomes the empty string, and
    duplicate rows are all counted. Other columns are ignored regardless of name, and empty input gives empty output.

    Documents are pre-aggregated by mask before any shuffle, so a group of any size reduces to a few rows.
    """
    losses = losses or {}
    if not 0 < len(failures) <= MAX_FILTERS or any(len(name) != 1 for name in failures):
        raise ValueError(
            f"Give 1 to {MAX_FILTERS} filters, each named by one character."
        )
    n_filters, n_losses = len(failures), len(losses)
    orders = [
        "".join(order) for order in itertools.permutations(failures) for _ in order
    ]
    steps = np.resize(np.arange(1, n_filters + 1, dtype=np.int32), len(orders))
    packed = [
        PackedCounters.of(step_outcomes(mask, n_filters).flat)
        for mask in range(2**n_filters)
    ]

    def sum_outcomes(masks: Sequence[dict], count_idx: int) -> dict[str, np.ndarray]:
        total = sum(
            (packed[entry["mask"]] * entry["tallies"][count_idx] for entry in masks),
            PackedCounters(),
        )
        return dict(
            zip(
                OUTCOMES,
                total.unpacked(len(OUTCOMES) * len(orders)).reshape(len(OUTCOMES), -1),
                strict=True,
            )
        )

    def build_report(batch: pa.RecordBatch) -> Iterator[tuple]:
        for name, masks in zip(batch["part"], batch["masks"].to_pylist(), strict=True):
            *counts, shapley = sum_outcomes(masks, 0).values()
            loss_counts = (
                sum_outcomes(masks, 1 + i)["removed"] for i in range(n_losses)
            )
            yield pa.repeat(
                name, len(orders)
            ), orders, steps, *counts, *loss_counts, shapley

    mask = sum(
        F.when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(failures.values())
    )
    mask_counts = (
        docs.groupBy(
            F.coalesce(part.cast("string"), F.lit("")).alias("part"), mask.alias("mask")
        )
        .agg(F.array(F.count("*"), *map(F.count_if, losses.values())).alias("tallies"))
        .groupBy("part")
        .agg(F.collect_list(F.struct("mask", "tallies")).alias("masks"))
    )
    schema = StructType.fromDDL("part string, filter_order string, step int")
    for name in (*OUTCOMES[:-1], *losses, OUTCOMES[-1]):
        schema.add(name, "long")
    return map_batches(mask_counts, build_report, schema)


def step_outcomes(mask: int, n_filters: int) -> np.ndarray:
    """Return the contribution of one document with this mask to each of the `OUTCOMES`, by order and step."""
    orders = np.array(list(itertools.permutations(range(n_filters))))
    fails = (mask >> orders) & 1
    cumulative_fails = fails.cumsum(axis=1)
    removed = fails * (cumulative_fails == 1)
    removals_per_filter = np.bincount(orders[removed == 1], minlength=n_filters)
    return np.stack(
        [
            cumulative_fails == 0,
            removed,
            fails - removed,
            mask == 1 << orders,
            removals_per_filter[orders],
        ]
    )


def flag_exact_duplicates(docs: DataFrame, digest_col: str) -> DataFrame:
    """Add ``is_later_copy``, which is true if a row with a smaller ``doc_id`` has the same ``digest_col`` value.

    Rows tied for the smallest id and rows with a null id or digest are not flagged. The join key includes the id
    as well as the digest, which avoids skew by spreading large duplicate groups across all tasks.
    """
    doc_id = F.col("doc_id")
    join_key = unused_column_name(docs)
    originals = (
        docs.groupBy(digest_col)
        .agg(F.min(doc_id).alias("doc_id"))
        .select(F.struct(digest_col, doc_id).alias(join_key))
    )
    joined = docs.join(
        originals.hint("merge"), F.struct(digest_col, doc_id) == F.col(join_key), "left"
    )
    is_duplicate = (
        F.col(join_key).isNull() & doc_id.isNotNull() & F.col(digest_col).isNotNull()
    )
    return joined.withColumn("is_later_copy", is_duplicate).drop(join_key)
