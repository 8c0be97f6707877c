"""Exact, reproducible stratified splits without a full shuffle.

A seeded hash of the row id orders each class pseudo-randomly, and a split divides that order at given ranks.
A histogram of the hashes identifies the bucket containing each boundary; only those buckets are sorted to find
the boundary rows. Each row is then assigned to a split by comparing its hash with a few constants.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemalake.functions.hashing import row_fingerprint, seeded_hash
from hemalake.functions.literals import constant_array
from hemalake.operators.cleaning import dedup_rows
from hemalake.runtime import settle

CLASSES = (0, 1)
SPLIT_SIDE = "split_side"
FOLD = "fold"
COPIES_PER_RUN = 10_000


class ShuffledClasses:
    """A pseudo-random ordering of the rows within each class of a 0/1 label."""

    def __init__(self, rows: DataFrame, label: str, row_id: str, seed: int, salt: str):
        bucket_bits = min(
            16, 6 + rows.sparkSession.sparkContext.defaultParallelism.bit_length()
        )
        row_hash = F.shiftrightunsigned(seeded_hash(row_id, seed, salt), 1)
        self._rows = rows
        self._label = F.col(label)
        self._bucket = F.shiftright(row_hash, 63 - bucket_bits).cast("int")
        self._key = F.struct(row_hash.alias("hash"), F.col(row_id).alias("id"))

        bucket_sizes = {class_id: [0] * 2**bucket_bits for class_id in CLASSES}
        valid_label = F.when(self._label.isin(*CLASSES), self._label)
        for class_id, bucket, size in (
            rows.groupBy(valid_label, self._bucket).count().collect()
        ):
            if class_id is None:
                raise ValueError(f"The label {label} must be 0 or 1 in every row.")
            bucket_sizes[class_id][bucket] = size
        self._starts = {
            class_id: [0, *accumulate(bucket_sizes[class_id])] for class_id in CLASSES
        }
        self.sizes = {class_id: self._starts[class_id][-1] for class_id in CLASSES}

    def numbered(self, class_id: int, name: str) -> DataFrame:
        """Return the rows of one class, with their zero-based rank in the column ``name``."""
        bucket_offset = constant_array(self._starts[class_id], "bigint")[self._bucket]
        row_number = F.row_number().over(
            Window.partitionBy(self._bucket).orderBy(self._key)
        )
        return self._rows.filter(self._label == class_id).withColumn(
            name, bucket_offset + row_number - 1
        )

    def part_number(self, boundaries: Mapping[int, Sequence[int]]) -> Column:
        """Return each row's split index: the number of its class's boundaries at or before its rank."""
        in_range = [
            (class_id, rank)
            for class_id in CLASSES
            for rank in boundaries[class_id]
            if rank < self.sizes[class_id]
        ]
        split_index = {class_id: F.lit(0) for class_id in CLASSES}
        for (class_id, _), key in zip(in_range, self._keys_at(in_range)):
            boundary_key = F.struct(
                F.lit(key.hash).cast("bigint").alias("hash"), F.lit(key.id).alias("id")
            )
            split_index[class_id] += (self._key >= boundary_key).cast("int")
        return F.when(self._label == 1, split_index[1]).otherwise(split_index[0])

    def _keys_at(self, ranks: Sequence[tuple[int, int]]) -> list:
        """Look up the sort key of the row at each ``(class, rank)``."""
        positions = []
        for class_id, rank in ranks:
            bucket = bisect_right(self._starts[class_id], rank) - 1
            positions.append(
                (2 * bucket + class_id, rank - self._starts[class_id][bucket] + 1)
            )
        if not positions:
            return []
        matched_df = (
            self._rows.select(
                (2 * self._bucket + self._label).alias("pile"), self._key.alias("key")
            )
            .filter(
                f"pile IN ({', '.join(str(group_id) for group_id, _ in positions)})"
            )
            .selectExpr(
                "*", "row_number() OVER (PARTITION BY pile ORDER BY key) AS place"
            )
            .filter(
                " OR ".join(
                    f"(pile = {group_id} AND place = {row_number})"
                    for group_id, row_number in positions
                )
            )
        )
        keys = {(row.pile, row.place): row.key for row in matched_df.collect()}
        return [keys[position] for position in positions]


def count_by_class(rows: DataFrame, label: str) -> dict[int, int]:
    """Count the rows in class 0 and in class 1."""
    return dict(
        zip(
            CLASSES,
            rows.selectExpr(
                *(f"count_if({label} = {class_id})" for class_id in CLASSES)
            ).first(),
        )
    )


def compute_holdout_sizes(
    class_sizes: Mapping[int, int], test_size: float
) -> dict[int, int]:
    """Compute the holdout size per class. The total is rounded up, and class 1's share of it is rounded half up."""
    n_rows = sum(class_sizes.values())
    n_test = math.ceil(Fraction(str(test_size)) * n_rows)
    n_positive = math.floor(
        Fraction(n_test * class_sizes[1], max(n_rows, 1)) + Fraction(1, 2)
    )
    return {0: n_test - n_positive, 1: n_positive}


def stratified_split(
    rows: DataFrame, label: str, row_id: str, test_size: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add ``split_side`` ('train' or 'test'), preserving class proportions. Row ids must be unique."""
    order = ShuffledClasses(rows, label, row_id, seed, "split")
    holdout_sizes = compute_holdout_sizes(order.sizes, test_size)
    split_index = order.part_number(
        {class_id: [size] for class_id, size in holdout_sizes.items()}
    )
    return rows.withColumn(
        SPLIT_SIDE, F.when(split_index == 0, "test").otherwise("train")
    )


def select_split(split_df: DataFrame, side: str) -> DataFrame:
    """Select the train or test rows of a `stratified_split`, with their original columns."""
    return split_df.filter(F.col(SPLIT_SIDE) == side).drop(SPLIT_SIDE)


def hash_row_ids(rows: DataFrame, row_id: str) -> str:
    """Return an order-independent fingerprint of the row ids."""
    n_rows, checksum = rows.agg(F.count("*"), F.bit_xor(F.xxhash64(row_id))).first()
    return f"{n_rows}:{checksum}"


def stratified_folds(
    rows: DataFrame, label: str, row_id: str, k: int = 5, seed: int = 42
) -> DataFrame:
    """Add ``fold``, from 0 to ``k - 1``. Each class is split evenly, with any remainder spread over the first folds."""
    order = ShuffledClasses(rows, label, row_id, seed, "folds")
    boundaries = {
        class_id: [n // k * fold + min(fold, n % k) for fold in range(1, k)]
        for class_id, n in order.sizes.items()
    }
    return rows.withColumn(FOLD, order.part_number(boundaries))


def with_content_ids(
    rows: DataFrame, row_id: str, persist: Callable[[DataFrame], DataFrame] = settle
) -> DataFrame:
    """Add unique surrogate keys that are reproducible across jobs and independent of row order.

    An id is a hash of the row's content and its index among its duplicates. Duplicates are counted and then
    re-expanded in chunks, so that no single task sorts or holds a huge group. The input is computed only
    once: ``persist`` stores the first chunk of every group, and the remaining chunks are derived from that.
    """

    def assign_ids(chunks_df: DataFrame) -> DataFrame:
        return persist(
            chunks_df.withColumn("_digest", row_fingerprint(rows.schema))
            .selectExpr(
                "*",
                f"explode(sequence(_first, least(_first + {COPIES_PER_RUN - 1}, _copies))) AS _copy",
            )
            .withColumn(
                "_content_id",
                F.expr("unhex(md5(concat(_digest, binary(string(_copy)))))"),
            )
            .withColumn("_copies", F.expr("if(_copy = 1, _copies, 0)"))
            .drop("_digest", "_first", "_copy")
        )

    keyed_df = assign_ids(
        dedup_rows(rows, "_copies", measure=False).selectExpr("*", "1L AS _first")
    )
    large_groups = keyed_df.filter(f"_copies > {COPIES_PER_RUN}")
    if large_groups.count():
        chunk_starts_expr = f"explode(sequence({COPIES_PER_RUN + 1}L, _copies, {COPIES_PER_RUN}L)) AS _first"
        n_partitions = rows.sparkSession.sparkContext.defaultParallelism
        chunks_df = large_groups.selectExpr("*", chunk_starts_expr).repartition(
            n_partitions, "_content_id", "_first"
        )
        keyed_df = keyed_df.union(assign_ids(chunks_df))
    return keyed_df.withColumn(row_id, F.col("_content_id")).drop(
        "_copies", "_content_id"
    )
