"""Bloom filters over a column of hashes: one for membership and one for duplicates.

Each task builds partial filters of both kinds, which are then merged by shard. A bit counts as set twice if one
task set it twice or two tasks each set it once. The filters have no false negatives. Their size is capped so they
are safe to broadcast; reaching the cap only sends more false positives to the exact check downstream.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemalake.llm.arrays import to_list_array, run_start_mask, splitmix64_mix

MAX_BYTES_SETTING = "spark.hemalake.bloomFilterMaxBytes"
DEFAULT_MAX_BYTES = 128 * 2**20
BITS_PER_HASH = 12
PROBES = 3
SHARDS = 256
BATCHES_PER_PARTIAL_FILTER = 32
# Size of one 64-bit filter word when stored as a row of a broadcast table.
BYTES_PER_WORD_ROW = 48


def build_bloom_filter(hashes_df: DataFrame, expected: int) -> Broadcast:
    """Build a Bloom filter from the DataFrame's single 64-bit column, sized for ``expected`` distinct values."""
    return _build_merged_filter(hashes_df, expected, "once")


def build_duplicate_filter(hashes_df: DataFrame, expected: int) -> Broadcast:
    """Build a Bloom filter of the values that occur in two or more rows."""
    return _build_merged_filter(hashes_df, expected, "twice")


def might_contain(bloom_filter: Broadcast, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that may be in the filter, with no false negatives and about 1% false positives."""
    bits = bloom_filter.value
    candidates = np.arange(len(hashes))
    for probe in range(PROBES):
        positions = _bit_positions(hashes[candidates], probe, 8 * len(bits))
        candidates = candidates[(bits[positions >> 3] >> (positions & 7)) & 1 == 1]
    mask = np.zeros(len(hashes), bool)
    mask[candidates] = True
    return mask


def split_by_keys(
    df: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``keys_df`` and rows whose key is definitely not.

    ``keys_df`` must be checkpointed and have a single column of the same type as ``key``. Null is treated as a
    regular key. Neither output is shuffled or leaves the JVM: the filter is a broadcast table of 64-bit words,
    with all the bits of a key in a single word.
    """
    n_words = max(
        1,
        min(
            keys_df.count() * BITS_PER_HASH // 64,
            _get_max_bytes(df.sparkSession) // BYTES_PER_WORD_ROW,
        ),
    )

    def compute_word_and_mask(value: Column) -> tuple[Column, Column]:
        one = F.lit(1).cast("bigint")
        bits = (
            F.call_function("shiftleft", one, F.pmod(F.hash(value, F.lit(probe)), 64))
            for probe in range(PROBES)
        )
        return F.pmod(F.xxhash64(value), n_words), reduce(
            lambda mask, bit: mask.bitwiseOR(bit), bits
        )

    word_index, mask = compute_word_and_mask(keys_df[0])
    filter_df = F.broadcast(
        keys_df.groupBy(word_index.alias("word")).agg(F.bit_or(mask).alias("bits"))
    )
    word_index, mask = compute_word_and_mask(key)
    join_condition = (word_index == filter_df["word"]) & (
        filter_df["bits"].bitwiseAND(mask) == mask
    )
    return df.join(filter_df, join_condition, "semi"), df.join(
        filter_df, join_condition, "anti"
    )


def _get_max_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_BYTES_SETTING, str(DEFAULT_MAX_BYTES)))


def _bit_positions(hashes: np.ndarray, probe: int, n_bits: int) -> np.ndarray:
    return (
        splitmix64_mix(hashes.view(np.uint64) ^ np.uint64(probe << 60))
        % np.uint64(n_bits)
    ).view(np.int64)


def _build_merged_filter(
    hashes_df: DataFrame, expected: int, filter_kind: str
) -> Broadcast:
    spark = hashes_df.sparkSession
    shard_bytes = max(
        1, min(expected * BITS_PER_HASH // 8 + SHARDS, _get_max_bytes(spark)) // SHARDS
    )
    shard_bits = 8 * shard_bytes

    def group_by_shard(positions: np.ndarray) -> pa.ListArray:
        shards, bits = np.divmod(positions[run_start_mask(positions)], shard_bits)
        return to_list_array(
            bits.astype(np.int32), np.bincount(shards, minlength=SHARDS)
        )

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while batch_group := list(
            itertools.islice(batches, BATCHES_PER_PARTIAL_FILTER)
        ):
            values = np.concatenate(
                [batch.column(0).to_numpy() for batch in batch_group]
            )
            positions = np.sort(
                [
                    _bit_positions(values, probe, SHARDS * shard_bits)
                    for probe in range(PROBES)
                ],
                None,
            )
            duplicates = positions[~run_start_mask(positions)]
            yield pa.record_batch(
                {
                    "shard": np.arange(SHARDS),
                    "once": group_by_shard(positions),
                    "twice": group_by_shard(duplicates),
                }
            )

    def merge_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        bits = {"once": np.zeros(shard_bits, bool), "twice": np.zeros(shard_bits, bool)}
        for batch in batches:
            positions = np.sort(batch["once"].flatten().to_numpy())
            bits["twice"][batch["twice"].flatten().to_numpy()] = True
            bits["twice"][
                positions[bits["once"][positions] | ~run_start_mask(positions)]
            ] = True
            bits["once"][positions] = True
        packed = np.packbits(bits[filter_kind], bitorder="little").tobytes()
        yield pa.record_batch({"shard": [key[0].as_py()], "bits": [packed]})

    partials_df = hashes_df.mapInArrow(
        build_partial_filters, "shard bigint, once array<int>, twice array<int>"
    )
    merged_filter = np.zeros((SHARDS, shard_bytes), np.uint8)
    for shard, packed in (
        partials_df.groupBy("shard")
        .applyInArrow(merge_shard, "shard bigint, bits binary")
        .collect()
    ):
        merged_filter[shard] = np.frombuffer(packed, np.uint8)
    return spark.sparkContext.broadcast(merged_filter.ravel())
