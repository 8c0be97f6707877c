"""Corpus-wide word counts and a smoothed unigram language model used as the baseline for other models.

Each text is tokenized into words (with A-Z lowercased) followed by one end token. The counts remain a
distributed table. Only the most frequent words, which would be hot keys in a join, are broadcast.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemalake.llm.arrays import (
    WordBatch,
    count_per_list,
    list_parent_indices,
    sum_per_list,
)
from hemalake.llm.documents import (
    ROW_KEY_TYPE,
    batch_function,
    map_batches,
    row_key,
    text_or_empty,
    unused_column_name,
    join_results,
)
from hemalake.llm.staging import settle

# Key of the end token in the counts table. It cannot collide with a word, since words are never empty.
END_TOKEN = ""
MAX_FREQUENT_WORD_BYTES = 64


@dataclass(frozen=True)
class WordCounts:
    """A checkpointed table of ``word`` and ``count`` with its totals, including end tokens."""

    table: DataFrame
    n_tokens: int
    n_distinct: int
    n_texts: int


def count_words(docs: DataFrame) -> WordCounts:
    """Count tokens across all rows, including duplicates. A null or empty text contributes only its end token."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        words = WordBatch.split(batch["text"])
        yield words.distinct, np.bincount(words.codes)
        yield [END_TOKEN], [len(batch)]

    partial_counts = map_batches(
        docs.select(text_or_empty()), count_batch, "word string, count bigint"
    )
    table = settle(partial_counts.groupBy("word").agg(F.sum("count").alias("count")))
    totals = table.agg(
        F.sum("count"),
        F.count("*"),
        F.sum(F.when(F.col("word") == END_TOKEN, F.col("count"))),
    ).first()
    return WordCounts(table, *(value or 0 for value in totals))


def score_by_words(
    docs: DataFrame,
    counts: WordCounts,
    smoothing: float = 0.1,
    max_frequent: int = 2**18,
) -> DataFrame:
    """Add ``n_tokens``, ``n_known`` (in-vocabulary tokens) and ``base_score`` (log10 probability).

    ``smoothing`` is added to every count, including one extra entry shared by all out-of-vocabulary words. A null
    or empty text has one token. Up to ``max_frequent`` words use a broadcast lookup and the rest use a join; this
    limit does not affect the result. Texts are never truncated.

    Duplicate rows are preserved, existing columns with an output column's name are overwritten, and empty input
    produces empty output.
    """
    spark = docs.sparkSession
    frequent_words = spark.sparkContext.broadcast(
        _get_frequent_words(counts.table, max_frequent)
    )
    log_total = math.log10(counts.n_tokens + smoothing * (counts.n_distinct + 1))

    def sum_frequent(texts: pa.Array) -> tuple:
        words = WordBatch.split(texts)
        freqs = _lookup_frequent_counts(words, frequent_words)
        log_counts = np.where(freqs > 0, np.log10(freqs + smoothing), 0)[words.codes]
        return (
            words.counts,
            count_per_list(freqs[words.codes] > 0, words.counts),
            sum_per_list(log_counts, words.counts),
        )

    def extract_rare_words(batch: pa.RecordBatch) -> Iterator[tuple]:
        words = WordBatch.split(batch["text"])
        is_rare = (_lookup_frequent_counts(words, frequent_words) == 0)[words.codes]
        yield batch["row_key"].take(
            list_parent_indices(words.counts)[is_rare]
        ), words.distinct.take(words.codes[is_rare])

    rare_df = map_batches(
        docs.select(row_key(), text_or_empty()),
        extract_rare_words,
        f"row_key {ROW_KEY_TYPE}, word string",
    )
    # Aggregate with means: duplicate rows share a row key and would inflate sums.
    rare_means_df = (
        rare_df.join(counts.table.hint("merge"), "word", "left")
        .groupBy("row_key")
        .agg(
            (F.count("count") / F.count("*")).alias("known"),
            F.avg(F.log10(F.coalesce("count", F.lit(0)) + smoothing)).alias(
                "log_count"
            ),
        )
    )
    frequent_stats_udf = batch_function(
        spark,
        lambda: sum_frequent,
        "n_words bigint, n_frequent bigint, log_counts double",
    )
    temp_col = unused_column_name(docs)
    frequent_stats = F.col(temp_col)

    def compute_scores(means: Column) -> Column:
        n_tokens = frequent_stats["n_words"] + 1
        n_rare = frequent_stats["n_words"] - frequent_stats["n_frequent"]
        rare_known, rare_log_counts = (
            F.coalesce(n_rare * means[name], F.lit(0.0))
            for name in ("known", "log_count")
        )
        log_counts = (
            frequent_stats["log_counts"]
            + rare_log_counts
            + math.log10(counts.n_texts + smoothing)
        )
        return F.struct(
            n_tokens.alias("n_tokens"),
            (
                frequent_stats["n_frequent"]
                + F.round(rare_known).cast("bigint")
                + int(counts.n_texts > 0)
            ).alias("n_known"),
            (log_counts - n_tokens * log_total).alias("base_score"),
        )

    docs_with_stats = docs.withColumn(temp_col, frequent_stats_udf(text_or_empty()))
    return join_results(docs_with_stats, settle(rare_means_df), compute_scores).drop(
        temp_col
    )


def _get_frequent_words(counts: DataFrame, limit: int) -> dict[str, int]:
    """Return the counts of up to ``limit`` of the most frequent short words.

    Counts are bucketed by power of two and whole buckets are taken from the highest down, avoiding a global sort.
    """
    short_words = counts.filter(F.octet_length("word") <= MAX_FREQUENT_WORD_BYTES)
    bit_length = F.length(F.bin("count"))
    n_words, min_bits = 0, math.inf
    for bits, size in sorted(
        short_words.groupBy(bit_length).count().collect(), reverse=True
    ):
        n_words += size
        if n_words <= limit:
            min_bits = bits
    selected = short_words.filter(bit_length >= min_bits).toArrow()
    return dict(
        zip(
            selected["word"].to_numpy(),
            selected["count"].to_numpy().tolist(),
            strict=True,
        )
    )


def _lookup_frequent_counts(words: WordBatch, frequent_words: Broadcast) -> np.ndarray:
    """Look up each distinct word's count in the broadcast frequent words, defaulting to 0."""
    counts = map(
        frequent_words.value.get, words.distinct.to_numpy(False), itertools.repeat(0)
    )
    return np.fromiter(counts, np.int64, len(words.distinct))
