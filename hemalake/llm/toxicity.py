"""Toxicity scoring with a linear classifier on character n-grams (Wang and Manning, 2012).

Features are binary n-gram indicators, each scaled by its naive Bayes log-count ratio. Combined with
regularization, this scaling makes the classifier favor n-grams that are individually predictive.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hemalake.llm.arrays import (
    to_list_array,
    code_points,
    list_offsets,
    list_parent_indices,
    run_start_mask,
    sum_per_list,
)
from hemalake.llm.documents import (
    batch_function,
    map_partitions,
    text_or_empty,
    with_struct_fields,
)
from hemalake.llm.staging import settle

NGRAM_SIZES = (4, 5, 6)
BUCKET_BITS = 22
# Characters normalized to a space, so a word has the same n-grams regardless of its position in a sentence.
WORD_BREAKS = b'\t\n\r.,;:!?"()'
HASH_FACTOR = np.uint32(0x9E3779B1)
# Critical value at p = 0.001 for the G-test of independence between an n-gram and the label.
MIN_EVIDENCE = 10.83
# The solver runs 100 iterations. Unless there is only one task, every task shuffles a full gradient per iteration.
ROWS_PER_SOLVER_TASK = 100_000


@dataclass(frozen=True)
class ToxicityModel:
    """Hash buckets of the selected n-grams, with their log-count ratios and fitted weights."""

    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float


def sample_labelled(
    docs: DataFrame, labels: DataFrame, max_rows: int = 100_000
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``max_rows`` ids from ``labels``, sampled by id hash.

    ``labels`` has ``doc_id`` and ``label``. Rows with a null id or a label other than 0 or 1 are ignored, and
    an id with conflicting labels is treated as toxic. The row limit makes the labels safe to broadcast.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    deduped_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = settle(
        deduped_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "label")
    )


def fit_toxicity(
    labelled_df: DataFrame, smoothing: float = 10.0, penalty: float = 1.0
) -> ToxicityModel:
    """Fit a toxicity model on ``text`` and a binary ``label``, ignoring unlabelled rows.

    All n-grams whose counts differ significantly between classes become features; the number of hash buckets
    bounds the model size. Class weights are balanced. If no n-gram is informative (e.g. empty input or a single
    class), the model is intercept-only and scores every text with the smoothed fraction of toxic rows.

    The input is scanned three times and is not cached. Persist it first if it is expensive to compute.
    """
    train_df = labelled_df.select(text_or_empty(), F.col("label").cast("int")).filter(
        "label IN (0, 1)"
    )
    n_rows, n_toxic = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    buckets, ratios = _select_informative_ngrams(train_df, smoothing)
    if not len(buckets):
        return ToxicityModel(
            buckets,
            ratios,
            np.zeros(0),
            math.log((n_toxic + 1) / (n_rows - n_toxic + 1)),
        )

    class_weight = F.when(F.col("label") == 1, n_rows / 2 / n_toxic).otherwise(
        n_rows / 2 / (n_rows - n_toxic)
    )
    vectors = settle(
        _build_feature_vectors(train_df, buckets, ratios).withColumn(
            "weight", class_weight
        )
    )
    estimator = LogisticRegression(
        regParam=penalty / n_rows, standardization=False, weightCol="weight", tol=1e-5
    )
    model = estimator.fit(vectors.coalesce(math.ceil(n_rows / ROWS_PER_SOLVER_TASK)))
    return ToxicityModel(buckets, ratios, model.coefficients.toArray(), model.intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``), computed from the text alone.

    Null or empty texts have no n-grams and get the intercept-only score. No shuffle is required.

    Texts are never truncated. Duplicate rows are preserved, existing columns with an output column's name are
    overwritten, and empty input produces empty output.
    """

    def make_scorer() -> Callable:
        feature_index = _build_feature_index(model.buckets)
        scaled_weights = model.ratios * model.weights

        def score_batch(texts: pa.Array) -> tuple:
            features, counts = _extract_features(texts, feature_index)
            scores = np.exp(
                -np.logaddexp(
                    0, -model.intercept - sum_per_list(scaled_weights[features], counts)
                )
            )
            return scores, (scores >= threshold).astype(np.int32)

        return score_batch

    score_udf = batch_function(
        docs.sparkSession, make_scorer, "score double, predicted int"
    )
    return with_struct_fields(docs, score_udf(text_or_empty()))


def _select_informative_ngrams(
    df: DataFrame, smoothing: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hash buckets that pass the G-test, and their log-count ratios."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros((2, 2**BUCKET_BITS), np.int32)
        for batch in batches:
            for label in (0, 1):
                buckets, _ = _extract_features(
                    batch["text"].filter(pc.equal(batch["label"], label))
                )
                np.add.at(doc_freqs[label], buckets, np.int32(1))
        seen = np.flatnonzero(doc_freqs.any(axis=0))
        counts = pa.table(
            {"bucket": seen, "clean": doc_freqs[0, seen], "toxic": doc_freqs[1, seen]}
        )
        yield from counts.to_batches(2**16)

    partial_counts = map_partitions(
        df, count_doc_freqs, "bucket bigint, clean int, toxic int"
    )
    counts = settle(
        partial_counts.groupBy("bucket").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
        )
    )
    total_clean, total_toxic = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not total_clean or not total_toxic:
        return np.zeros(0, np.int64), np.zeros(0)

    clean = F.col("clean")
    toxic = F.col("toxic")
    toxic_fraction = total_toxic / (total_clean + total_toxic)
    g_statistic = 2 * sum(
        observed
        * F.log(F.greatest(observed, F.lit(1)) / (expected_fraction * (clean + toxic)))
        for observed, expected_fraction in (
            (toxic, toxic_fraction),
            (clean, 1 - toxic_fraction),
        )
    )
    ratio = F.log(
        (toxic / toxic_fraction + smoothing)
        / (clean / (1 - toxic_fraction) + smoothing)
    )
    significant = counts.filter(g_statistic >= MIN_EVIDENCE)
    selected = (
        significant.select("bucket", ratio.alias("ratio")).toArrow().sort_by("bucket")
    )
    return selected["bucket"].to_numpy(), selected["ratio"].to_numpy()


def _build_feature_vectors(
    df: DataFrame, buckets: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_index = _build_feature_index(buckets)
        for batch in batches:
            features, counts = _extract_features(batch["text"], feature_index)
            sparse_vector = {
                "type": np.zeros(len(batch), np.int8),
                "size": np.full(len(batch), len(buckets), np.int32),
                "indices": to_list_array(features.astype(np.int32), counts),
                "values": to_list_array(ratios[features], counts),
            }
            vectors = pa.record_batch(sparse_vector).to_struct_array()
            yield pa.record_batch({"label": batch["label"], "features": vectors})

    return map_partitions(
        df, vectorize, StructType().add("label", "integer").add("features", VectorUDT())
    )


def _build_feature_index(buckets: np.ndarray) -> np.ndarray:
    """Build a lookup array from hash bucket to feature index, with -1 for unselected buckets."""
    feature_index = np.full(2**BUCKET_BITS, -1, np.int32)
    feature_index[buckets] = np.arange(len(buckets))
    return feature_index


def _extract_features(
    texts: pa.Array, feature_index: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct n-gram buckets (mapped through ``feature_index`` if given) and their count."""
    translation = bytes.maketrans(WORD_BREAKS, b" " * len(WORD_BREAKS))
    padded = [
        f" {text.lower()} ".encode().translate(translation).decode()
        for text in texts.to_pylist()
    ]
    lengths = np.array(list(map(len, padded)), np.int64)
    characters = code_points(padded)
    text_id_bits = list_parent_indices(lengths) << BUCKET_BITS
    ends = list_offsets(lengths)[1:]
    hashes = characters * HASH_FACTOR
    in_bounds = np.ones(len(characters), bool)
    pairs = []
    for size in range(2, max(NGRAM_SIZES) + 1):
        hashes = (hashes[:-1] + characters[size - 1 :]) * HASH_FACTOR
        in_bounds[np.maximum(ends - size + 1, 0)] = False
        if size in NGRAM_SIZES:
            buckets = (hashes >> (32 - BUCKET_BITS)).view(np.int32)
            features = buckets if feature_index is None else feature_index.take(buckets)
            starts = np.flatnonzero(in_bounds[: len(features)] & (features >= 0))
            pairs.append(text_id_bits[starts] | features[starts])
    pairs = np.sort(np.concatenate(pairs))
    pairs = pairs[run_start_mask(pairs)]
    return pairs & (2**BUCKET_BITS - 1), np.bincount(
        pairs >> BUCKET_BITS, minlength=len(texts)
    )
