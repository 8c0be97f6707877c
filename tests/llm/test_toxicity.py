"""Tests for the toxicity classifier against reference n-gram counts and held-out documents."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hemalake.llm import queries, toxicity
from hemalake.llm.toxicity import (
    ToxicityModel,
    fit_toxicity,
    sample_labelled,
    score_toxicity,
)
from hemalake.runtime import create_small_dataframe
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    create_documents_df,
    collect_by_doc_id,
    generate_prose,
    stored,
)

# Synthetic insults for testing.
INSULTS = ("zorblax", "quixjerk")


def test_held_out_auc_recall_and_false_positive_rate_meet_targets(spark, medium_dir):
    labels = stored(medium_dir, "labels", "doc_id", "toxic")
    rows = queries.toxicity_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    clean_scores, toxic_scores = (
        np.array(
            [row.score for row in rows if row.held_out and labels.get(row.doc_id) == y]
        )
        for y in (0, 1)
    )
    assert np.mean(toxic_scores[:, None] > clean_scores) > 0.8
    assert np.mean(toxic_scores >= 0.7) > 0.5 and np.mean(clean_scores >= 0.7) < 0.03


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    """An insult labeled toxic only in held-out documents must not be flagged."""
    ids = range(300)
    held_out = np.array([zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in ids])
    seen_mask = np.arange(300) % 5 == 0
    unseen_mask = (np.arange(300) % 5 == 1) & held_out
    texts = [
        f"{generate_prose(n, 30)} {INSULTS[0].upper() * int(seen_mask[n])}, {INSULTS[1] * int(unseen_mask[n])} {generate_prose(-n, 9)}"
        for n in ids
    ]
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), tmp_path / "documents.parquet"
    )
    pq.write_table(
        pa.table({"doc_id": ids, "toxic": (seen_mask | unseen_mask).astype(int)}),
        tmp_path / "labels.parquet",
    )
    assert (
        collect_by_doc_id(queries.toxicity_scores(spark, str(tmp_path)), "predicted")
        == seen_mask.astype(int).tolist()
    )


def test_sample_is_bounded_and_handles_duplicate_and_invalid_labels(spark):
    docs_df = create_documents_df(spark, [f"text {i}" for i in range(9)])
    label_rows = [(0, 0), (0, 1), (1, None), (None, 1), (2, 7), (3, 0), (3, 0), (99, 1)]
    actual = collect_sorted_rows(
        sample_labelled(
            docs_df,
            create_small_dataframe(spark, label_rows, "doc_id bigint, label int"),
        )
    )
    assert actual == [("text 0", 1), ("text 3", 0)]
    assert (
        sample_labelled(
            docs_df, docs_df.selectExpr("doc_id", "1 AS label"), max_rows=4
        ).count()
        == 4
    )


@pytest.mark.parametrize(
    "rows, share",
    [([], 1 / 2), ([("calm words", 0), (None, 0), ("no label", None)], 1 / 4)],
)
def test_falls_back_to_smoothed_prior_with_fewer_than_two_classes(spark, rows, share):
    model = fit_toxicity(create_small_dataframe(spark, rows, "text string, label int"))
    scored_df = score_toxicity(create_documents_df(spark, [None, INSULTS[0]]), model)
    assert (
        collect_by_doc_id(scored_df, "score", "predicted")
        == [(pytest.approx(share), 0)] * 2
    )


def reference_hash_buckets(text: str | None) -> set[int]:
    normalized = "".join(
        " " if char in toxicity.WORD_BREAKS.decode() else char
        for char in (text or "").lower()
    )
    buckets = set()
    for size in toxicity.NGRAM_SIZES:
        for start in range(len(normalized) + 3 - size):
            hash_value = 0
            for char in f" {normalized} "[start : start + size]:
                hash_value = (
                    (hash_value + ord(char)) * int(toxicity.HASH_FACTOR) % 2**32
                )
            buckets.add(hash_value >> (32 - toxicity.BUCKET_BITS))
    return buckets


def test_significant_ngram_ratios_match_reference_and_weights_minimize_loss(spark):
    rows = [
        (
            f"{generate_prose(n, 25)} {INSULTS[n % 2].title() * (n % 4 < 2)}!",
            int(n % 4 < 2 or n < 6),
        )
        for n in range(150)
    ]
    rows += [(None, 0), ("É 😀", 1)]
    bucket_sets = [reference_hash_buckets(text) for text, _ in rows]
    labels = np.array([label for _, label in rows])
    clean, toxic = (
        Counter(
            b
            for buckets, label in zip(bucket_sets, labels)
            if label == y
            for b in buckets
        )
        for y in (0, 1)
    )
    toxic_share = toxic.total() / (toxic.total() + clean.total())
    ratios = {}
    for bucket, total in sorted((clean + toxic).items()):
        cells = (toxic[bucket], toxic_share * total), (
            clean[bucket],
            (1 - toxic_share) * total,
        )
        if (
            2
            * sum(
                observed * math.log(observed / expected)
                for observed, expected in cells
                if observed
            )
            >= toxicity.MIN_EVIDENCE
        ):
            ratios[bucket] = math.log(
                (toxic[bucket] / toxic_share + 10)
                / (clean[bucket] / (1 - toxic_share) + 10)
            )

    model = fit_toxicity(create_small_dataframe(spark, rows, "text string, label int"))
    assert (
        dict(zip(model.buckets, model.ratios)) == pytest.approx(ratios)
        and len(ratios) > 20
    )
    features = np.array(
        [
            [ratio * (bucket in buckets) for bucket, ratio in ratios.items()]
            for buckets in bucket_sets
        ]
    )
    scores = 1 / (1 + np.exp(-features @ model.weights - model.intercept))
    actual = collect_by_doc_id(
        score_toxicity(create_documents_df(spark, [text for text, _ in rows]), model),
        "score",
    )
    assert actual == pytest.approx(scores)
    errors = (scores - labels) * len(rows) / (2 * np.bincount(labels)[labels])
    np.testing.assert_allclose(
        [*(errors @ features + model.weights), errors.sum()], 0, atol=0.1
    )


def test_score_equal_to_threshold_is_toxic(spark):
    constant_model = ToxicityModel(np.zeros(0, np.int64), np.zeros(0), np.zeros(0), 0.0)
    assert collect_by_doc_id(
        score_toxicity(
            create_documents_df(spark, ["any"]), constant_model, threshold=0.5
        ),
        "score",
        "predicted",
    ) == [(0.5, 1)]
