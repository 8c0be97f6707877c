"""Tests that expensive preprocessing steps are not recomputed."""

from hashlib import md5, sha256

from pyspark.sql import functions as F
from hemalake.operators import sampling
from tests.compare import collect_sorted_rows


def test_content_ids_evaluate_input_once_and_number_duplicates_across_chunks(
    spark, monkeypatch
):
    n_evaluations = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda value: n_evaluations.add(1) or min(value, 2), "int"
    ).asNondeterministic()
    monkeypatch.setattr(sampling, "COPIES_PER_RUN", 3)
    result_df = sampling.with_content_ids(
        spark.range(0, 10, numPartitions=1).select(counting_udf("id").alias("x")),
        "row_id",
    )
    occurrences = [(0, 1), (1, 1), *((2, occurrence) for occurrence in range(1, 9))]
    expected = [
        (x, md5(sha256(b"1|%d" % x).digest() + b"%d" % occurrence).digest())
        for x, occurrence in occurrences
    ]
    assert collect_sorted_rows(result_df) == sorted(expected)
    assert n_evaluations.value == 10
