"""Tests for per-file row limits and per-task buffering when writing CSV."""

import time
from pathlib import Path

from hemalake.sources import csv_files
from tests.compare import collect_sorted_rows


def test_export_limits_rows_per_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 40)
    df = spark.range(0, 100, numPartitions=1).selectExpr(
        "id", "concat('two\\nlines, ', id) AS note"
    )
    csv_files.write_csv_sink(df, str(tmp_path))
    assert len(list(tmp_path.rglob("part-*.csv"))) == 3
    assert collect_sorted_rows(
        csv_files.read_csv_sink(spark, str(tmp_path))
    ) == collect_sorted_rows(df)


def test_partitioned_write_streams_rows_without_sorting(spark, tmp_path):
    """A sort would prevent any output file from being opened until the last row has been computed."""
    output_dir = str(tmp_path / "out")

    def yield_then_wait_for_files(batches):
        yield from batches
        deadline = time.monotonic() + 60
        while len(list(Path(output_dir).rglob("part-*.csv"))) < 3:
            assert time.monotonic() < deadline, "The rows are held back."
            time.sleep(0.1)

    df = spark.range(0, 60_000, numPartitions=1).selectExpr("id", "id % 3 AS part")
    csv_files.write_csv(
        df.mapInArrow(yield_then_wait_for_files, df.schema),
        output_dir,
        partition_by=["part"],
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None
    assert collect_sorted_rows(
        spark.read.csv(output_dir, header=True, inferSchema=True)
    ) == collect_sorted_rows(df)
