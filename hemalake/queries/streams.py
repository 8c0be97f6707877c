"""Streaming queries. Each runs its job until all available input is processed and returns the sink's contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hemalake.queries.models import saved_regional_model
from hemalake.runtime import new_scratch_dir
from hemalake.sources.tables import stream_table
from hemalake.streaming import tables
from hemalake.streaming.models import start_scoring
from hemalake.streaming.sinks import read_append_sink, read_snapshot_sink


def stream_regional_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the regional dataset incrementally from the visits stream."""
    sink_dir = new_scratch_dir(spark, "regional")
    tables.regional_dataset(spark, data_dir, sink_dir).awaitTermination()
    return read_append_sink(spark, sink_dir)


def stream_global_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the national dataset's class balance per source from all three source streams."""
    sink_dir = new_scratch_dir(spark, "balance")
    tables.class_balance(spark, data_dir, sink_dir).awaitTermination()
    return read_snapshot_sink(spark, sink_dir)


def stream_monthly_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anemia prevalence per region and month, updating it for late-arriving records."""
    sink_dir = new_scratch_dir(spark, "prevalence")
    tables.monthly_prevalence(spark, data_dir, sink_dir).awaitTermination()
    return read_snapshot_sink(spark, sink_dir)


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each new child record once, on arrival, with a saved model."""
    sink_dir = new_scratch_dir(spark, "scores")
    model = saved_regional_model(spark, data_dir)
    start_scoring(
        stream_table(spark, data_dir, "new_children"), model, sink_dir
    ).awaitTermination()
    return read_append_sink(spark, sink_dir)


def stream_model_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's false negatives and recall from a stream of scores with confirmed labels."""
    sink_dir = new_scratch_dir(spark, "recall")
    tables.model_recall(spark, data_dir, sink_dir).awaitTermination()
    return read_snapshot_sink(spark, sink_dir)
