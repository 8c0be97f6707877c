"""Streaming ingestion of delivered CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hemalake.operators.unions import union_sources
from hemalake.plans.files import is_accepted, required_columns_check
from hemalake.registry import LAYOUTS
from hemalake.sources.deliveries import Deliveries
from hemalake.sources.inbox import stream_inbox
from hemalake.sources.record_lines import join_record_lines
from hemalake.sources.stores import KeyedTables
from hemalake.streaming.sinks import start_foreach_batch


def get_landing_store(spark: SparkSession, folder: str) -> KeyedTables:
    """Return the landing tables: one per file kind, ``set_aside`` for rejected lines, and ``files``."""
    return KeyedTables(spark, f"{folder}/batches")


def start_file_ingestion(
    spark: SparkSession, inbox_dir: str, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Ingest each inbox file that has its required columns exactly once, aligning columns by name.

    All tables of a micro-batch are published atomically under its batch ID, so retries are idempotent.
    """
    store = get_landing_store(spark, folder)

    def ingest_batch(text_lines: DataFrame, batch_id: int) -> None:
        deliveries = Deliveries.stored(join_record_lines(text_lines).records)
        accepted = deliveries.only(is_accepted())
        rejected_lines = deliveries.body(accepted=is_accepted()).filter(
            "is_set_aside OR NOT accepted"
        )
        reason_sql = "if(accepted, problem, 'refused_file') AS reason"
        tables = {
            **{
                layout.kind: accepted.aligned(layout.header).filter(
                    F.col("kind") == layout.kind
                )
                for layout in LAYOUTS
            },
            "set_aside": rejected_lines.selectExpr(
                "file_name", "line_no", "kind", "line_text", reason_sql
            ),
            "files": required_columns_check(deliveries, "names"),
        }
        store.replace([batch_id], tables)

    return start_foreach_batch(
        stream_inbox(spark, inbox_dir), folder, ingest_batch, interval
    )


def read_ingestion_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's ingestion status and its stored and rejected line counts from the landing store."""
    store = get_landing_store(spark, folder)
    tables = {"files": "file", "set_aside": "set_aside"} | {
        layout.kind: "stored" for layout in LAYOUTS
    }
    schema = "file_name string, kind string, accepted boolean"
    entries = (
        store.read(table, schema=schema).withColumn("entry", F.lit(entry))
        for table, entry in tables.items()
    )
    return (
        union_sources(entries)
        .groupBy("file_name", "kind")
        .agg(
            F.expr("if(bool_or(accepted), 'loaded', 'refused') AS status"),
            F.expr("count_if(entry = 'stored') AS n_stored"),
            F.expr("count_if(entry = 'set_aside') AS n_set_aside"),
        )
    )
