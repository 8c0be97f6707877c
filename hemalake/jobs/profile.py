"""Profile each raw source separately to identify data quality issues before cleaning."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemalake.jobs.inputs import Registry
from hemalake.operators import profiling
from hemalake.operators.profiling import SOURCE
from hemalake.operators.unions import union_sources
from hemalake.plans.records import Source, numeric_columns
from hemalake.registry import RECEIVED_AT, SOURCE_FILE
from hemalake.runtime import map_concurrently
from hemalake.sources.stores import publish_table

log = logging.getLogger(__name__)

INGESTION_METADATA_COLUMNS = (SOURCE_FILE, RECEIVED_AT)
RAW_DIAGNOSIS_COLUMNS = ("dx_anemia", "diagnostico")
RAW_AGE_COLUMNS = ("edadmeses", "edad_registro", "edad")


def profile_job(spark: SparkSession, registry: Registry, out_dir: str) -> DataFrame:
    """Write five profiling reports to subdirectories of ``out_dir`` and return one summary row per source.

    Unreadable sources are logged and skipped.
    """
    sources = _load_readable_sources(spark, registry)
    source_dfs = [source.tagged().rows for source in sources]
    report_builders = {
        "columns": lambda: profiling.source_inventory(
            source_dfs, INGESTION_METADATA_COLUMNS
        ),
        "duplicates": lambda: profiling.duplicate_counts(source_dfs),
        "emptiest_columns": lambda: profiling.top_null_columns(
            profiling.null_rates(source_dfs, INGESTION_METADATA_COLUMNS)
        ),
        "commonest_diagnoses": lambda: profiling.top_label_values(
            source_dfs, RAW_DIAGNOSIS_COLUMNS
        ),
        "statistics": lambda: profiling.describe_numeric(map(numeric_columns, sources)),
    }
    report_dfs = map_concurrently(
        spark,
        lambda name: publish_table(report_builders[name](), f"{out_dir}/{name}"),
        report_builders,
    )
    return _build_summary(dict(zip(report_builders, report_dfs)))


def _load_readable_sources(spark: SparkSession, registry: Registry) -> list[Source]:
    readers = registry.readers(spark)

    def try_read_source(name: str) -> Source | None:
        try:
            return readers[name]()
        except (FileNotFoundError, PySparkException, Py4JJavaError) as exc:
            log.error("The source %s cannot be read: %s", name, exc)
            return None

    sources = [
        source
        for source in map_concurrently(spark, try_read_source, readers)
        if source is not None
    ]
    if not sources:
        raise FileNotFoundError(
            f"None of these sources can be read: {', '.join(readers)}"
        )
    return sources


def _build_summary(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Combine report columns into one row per source. A union and aggregation needs one shuffle and no joins."""
    unioned_df = union_sources(
        [
            reports["columns"].select(SOURCE, "n_rows", "n_columns"),
            reports["duplicates"].select(SOURCE, "n_duplicates"),
            reports["emptiest_columns"]
            .filter("rank_no = 1")
            .selectExpr(
                SOURCE, "column_name AS worst_column", "null_pct AS worst_null_pct"
            ),
            reports["commonest_diagnoses"]
            .filter("rank_no = 1")
            .selectExpr(SOURCE, "value AS top_diagnosis", "pct AS top_diagnosis_pct"),
            reports["statistics"]
            .filter(F.col("column_name").isin(*RAW_AGE_COLUMNS))
            .selectExpr(SOURCE, "min_value AS min_age", "max_value AS max_age"),
        ]
    )
    return unioned_df.groupBy(SOURCE).agg(
        *(F.expr(f"max({name}) AS {name}") for name in unioned_df.columns[1:])
    )
