"""Queries for profiling the data quality of the raw sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemalake.jobs import profile
from hemalake.jobs.inputs import RegistryTables
from hemalake.operators import profiling
from hemalake.operators.unions import union_sources
from hemalake.plans.records import numeric_columns
from hemalake.runtime import new_scratch_dir


def profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw source, write the reports and return one summary row per source."""
    return profile.profile_job(
        spark, RegistryTables(data_dir), new_scratch_dir(spark, "profile")
    )


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate rows in each source."""
    return profiling.duplicate_counts(_read_tagged_sources(spark, data_dir))


def null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate of every column in each source."""
    return profiling.null_rates(
        _read_tagged_sources(spark, data_dir), profile.INGESTION_METADATA_COLUMNS
    )


def worst_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three columns with the highest null rates per source, to compare data quality across providers."""
    return profiling.top_null_columns(null_rates(spark, data_dir))


def top_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent raw diagnoses per source, as an initial check for class imbalance."""
    top_values_df = profiling.top_label_values(
        _read_tagged_sources(spark, data_dir), profile.RAW_DIAGNOSIS_COLUMNS
    )
    return top_values_df.withColumnRenamed("value", "diagnosis")


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each source's numeric columns to help detect outliers."""
    return profiling.describe_numeric(
        map(numeric_columns, RegistryTables(data_dir).sources(spark))
    )


def quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles for each source's numeric columns, within a relative rank error of 0.001."""
    return profiling.approximate_quartiles(
        map(numeric_columns, RegistryTables(data_dir).sources(spark))
    )


def column_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each string column's cardinality to find those with too many values for categorical encoding."""
    return union_sources(
        profiling.approximate_cardinality(df).select(
            F.lit(layout.table).alias("table_name"), "*"
        )
        for layout, df in RegistryTables(data_dir).sources(spark)
    )


def _read_tagged_sources(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [source.tagged().rows for source in RegistryTables(data_dir).sources(spark)]
