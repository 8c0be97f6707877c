"""Queries for ingesting source CSV files and exporting CSV between pipeline stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hemalake.jobs import prepare
from hemalake.jobs.inputs import RegistryTables
from hemalake.plans import files
from hemalake.runtime import new_scratch_dir
from hemalake.sources.csv_files import write_csv_sink, read_csv_sink
from hemalake.sources.deliveries import Deliveries
from hemalake.sources.tables import read_table


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per CSV cell, parsing missing-value markers as null. Write malformed lines to a report."""
    deliveries = _read_deliveries(spark, data_dir)
    prepare.report_malformed_lines(deliveries, new_scratch_dir(spark, "scan"))
    return deliveries.cells()


def infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each file from all of its values."""
    return _read_deliveries(spark, data_dir).column_types()


def source_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file with its record count, column count and ordered header."""
    return _read_deliveries(spark, data_dir).inventory()


def header_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift per column: the file kinds that have it, how many files lack it and its position range."""
    return files.header_differences(_read_deliveries(spark, data_dir))


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's header, listing missing required columns and available optional columns."""
    return files.required_columns_check(_read_deliveries(spark, data_dir))


def leakage_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records without pruned or target-leaking columns, and return each column's classification."""
    deliveries = _read_deliveries(spark, data_dir)
    prepare.deliver_guarded_records(deliveries, new_scratch_dir(spark, "guarded"))
    return files.classify_columns(deliveries)


def dedup_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records within each file by typed value, keeping the first occurrence."""
    return (
        _read_deliveries(spark, data_dir).split_once().distinct_records().drop("kind")
    )


def union_regional_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all regional files by column name."""
    return files.union_regional_files(read_table(spark, data_dir, "extract_lines"))


def global_dataset_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the national dataset directly from files with inconsistent headers and missing-value markers."""
    districts_df = RegistryTables(data_dir).register(spark)
    return prepare.delivered_files_job(
        _read_deliveries(spark, data_dir), districts_df, new_scratch_dir(spark, "files")
    )


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the visits through CSV. Empty strings become null; all other values are preserved."""
    output_dir = new_scratch_dir(spark, "export")
    write_csv_sink(
        read_table(spark, data_dir, "visits"), output_dir, quote_empty_text=False
    )
    return read_csv_sink(spark, output_dir)


def _read_deliveries(spark: SparkSession, data_dir: str) -> Deliveries:
    return Deliveries(read_table(spark, data_dir, "extract_lines"))
