"""Queries for deduplicating, harmonizing, filtering and labeling the raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hemalake.jobs.inputs import RegistryTables
from hemalake.jobs.prepare import quarantine_job
from hemalake.operators import profiling
from hemalake.operators.cleaning import dedup_rows
from hemalake.operators.profiling import SOURCE
from hemalake.operators.unions import union_common
from hemalake.plans import records
from hemalake.registry import LABEL, VISITS
from hemalake.runtime import new_scratch_dir
from hemalake.sources.tables import read_table


def dedup_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate visits within each regional file and count the occurrences of each."""
    return dedup_rows(read_table(spark, data_dir, "visits"), "n_copies")


def harmonize_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three sources under a common schema, with age in months."""
    return records.harmonize_sources(RegistryTables(data_dir).sources(spark))


def clinical_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of children under five with plausible hemoglobin, labeled where possible."""
    cleaned = (
        records.clinical_clean(source.tagged())
        for source in RegistryTables(data_dir).sources(spark)
    )
    return union_common(
        cleaned,
        [SOURCE, "sexo", records.AGE, records.HEMOGLOBIN, records.DIAGNOSIS, LABEL],
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count normal, anemic and unlabeled records per source after deduplication and cleaning."""
    sources = RegistryTables(data_dir).sources(spark)
    cleaned = union_common(
        (records.clinical_clean(source.distinct().tagged()) for source in sources),
        [SOURCE, LABEL],
    )
    return profiling.class_balance(cleaned, LABEL, [SOURCE])


def filter_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records remaining in each source after each cleaning step."""
    return records.filter_retention(RegistryTables(data_dir).sources(spark))


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the records rejected during cleaning so that the submitting office can correct them."""
    return quarantine_job(
        spark,
        RegistryTables(data_dir).sources(spark),
        new_scratch_dir(spark, "quarantine"),
    )


def diagnosis_label_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw diagnosis value with its derived label, for reviewing the label rules."""
    return records.diagnosis_label_map(RegistryTables(data_dir).sources(spark))


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per diagnosis, how often the label contradicts the measured hemoglobin."""
    return records.label_agreement(RegistryTables(data_dir).source(spark, VISITS))
