"""Queries for matching records to the district register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hemalake.jobs import prepare
from hemalake.jobs.inputs import RegistryTables, read_registry
from hemalake.plans import districts
from hemalake.registry import DIAGNOSES, PLACE_NAMES, SCREENINGS
from hemalake.runtime import new_scratch_dir
from hemalake.sources.tables import read_table


def prepare_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the district register and normalize its code and names for joining."""
    return districts.prepare_districts(read_table(spark, data_dir, "districts"))


def enrich_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich screenings with district measures, joining on the district code."""
    columns = ("id_persona", "edad", "tipo_edad", "sexo", "diagnostico", "id_ubigeo")
    screenings = read_table(spark, data_dir, SCREENINGS.table).select(*columns)
    return RegistryTables(data_dir).register(spark).enrich(SCREENINGS, screenings)


def enrich_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich national diagnoses with district measures, joining on the three place names."""
    return (
        RegistryTables(data_dir)
        .register(spark)
        .enrich(DIAGNOSES, _read_diagnosis_places(spark, data_dir))
    )


def department_median_altitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the district altitude for each national diagnosis, falling back to the department median."""
    imputed = (
        RegistryTables(data_dir)
        .register(spark)
        .with_altitude_or_median(_read_diagnosis_places(spark, data_dir))
    )
    return imputed.select("pk_registro", "departamento", "altitude", "origin")


def district_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report district match counts and altitude coverage per source."""
    return districts.match_rates(*read_registry(spark, RegistryTables(data_dir)))


def district_key_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the join keys that are unmatched or cause fan-out, to guide corrections to the register."""
    return districts.key_problems(*read_registry(spark, RegistryTables(data_dir)))


def resolve_districts_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve each national diagnosis to one district code by exact name, fuzzy name or spatial match."""
    diagnoses, register = (
        read_table(spark, data_dir, name) for name in (DIAGNOSES.table, "districts")
    )
    resolved = prepare.resolve_districts_job(
        diagnoses, register, out_dir or new_scratch_dir(spark, "resolved")
    )
    return resolved.select(
        "pk_registro", "received_at", "match_type", "inei", "n_edits", "distance_km"
    )


def _read_diagnosis_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DIAGNOSES.table).select(
        "pk_registro", *PLACE_NAMES
    )
