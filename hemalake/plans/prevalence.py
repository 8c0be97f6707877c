"""Aggregates anemia prevalence and model false negatives."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemalake.functions.dates import month_of, whole_years
from hemalake.operators.ordering import order_by_value
from hemalake.plans.districts import DistrictRegister
from hemalake.plans.records import AGE
from hemalake.registry import (
    LABEL,
    SOCIAL_PROGRAMS,
    SOURCE_FILE,
    UNKNOWN_CATEGORY,
    VISITS,
)

VISIT_DATE = "fechaatencion"
ALTITUDE_BAND_METERS = 500
POVERTY_BAND_PERCENT = 10

_CASE_COUNT_SQL = f"count_if({LABEL} = 1)"


def prevalence_by_area(
    labeled_visits: DataFrame, register: DistrictRegister
) -> DataFrame:
    """Compute prevalence by district, province, department and overall, for visits whose code is in the register."""
    (code_column,) = VISITS.place_key
    code_counts = labeled_visits.groupBy(code_column).agg(
        F.expr("count(*) AS n_visits"), F.expr(f"{_CASE_COUNT_SQL} AS n_cases")
    )
    # A code has two digits each for department, province and district.
    levels_sql = f"""'district', floor({code_column}), 'province', floor({code_column} / 100),
                 'department', floor({code_column} / 10000), 'all', 0L"""
    return (
        register.count_matches(VISITS, code_counts)
        .filter(f"{code_column} IS NOT NULL AND n_matches > 0")
        .selectExpr(
            f"stack(4, {levels_sql}) AS (area_level, area_code)", "n_visits", "n_cases"
        )
        .groupBy("area_level", "area_code")
        .agg(F.expr("sum(n_visits) AS n_visits"), F.expr("sum(n_cases) AS n_cases"))
        .selectExpr("*", "n_cases / n_visits AS prevalence")
    )


def prevalence_by_month(labeled_visits: DataFrame) -> DataFrame:
    """Compute prevalence by region and visit month (event time, not arrival time). Supports streaming DataFrames."""
    month = F.coalesce(month_of(F.col(VISIT_DATE)), F.lit("unknown"))
    return (
        labeled_visits.groupBy(SOURCE_FILE, month.alias("visit_month"))
        .agg(F.expr("count(*) AS n_visits"), F.expr(f"{_CASE_COUNT_SQL} AS n_cases"))
        .selectExpr("*", "n_cases / n_visits AS prevalence")
    )


def prevalence_by_program(
    cohort: DataFrame, programs: Sequence[str] = SOCIAL_PROGRAMS
) -> DataFrame:
    """Compare prevalence between members and non-members of each program, by age in years."""
    flags_sql = ", ".join(f"'{name}', double({name})" for name in programs)
    return (
        cohort.select(
            F.expr(f"stack({len(programs)}, {flags_sql}) AS (program_name, member)"),
            whole_years(F.col(AGE)).alias("age_years"),
            LABEL,
        )
        .filter("member IN (0, 1)")
        .groupBy("program_name", "age_years")
        .agg(
            F.expr("count_if(member = 1) AS n_members"),
            F.expr("count_if(member = 0) AS n_others"),
            F.expr(f"avg({LABEL}) FILTER (WHERE member = 1) AS prevalence_members"),
            F.expr(f"avg({LABEL}) FILTER (WHERE member = 0) AS prevalence_others"),
        )
        .selectExpr(
            "*", "try_divide(prevalence_members, prevalence_others) AS prevalence_ratio"
        )
    )


def prevalence_by_altitude_and_poverty(cohort: DataFrame) -> DataFrame:
    """Compute prevalence by altitude and poverty band, and its ratio to the overall prevalence."""
    band_counts = cohort.groupBy(
        F.expr(
            f"floor(altitude / {ALTITUDE_BAND_METERS}) * {ALTITUDE_BAND_METERS} AS altitude_from"
        ),
        F.expr(
            f"floor(pct_pobreza_total / {POVERTY_BAND_PERCENT}) * {POVERTY_BAND_PERCENT} AS poverty_from"
        ),
    ).agg(F.expr("count(*) AS n_rows"), F.expr(f"{_CASE_COUNT_SQL} AS n_cases"))
    overall_prevalence = cohort.selectExpr(f"avg({LABEL})").scalar()
    band_prevalence = band_counts.selectExpr("*", "n_cases / n_rows AS prevalence")
    return band_prevalence.withColumn(
        "relative_prevalence", F.try_divide("prevalence", overall_prevalence)
    )


def count_missed_cases(predictions: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute each model's false negative count and recall, by sex and age in years."""
    return (
        predictions.groupBy(
            *group_by, "sexo", whole_years(F.col(AGE)).alias("age_years")
        )
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"{_CASE_COUNT_SQL} AS n_positive"),
            F.expr(f"count_if({LABEL} = 1 AND prediction = 0) AS n_missed"),
        )
        .selectExpr("*", "try_divide(n_positive - n_missed, n_positive) AS recall")
    )


def rank_outreach_areas(predictions: DataFrame, area_column: str = "red") -> DataFrame:
    """Rank areas by descending mean prediction score to prioritize screening. Ties are broken by area name."""
    area_stats = predictions.groupBy(
        F.coalesce(area_column, F.lit(UNKNOWN_CATEGORY)).alias(area_column)
    ).agg(
        F.expr("count(*) AS n_children"),
        F.expr("count_if(prediction = 1) AS n_flagged"),
        F.expr("avg(score) AS mean_score"),
    )
    bucketed, ordering = order_by_value(
        area_stats.selectExpr("*", "1 AS areas"),
        [],
        "mean_score",
        descending=True,
        ties=area_column,
    )
    return ordering.with_running_sums(bucketed, "areas").selectExpr(
        *area_stats.columns, "int(areas_running) AS rank_no"
    )
