"""Builds the two training datasets. Each source is shuffled once for deduplication; all other steps are narrow."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemalake import registry
from hemalake.operators.cleaning import drop_incomplete_rows
from hemalake.operators.columns import (
    MissingColumnsError,
    drop_leaking_columns,
    prune_columns,
    select_present,
)
from hemalake.operators.profiling import SOURCE, class_balance
from hemalake.operators.unions import union_common, union_sources
from hemalake.plans.districts import MATCHED, DistrictRegister
from hemalake.plans.records import DIAGNOSIS, Source, get_labeled_records
from hemalake.registry import (
    DISTRICT_CODE,
    GLOBAL_COLUMNS,
    LABEL,
    VISITS,
    to_stored_names,
)

LEAKING_COLUMNS = to_stored_names(registry.LEAKAGE_COLUMNS)
PRUNED_COLUMNS = (
    *to_stored_names(registry.PRUNED_COLUMNS),
    registry.RECEIVED_AT,
    MATCHED,
)


def drop_excluded_columns(dataset: DataFrame) -> DataFrame:
    """Drop non-feature and target leakage columns, and verify that no leakage columns remain."""
    return drop_leaking_columns(
        prune_columns(dataset, PRUNED_COLUMNS),
        LABEL,
        LEAKING_COLUMNS,
        registry.LEAKAGE_NAME_SUBSTRINGS,
    )[0]


def regional_input_columns(columns: Sequence[str]) -> list[str]:
    """Return the labeled visit columns that `build_regional_rows` uses."""
    return [
        name
        for name in columns
        if name in VISITS.place_key or name not in (*PRUNED_COLUMNS, *LEAKING_COLUMNS)
    ]


def build_regional_rows(
    labeled_visits: DataFrame, register: DistrictRegister, keep_leakage: bool = False
) -> DataFrame:
    """Build regional dataset rows from deduplicated, labeled visits. Supports streaming DataFrames."""
    enriched = register.enrich(VISITS, labeled_visits)
    if not keep_leakage:
        return drop_excluded_columns(enriched)
    with_code = enriched.withColumn(
        DISTRICT_CODE, F.when(F.col(MATCHED), F.col(VISITS.place_key[0]))
    )
    allowed_columns = [
        name
        for name in with_code.columns
        if name not in (*PRUNED_COLUMNS, *LEAKING_COLUMNS)
    ]
    return select_present(
        with_code, [*allowed_columns, *LEAKING_COLUMNS, DISTRICT_CODE]
    )


def regional_dataset(
    sources: Sequence[Source], register: DistrictRegister, keep_leakage: bool = False
) -> DataFrame:
    """Build the wide regional dataset: deduplicated, labeled visits with district measures. Features may be null.

    ``keep_leakage`` retains hemoglobin and the diagnosis, and is only intended for stress testing.
    """
    visit_sources = [source for source in sources if source.layout is VISITS]
    if not visit_sources:
        raise FileNotFoundError(
            "No regional file was given, so there is no regional dataset."
        )
    if not any(DIAGNOSIS in source.rows.columns for source in visit_sources):
        raise MissingColumnsError(
            f"No regional source has the column {DIAGNOSIS}, so there is no label."
        )
    labeled = union_sources(
        get_labeled_records(source.distinct()) for source in visit_sources
    )
    return build_regional_rows(labeled, register, keep_leakage)


def global_dataset(
    sources: Sequence[Source],
    register: DistrictRegister,
    regional: DataFrame | None = None,
) -> DataFrame:
    """Build the national dataset from the eight columns common to all sources, dropping rows with nulls.

    Pass a precomputed ``regional`` dataset to avoid cleaning the visits again.
    """
    source_dfs = [regional_dataset(sources, register) if regional is None else regional]
    source_dfs += [
        register.enrich(source.layout, get_labeled_records(source.distinct()))
        for source in sources
        if source.layout is not VISITS
    ]
    return drop_excluded_columns(
        drop_incomplete_rows(union_common(source_dfs, GLOBAL_COLUMNS), GLOBAL_COLUMNS)
    )


def global_row_losses(
    sources: Sequence[Source], register: DistrictRegister
) -> DataFrame:
    """Count the rows kept in or dropped from the national dataset, by source, label and drop reason."""
    enriched = (
        register.enrich(source.layout, get_labeled_records(source.distinct().tagged()))
        for source in sources
    )
    missing_measure_sql = " OR ".join(
        f"{name} IS NULL" for name in registry.DISTRICT_MEASURES
    )
    outcome_sql = f"""CASE WHEN sexo IS NULL THEN 'no_sex' WHEN NOT {MATCHED} THEN 'no_district'
                    WHEN {missing_measure_sql} THEN 'no_measure' ELSE 'kept' END AS fate"""
    outcomes = union_common(enriched, [SOURCE, MATCHED, *GLOBAL_COLUMNS]).selectExpr(
        SOURCE, LABEL, outcome_sql
    )
    return class_balance(outcomes, "fate", [SOURCE, LABEL])
