"""Validates the headers of delivered files and builds datasets directly from those files."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemalake import registry
from hemalake.functions.csv_fields import nullify_missing
from hemalake.functions.literals import constant_array
from hemalake.operators.cleaning import drop_incomplete_rows
from hemalake.operators.columns import harmonize_headers
from hemalake.operators.unions import union_common
from hemalake.plans.datasets import drop_excluded_columns
from hemalake.plans.districts import DistrictRegister
from hemalake.plans.records import HEMOGLOBIN, Source, get_labeled_records
from hemalake.registry import (
    GLOBAL_COLUMNS,
    LAYOUTS,
    VISITS,
    SourceLayout,
    to_stored_names,
)
from hemalake.runtime import materialize
from hemalake.sources.deliveries import Deliveries

CORE_REGIONAL_COLUMNS = (
    "Sexo",
    "EdadMeses",
    "Hemoglobina",
    "Hbc",
    "Dx_anemia",
    "UbigeoREN",
    "AlturaREN",
    "Juntos",
    "Qaliwarma",
    "SIS",
)


def is_accepted() -> Column:
    """Return a predicate on `Deliveries.headers`: the file kind is known and all required columns are present."""
    return F.coalesce(F.array_size(_missing_required()) == 0, F.lit(False))


def required_columns_check(deliveries: Deliveries, *header_columns: str) -> DataFrame:
    """Report which required columns are missing and which optional columns are present in each file."""
    present_optional = F.array_intersect(
        _names_by_kind(lambda layout: layout.optional), F.col("names")
    )
    return deliveries.headers.select(
        "file_name",
        "kind",
        is_accepted().alias("accepted"),
        F.array_join(_missing_required(), ",").alias("missing_required"),
        F.array_join(present_optional, ",").alias("present_optional"),
        *header_columns,
    )


def header_differences(deliveries: Deliveries) -> DataFrame:
    """Report schema drift per file kind: the number of files with and without each column, and its position range."""
    file_counts = deliveries.headers.groupBy("kind").agg(
        F.count("*").alias("n_of_kind")
    )
    column_stats = (
        deliveries.header_columns()
        .groupBy("kind", "column_name")
        .agg(
            F.expr("count(DISTINCT file_name) AS n_files"),
            F.expr("min(col_no) AS min_col_no"),
            F.expr("max(col_no) AS max_col_no"),
        )
    )
    return column_stats.join(file_counts, "kind").selectExpr(
        "kind",
        "column_name",
        "n_files",
        "n_of_kind - n_files AS n_files_lacking",
        "min_col_no",
        "max_col_no",
        "int(count(*) OVER (PARTITION BY column_name)) AS n_kinds",
    )


def classify_columns(deliveries: Deliveries) -> DataFrame:
    """Classify each delivered column by its canonical name as 'leak', 'pruned', 'suspect' or 'kept'."""
    renamed = deliveries.header_columns().withColumn(
        "column_name", _canonical_name(F.col("column_name"))
    )
    return renamed.select(
        "file_name",
        "col_no",
        "column_name",
        _classify_column(F.col("column_name")).alias("verdict"),
    )


def select_allowed_cells(deliveries: Deliveries) -> DataFrame:
    """Select each record's 'kept' and 'suspect' columns as the arrays ``column_names`` and ``cells``."""
    indexed = F.transform(
        "names",
        lambda name, index: F.struct(
            _canonical_name(name).alias("name"), index.alias("at")
        ),
    )
    allowed = F.filter(
        indexed, lambda column: _classify_column(column["name"]).isin("kept", "suspect")
    )
    records = deliveries.records(column_names=allowed["name"], positions=allowed["at"])
    cells = F.transform(
        "positions", lambda position: nullify_missing(F.get("fields", position))
    )
    return records.select("file_name", "line_no", "column_names", cells.alias("cells"))


def union_regional_files(
    lines: DataFrame, columns: Sequence[str] = CORE_REGIONAL_COLUMNS
) -> DataFrame:
    """Union all regional files by column name, leaving values as untrimmed strings."""
    regional = Deliveries(lines.filter(F.col("kind") == VISITS.kind))
    return regional.aligned(columns).drop("kind", "other_cells")


def global_dataset_from_files(
    deliveries: Deliveries, register: DistrictRegister
) -> DataFrame:
    """Build the national dataset from the accepted files' deduplicated records, with file name and line number."""
    # Read all file kinds in one pass: slot i holds the i-th column used by the file's layout.
    columns_by_kind = {
        layout.kind: (*layout.required, *layout.optional) for layout in LAYOUTS
    }
    headers = _names_by_kind(lambda layout: columns_by_kind[layout.kind])
    slots = {
        f"slot_{i}": F.get(headers, i)
        for i in range(max(map(len, columns_by_kind.values())))
    }
    accepted = deliveries.only(is_accepted())
    records = materialize(
        accepted.distinct_records(
            slots, has_hemoglobin=F.array_contains("names", "Hemoglobina")
        )
    )

    sources = []
    for layout in LAYOUTS:
        df = records.filter(F.col("kind") == layout.kind)
        df = harmonize_headers(
            df, dict(zip(slots, to_stored_names(columns_by_kind[layout.kind])))
        )
        if HEMOGLOBIN in df.columns:
            sources.append(
                Source(layout, df.filter("NOT has_hemoglobin").drop(HEMOGLOBIN))
            )
            df = df.filter("has_hemoglobin")
        sources.append(Source(layout, df))
    source_dfs = [
        register.enrich(source.layout, get_labeled_records(source))
        for source in sources
    ]
    return drop_excluded_columns(
        drop_incomplete_rows(
            union_common(source_dfs, ["file_name", "line_no", *GLOBAL_COLUMNS]),
            GLOBAL_COLUMNS,
        )
    )


def _names_by_kind(get_names: Callable[[SourceLayout], Sequence[str]]) -> Column:
    kind = F.col("kind")
    return F.coalesce(
        *(
            F.when(kind == layout.kind, constant_array(get_names(layout), "string"))
            for layout in LAYOUTS
        )
    )


def _missing_required() -> Column:
    return F.array_except(
        _names_by_kind(lambda layout: layout.required), F.col("names")
    )


def _canonical_name(name: Column) -> Column:
    old_names = _names_by_kind(lambda layout: list(layout.renames))
    new_names = _names_by_kind(lambda layout: list(layout.renames.values()))
    return F.coalesce(
        F.get(new_names, F.array_position(old_names, name).cast("int") - 1), name
    )


def _classify_column(name: Column) -> Column:
    return (
        F.when(
            F.array_contains(constant_array(registry.LEAKAGE_COLUMNS, "string"), name),
            "leak",
        )
        .when(
            F.array_contains(constant_array(registry.PRUNED_COLUMNS, "string"), name),
            "pruned",
        )
        .when(
            F.lower(name).rlike("|".join(registry.LEAKAGE_NAME_SUBSTRINGS)), "suspect"
        )
        .otherwise("kept")
    )
