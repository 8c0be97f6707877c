"""Harmonizes the raw records of the three sources to a common schema and applies the clinical inclusion filters."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemalake import registry
from hemalake.functions.text import first_matching_label, normalize_name
from hemalake.operators import cleaning
from hemalake.operators.columns import (
    drop_id_columns,
    harmonize_headers,
    require_columns,
)
from hemalake.operators.profiling import SOURCE
from hemalake.operators.unions import union_common, union_sources
from hemalake.registry import LABEL, SOURCE_FILE, SourceLayout, to_stored_names

AGE = "edadmeses"
HEMOGLOBIN = "hemoglobina"
DIAGNOSIS = "dx_anemia"

HARMONIZED_COLUMNS = (
    SOURCE,
    "sexo",
    AGE,
    DIAGNOSIS,
    "ubigeo",
    HEMOGLOBIN,
    "alturaren",
    "juntos",
    "qaliwarma",
    "sis",
    "departamento",
    "latitud_origen",
    "longitud_origen",
)
_ADMINISTRATIVE_COLUMNS = {
    *to_stored_names(registry.PRUNED_COLUMNS),
    registry.RECEIVED_AT,
} - {*registry.VISITS.place_key}


class Source(NamedTuple):
    """A source layout and its raw records, using stored column names. Optional columns may be absent."""

    layout: SourceLayout
    rows: DataFrame

    def tagged(self) -> Source:
        """Add ``source_name``: the source file if that column exists, otherwise the table name."""
        source_name = (
            F.col(SOURCE_FILE)
            if SOURCE_FILE in self.rows.columns
            else F.lit(self.layout.table)
        )
        return self._replace(rows=self.rows.withColumn(SOURCE, source_name))

    def distinct(
        self, count_column: str | None = None, keep: Iterable[str] = ()
    ) -> Source:
        """Deduplicate the records. Identical records in different regional files are not duplicates.

        For visits, also drop administrative columns not listed in ``keep``, which more than halves the shuffle size.
        """
        columns_to_drop = (
            _ADMINISTRATIVE_COLUMNS.difference(keep)
            if self.layout is registry.VISITS
            else ()
        )
        return self._replace(
            rows=cleaning.dedup_rows(self.rows, count_column, then_drop=columns_to_drop)
        )


def harmonize(source: Source) -> DataFrame:
    """Apply the canonical column names, cast age and hemoglobin to numeric, and convert age to months."""
    layout, df = source
    require_columns(df, to_stored_names(layout.required), f"The source {layout.table}")
    renamed = cleaning.coerce_numeric(
        harmonize_headers(df, layout.stored_renames), [AGE, HEMOGLOBIN]
    )
    if layout is not registry.SCREENINGS:
        return renamed
    return cleaning.convert_units(
        renamed, AGE, "tipo_edad", registry.MONTHS_PER_AGE_UNIT
    )


def clinical_clean(source: Source) -> DataFrame:
    """Select and label children under five with plausible hemoglobin (if the source has it). Keep unlabeled rows."""
    return (
        harmonize(source)
        .transform(cleaning.age_filter, AGE, registry.MAX_AGE_MONTHS)
        .transform(cleaning.range_filter, HEMOGLOBIN, *registry.HEMOGLOBIN_RANGE)
        .transform(cleaning.derive_label, DIAGNOSIS, registry.LABEL_RULES, LABEL)
    )


def get_labeled_records(source: Source) -> DataFrame:
    """Apply `clinical_clean` and drop unlabeled records."""
    return cleaning.drop_unlabeled(clinical_clean(source), LABEL)


def harmonize_sources(sources: Iterable[Source]) -> DataFrame:
    """Union all sources under a common schema without filtering any rows."""

    def to_common_schema(source: Source) -> DataFrame:
        renames = (
            {source.layout.place_key[0]: "ubigeo"}
            if source.layout.district_code
            else {}
        )
        return cleaning.coerce_numeric(
            harmonize_headers(harmonize(source.tagged()), renames), ["ubigeo"]
        )

    return union_common(map(to_common_schema, sources), HARMONIZED_COLUMNS)


def numeric_columns(source: Source) -> DataFrame:
    """Prepare a source for summary statistics: tag it, drop ID and code columns, and cast measurements to numeric."""
    excluded_columns = to_stored_names([*registry.ID_NAMES, *registry.CODE_COLUMNS])
    df = drop_id_columns(source.tagged().rows, registry.ID_PREFIXES, excluded_columns)
    return cleaning.coerce_numeric(df, to_stored_names(source.layout.measurements))


def with_rejection_reason(source: Source) -> DataFrame:
    """Return the raw records with a rejection ``reason``, which is null for records that pass cleaning."""
    with_raw_record = source._replace(
        rows=source.rows.withColumn("_record", F.struct("*"))
    )
    labeled = cleaning.derive_label(
        harmonize(with_raw_record), DIAGNOSIS, registry.LABEL_RULES, LABEL
    )
    return labeled.select(
        "_record.*", _rejection_reason(HEMOGLOBIN in labeled.columns).alias("reason")
    )


def filter_retention(sources: Iterable[Source]) -> DataFrame:
    """Count the records remaining in each source after each cleaning step."""
    with_reasons = (
        with_rejection_reason(source.distinct("n_copies").tagged())
        for source in sources
    )
    return (
        union_common(with_reasons, [SOURCE, "n_copies", "reason"])
        .groupBy(SOURCE, "reason")
        .agg(F.sum("n_copies").alias("n_copies"), F.count("*").alias("n"))
        .groupBy(SOURCE)
        .agg(
            F.expr("sum(n_copies) AS n_raw"),
            F.expr("sum(n) AS n_distinct"),
            F.expr("sum(if(reason IN ('no_age', 'too_old'), 0, n)) AS n_in_age"),
            F.expr("sum(if(reason != 'no_label', 0, n)) AS n_plausible"),
            F.expr("sum(if(reason IS NULL, n, 0)) AS n_labeled"),
        )
    )


def diagnosis_label_map(sources: Iterable[Source]) -> DataFrame:
    """Return each table's distinct raw diagnosis values with their derived label and record count."""

    def select_diagnoses(source: Source) -> DataFrame:
        renamed = harmonize_headers(source.rows, source.layout.stored_renames)
        return renamed.select(
            F.lit(source.layout.table).alias("table_name"),
            F.col(DIAGNOSIS).alias("diagnosis"),
        )

    counts = (
        union_sources(map(select_diagnoses, sources))
        .groupBy("table_name", "diagnosis")
        .count()
    )
    label = first_matching_label(F.col("diagnosis"), registry.LABEL_RULES)
    return counts.select(
        "table_name", "diagnosis", label.alias(LABEL), F.col("count").alias("n_rows")
    )


def label_agreement(visits: Source) -> DataFrame:
    """Report, per diagnosis, how often the label contradicts the visit's altitude-corrected hemoglobin.

    The label rules match substrings, so a negated diagnosis such as 'Sin anemia' (no anemia) is labeled positive.
    """
    below_threshold_sql = f"int(hbc < {registry.ANEMIA_HEMOGLOBIN_THRESHOLD})"
    return (
        cleaning.coerce_numeric(get_labeled_records(visits.distinct()), ["hbc"])
        .groupBy(normalize_name(F.col(DIAGNOSIS)).alias("diagnosis"), LABEL)
        .agg(
            F.expr("count(*) AS n_visits"),
            F.expr("count(hbc) AS n_measured"),
            F.expr(f"count_if({below_threshold_sql} != {LABEL}) AS n_contradicted"),
        )
        .selectExpr("*", "try_divide(n_contradicted, n_measured) AS contradicted_share")
    )


def _rejection_reason(has_hemoglobin: bool) -> Column:
    age, hemoglobin = F.col(AGE), F.col(HEMOGLOBIN)
    reason = F.when(age.isNull(), "no_age").when(
        age > registry.MAX_AGE_MONTHS, "too_old"
    )
    if has_hemoglobin:
        reason = reason.when(hemoglobin.isNull(), "no_hemoglobin")
        reason = reason.when(
            ~hemoglobin.between(*registry.HEMOGLOBIN_RANGE), "implausible_hemoglobin"
        )
    return reason.when(F.col(LABEL).isNull(), "no_label")
