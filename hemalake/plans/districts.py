"""Joins records to the district register and reports on match quality."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemalake.operators.cleaning import coerce_numeric
from hemalake.operators.enrichment import (
    enrich_by_code,
    enrich_by_name,
    prepare_dimension,
)
from hemalake.operators.lookup import Lookup
from hemalake.operators.profiling import SOURCE
from hemalake.operators.quantiles import summarize_values
from hemalake.operators.unions import union_common, union_sources
from hemalake.plans.records import Source
from hemalake.registry import (
    DIAGNOSES,
    DISTRICT_CODE,
    DISTRICT_MEASURES,
    PLACE_NAMES,
    SourceLayout,
)

MATCHED = "matched"


def prepare_districts(districts: DataFrame) -> DataFrame:
    """Normalize the register's code, names and measures for joining. No column is guaranteed to be unique."""
    prepared = prepare_dimension(
        districts, [DISTRICT_CODE], PLACE_NAMES, DISTRICT_MEASURES
    )
    return coerce_numeric(prepared, DISTRICT_MEASURES)


class DistrictRegister:
    """Lookup over the normalized district register. Its size is measured once for all joins in a job."""

    def __init__(self, districts: DataFrame):
        self._lookup = Lookup.measured(
            prepare_districts(districts).withColumn(MATCHED, F.lit(True))
        )

    def enrich(self, layout: SourceLayout, records: DataFrame) -> DataFrame:
        """Add ``matched`` and the district measures. Records with multiple matches fan out to one row per match."""
        return _join_register(
            layout, records, self._lookup, [MATCHED, *DISTRICT_MEASURES]
        ).fillna({MATCHED: False})

    def count_matches(self, layout: SourceLayout, records: DataFrame) -> DataFrame:
        """Add ``n_matches``, the number of register rows that match each record, without join fan-out.

        ``n_altitudes`` counts the matches with an altitude, and ``n_complete`` those with all measures.
        """
        count_exprs = {
            "n_matches": "count(*)",
            "n_altitudes": "count(altitude)",
            "n_complete": f"count({', '.join(DISTRICT_MEASURES)})",
        }
        aggregates = [F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()]
        counts_by_key = self._lookup.reduced(
            lambda df: df.groupBy(*_register_key(layout)).agg(*aggregates)
        )
        return _join_register(layout, records, counts_by_key, list(count_exprs)).fillna(
            0, list(count_exprs)
        )

    def with_altitude_or_median(self, diagnoses: DataFrame) -> DataFrame:
        """Add the district ``altitude``, falling back to the department median. ``origin`` records which was used."""
        medians = self._lookup.reduced(
            lambda df: summarize_values(df, ["departamento"], "altitude").select(
                "departamento", "p50"
            )
        )
        origin_sql = "nvl2(altitude, 'district', nvl2(p50, 'department', 'none'))"
        return (
            medians.join(
                self.enrich(DIAGNOSES, diagnoses), ["departamento"], match_nulls=False
            )
            .withColumns(
                {
                    "origin": F.expr(origin_sql),
                    "altitude": F.expr("coalesce(altitude, p50)"),
                }
            )
            .drop("p50")
        )


def match_rates(sources: Iterable[Source], register: DistrictRegister) -> DataFrame:
    """Count the records per source that have a district match, multiple matches, and an altitude."""
    key_counts = union_sources(
        _count_by_raw_key(source.tagged(), register, SOURCE) for source in sources
    )
    source_counts = key_counts.groupBy(SOURCE).agg(
        F.expr("sum(count) AS n_rows"),
        F.expr("sum(if(n_matches > 0, count, 0)) AS n_matched"),
        F.expr("sum(if(n_matches > 1, count, 0)) AS n_multiplied"),
        F.expr("sum(if(n_altitudes > 0, count, 0)) AS n_with_altitude"),
    )
    return source_counts.selectExpr(
        "*", "100 * n_with_altitude / n_rows AS altitude_pct"
    )


def key_problems(sources: Iterable[Source], register: DistrictRegister) -> DataFrame:
    """Return unmatched and ambiguous join keys (codes and names), with the number of affected records."""

    def find_problem_keys(source: Source) -> DataFrame:
        keys = _count_by_raw_key(source, register).filter("n_matches != 1")
        if source.layout.district_code:
            keys = keys.withColumnRenamed(source.layout.place_key[0], "code")
        return keys.withColumn("table_name", F.lit(source.layout.table))

    unioned = union_common(
        map(find_problem_keys, sources),
        ["table_name", "code", *PLACE_NAMES, "n_matches", "count"],
    )
    return unioned.groupBy(*unioned.columns[:-1]).agg(F.sum("count").alias("n_rows"))


def _count_by_raw_key(
    source: Source, register: DistrictRegister, *group_by: str
) -> DataFrame:
    """Count records and matches per raw join key, aggregating first so only distinct keys are parsed and joined."""
    return register.count_matches(
        source.layout, source.rows.groupBy(*group_by, *source.layout.place_key).count()
    )


def _register_key(layout: SourceLayout) -> Sequence[str]:
    return [DISTRICT_CODE] if layout.district_code else PLACE_NAMES


def _join_register(
    layout: SourceLayout,
    records: DataFrame,
    lookup: Lookup,
    value_columns: Sequence[str],
) -> DataFrame:
    if layout.district_code:
        return enrich_by_code(
            records, lookup, layout.place_key[0], DISTRICT_CODE, value_columns
        )
    return enrich_by_name(records, lookup, layout.place_key, PLACE_NAMES, value_columns)
