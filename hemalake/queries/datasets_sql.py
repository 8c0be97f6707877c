"""DuckDB SQL reference implementations of `hemalake.queries.datasets`."""

from hemalake.queries.shared_sql import (
    ENRICHED_CTE,
    VALID_VISITS_CTE,
    DISTRICT_MEASURE_COLUMNS,
    REGISTER_CTE,
)

_REGIONAL_SELECT_LIST = f"source_file, sw, red, sexo, edadmeses, juntos, sis, qaliwarma, alturaren, target, {DISTRICT_MEASURE_COLUMNS}"

REGIONAL_DATASET = f"WITH {ENRICHED_CTE} SELECT {_REGIONAL_SELECT_LIST} FROM regional"

REGIONAL_DATASET_WITH_LEAKAGE = f"""
WITH {ENRICHED_CTE} SELECT {_REGIONAL_SELECT_LIST}, hemoglobina, hbc, dx_anemia, inei FROM regional"""

GLOBAL_DATASET = f"WITH {ENRICHED_CTE} SELECT edadmeses, sexo, target, {DISTRICT_MEASURE_COLUMNS} FROM complete"

GLOBAL_ROW_LOSSES = f"""
WITH {ENRICHED_CTE}
SELECT source_name, target,
       CASE WHEN sexo IS NULL THEN 'no_sex' WHEN NOT matched THEN 'no_district'
            WHEN list_count([{DISTRICT_MEASURE_COLUMNS}]) < 5 THEN 'no_measure' ELSE 'kept' END AS fate,
       count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY source_name, target) AS share
FROM labeled GROUP BY source_name, target, fate"""

PREVALENCE_BY_AREA = f"""
WITH {VALID_VISITS_CTE}, {REGISTER_CTE},
areas AS (
    SELECT unnest(['district', 'province', 'department', 'all']) AS area_level,
           floor(unnest([code, code / 100, code / 10000, 0]))::BIGINT AS area_code, target
    FROM kept_visits WHERE code IN (SELECT inei FROM register)
)
SELECT area_level, area_code, count(*) AS n_visits, sum(target)::BIGINT AS n_cases, avg(target) AS prevalence
FROM areas GROUP BY ALL"""

PREVALENCE_BY_PROGRAM = """
SELECT program_name, floor(edadmeses / 12)::BIGINT AS age_years,
       count(*) FILTER (flag = 1) AS n_members, count(*) FILTER (flag = 0) AS n_others,
       avg(target) FILTER (flag = 1) AS prevalence_members, avg(target) FILTER (flag = 0) AS prevalence_others,
       prevalence_members / nullif(prevalence_others, 0) AS prevalence_ratio
FROM regional_cohort UNPIVOT (flag FOR program_name IN (juntos, sis, qaliwarma))
WHERE flag IN (0, 1) GROUP BY program_name, age_years"""

PREVALENCE_BY_ALTITUDE_POVERTY = """
SELECT floor(altitude / 500)::BIGINT * 500 AS altitude_from,
       floor(pct_pobreza_total / 10)::BIGINT * 10 AS poverty_from,
       count(*) AS n_rows, sum(target)::BIGINT AS n_cases, avg(target) AS prevalence,
       avg(target) / nullif((SELECT avg(target) FROM global_cohort), 0) AS relative_prevalence
FROM global_cohort GROUP BY altitude_from, poverty_from"""

_MEASURE_COLUMNS = (
    "altitude",
    "latitude",
    "longitude",
    "idh_2019",
    "pct_pobreza_total",
)
_NATIONAL_COLUMNS = ("edadmeses", "sexo", "target", *_MEASURE_COLUMNS)
_REGIONAL_DATASET_COLUMNS = (
    "source_file",
    "sw",
    "red",
    "sexo",
    "edadmeses",
    "juntos",
    "sis",
    "qaliwarma",
    "alturaren",
    "target",
    *_MEASURE_COLUMNS,
)
_LEAKY_DATASET_COLUMNS = (
    *_REGIONAL_DATASET_COLUMNS,
    "hemoglobina",
    "hbc",
    "dx_anemia",
    "inei",
)
_TEXT_COLUMNS = ("source_file", "red", "sexo", "dx_anemia")


def _separation_sql(name: str) -> str:
    """Build SQL for a column's univariate AUC from the rank sum of the positive class, averaging tied ranks."""
    score_sql = (
        f"avg(target) OVER (PARTITION BY {name})" if name in _TEXT_COLUMNS else name
    )
    return f"""
SELECT '{name}' AS column_name, count(*) AS n_values, count(*) FILTER (target = 1) AS n_positive,
       (sum(place * target) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * (n_values - n_positive), 0) AS auc,
       greatest(auc, 1 - auc) AS separation
FROM (SELECT target, (rank() OVER (ORDER BY score) + count(*) OVER (ORDER BY score)) / 2 AS place
      FROM (SELECT target, {score_sql} AS score FROM leaky WHERE {name} IS NOT NULL))"""


def _release_stats_sql(
    release_no: int, dataset: str, table: str, columns: tuple[str, ...]
) -> str:
    return " UNION ALL ".join(
        f"""SELECT {release_no} AS release_no, '{dataset}' AS dataset, '{name}' AS column_name, {position} AS col_no,
                   count(*) AS n_rows, count(*) - count(nullif({name}::VARCHAR, '')) AS n_empty,
                   avg({"NULL::DOUBLE" if name in _TEXT_COLUMNS else name}) AS mean_value FROM {table}"""
        for position, name in enumerate(columns, start=1)
    )


LEAKAGE_SCREEN = f"""
WITH leaky AS MATERIALIZED ({REGIONAL_DATASET_WITH_LEAKAGE})
{" UNION ALL ".join(_separation_sql(name) for name in _LEAKY_DATASET_COLUMNS if name not in ("source_file", "target"))}"""

PUBLISH_DATASETS_JOB = f"""
WITH leaky AS MATERIALIZED ({REGIONAL_DATASET_WITH_LEAKAGE}), nationwide AS MATERIALIZED ({GLOBAL_DATASET})
{_release_stats_sql(1, "Regional", "leaky", _LEAKY_DATASET_COLUMNS)} UNION ALL {_release_stats_sql(1, "Masivo", "nationwide", _NATIONAL_COLUMNS)} UNION ALL
{_release_stats_sql(2, "Regional", "leaky", _REGIONAL_DATASET_COLUMNS)} UNION ALL {_release_stats_sql(2, "Masivo", "nationwide", _NATIONAL_COLUMNS)}"""
