"""DuckDB SQL equivalents of the queries in `hemalake.queries.profiles`."""

from hemalake.queries.shared_sql import RECORDS_CTE, number

_NULL_FLAGS = "COLUMNS(* EXCLUDE (received_at)) IS NULL"

NULL_RATES = f"""
WITH flags AS (
    (UNPIVOT (SELECT source_file AS source_name, {_NULL_FLAGS} FROM visits) ON COLUMNS(* EXCLUDE source_name))
    UNION ALL
    (UNPIVOT (SELECT 'diagnoses' AS source_name, {_NULL_FLAGS} FROM diagnoses) ON COLUMNS(* EXCLUDE source_name))
    UNION ALL
    (UNPIVOT (SELECT 'screenings' AS source_name, {_NULL_FLAGS} FROM screenings) ON COLUMNS(* EXCLUDE source_name))
)
SELECT source_name, name AS column_name, count(*) AS n_rows, count(*) FILTER (value) AS n_null,
       100 * n_null / n_rows AS null_pct
FROM flags WHERE name != 'source_file' GROUP BY source_name, name"""

WORST_NULL_COLUMNS = f"""
SELECT source_name, row_number() OVER (PARTITION BY source_name ORDER BY n_null DESC, column_name)::INT AS rank_no,
       column_name, null_pct
FROM ({NULL_RATES}) QUALIFY rank_no <= 3"""

DUPLICATE_COUNTS = f"""
WITH {RECORDS_CTE}
SELECT source_name, count(*) AS n_rows, count(*) FILTER (copy_no = 1) AS n_distinct,
       count(*) FILTER (copy_no > 1) AS n_duplicates
FROM records GROUP BY ALL"""

TOP_DIAGNOSES = f"""
WITH {RECORDS_CTE}
SELECT source_name,
       row_number() OVER (PARTITION BY source_name ORDER BY count(*) DESC, dx_anemia NULLS LAST)::INT AS rank_no,
       dx_anemia AS diagnosis, count(*) AS n_rows,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY source_name) AS pct
FROM records GROUP BY source_name, dx_anemia QUALIFY rank_no <= 3"""

MEASUREMENTS = f"""
SELECT source_file AS source_name,
       unnest(['edadmeses', 'hemoglobina', 'hbc', 'alturaren', 'juntos', 'sis', 'qaliwarma']) AS column_name,
       unnest([{number("edadmeses")}, {number("hemoglobina")}, hbc, alturaren, juntos, sis, qaliwarma]) AS x
FROM visits
UNION ALL
SELECT 'diagnoses', unnest(['edad_registro', 'latitud', 'longitud']),
       unnest([{number("edad_registro")}, latitud, longitud])
FROM diagnoses
UNION ALL
SELECT 'screenings', 'edad', {number("edad")} FROM screenings"""

DESCRIBE_NUMERIC = f"""
SELECT source_name, column_name, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_dev,
       min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM ({MEASUREMENTS}) GROUP BY ALL"""

PROFILE_JOB = f"""
SELECT source_name, copies.n_rows, n_columns, n_duplicates, worst.column_name AS worst_column,
       null_pct AS worst_null_pct, diagnosis AS top_diagnosis, pct AS top_diagnosis_pct,
       min_value AS min_age, max_value AS max_age
FROM ({DUPLICATE_COUNTS}) copies
JOIN (SELECT source_name, count(*)::INT AS n_columns FROM ({NULL_RATES}) GROUP BY ALL) USING (source_name)
JOIN ({WORST_NULL_COLUMNS}) worst USING (source_name)
JOIN ({TOP_DIAGNOSES}) commonest USING (source_name)
JOIN ({DESCRIBE_NUMERIC}) ages USING (source_name)
WHERE worst.rank_no = 1 AND commonest.rank_no = 1 AND ages.column_name LIKE 'edad%'"""
