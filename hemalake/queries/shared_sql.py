"""Shared DuckDB SQL fragments. They reimplement the business rules independently instead of importing them."""

DISTRICT_MEASURE_COLUMNS = "altitude, latitude, longitude, idh_2019, pct_pobreza_total"


def number(expr: str) -> str:
    decimal_pattern = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
    return f"CASE WHEN regexp_full_match({expr}, {decimal_pattern}) THEN TRY_CAST(trim({expr}) AS DOUBLE) END"


def name(expr: str) -> str:
    whitespace_pattern = r"[\t-\r\x{85}\p{Z}]+"
    return f"upper(regexp_replace({expr}, '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g'))"


def label_sql(expr: str) -> str:
    return f"""CASE WHEN upper({expr}) LIKE '%NORMAL%' THEN 0
                    WHEN upper({expr}) LIKE '%ANEMIA%' OR {expr} LIKE '%85018%' THEN 1 END"""


def safe_ratio_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


# `records` unions all raw records into a common schema. Filter on `copy_no = 1` to drop exact duplicates.
RECORDS_CTE = f"""
unified AS (
    SELECT 'visits' AS table_name, source_file AS source_name, row_number() OVER (PARTITION BY v) AS copy_no,
           v.* EXCLUDE (edadmeses, hemoglobina), v.edadmeses AS raw_age, v.hemoglobina AS raw_hemoglobin,
           {number("v.edadmeses")} AS edadmeses, {number("v.hemoglobina")} AS hemoglobina,
           {number("ubigeoren")} AS code
    FROM visits v
    UNION ALL BY NAME
    SELECT 'diagnoses' AS table_name, 'diagnoses' AS source_name, row_number() OVER (PARTITION BY d) AS copy_no,
           pk_registro, genero AS sexo, diagnostico AS dx_anemia, latitud, longitud, received_at,
           edad_registro AS raw_age, {number("edad_registro")} AS edadmeses, d.departamento AS raw_departamento,
           {name("d.departamento")} AS departamento, {name("d.provincia")} AS provincia,
           {name("d.distrito")} AS distrito
    FROM diagnoses d
    UNION ALL BY NAME
    SELECT 'screenings' AS table_name, 'screenings' AS source_name, row_number() OVER (PARTITION BY s) AS copy_no,
           id_persona, tipo_edad, sexo, diagnostico AS dx_anemia, received_at, edad AS raw_age,
           {number("edad")} * CASE WHEN tipo_edad = 'A' THEN 12 ELSE 1 END AS edadmeses,
           {number("id_ubigeo")} AS code
    FROM screenings s
),
records AS MATERIALIZED (
    SELECT *, row_number() OVER () AS record_no, {label_sql("dx_anemia")} AS target, edadmeses <= 59.99 AS in_age,
           table_name != 'visits' OR hemoglobina BETWEEN 4 AND 20 AS plausible
    FROM unified
)"""

REGISTER_CTE = f"""
register AS (
    SELECT {number("inei")} AS inei, {name("departamento")} AS departamento, {name("provincia")} AS provincia,
           {name("distrito")} AS distrito, {DISTRICT_MEASURE_COLUMNS}, true AS found
    FROM districts
)"""

# `enriched` has one row per record and matching district; `labeled` keeps the rows eligible for the datasets.
ENRICHED_CTE = f"""{RECORDS_CTE}, {REGISTER_CTE},
enriched AS (
    SELECT r.*, inei, found IS NOT NULL AS matched, {DISTRICT_MEASURE_COLUMNS}
    FROM records r LEFT JOIN register g ON r.code IS NOT DISTINCT FROM g.inei
    WHERE table_name != 'diagnoses'
    UNION ALL
    SELECT r.*, inei, found IS NOT NULL AS matched, {DISTRICT_MEASURE_COLUMNS}
    FROM records r LEFT JOIN register g
      ON r.departamento IS NOT DISTINCT FROM g.departamento AND r.provincia IS NOT DISTINCT FROM g.provincia
     AND r.distrito IS NOT DISTINCT FROM g.distrito
    WHERE table_name = 'diagnoses'
),
labeled AS (SELECT * FROM enriched WHERE copy_no = 1 AND in_age AND plausible AND target IS NOT NULL),
regional AS (SELECT * FROM labeled WHERE table_name = 'visits'),
complete AS (
    SELECT * FROM labeled
    WHERE sexo IS NOT NULL AND altitude + latitude + longitude + idh_2019 + pct_pobreza_total IS NOT NULL
)"""

VALID_VISITS_CTE = f"""{RECORDS_CTE},
kept_visits AS (
    SELECT * FROM records
    WHERE table_name = 'visits' AND copy_no = 1 AND in_age AND plausible AND target IS NOT NULL
)"""

OUTCOMES_CTE = f"""
counts AS (
    SELECT dataset, model_name,
           count(*) FILTER (target = 0 AND score <= 0.5) AS tn, count(*) FILTER (target = 0 AND score > 0.5) AS fp,
           count(*) FILTER (target = 1 AND score <= 0.5) AS fn, count(*) FILTER (target = 1 AND score > 0.5) AS tp
    FROM past_scores GROUP BY ALL
),
outcomes AS (
    SELECT *, {safe_ratio_sql("tp", "tp + fp")} AS "precision", {safe_ratio_sql("tp", "tp + fn")} AS recall,
           {safe_ratio_sql('2 * "precision" * recall', '"precision" + recall')} AS f1,
           (tn + tp) / (tn + fp + fn + tp) AS accuracy
    FROM counts
)"""
