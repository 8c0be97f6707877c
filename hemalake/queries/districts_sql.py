"""DuckDB SQL equivalents of the queries in `hemalake.queries.districts`."""

from hemalake.queries.shared_sql import (
    ENRICHED_CTE,
    DISTRICT_MEASURE_COLUMNS,
    RECORDS_CTE,
    REGISTER_CTE,
)

_MATCH_COUNTS = f"""{ENRICHED_CTE},
match_counts AS (
    SELECT record_no, table_name, source_name, code, departamento, provincia, distrito,
           count(*) FILTER (matched) AS n_matches, count(altitude) AS n_altitudes
    FROM enriched GROUP BY ALL
)"""

PREPARE_DISTRICTS = f"WITH {REGISTER_CTE} SELECT * EXCLUDE (found) FROM register"

ENRICH_BY_CODE = f"""
WITH {ENRICHED_CTE}
SELECT id_persona, raw_age AS edad, tipo_edad, sexo, dx_anemia AS diagnostico, code AS id_ubigeo, matched, {DISTRICT_MEASURE_COLUMNS}
FROM enriched WHERE table_name = 'screenings'"""

ENRICH_BY_NAME = f"""
WITH {ENRICHED_CTE}
SELECT pk_registro, departamento, provincia, distrito, matched, {DISTRICT_MEASURE_COLUMNS}
FROM enriched WHERE table_name = 'diagnoses'"""

DEPARTMENT_MEDIAN_ALTITUDE = f"""
WITH {ENRICHED_CTE}
SELECT pk_registro, departamento, coalesce(e.altitude, middle) AS altitude,
       CASE WHEN e.altitude IS NOT NULL THEN 'district' WHEN middle IS NOT NULL THEN 'department'
            ELSE 'none' END AS origin
FROM enriched e
LEFT JOIN (SELECT departamento, median(altitude) AS middle FROM register GROUP BY ALL) USING (departamento)
WHERE table_name = 'diagnoses'"""

DISTRICT_MATCH_RATE = f"""
WITH {_MATCH_COUNTS}
SELECT source_name, count(*) AS n_rows, count(*) FILTER (n_matches > 0) AS n_matched,
       count(*) FILTER (n_matches > 1) AS n_multiplied, count(*) FILTER (n_altitudes > 0) AS n_with_altitude,
       100 * n_with_altitude / n_rows AS altitude_pct
FROM match_counts GROUP BY source_name"""

DISTRICT_KEY_PROBLEMS = f"""
WITH {_MATCH_COUNTS}
SELECT table_name, code, departamento, provincia, distrito, n_matches, count(*) AS n_rows
FROM match_counts WHERE n_matches != 1 GROUP BY ALL"""

_NORMALIZED_NAMES = r"""list_transform(
    [departamento, provincia, distrito], lambda name: regexp_replace(strip_accents(name), '[\t-\r\x{85}\p{Z}]', '', 'g')
)"""

RESOLVE_DISTRICTS_JOB = f"""
WITH {RECORDS_CTE}, {REGISTER_CTE},
asked AS (SELECT *, {_NORMALIZED_NAMES} AS folded FROM records WHERE table_name = 'diagnoses'),
known AS (SELECT *, {_NORMALIZED_NAMES} AS folded FROM register WHERE inei IS NOT NULL),
compared AS (
    SELECT record_no, inei,
        r.departamento = g.departamento AND r.provincia = g.provincia AND r.distrito = g.distrito AS is_exact,
        levenshtein(r.folded[1], g.folded[1]) + levenshtein(r.folded[2], g.folded[2])
            + levenshtein(r.folded[3], g.folded[3]) AS edits,
        pow(sin(radians(latitud - latitude) / 2), 2)
            + cos(radians(latitud)) * cos(radians(latitude)) * pow(sin(radians(longitud - longitude) / 2), 2) AS h,
        CASE WHEN h < 1 THEN 2 * 6371 * asin(sqrt(abs(h))) END AS km,
        CASE WHEN is_exact THEN 1 WHEN edits <= 2 THEN 2 WHEN km <= 10 THEN 3 END AS rule
    FROM asked r, known g
),
winners AS (
    SELECT * FROM compared WHERE rule IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_no ORDER BY rule, [0, edits, km][rule], inei) = 1
)
SELECT pk_registro, received_at, coalesce(['exact', 'spelling', 'position'][rule], 'none') AS match_type, inei,
    if(rule = 2, edits::INT, NULL) AS n_edits, if(rule = 3, km, NULL) AS distance_km
FROM asked LEFT JOIN winners USING (record_no)"""
