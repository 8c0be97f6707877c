"""DuckDB SQL reference implementations of `hemalake.queries.cleaning`."""

from hemalake.queries.shared_sql import VALID_VISITS_CTE, RECORDS_CTE, name

DEDUP_VISITS = "SELECT *, count(*) AS n_copies FROM visits GROUP BY ALL"

HARMONIZE_SOURCES = f"""
WITH {RECORDS_CTE}
SELECT source_name, sexo, edadmeses, dx_anemia, code AS ubigeo, hemoglobina, alturaren, juntos, qaliwarma, sis,
       raw_departamento AS departamento, latitud AS latitud_origen, longitud AS longitud_origen
FROM records"""

CLINICAL_CLEAN = f"""
WITH {RECORDS_CTE}
SELECT source_name, sexo, edadmeses, hemoglobina, dx_anemia, target FROM records WHERE in_age AND plausible"""

CLASS_BALANCE = f"""
WITH {RECORDS_CTE}
SELECT source_name, target, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY source_name) AS share
FROM records WHERE copy_no = 1 AND in_age AND plausible GROUP BY source_name, target"""

FILTER_RETENTION = f"""
WITH {RECORDS_CTE}
SELECT source_name, count(*) AS n_raw, count(*) FILTER (copy_no = 1) AS n_distinct,
       count(*) FILTER (copy_no = 1 AND in_age) AS n_in_age,
       count(*) FILTER (copy_no = 1 AND in_age AND plausible) AS n_plausible,
       count(target) FILTER (copy_no = 1 AND in_age AND plausible) AS n_labeled
FROM records GROUP BY ALL"""

REJECTED_RECORDS = f"""
WITH {RECORDS_CTE}
SELECT source_name,
       CASE WHEN edadmeses IS NULL THEN 'no_age' WHEN NOT in_age THEN 'too_old'
            WHEN plausible IS NULL THEN 'no_hemoglobin' WHEN NOT plausible THEN 'implausible_hemoglobin'
            WHEN target IS NULL THEN 'no_label' END AS reason,
       raw_age, raw_hemoglobin, dx_anemia AS diagnosis, received_at
FROM records WHERE copy_no = 1 AND reason IS NOT NULL"""

DIAGNOSIS_LABEL_MAP = f"""
WITH {RECORDS_CTE}
SELECT table_name, dx_anemia AS diagnosis, target, count(*) AS n_rows FROM records GROUP BY ALL"""

LABEL_AGREEMENT = f"""
WITH {VALID_VISITS_CTE}
SELECT {name("dx_anemia")} AS diagnosis, target, count(*) AS n_visits, count(hbc) AS n_measured,
       count(*) FILTER ((target = 1 AND hbc >= 11) OR (target = 0 AND hbc < 11)) AS n_contradicted,
       n_contradicted / nullif(n_measured, 0) AS contradicted_share
FROM kept_visits GROUP BY diagnosis, target"""
