"""DuckDB SQL equivalents of the queries in `hemalake.queries.files`."""

from hemalake.queries.shared_sql import (
    DISTRICT_MEASURE_COLUMNS,
    REGISTER_CTE,
    label_sql,
    name,
    number,
)

# CSV parsing CTEs: `files` holds the headers, `body` the non-empty data lines and `cells` the parsed field values.
FILES = r"""
marked AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
           if(is_header AND starts_with(line_text, chr(65279)), line_text[2:], line_text) AS content
    FROM extract_lines
),
split AS (
    SELECT *, [if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f) FOR f IN if(
        kind = 'diagnoses',
        regexp_extract_all(content || ';', '("(?:[^"]|"")*"|[^;]*);', 1),
        regexp_extract_all(content || ',', '("(?:[^"]|"")*"|[^,]*),', 1))] AS fields
    FROM marked
),
expected(kind, required, optional) AS (VALUES
    ('regional', ['EdadMeses', 'UbigeoREN'], ['Sexo', 'Hemoglobina', 'Dx_anemia']),
    ('diagnoses', ['EDAD_REGISTRO', 'DEPARTAMENTO', 'PROVINCIA', 'DISTRITO'], ['GENERO', 'DIAGNOSTICO']),
    ('screenings', ['Edad', 'id_ubigeo'], ['Tipo_edad', 'Sexo', 'Diagnostico'])
),
files AS (
    SELECT file_name, kind, fields AS names, required, optional, list_has_all(fields, required) AS accepted
    FROM split JOIN expected USING (kind) WHERE is_header
),
header_columns AS (
    SELECT file_name, kind, generate_subscripts(names, 1)::INT AS col_no, unnest(names) AS column_name FROM files
),
body AS (
    SELECT file_name, line_no, fields, len(fields) > len(names) AS overlong
    FROM split JOIN files USING (file_name) WHERE NOT is_header AND line_text != ''
),
cells AS (
    SELECT file_name, line_no, col_no, column_name,
           CASE WHEN fields[col_no] NOT IN (
               '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
               '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
           ) THEN fields[col_no] END AS cell
    FROM body JOIN header_columns USING (file_name) WHERE NOT overlong
)"""

_DEDUP_CTES = f"""{FILES},
valued AS (
    SELECT *, {number("cell")} + 0.0 AS x,
           bool_and(cell IS NULL OR x IS NOT NULL) OVER (PARTITION BY file_name, col_no) AS is_numeric
    FROM cells
),
copies AS (
    SELECT file_name, min(line_no) AS line_no, count(*) AS n_copies
    FROM (SELECT file_name, line_no, list(if(is_numeric, x::VARCHAR, cell) ORDER BY col_no) AS typed
          FROM valued GROUP BY ALL)
    GROUP BY file_name, typed
)"""


def _cell_sql(column_name: str, kind_pattern: str = "%") -> str:
    return f"first(cell ORDER BY col_no) FILTER (column_name = '{column_name}' AND kind LIKE '{kind_pattern}')"


CSV_SCAN = f"WITH {FILES} SELECT * FROM cells"

INFER_TYPES = f"""
WITH {FILES}
SELECT file_name, col_no, h.column_name,
       CASE WHEN count(line_no) = 0 THEN 'text'
            WHEN count(TRY_CAST(cell AS BIGINT)) FILTER (regexp_full_match(cell, ' *[+-]?[0-9]+ *')) = count(*)
            THEN 'integer'
            WHEN count({number("cell")}) = count(cell) THEN 'float' ELSE 'text' END AS inferred_type,
       count(cell) AS n_values, count(line_no) - count(cell) AS n_missing
FROM header_columns h LEFT JOIN cells USING (file_name, col_no) GROUP BY ALL"""

SOURCE_INVENTORY = f"""
WITH {FILES}
SELECT file_name, kind, len(names)::INT AS n_columns, array_to_string(names, '|') AS header,
       count(*) FILTER (NOT overlong) AS n_records, count(*) FILTER (overlong) AS n_overlong
FROM files LEFT JOIN body USING (file_name) GROUP BY ALL"""

HEADER_DIFFERENCES = f"""
WITH {FILES}
SELECT kind, column_name, count(DISTINCT file_name) AS n_files,
       (SELECT count(*) FROM files f WHERE f.kind = h.kind) - count(DISTINCT file_name) AS n_files_lacking,
       min(col_no) AS min_col_no, max(col_no) AS max_col_no,
       (SELECT count(DISTINCT kind) FROM header_columns o WHERE o.column_name = h.column_name)::INT AS n_kinds
FROM header_columns h GROUP BY kind, column_name"""

REQUIRED_COLUMNS_CHECK = f"""
WITH {FILES}
SELECT file_name, kind, accepted,
       coalesce(array_to_string([n FOR n IN required IF NOT list_contains(names, n)], ','), '') AS missing_required,
       coalesce(array_to_string([n FOR n IN optional IF list_contains(names, n)], ','), '') AS present_optional
FROM files"""

LEAKAGE_GUARD = f"""
WITH {FILES},
renames(kind, column_name, new_name) AS (VALUES
    ('diagnoses', 'EDAD_REGISTRO', 'EdadMeses'), ('diagnoses', 'GENERO', 'Sexo'),
    ('diagnoses', 'DIAGNOSTICO', 'Dx_anemia'), ('diagnoses', 'LATITUD', 'Latitud_Origen'),
    ('diagnoses', 'LONGITUD', 'Longitud_Origen'),
    ('screenings', 'Edad', 'EdadMeses'), ('screenings', 'Diagnostico', 'Dx_anemia')
),
renamed AS (
    SELECT file_name, col_no, coalesce(new_name, column_name) AS column_name
    FROM header_columns LEFT JOIN renames USING (kind, column_name)
)
SELECT *, CASE
    WHEN column_name IN ('Hemoglobina', 'Hbc', 'Dx_anemia') THEN 'leak'
    WHEN column_name IN (
        'Microred', 'EESSS', 'Dist_EESS', 'UbigeoPN', 'ProvinciaPN', 'DistritoPN', 'CentroPobladoPN',
        'FechaHemoglobina', 'FechaAtencion', 'FechaNacimiento', 'DistritoREN', 'UbigeoREN',
        'DISTRITO', 'PROVINCIA', 'DEPARTAMENTO', 'id_ubigeo', 'inei', 'departamento', 'provincia', 'distrito',
        'Latitud_Origen', 'Longitud_Origen', 'Tipo_edad') THEN 'pruned'
    WHEN regexp_matches(lower(column_name), 'hemo|hb|anemia|diagnostico|dx') THEN 'suspect'
    ELSE 'kept' END AS verdict
FROM renamed"""

DEDUP_FILE_RECORDS = f"WITH {_DEDUP_CTES} SELECT * FROM copies"

UNION_REGIONAL_FILES = f"""
WITH {FILES}
SELECT file_name, line_no, {_cell_sql("Sexo")} AS sexo, {_cell_sql("EdadMeses")} AS edadmeses,
       {_cell_sql("Hemoglobina")} AS hemoglobina, {_cell_sql("Hbc")} AS hbc, {_cell_sql("Dx_anemia")} AS dx_anemia,
       {_cell_sql("UbigeoREN")} AS ubigeoren, {_cell_sql("AlturaREN")} AS alturaren, {_cell_sql("Juntos")} AS juntos,
       {_cell_sql("Qaliwarma")} AS qaliwarma, {_cell_sql("SIS")} AS sis
FROM cells JOIN files USING (file_name) WHERE kind = 'regional' GROUP BY ALL"""

GLOBAL_DATASET_FROM_FILES = f"""
WITH {_DEDUP_CTES}, {REGISTER_CTE},
picked AS (
    SELECT file_name, line_no, kind, kind = 'regional' AND list_contains(names, 'Hemoglobina') AS tested,
           coalesce({_cell_sql("EdadMeses", "regional")}, {_cell_sql("EDAD_REGISTRO", "diagnoses")},
                    {_cell_sql("Edad", "screenings")}) AS age,
           coalesce({_cell_sql("Sexo", "regional")}, {_cell_sql("GENERO", "diagnoses")},
                    {_cell_sql("Sexo", "screenings")}) AS sexo,
           coalesce({_cell_sql("Dx_anemia", "regional")}, {_cell_sql("DIAGNOSTICO", "diagnoses")},
                    {_cell_sql("Diagnostico", "screenings")}) AS diagnosis,
           coalesce({_cell_sql("UbigeoREN", "regional")}, {_cell_sql("id_ubigeo", "screenings")}) AS code,
           {_cell_sql("Hemoglobina")} AS hemoglobin, {_cell_sql("Tipo_edad", "screenings")} AS unit,
           [{_cell_sql("DEPARTAMENTO")}, {_cell_sql("PROVINCIA")}, {_cell_sql("DISTRITO")}] AS places
    FROM copies JOIN cells USING (file_name, line_no) JOIN files USING (file_name) WHERE accepted GROUP BY ALL
),
cleaned AS (
    SELECT *, {number("age")} * if(unit = 'A', 12, 1) AS edadmeses, {label_sql("diagnosis")} AS target
    FROM picked
    WHERE edadmeses <= 59.99 AND (NOT tested OR {number("hemoglobin")} BETWEEN 4 AND 20)
),
placed AS (
    SELECT * FROM cleaned JOIN register ON {number("code")} IS NOT DISTINCT FROM inei WHERE kind != 'diagnoses'
    UNION ALL
    SELECT * FROM cleaned
    JOIN register ON [{name("p")} FOR p IN places] IS NOT DISTINCT FROM [departamento, provincia, distrito]
    WHERE kind = 'diagnoses'
)
SELECT * FROM (SELECT file_name, line_no, edadmeses, sexo, target, {DISTRICT_MEASURE_COLUMNS} FROM placed)
WHERE COLUMNS(*) IS NOT NULL"""

_VISIT_TEXT_COLUMNS = (
    "source_file",
    "red",
    "microred",
    "eesss",
    "dist_eess",
    "sexo",
    "fechanacimiento",
    "edadmeses",
    "ubigeopn",
    "provinciapn",
    "distritopn",
    "centropobladopn",
    "fechaatencion",
    "fechahemoglobina",
    "hemoglobina",
    "ubigeoren",
    "distritoren",
    "dx_anemia",
)
_EMPTY_AS_NULL = ", ".join(
    f"nullif({column}, '') AS {column}" for column in _VISIT_TEXT_COLUMNS
)

CSV_EXPORT = f"SELECT * REPLACE ({_EMPTY_AS_NULL}) FROM visits"
