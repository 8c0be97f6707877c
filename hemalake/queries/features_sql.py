"""DuckDB SQL equivalents of the queries in `hemalake.queries.features` that do not use random sampling."""

NUMERIC_FEATURES = (
    "sw",
    "edadmeses",
    "juntos",
    "sis",
    "qaliwarma",
    "alturaren",
    "altitude",
    "latitude",
    "longitude",
    "idh_2019",
    "pct_pobreza_total",
)


def _numbers(table: str) -> str:
    return f"""SELECT row_id, unnest({list(NUMERIC_FEATURES)}) AS name, unnest(range({len(NUMERIC_FEATURES)})) AS place,
                      unnest([{", ".join(NUMERIC_FEATURES)}]::DOUBLE[]) AS x FROM {table}"""


def _unpivot_categorical_sql(table: str) -> str:
    return f"""SELECT row_id, unnest(['red', 'sexo']) AS column_name,
                      unnest([coalesce(red, 'DESCONOCIDO'), coalesce(sexo, 'DESCONOCIDO')]) AS category FROM {table}"""


def _pivot_numeric_sql(value_column: str) -> str:
    return ", ".join(
        f"max({value_column}) FILTER (name = '{name}') AS {name}"
        for name in NUMERIC_FEATURES
    )


_PREPARED = f"""
medians AS (SELECT name, median(x) AS middle FROM ({_numbers("regional_cohort")}) GROUP BY ALL),
scales AS (
    SELECT name, middle, avg(coalesce(x, middle)) AS mean,
           if(min(x) = max(x), 1, stddev_pop(coalesce(x, middle))) AS scale
    FROM ({_numbers("regional_cohort")}) JOIN medians USING (name) GROUP BY ALL
),
prepared AS (
    SELECT row_id, name, place, if(middle IS NULL, NULL, coalesce(x, middle)) AS filled,
           (filled - mean) / scale AS scaled
    FROM ({_numbers("new_children")}) JOIN scales USING (name)
),
slots AS (
    SELECT column_name, category, (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::INT AS slot_no
    FROM ({_unpivot_categorical_sql("regional_cohort")}) GROUP BY column_name, category
)"""

IMPUTE_MISSING = f"""
WITH {_PREPARED}
SELECT row_id, {_pivot_numeric_sql("filled")}, coalesce(red, 'DESCONOCIDO') AS red, coalesce(sexo, 'DESCONOCIDO') AS sexo
FROM prepared JOIN new_children USING (row_id) GROUP BY ALL"""

STANDARDIZE = f"WITH {_PREPARED} SELECT row_id, {_pivot_numeric_sql('scaled')} FROM prepared GROUP BY ALL"

ONE_HOT = f"""
WITH {_PREPARED}
SELECT row_id, column_name, category, n_slots, slot_no
FROM ({_unpivot_categorical_sql("new_children")})
JOIN (SELECT column_name, count(*)::INT AS n_slots FROM slots GROUP BY ALL) USING (column_name)
LEFT JOIN slots USING (column_name, category)"""

ASSEMBLE_FEATURES = f"""
WITH {_PREPARED},
features AS (
    SELECT row_id, '' AS block, place, 'num__' || name AS feature_name, scaled AS feature_value
    FROM prepared WHERE scaled IS NOT NULL
    UNION ALL
    SELECT row_id, column_name, slot_no, 'cat__' || column_name || '_' || s.category, (c.category = s.category)::DOUBLE
    FROM ({_unpivot_categorical_sql("new_children")}) c JOIN slots s USING (column_name)
)
SELECT row_id, (row_number() OVER (PARTITION BY row_id ORDER BY block, place) - 1)::INT AS feature_no,
       feature_name, feature_value
FROM features"""

FEATURE_ROLES = """
WITH cells AS (
    SELECT 'Masivo' AS dataset, * FROM (SELECT COLUMNS(* EXCLUDE row_id)::VARCHAR FROM global_cohort)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'Regional', * FROM (SELECT COLUMNS(* EXCLUDE row_id)::VARCHAR FROM regional_cohort)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT dataset, column_name,
       CASE WHEN column_name = 'target' THEN 'label' WHEN column_name IN ('red', 'sexo') THEN 'categorical'
            ELSE 'numeric' END AS feature_role,
       count(*) - count(cell) AS n_null,
       CASE feature_role WHEN 'label' THEN 0 WHEN 'numeric' THEN least(count(cell), 1)
            ELSE count(DISTINCT coalesce(cell, 'DESCONOCIDO')) END AS n_features
FROM cells GROUP BY dataset, column_name"""


def _drift_sql(name: str) -> str:
    from_train, from_new = (
        f"FROM {table})" for table in ("regional_cohort", "new_children")
    )
    is_numeric = name in NUMERIC_FEATURES
    category_expr = f"coalesce({name}::VARCHAR, 'DESCONOCIDO')"
    numeric_expr = name if is_numeric else "NULL::DOUBLE"
    return f"""
SELECT '{name}' AS column_name, if({is_numeric}, 'numeric', 'categorical') AS feature_role,
       (SELECT 100 * avg(({name} IS NULL)::INT) {from_train} AS train_null_pct,
       (SELECT 100 * avg(({name} IS NULL)::INT) {from_new} AS new_null_pct,
       (SELECT avg({numeric_expr}) {from_train} AS train_mean, (SELECT avg({numeric_expr}) {from_new} AS new_mean,
       ((SELECT avg({numeric_expr}) {from_new} - (SELECT avg({numeric_expr}) {from_train})
           / (SELECT if(min({numeric_expr}) = max({numeric_expr}), 1, stddev_pop({numeric_expr})) {from_train} AS mean_shift,
       if({is_numeric}, NULL, count(DISTINCT {category_expr})) AS n_unseen_values,
       if({is_numeric}, NULL, count(*)) AS n_unseen_rows
FROM new_children WHERE {category_expr} NOT IN (SELECT {category_expr} {from_train}"""


SCORING_INPUT_DRIFT = " UNION ALL ".join(
    map(_drift_sql, (*NUMERIC_FEATURES, "red", "sexo"))
)
