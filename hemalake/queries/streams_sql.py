"""DuckDB SQL equivalents of the final results of `hemalake.queries.streams`."""

from hemalake.queries.datasets_sql import REGIONAL_DATASET
from hemalake.queries.shared_sql import ENRICHED_CTE, VALID_VISITS_CTE, OUTCOMES_CTE

STREAM_REGIONAL_DATASET = REGIONAL_DATASET

STREAM_GLOBAL_CLASS_BALANCE = f"""
WITH {ENRICHED_CTE}
SELECT table_name, target, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM complete GROUP BY table_name, target"""

STREAM_MONTHLY_PREVALENCE = f"""
WITH {VALID_VISITS_CTE},
dated AS (SELECT *, try_strptime(fechaatencion, ['%Y-%m-%d', '%d/%m/%Y']) AS visited FROM kept_visits)
SELECT source_file,
       CASE WHEN year(visited) > 0 AND fechaatencion IN (strftime(visited, '%Y-%m-%d'), strftime(visited, '%d/%m/%Y'))
            THEN strftime(visited, '%Y-%m') ELSE 'unknown' END AS visit_month,
       count(*) AS n_visits, sum(target)::BIGINT AS n_cases, avg(target) AS prevalence
FROM dated GROUP BY ALL"""

STREAM_MODEL_RECALL = f"""
WITH {OUTCOMES_CTE} SELECT dataset, model_name, tn, fp, fn, tp, recall, "precision" FROM outcomes"""
