"""DuckDB SQL equivalents of the queries in `hemalake.queries.metrics`."""

from hemalake.queries.shared_sql import OUTCOMES_CTE, safe_ratio_sql

ROC_POINTS = """
points AS (
    SELECT dataset, model_name, score AS threshold,
           (sum(sum(1 - target)) OVER downwards)::BIGINT AS fp, (sum(sum(target)) OVER downwards)::BIGINT AS tp,
           (sum(sum(1 - target)) OVER pair)::BIGINT AS n_negative, (sum(sum(target)) OVER pair)::BIGINT AS n_positive
    FROM past_scores GROUP BY dataset, model_name, score
    WINDOW pair AS (PARTITION BY dataset, model_name),
           downwards AS (PARTITION BY dataset, model_name ORDER BY score DESC)
)"""

CONFUSION_MATRIX = f"""
WITH {OUTCOMES_CTE}
SELECT dataset, model_name, unnest([0, 0, 1, 1]) AS target, unnest([0, 1, 0, 1]) AS prediction,
       unnest([tn, fp, fn, tp]) AS n_rows
FROM counts"""

CLASSIFICATION_REPORT = f"""
WITH {OUTCOMES_CTE},
classes AS (
    SELECT *, {safe_ratio_sql("hits", "predicted")} AS p, {safe_ratio_sql("hits", "support")} AS r, {safe_ratio_sql("2 * p * r", "p + r")} AS f
    FROM (SELECT dataset, model_name, unnest(['0', '1']) AS report_line, unnest([tn, tp]) AS hits,
                 unnest([tn + fn, fp + tp]) AS predicted, unnest([tn + fp, fn + tp]) AS support FROM counts)
)
SELECT dataset, model_name, report_line, p AS "precision", r AS recall, f AS f1, support FROM classes
UNION ALL
SELECT dataset, model_name, 'accuracy', NULL, NULL, accuracy, tn + fp + fn + tp FROM outcomes
UNION ALL
SELECT dataset, model_name, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes GROUP BY ALL
UNION ALL
SELECT dataset, model_name, 'weighted avg', weighted_avg(p, support), weighted_avg(r, support),
       weighted_avg(f, support), sum(support)::BIGINT
FROM classes GROUP BY ALL"""

CHAMPION_MODELS = f"""
WITH {OUTCOMES_CTE}
SELECT dataset, model_name, fn AS n_missed, recall, "precision",
       row_number() OVER (PARTITION BY dataset ORDER BY recall DESC, model_name)::INT AS rank_no
FROM outcomes"""

MISSED_CASES_BY_GROUP = """
SELECT dataset, model_name, sexo, floor(edadmeses / 12)::BIGINT AS age_years, count(*) AS n_rows,
       count(*) FILTER (target = 1) AS n_positive, count(*) FILTER (target = 1 AND score <= 0.5) AS n_missed,
       avg((score > 0.5)::INT) FILTER (target = 1) AS recall
FROM past_scores GROUP BY ALL"""

ROC_CURVE = f"""
WITH {ROC_POINTS},
corners AS (
    SELECT * FROM points
    WINDOW w AS (PARTITION BY dataset, model_name ORDER BY threshold DESC)
    QUALIFY coalesce(lag(fp) OVER w + lead(fp) OVER w != 2 * fp OR lag(tp) OVER w + lead(tp) OVER w != 2 * tp, true)
    UNION ALL
    SELECT DISTINCT dataset, model_name, NULL, 0, 0, n_negative, n_positive FROM points
)
SELECT dataset, model_name,
       row_number() OVER (PARTITION BY dataset, model_name ORDER BY threshold DESC NULLS FIRST) - 1 AS point_no,
       threshold, fp, tp, fp / nullif(n_negative, 0) AS fpr, tp / nullif(n_positive, 0) AS tpr
FROM corners"""

# Compute AUC with the Mann-Whitney rank-sum formula as an independent check on the trapezoidal rule.
ROC_AUC = """
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY dataset, model_name ORDER BY score)
              + (count(*) OVER (PARTITION BY dataset, model_name, score) - 1) / 2 AS middle_rank
    FROM past_scores
)
SELECT dataset, model_name, sum(target)::BIGINT AS n_positive, sum(1 - target)::BIGINT AS n_negative,
       (sum(target * middle_rank) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM ranked GROUP BY dataset, model_name"""

THRESHOLD_FOR_RECALL = f"""
WITH {ROC_POINTS}
SELECT dataset, model_name, wanted_pct, threshold, tp, fp, tp / n_positive AS recall, tp / (tp + fp) AS "precision"
FROM (SELECT *, unnest([80, 90, 95]) AS wanted_pct FROM points)
WHERE n_positive > 0 AND 100 * tp >= wanted_pct * n_positive
QUALIFY threshold = max(threshold) OVER (PARTITION BY dataset, model_name, wanted_pct)"""

SCORE_CALIBRATION = """
WITH bands AS (
    SELECT dataset, model_name, least(floor(10 * score), 9)::INT AS band_no, count(*) AS n_rows,
           count(*) FILTER (target = 1) AS n_positive, avg(score) AS mean_score, avg(target) AS observed_share
    FROM past_scores GROUP BY ALL
)
SELECT *, mean_score / nullif(observed_share, 0) AS inflation,
       sum(n_rows * abs(mean_score - observed_share)) OVER model / sum(n_rows) OVER model AS calibration_error
FROM bands WINDOW model AS (PARTITION BY dataset, model_name)"""

PAIRED_MODEL_COMPARISON = """
WITH
cases AS (
    SELECT dataset, a.model_name AS model_a, b.model_name AS model_b, target, a.score AS score_a, b.score AS score_b
    FROM past_scores a JOIN past_scores b USING (dataset, case_id, target) WHERE a.model_name < b.model_name
),
-- A case's rank among all, less its rank in its own class, is the number of the other class's cases below it.
ranked AS (
    SELECT *, count(*) OVER pair - count(*) OVER class AS n_opposite,
        (rank() OVER (pair ORDER BY score_a) + count(*) OVER (pair ORDER BY score_a)
            - rank() OVER (class ORDER BY score_a) - count(*) OVER (class ORDER BY score_a)) / 2 AS below_a,
        (rank() OVER (pair ORDER BY score_b) + count(*) OVER (pair ORDER BY score_b)
            - rank() OVER (class ORDER BY score_b) - count(*) OVER (class ORDER BY score_b)) / 2 AS below_b
    FROM cases
    WINDOW pair AS (PARTITION BY dataset, model_a, model_b), class AS (PARTITION BY dataset, model_a, model_b, target)
),
differences AS (SELECT *, (below_a - below_b) / nullif(n_opposite, 0) AS d FROM ranked)
SELECT dataset, model_a, model_b,
    count(*) FILTER (target = 1) AS n_positive, count(*) FILTER (target = 0) AS n_negative,
    count(*) FILTER (target = 1 AND score_a > 0.5 AND score_b <= 0.5) AS only_a,
    count(*) FILTER (target = 1 AND score_b > 0.5 AND score_a <= 0.5) AS only_b,
    CASE WHEN abs(only_a - only_b) > 1.96 * sqrt(only_a + only_b) THEN if(only_a > only_b, model_a, model_b) END
        AS recall_winner,
    avg(below_a / nullif(n_opposite, 0)) FILTER (target = 1) AS auc_a,
    avg(below_b / nullif(n_opposite, 0)) FILTER (target = 1) AS auc_b,
    sqrt(var_samp(d) FILTER (target = 1) / n_positive + var_samp(d) FILTER (target = 0) / n_negative) AS auc_se,
    CASE WHEN abs(auc_a - auc_b) > 1.96 * auc_se THEN if(auc_a > auc_b, model_a, model_b) END AS auc_winner
FROM differences GROUP BY dataset, model_a, model_b"""
