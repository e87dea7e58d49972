"""DuckDB reference queries for the evaluation jobs."""

from modelyard.jobs.datasets_sql import CLASSIFIED_EXAMPLES, all_finite

CLASSIFIER_METRICS = f"""
WITH actual AS (
    SELECT model_id, label AS class, count(*) AS a, count(*) FILTER (label = prediction) AS c
    FROM {CLASSIFIED_EXAMPLES} GROUP BY ALL
), predicted AS (SELECT model_id, prediction AS class, count(*) AS p FROM {CLASSIFIED_EXAMPLES} GROUP BY ALL)
SELECT model_id, sum(a)::BIGINT AS examples, sum(c) / sum(a) AS accuracy,
       sum(a * 2 * c / (a + coalesce(p, 0))) / sum(a) AS f1,
       sum(a * coalesce(c / p, 0)) / sum(a) AS weighted_precision,
       sum(a * (c / a)) / sum(a) AS weighted_recall
FROM actual LEFT JOIN predicted USING (model_id, class) GROUP BY model_id
"""

PER_CLASS_METRICS = f"""
WITH actual AS (
    SELECT model_id, label AS class, count(*) AS a, count(*) FILTER (label = prediction) AS c
    FROM {CLASSIFIED_EXAMPLES} GROUP BY ALL
), predicted AS (SELECT model_id, prediction AS class, count(*) AS p FROM {CLASSIFIED_EXAMPLES} GROUP BY ALL)
SELECT model_id, class, coalesce(a, 0) AS actual, coalesce(p, 0) AS predicted, coalesce(c, 0) AS correct,
       coalesce(c / p, 0) AS precision, coalesce(c / a, 0) AS recall, coalesce(2 * c / (a + p), 0) AS f1
FROM actual FULL JOIN predicted USING (model_id, class)
"""

AUC_METRICS = """
WITH points AS (
    SELECT model_id, score, sum(sum(label)) OVER above AS tp, sum(sum(1 - label)) OVER above AS fp
    FROM scored_examples WHERE problem = 'binary' AND label IN (0, 1) AND isfinite(score)
    GROUP BY model_id, score WINDOW above AS (PARTITION BY model_id ORDER BY score DESC)
), steps AS (
    SELECT *, lag(tp, 1, 0) OVER above AS last_tp, lag(fp, 1, 0) OVER above AS last_fp, tp / (tp + fp) AS precise,
           coalesce(lag(tp / (tp + fp)) OVER above, tp / (tp + fp)) AS last_precise
    FROM points WINDOW above AS (PARTITION BY model_id ORDER BY score DESC)
)
SELECT model_id, max(tp)::BIGINT AS positives, max(fp)::BIGINT AS negatives,
       if(max(tp) * max(fp) > 0, sum((fp - last_fp) * (tp + last_tp) / 2) / max(tp) / max(fp), NULL) AS roc_area,
       if(max(tp) * max(fp) > 0, sum((tp - last_tp) * (precise + last_precise) / 2) / max(tp), NULL) AS pr_area
FROM steps GROUP BY model_id
"""

REGRESSION_METRICS = f"""
SELECT model_id, count(*) AS examples, avg((prediction - label) ** 2) AS mse, sqrt(mse) AS rmse,
       avg(abs(prediction - label)) AS mae, if(min(label) < max(label), 1 - mse / var_pop(label), NULL) AS r2
FROM scored_examples WHERE problem = 'regression' AND {all_finite("label", "prediction")} GROUP BY model_id
"""

PROBABILITY_METRICS = """
SELECT model_id, count(*) AS examples, avg(-ln(greatest(if(label = 1, score, 1 - score), 1e-15))) AS log_loss,
       avg((score - label) ** 2) AS brier
FROM scored_examples WHERE problem = 'binary' AND label IN (0, 1) AND isfinite(score) AND score BETWEEN 0 AND 1
GROUP BY model_id
"""
