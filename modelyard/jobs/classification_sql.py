"""DuckDB reference query for naive Bayes, the only classifier with a closed-form solution."""

from modelyard.jobs.datasets_sql import REVIEW_TOKENS, trains

SATISFACTION_LOG_ODDS = f"""
WITH reviews AS (
    SELECT review_id, tokens, (rating >= 7)::INTEGER AS label, {trains("review_id")} AS trains
    FROM {REVIEW_TOKENS} WHERE isfinite(rating)
), uses AS (SELECT review_id, label, trains, unnest(tokens) AS token FROM reviews),
counts AS (SELECT token, sum(label) + 1 AS ones, sum(1 - label) + 1 AS zeros FROM uses WHERE trains GROUP BY token),
evidence AS (SELECT token, ln(ones / sum(ones) OVER ()) - ln(zeros / sum(zeros) OVER ()) AS amount FROM counts),
totals AS (SELECT review_id, sum(amount) AS amount FROM uses JOIN evidence USING (token) GROUP BY review_id),
prior AS (SELECT ln((sum(label) + 1) / (sum(1 - label) + 1)) AS odds FROM reviews WHERE trains)
SELECT review_id, label, odds + coalesce(amount, 0) AS log_odds, (log_odds > 0)::INTEGER AS prediction
FROM reviews LEFT JOIN totals USING (review_id), prior WHERE NOT trains
"""
