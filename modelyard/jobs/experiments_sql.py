"""DuckDB reference queries for the reports of experiments that have exact results."""

from modelyard.jobs.datasets_sql import CLASSIFIED_EXAMPLES, least_squares, trains

MASS_REGRESSION_REPORT = f"""
WITH usable AS (SELECT *, {trains("collision_id")} AS trains FROM collisions WHERE isfinite(m_wwbb)),
filled AS (
    SELECT trains, m_wwbb AS truth,
           if(isfinite(m_wbb), m_wbb, avg(m_wbb) FILTER (trains AND isfinite(m_wbb)) OVER ()) AS a,
           if(isfinite(m_bb), m_bb, avg(m_bb) FILTER (trains AND isfinite(m_bb)) OVER ()) AS b
    FROM usable
), scored AS (
    SELECT truth, least(intercept + weight1 * a + weight2 * b, 2) - truth AS miss
    FROM filled, {least_squares("truth", "a", "b", "filled WHERE trains")} WHERE NOT trains
), report AS (
    SELECT sqrt(avg(miss ** 2)) AS rmse, avg(abs(miss)) AS mae, 1 - avg(miss ** 2) / var_pop(truth) AS r2,
           (SELECT count(*) FROM filled WHERE trains)::DOUBLE AS trainCount, count(*)::DOUBLE AS testCount,
           3::DOUBLE AS resultsFirstRowSize
    FROM scored
)
UNPIVOT report ON COLUMNS(*) INTO NAME name VALUE value
"""

LOGGED_PREDICTIONS_REPORT = f"""
WITH kept AS (SELECT * FROM {CLASSIFIED_EXAMPLES} WHERE problem = 'multiclass'),
actual AS (SELECT label AS class, count(*) AS a, count(*) FILTER (label = prediction) AS c FROM kept GROUP BY ALL),
predicted AS (SELECT prediction AS class, count(*) AS p FROM kept GROUP BY ALL),
report AS (
    SELECT sum(c) / sum(a) AS accuracy, sum(a * 2 * c / (a + coalesce(p, 0))) / sum(a) AS f1,
           sum(a)::DOUBLE AS trainCount, sum(a)::DOUBLE AS testCount, 7::DOUBLE AS resultsFirstRowSize
    FROM actual LEFT JOIN predicted USING (class)
)
UNPIVOT report ON COLUMNS(*) INTO NAME name VALUE value
"""
