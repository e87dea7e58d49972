"""DuckDB reference queries for the numeric feature jobs."""

from modelyard.jobs.datasets import MASSES, MEASURES
from modelyard.jobs.datasets_sql import (
    COMPLETE_SEGMENTS,
    FINITE_COLLISIONS,
    VALID_URL_LINES,
    double_array,
    all_finite,
    side,
    trains,
)


def _unpivot_measures(source: str) -> str:
    """Build a subquery that unpivots `source` to one row per collision and measure."""
    return f"""(
        SELECT collision_id, {trains("collision_id")} AS trains, unnest(range({len(MEASURES)})) AS slot,
               unnest({MEASURES}) AS measure, unnest({double_array(MEASURES)}) AS amount
        FROM {source}
    )"""


SEGMENT_EXAMPLES = (
    f"SELECT segment_id, y AS label, samples AS features FROM {COMPLETE_SEGMENTS}"
)

ASSEMBLED_FEATURES = f"""
SELECT collision_id, {double_array(["lepton_pt", "(jet1_btag > 0)::DOUBLE", *MASSES])} AS features
FROM collisions WHERE {all_finite("lepton_pt", "jet1_btag", *MASSES)}
"""

STANDARDISED_SEGMENTS = f"""
WITH cells AS (
    SELECT segment_id, generate_subscripts(samples, 1) AS slot, unnest(samples) AS amount FROM {COMPLETE_SEGMENTS}
), learned AS (SELECT slot, avg(amount) AS mean, stddev_samp(amount) AS deviation FROM cells GROUP BY slot)
SELECT segment_id, list(coalesce((amount - mean) / nullif(deviation, 0), 0) ORDER BY slot) AS scaled
FROM cells JOIN learned USING (slot) GROUP BY segment_id
"""

RESCALED_MEASURES = f"""
WITH cells AS {_unpivot_measures(FINITE_COLLISIONS)},
learned AS (
    SELECT slot, min(amount) AS low, max(amount) AS high, max(abs(amount)) AS reach
    FROM cells WHERE trains GROUP BY slot
)
SELECT collision_id, {side("collision_id")},
       list(if(low = high, 0.5, (amount - low) / (high - low)) ORDER BY slot) AS by_range,
       list(if(reach = 0, amount, amount / reach) ORDER BY slot) AS by_magnitude
FROM cells JOIN learned USING (slot) GROUP BY collision_id
"""

MEAN_IMPUTED_MEASURES = f"""
WITH cells AS {_unpivot_measures("collisions")},
learned AS (SELECT slot, avg(amount) AS mean FROM cells WHERE trains AND isfinite(amount) GROUP BY slot)
SELECT collision_id, list(if(isfinite(amount), amount, mean) ORDER BY slot) AS features,
       sum(if(isfinite(amount), 0, 1))::INTEGER AS filled_count
FROM cells JOIN learned USING (slot) GROUP BY collision_id
"""

REVIEW_BINS = """
SELECT review_id, if(isfinite(rating), (rating > 6)::INTEGER, NULL) AS liked,
       list_sum([(useful_count >= edge)::INTEGER FOR edge IN [1, 5, 20, 100]])::INTEGER AS vote_bucket
FROM drug_reviews
"""

INDEXED_FEATURES = f"""
WITH cells AS {_unpivot_measures(FINITE_COLLISIONS)},
codes AS (
    SELECT *, row_number() OVER (PARTITION BY slot ORDER BY amount != 0, amount) - 1 AS code
    FROM (SELECT DISTINCT slot, amount FROM cells) QUALIFY count(*) OVER (PARTITION BY slot) <= 20
)
SELECT collision_id, list(coalesce(code, amount) ORDER BY slot) AS chosen,
       (SELECT count(DISTINCT slot) FROM codes)::INTEGER AS categorical_slots
FROM cells LEFT JOIN codes USING (slot, amount)
WHERE measure IN ('lepton_pt', 'm_bb') OR measure LIKE '%btag' GROUP BY collision_id
"""

EXPANDED_FEATURES = f"""
SELECT collision_id, [a, a * a, b, a * b, b * b, c, a * c, b * c, c * c] AS polynomial,
       [p * a, p * b, p * c, e * a, e * b, e * c] AS crossed
FROM (SELECT collision_id, m_bb AS a, m_wbb AS b, m_wwbb AS c, lepton_pt AS p, missing_energy AS e FROM collisions)
WHERE {all_finite(*"abcpe")}
"""

COSINE_COEFFICIENTS = f"""
WITH waves AS (
    SELECT k, [sqrt(if(k = 0, 1, 2) / 178) * cos(pi() * k * (2 * i - 1) / 356) FOR i IN range(1, 179)] AS wave
    FROM range(178) AS frequencies(k)
), products AS (SELECT segment_id, k, list_dot_product(samples, wave) AS amount FROM {COMPLETE_SEGMENTS}, waves)
SELECT segment_id, list(if(abs(amount) < 1e-6, 0, amount) ORDER BY k) AS coefficients FROM products GROUP BY segment_id
"""

SELECTED_FEATURES = f"""
WITH lines AS {VALID_URL_LINES},
margins AS (SELECT count(*) AS n, sum(label) AS harmful FROM lines),
present AS (
    SELECT slot, sum(label) AS a, sum(1 - label) AS b
    FROM (SELECT label, unnest(slots) AS slot FROM lines) GROUP BY slot
), cells AS (SELECT *, harmful - a AS c, n - harmful - b AS d FROM present, margins WHERE harmful BETWEEN 1 AND n - 1)
SELECT slot + 1 AS feature_index, (a + b)::BIGINT AS line_count,
       n * (a * d - b * c) ** 2 / ((a + b) * (c + d) * (a + c) * (b + d)) AS chi_square
FROM cells WHERE c + d > 0 ORDER BY round(chi_square, 6) DESC, slot LIMIT 50
"""
