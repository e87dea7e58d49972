"""DuckDB SQL for the results of the workflow jobs."""

from modelyard.jobs.datasets import MEASURES
from modelyard.jobs.datasets_sql import (
    COMPLETE_SEGMENTS,
    DISTINCT_REVIEWS,
    LABELLED_COLLISIONS,
    all_finite,
    least_squares,
    side,
    trains,
)


def _standardised(column: str, fit_condition: str = "true") -> str:
    mean, stddev = (
        f"{agg_func}({column}) FILTER ({fit_condition}) OVER ()"
        for agg_func in ("avg", "stddev_samp")
    )
    return f"coalesce(({column} - {mean}) / nullif({stddev}, 0), 0) AS scaled"


SPLITS_BY_RECORDING = r"""
WITH positions AS (
    SELECT segment_id, regexp_replace(segment_id, '^[^.]*\.', '') AS recording,
           ('0x' || md5('42:' || recording)[:8])::BIGINT / 2 ** 32 AS position
    FROM eeg_segments
)
SELECT segment_id, recording, CASE WHEN position < 0.8 THEN 0 WHEN position < 0.9 THEN 1 ELSE 2 END AS part_no
FROM positions
"""

IN_SAMPLE_RESIDUALS = f"""
SELECT collision_id, m_wwbb,
       regr_intercept(m_wwbb, m_wbb) OVER () + regr_slope(m_wwbb, m_wbb) OVER () * m_wbb AS prediction,
       m_wwbb - prediction AS residual
FROM collisions WHERE {all_finite("m_wbb", "m_wwbb")}
"""

SPLITS_BY_DATE = r"""
WITH dated AS (
    SELECT review_id, if(
        regexp_full_match(review_date, '[A-Za-z]+ \d\d?, \d{4}'), try_strptime(review_date, '%B %d, %Y')::DATE, NULL
    ) AS reviewed_on
    FROM drug_reviews
), days AS (
    SELECT reviewed_on, 5 * sum(count(*)) OVER (ORDER BY reviewed_on) >= 4 * sum(count(*)) OVER () AS reached
    FROM dated WHERE reviewed_on IS NOT NULL GROUP BY reviewed_on
)
SELECT *, CASE
    WHEN reviewed_on IS NULL THEN 'undated'
    WHEN reviewed_on <= (SELECT min(reviewed_on) FROM days WHERE reached) THEN 'train'
    ELSE 'test'
END AS side
FROM dated
"""

REVIEW_CONTEXT = f"""
SELECT review_id, count(*) OVER (PARTITION BY drug_name) AS drug_total,
       avg(rating) OVER (
           PARTITION BY drug_name ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
       ) AS others_mean,
       CASE WHEN useful_count IS NOT NULL
           THEN dense_rank() OVER (PARTITION BY condition_name ORDER BY useful_count DESC NULLS LAST)
       END::INTEGER AS useful_rank
FROM {DISTINCT_REVIEWS} WHERE isfinite(rating)
"""

SIGNAL_FEATURES = f"""
WITH shapes AS (
    SELECT segment_id, {side("segment_id")},
           list_sum([abs(samples[i + 1] - samples[i]) FOR i IN range(1, len(samples))])::BIGINT AS line_length,
           (list_max(samples) - list_min(samples))::BIGINT AS peak_to_peak
    FROM {COMPLETE_SEGMENTS}
)
SELECT *, line_length / nullif(avg(line_length) FILTER (side = 'train') OVER (), 0) AS relative_length FROM shapes
"""

MASS_SCALED_ON_ALL_ROWS = f"""
SELECT collision_id, {side("collision_id")}, {_standardised("m_bb")} FROM collisions WHERE isfinite(m_bb)
"""

MASS_SCALED_ON_TRAINING_ROWS = f"""
SELECT collision_id, {side("collision_id")}, {_standardised("m_bb", trains("collision_id"))}
FROM collisions WHERE isfinite(m_bb)
"""

SPLIT_STATISTICS = f"""
WITH sided AS (
    SELECT {side("collision_id")}, label, {" + ".join(f"abs({name})" for name in MEASURES)} AS magnitude
    FROM {LABELLED_COLLISIONS}
), figures AS (
    SELECT side, count(label) AS row_count, count(*) FILTER (label = 1) AS signal_count,
           coalesce(sum(magnitude), 0) AS abs_total
    FROM (VALUES ('train'), ('test')) AS sides(side) LEFT JOIN sided USING (side) GROUP BY side
)
SELECT unnest(['MEMORY_ONLY', 'MEMORY_AND_DISK', 'DISK_ONLY']) AS storage, *
FROM (SELECT unnest([false, true]) AS lazily, * FROM figures)
"""

CHAINED_PREDICTIONS = f"""
WITH usable AS (
    SELECT *, {trains("collision_id")} AS trains
    FROM collisions WHERE {all_finite("m_bb", "m_jj", "m_jlv", "m_wbb", "m_wwbb")}
), guessed AS (
    SELECT usable.*, intercept + weight1 * m_bb + weight2 * m_jj AS first_guess
    FROM usable, {least_squares("m_wbb", "m_bb", "m_jj", "usable WHERE trains")}
)
SELECT collision_id, m_wwbb, first_guess, intercept + weight1 * first_guess + weight2 * m_jlv AS prediction
FROM guessed, {least_squares("m_wwbb", "first_guess", "m_jlv", "guessed WHERE trains")} WHERE NOT trains
"""

STANDARDISED_PREDICTIONS = f"""
WITH usable AS (SELECT *, {trains("collision_id")} AS trains FROM collisions WHERE {all_finite("m_wbb", "m_wwbb")}),
fit AS (SELECT regr_intercept(m_wwbb, m_wbb) AS intercept, regr_slope(m_wwbb, m_wbb) AS slope FROM usable WHERE trains),
scored AS (SELECT collision_id, intercept + slope * m_wbb AS prediction FROM usable, fit WHERE NOT trains)
SELECT *, {_standardised("prediction")} FROM scored
"""
