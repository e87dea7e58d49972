"""DuckDB reference queries for the shared views of the standard datasets."""

from __future__ import annotations

from collections.abc import Iterable

from modelyard.jobs.datasets import MEASURES, SAMPLES, URL_FEATURES


def all_finite(*names: str) -> str:
    return " AND ".join(f"isfinite({name})" for name in names)


def trains(key: str) -> str:
    return f"(md5('42:' || {key}) < 'cccccccd')"


def side(key: str) -> str:
    return f"CASE WHEN {trains(key)} THEN 'train' ELSE 'test' END AS side"


def double_array(expressions: Iterable[str]) -> str:
    return f"[{', '.join(expressions)}]::DOUBLE[]"


def string_index_query(column: str, source: str) -> str:
    """Build a subquery that indexes distinct values as `number`, by descending frequency and then code point order."""
    return f"""(
        SELECT {column}::VARCHAR AS value, row_number() OVER (ORDER BY count(*) DESC, {column}::VARCHAR) - 1 AS number
        FROM {source} WHERE {column} IS NOT NULL GROUP BY {column}
    )"""


def least_squares(target: str, feature1: str, feature2: str, source: str) -> str:
    """Build a subquery for the `intercept`, `weight1` and `weight2` of a least-squares fit on two features."""
    return f"""(
        SELECT (s1y * s22 - s2y * s12) / (s11 * s22 - s12 * s12) AS weight1,
               (s2y * s11 - s1y * s12) / (s11 * s22 - s12 * s12) AS weight2,
               mean_y - weight1 * mean1 - weight2 * mean2 AS intercept
        FROM (
            SELECT var_pop({feature1}) AS s11, var_pop({feature2}) AS s22, covar_pop({feature1}, {feature2}) AS s12,
                   covar_pop({feature1}, {target}) AS s1y, covar_pop({feature2}, {target}) AS s2y,
                   avg({feature1}) AS mean1, avg({feature2}) AS mean2, avg({target}) AS mean_y
            FROM {source}
        )
    )"""


FINITE_COLLISIONS = f"(SELECT * FROM collisions WHERE {all_finite(*MEASURES)})"
LABELLED_COLLISIONS = f"(SELECT * FROM {FINITE_COLLISIONS} WHERE label IN (0, 1))"

COMPLETE_SEGMENTS = f"""(
    SELECT segment_id, y, {double_array(SAMPLES)} AS samples FROM eeg_segments WHERE list_count(samples) = {len(SAMPLES)}
)"""

DISTINCT_REVIEWS = "(SELECT DISTINCT * FROM drug_reviews)"
REVIEW_TOKENS = rf"""(
    SELECT *, regexp_extract_all(lower(coalesce(review, '')), '[\p{{L}}\p{{Nd}}]+') AS tokens FROM {DISTINCT_REVIEWS}
)"""

WORD_COUNTS = """(
    SELECT abstract_id, word_id, sum(occurrences)::BIGINT AS uses FROM abstract_words WHERE occurrences > 0 GROUP BY ALL
)"""

VALID_URL_LINES = rf"""(
    WITH pieces AS (SELECT line_id, day_no, regexp_extract_all(line, '[^ ]+') AS words FROM url_lines),
    parsed AS (
        SELECT *, [try_cast(split_part(pair, ':', 1) AS BIGINT) FOR pair IN words[2:]] AS indexes,
                  [try_cast(split_part(pair, ':', 2) AS DOUBLE) FOR pair IN words[2:]] AS amounts
        FROM pieces
        WHERE words[1] IN ('+1', '1', '-1')
          AND len([1 FOR pair IN words[2:] IF NOT regexp_full_match(pair, '\d+:[-+.\deE]+')]) = 0
    )
    SELECT line_id, day_no, (words[1] != '-1')::DOUBLE AS label,
           [(indexes[i] - 1)::INTEGER FOR i IN range(1, len(indexes) + 1) IF amounts[i] != 0] AS slots,
           [amount FOR amount IN amounts IF amount != 0] AS slot_values
    FROM parsed
    WHERE len(indexes) = len([
        1 FOR i IN range(1, len(indexes) + 1)
        IF isfinite(amounts[i]) AND indexes[i] <= {URL_FEATURES} AND indexes[i] > coalesce(indexes[i - 1], 0)
    ])
)"""

VALID_REVIEW_RECORDS = r"""(
    WITH files AS (SELECT *, regexp_extract_all(body, '(?:"[^"]*"|[^"\n])+')[2:] AS records FROM review_files),
    records AS (
        SELECT file_id, arrived_at, generate_subscripts(records, 1) AS record_no,
               regexp_extract_all(chr(9) || unnest(records), '\t((?:"[^"]*"|[^"\t])*)', 1) AS written
        FROM files
    ),
    unquoted AS (
        SELECT *, [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '') FOR field IN written] AS f
        FROM records WHERE len(written) = 7
    )
    SELECT file_id, try_cast(f[1] AS BIGINT) AS review_id, f[2] AS drug_name, f[3] AS condition_name, f[4] AS review,
           try_cast(f[5] AS DOUBLE) AS rating, f[6] AS review_date, try_cast(f[7] AS INTEGER) AS useful_count,
           arrived_at, record_no
    FROM unquoted
    WHERE regexp_full_match(f[1], '[-+]?\d+')
      AND (f[5] IS NULL OR isfinite(rating))
      AND (f[7] IS NULL OR regexp_full_match(f[7], '[-+]?\d+'))
)"""

CLASSIFIED_EXAMPLES = f"""(
    SELECT * FROM scored_examples WHERE problem IN ('binary', 'multiclass') AND {all_finite("label", "prediction")}
)"""
