"""DuckDB reference queries for the ingestion and export jobs, written against their source tables."""

from modelyard.jobs.datasets import MEASURES, URL_FEATURES
from modelyard.jobs.datasets_sql import (
    LABELLED_COLLISIONS,
    VALID_URL_LINES,
    WORD_COUNTS,
    double_array,
)

SPARSE_URL_ROWS = f"SELECT line_id, label, {URL_FEATURES} AS width, slots, slot_values FROM {VALID_URL_LINES}"

ALL_REVIEWS = "SELECT * FROM drug_reviews"

LINES_PER_DAY = """
SELECT day_no, count(*) AS line_count, sum(length(line))::BIGINT AS char_count FROM url_lines GROUP BY day_no
"""

ROWS_PER_ABSTRACT = """
SELECT abstract_id, count(*) AS row_count, count(DISTINCT word_id) AS distinct_words,
       count(*) - count(occurrences) AS null_counts, coalesce(sum(occurrences), 0)::BIGINT AS total
FROM abstract_words GROUP BY abstract_id
"""

ABSTRACT_WORD_LISTS = f"""
SELECT abstract_id, list(word ORDER BY word_id) AS words, list(uses ORDER BY word_id) AS word_counts,
       sum(uses)::BIGINT AS total
FROM {WORD_COUNTS} JOIN vocabulary USING (word_id) GROUP BY abstract_id
"""

EXPORTED_PAIRS = f"""
WITH pairs AS (
    SELECT label, unnest(range(1, {len(MEASURES) + 1}))::INTEGER AS feature_index, unnest({double_array(MEASURES)}) AS amount
    FROM {LABELLED_COLLISIONS}
)
SELECT label, feature_index, count(*) AS pair_count, min(amount) AS smallest, max(amount) AS largest,
       sum(abs(amount)) AS abs_total
FROM pairs WHERE amount != 0 GROUP BY ALL
"""
