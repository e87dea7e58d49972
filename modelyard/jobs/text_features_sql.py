"""DuckDB SQL for the results of the text feature jobs."""

from modelyard.jobs.datasets_sql import REVIEW_TOKENS, WORD_COUNTS
from modelyard.jobs.text_features import STOP_WORDS

REVIEW_WORDS = f"""
WITH kept AS (
    SELECT review_id, len(tokens)::INTEGER AS token_count,
           [token FOR token IN tokens IF token NOT IN {STOP_WORDS}] AS words
    FROM {REVIEW_TOKENS}
)
SELECT *, [pair[1] || ' ' || pair[2] FOR pair IN list_zip(words, words[2:], true)] AS word_pairs FROM kept
"""

NORMALISED_COUNTS = f"""
SELECT abstract_id, word_id, uses / sum(uses) OVER bag AS by_sum, uses / sqrt(sum(uses ** 2) OVER bag) AS by_length,
       uses / max(uses) OVER bag AS by_max
FROM {WORD_COUNTS} WINDOW bag AS (PARTITION BY abstract_id)
"""

TERM_WEIGHTS = f"""
WITH counts AS (SELECT * FROM {WORD_COUNTS} JOIN vocabulary USING (word_id)),
kept AS (
    SELECT word_id, count(*) AS holders FROM counts GROUP BY word_id HAVING holders >= 2
    ORDER BY sum(uses) DESC, word_id LIMIT 10000
)
SELECT abstract_id, word_id, word, uses AS term_count,
       uses * ln(((SELECT count(DISTINCT abstract_id) FROM counts) + 1) / (holders + 1)) AS weight
FROM counts JOIN kept USING (word_id)
"""
