"""DuckDB SQL for the final output tables of the streaming jobs."""

from modelyard.jobs.datasets_sql import CLASSIFIED_EXAMPLES, VALID_REVIEW_RECORDS
from modelyard.jobs.profiling_sql import STAGE_COMPLETIONS, TASK_ATTEMPTS, total

DAILY_ACCURACY = f"""
SELECT model_id, scored_at::DATE AS scored_on, count(*) AS examples, count(*) FILTER (label = prediction) AS correct,
       correct / examples AS accuracy
FROM {CLASSIFIED_EXAMPLES} GROUP BY model_id, scored_on
"""

LATEST_REVIEWS = f"""
SELECT review_id, file_id, drug_name, condition_name, review, rating, review_date, useful_count
FROM {VALID_REVIEW_RECORDS}
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY arrived_at DESC, file_id DESC, record_no DESC) = 1
"""

STAGE_PROGRESS = f"""
WITH lines AS (SELECT *, true AS is_task FROM ({TASK_ATTEMPTS}) UNION ALL BY NAME {STAGE_COMPLETIONS})
SELECT app_id, stage_id, stage_attempt_id, bool_or(is_task IS NULL) AS completed, count(is_task) AS task_attempts,
       count(is_task) FILTER (end_reason IS DISTINCT FROM 'Success') AS lost_attempts,
       {total("executor_run_time", "run_ms")}, {total("shuffle_bytes_written", "shuffle_bytes")},
       {total("peak_execution_memory", "peak_bytes")}
FROM lines WHERE stage_id IS NOT NULL AND stage_attempt_id IS NOT NULL GROUP BY ALL
"""
