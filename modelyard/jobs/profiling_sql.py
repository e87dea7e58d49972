"""DuckDB SQL for the results of the profiling jobs."""

from modelyard.sources.event_log import MEASURE_PATHS


def _json_field(*path: str, data_type: str = "BIGINT") -> str:
    return f"try_cast(event ->> '/{'/'.join(path)}' AS {data_type})"


def _text(*path: str) -> str:
    return _json_field(*path, data_type="VARCHAR")


def _events_of_type(event_type: str) -> str:
    return f"""(
        SELECT * FROM (SELECT DISTINCT app_id, line_no, try_cast(line AS JSON) AS event FROM run_logs)
        WHERE (event ->> 'Event') = '{event_type}'
    )"""


def total(measure: str, name: str = "") -> str:
    return f"coalesce({'max' if measure.startswith('peak') else 'sum'}({measure}), 0)::BIGINT AS {name or measure}"


TASK_ATTEMPTS = f"""
SELECT app_id, line_no, {_json_field("Stage ID")} AS stage_id, {_json_field("Stage Attempt ID")}::INTEGER AS stage_attempt_id,
       {_json_field("Task Info", "Task ID")} AS task_id, {_json_field("Task Info", "Index")}::INTEGER AS task_index,
       {_json_field("Task Info", "Attempt")}::INTEGER AS attempt, {_text("Task Info", "Executor ID")} AS executor_id,
       {_text("Task Info", "Host")} AS host, {_text("Task Info", "Locality")} AS locality,
       {_text("Task Info", "Speculative")}::BOOLEAN AS speculative, {_text("Task End Reason", "Reason")} AS end_reason,
       {_json_field("Task Info", "Launch Time")} AS launch_time, {_json_field("Task Info", "Finish Time")} AS finish_time,
       finish_time - launch_time AS duration_ms,
       {", ".join(f"{_json_field(*path)} AS {name}" for name, path in MEASURE_PATHS.items())}
FROM {_events_of_type("SparkListenerTaskEnd")}
"""

STAGE_COMPLETIONS = f"""
SELECT app_id, line_no, {_json_field("Stage Info", "Stage ID")} AS stage_id,
       {_json_field("Stage Info", "Stage Attempt ID")}::INTEGER AS stage_attempt_id,
       {_text("Stage Info", "Stage Name")} AS stage_name,
       {_json_field("Stage Info", "Number of Tasks")}::INTEGER AS number_of_tasks,
       {_json_field("Stage Info", "Submission Time")} AS submission_time,
       {_json_field("Stage Info", "Completion Time")} AS completion_time, completion_time - submission_time AS duration_ms,
       {_text("Stage Info", "Failure Reason")} IS NOT NULL AS failed
FROM {_events_of_type("SparkListenerStageCompleted")}
"""

_JOB_STAGES = f"""
SELECT app_id, line_no, {_text("Properties", "spark.jobGroup.id")} AS phase,
       unnest((event -> 'Stage IDs')::BIGINT[]) AS stage_id
FROM {_events_of_type("SparkListenerJobStart")}
"""

STAGE_ATTEMPTS = f"""
WITH stages AS (
    SELECT * EXCLUDE (line_no) FROM ({STAGE_COMPLETIONS}) WHERE stage_id IS NOT NULL AND stage_attempt_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY app_id, stage_id, stage_attempt_id)
)
SELECT stages.*, count(line_no) AS task_attempts, {", ".join(map(total, MEASURE_PATHS))}
FROM stages LEFT JOIN ({TASK_ATTEMPTS}) USING (app_id, stage_id, stage_attempt_id) GROUP BY ALL
"""

FIT_AND_SCORE_LINES = f"""
WITH tasks AS ({TASK_ATTEMPTS}), stages AS ({STAGE_COMPLETIONS}),
lines AS (
    SELECT app_id, line_no, 'task' AS metrics_level, stage_id, stage_attempt_id, task_id, duration_ms,
           coalesce(executor_run_time, 0) AS run_ms
    FROM tasks
    UNION ALL
    SELECT app_id, stages.line_no, 'stage', stage_id, stage_attempt_id, NULL, stages.duration_ms,
           {total("executor_run_time")}
    FROM stages LEFT JOIN tasks USING (app_id, stage_id, stage_attempt_id) GROUP BY ALL
)
SELECT * FROM lines SEMI JOIN (SELECT * FROM ({_JOB_STAGES}) WHERE phase IN ('fit', 'score')) USING (app_id, stage_id)
"""

PHASE_COSTS = f"""
WITH phases AS (SELECT app_id, stage_id, first(phase ORDER BY line_no) AS listed FROM ({_JOB_STAGES}) GROUP BY ALL),
tasks AS (SELECT *, end_reason IS DISTINCT FROM 'Success' AS lost FROM ({TASK_ATTEMPTS}))
SELECT app_id, coalesce(listed, '(none)') AS phase, count(*) AS task_attempts,
       {total("executor_run_time", "run_ms")}, {total("executor_cpu_time", "cpu_ns")},
       {total("jvm_gc_time", "gc_ms")}, {total("shuffle_bytes_written", "shuffle_bytes")},
       {total("disk_bytes_spilled", "spill_bytes")}, count(*) FILTER (lost) AS lost_attempts,
       {total("if(lost, duration_ms, 0)", "lost_ms")}
FROM tasks LEFT JOIN phases USING (app_id, stage_id) GROUP BY ALL
"""

EXECUTOR_USAGE = f"""
SELECT app_id, executor_id, host, count(*) AS task_attempts, count(*) FILTER (lost) AS lost_attempts,
       {total("duration_ms", "busy_ms")}, {total("if(lost, duration_ms, 0)", "lost_ms")},
       sum(executor_cpu_time) / 1e6 / nullif(sum(executor_run_time), 0) AS cpu_share,
       sum(jvm_gc_time) / nullif(sum(executor_run_time), 0) AS gc_share
FROM (SELECT *, end_reason IS DISTINCT FROM 'Success' AS lost FROM ({TASK_ATTEMPTS})) GROUP BY ALL
"""

STAGE_SKEW = f"""
SELECT app_id, stage_id, stage_attempt_id, count(*) AS tasks, max(executor_run_time) AS max_run_ms,
       max(executor_run_time) / nullif(avg(executor_run_time), 0) AS time_skew,
       max(records) / nullif(avg(records), 0) AS record_skew
FROM (SELECT *, coalesce(records_read, 0) + coalesce(total_records_read, 0) AS records FROM ({TASK_ATTEMPTS}))
WHERE end_reason = 'Success' AND stage_id IS NOT NULL AND stage_attempt_id IS NOT NULL GROUP BY ALL
"""


def _tasks_in_job_groups(job_groups: str) -> str:
    return f"""(
        FROM ({TASK_ATTEMPTS}) SEMI JOIN (
            SELECT app_id, unnest({_json_field("Stage IDs", data_type="BIGINT[]")}) AS stage_id
            FROM {_events_of_type("SparkListenerJobStart")} WHERE {_text("Properties", "spark.jobGroup.id")} IN ({job_groups})
        ) USING (app_id, stage_id)
    )"""


def _latest_event(event_type: str, columns: str) -> str:
    return f"(SELECT app_id, {columns} FROM {_events_of_type(event_type)} QUALIFY line_no = max(line_no) OVER (PARTITION BY app_id))"


_INSTANCES = _text("Spark Properties", "spark.executor.instances")

CONFIGURATION_COSTS = f"""
WITH runs AS (
    SELECT coalesce(app_name, '(none)') AS app_name, ended - began AS wall, fit, coalesce(busy, 0) AS busy,
           CASE WHEN regexp_full_match(instances, '[0-9]{{1,9}}') THEN instances::INTEGER ELSE 0 END AS executors
    FROM {_latest_event("SparkListenerApplicationStart", f"{_text('App Name')} AS app_name, {_json_field('Timestamp')} AS began")}
    LEFT JOIN {_latest_event("SparkListenerApplicationEnd", f"{_json_field('Timestamp')} AS ended")} USING (app_id)
    LEFT JOIN {_latest_event("SparkListenerEnvironmentUpdate", f"{_INSTANCES} AS instances")} USING (app_id)
    LEFT JOIN (SELECT app_id, sum(executor_run_time) AS busy FROM ({TASK_ATTEMPTS}) GROUP BY app_id) USING (app_id)
    LEFT JOIN (
        SELECT app_id, max(finish_time) - min(launch_time) AS fit FROM {_tasks_in_job_groups("'fit'")} GROUP BY app_id
    ) USING (app_id)
)
SELECT app_name, executors, count(*) AS runs, count(wall) AS finished_runs, median(wall)::DOUBLE AS median_wall_ms,
       (median(fit) FILTER (wall IS NOT NULL))::DOUBLE AS median_fit_ms,
       avg(busy) FILTER (wall IS NOT NULL) AS mean_work_ms
FROM runs GROUP BY app_name, executors
"""

TASK_CONCURRENCY = f"""
WITH changes AS (
    SELECT app_id, unnest([launch_time, finish_time]) AS moment, unnest([1, -1]) AS step
    FROM {_tasks_in_job_groups("'fit', 'score'")} WHERE finish_time > launch_time
), levels AS (
    SELECT app_id, (sum(sum(step)) OVER so_far)::BIGINT AS running_tasks, lead(moment) OVER so_far - moment AS lasted
    FROM changes GROUP BY app_id, moment WINDOW so_far AS (PARTITION BY app_id ORDER BY moment)
)
SELECT app_id, running_tasks, sum(lasted)::BIGINT AS duration_ms,
       sum(lasted) / sum(sum(lasted)) OVER (PARTITION BY app_id) AS share
FROM levels WHERE lasted > 0 GROUP BY app_id, running_tasks
"""
