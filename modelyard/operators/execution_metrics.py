"""Task and stage execution metrics from the event logs of any number of Spark applications.

Functions that take `events_df` expect all columns from `parse_events`. Those that take `log_df` parse only the
fields they need. `label_cols` are extra columns, constant within a stage, that appear first in the output.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from modelyard.operators.lookup import SkewAwareLookup
from modelyard.sources.event_log import (
    JOB_START,
    MEASURES,
    STAGE_COMPLETED,
    TASK_END,
    parse_events,
)

LEVELS = ("task", "stage")
STAGE_ATTEMPT = ("app_id", "stage_id", "stage_attempt_id")
NO_PHASE = "(none)"

_IS_TASK = f"event = '{TASK_END}'"
_IS_STAGE = f"event = '{STAGE_COMPLETED}'"
_IS_JOB = f"event = '{JOB_START}'"
_IS_FAILED_TASK = f"{_IS_TASK} AND NOT end_reason <=> 'Success'"
_TASK_DURATION = "finish_time - launch_time"
_FAILED_TASK_TIME = f"if({_IS_FAILED_TASK}, {_TASK_DURATION}, 0)"

_TASK_FIELDS = (
    "stage_id",
    "stage_attempt_id",
    "task_id",
    "task_index",
    "attempt",
    "executor_id",
    "host",
    "locality",
    "speculative",
    "end_reason",
    "launch_time",
    "finish_time",
)
_STAGE_FIELDS = ("stage_name", "number_of_tasks", "submission_time", "completion_time")


def _total(measure: str, name: str | None = None) -> Column:
    agg_func = "max" if measure == "peak_execution_memory" else "sum"
    return F.expr(f"coalesce({agg_func}({measure}), 0) AS {name or measure}")


def build_task_table(events_df: DataFrame, label_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per task attempt, including failed attempts, with all metrics in Spark's native units."""
    duration_sql = f"{_TASK_DURATION} AS duration_ms"
    return events_df.filter(_IS_TASK).selectExpr(
        *label_cols, "app_id", "line_no", *_TASK_FIELDS, duration_sql, *MEASURES
    )


def get_stage_completions(events_df: DataFrame) -> DataFrame:
    """Return one row per stage completion event, with the attempt's `duration_ms`."""
    duration_sql = "completion_time - submission_time AS duration_ms"
    return events_df.filter(_IS_STAGE).selectExpr(
        *STAGE_ATTEMPT, "line_no", duration_sql
    )


def build_stage_table(
    events_df: DataFrame, label_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per completed stage attempt. Task metrics are summed, except peak memory, which uses the max."""
    stage_info_sql = f"struct({', '.join(_STAGE_FIELDS)}, failure_reason)"
    return (
        events_df.dropna(subset=list(STAGE_ATTEMPT))
        .groupBy(*label_cols, *STAGE_ATTEMPT)
        .agg(
            F.expr(
                f"max_by({stage_info_sql}, line_no) FILTER (WHERE {_IS_STAGE}) AS stage"
            ),
            F.expr(f"count_if({_IS_TASK}) AS task_attempts"),
            *map(_total, MEASURES),
        )
        .filter("stage IS NOT NULL")
        .selectExpr(
            *label_cols,
            *STAGE_ATTEMPT,
            *(f"stage.{name}" for name in _STAGE_FIELDS),
            "stage.completion_time - stage.submission_time AS duration_ms",
            "stage.failure_reason IS NOT NULL AS failed",
            "task_attempts",
            *MEASURES,
        )
    )


def check_level(level: str) -> str:
    if level not in LEVELS:
        raise ValueError(f"unknown level {level!r}; use one of {', '.join(LEVELS)}")
    return level


def build_metrics_table(log_df: DataFrame, level: str) -> DataFrame:
    """Build the task-level or stage-level metrics table for an entire event log."""
    if check_level(level) == "task":
        return build_task_table(
            parse_events(log_df, [TASK_END], [*_TASK_FIELDS, *MEASURES])
        )
    fields = [
        "stage_id",
        "stage_attempt_id",
        *_STAGE_FIELDS,
        "failure_reason",
        *MEASURES,
    ]
    return build_stage_table(parse_events(log_df, [STAGE_COMPLETED, TASK_END], fields))


def filter_by_phases(
    events_df: DataFrame, phases: Sequence[str], run_id: str | None = None
) -> DataFrame:
    """Return the task and stage events for stages listed by jobs in `phases`, optionally limited to one run.

    Each event is tagged with the `phase` of the first matching job.
    """
    job_filter = F.expr(_IS_JOB) & F.col("phase").isin(*phases)
    if run_id is not None:
        job_filter &= F.col("run_id") == run_id
    first_phase = F.min_by("phase", F.when(job_filter, F.col("line_no")))
    stages_df = _group_by_stage(events_df).agg(
        first_phase.alias("phase"), F.count("*").alias("lines")
    )
    lookup = SkewAwareLookup.build(stages_df, ["app_id", "stage_id"], uses="lines")
    return lookup.attach(
        events_df.filter(f"NOT {_IS_JOB}").drop("phase"), {"phase": "phase"}
    ).filter("phase IS NOT NULL")


def build_phase_table(filtered_df: DataFrame, level: str) -> DataFrame:
    """Build the task or stage table from the output of `filter_by_phases`, with `phase` as the first column."""
    return (
        build_task_table(filtered_df, ["phase"])
        if check_level(level) == "task"
        else build_stage_table(filtered_df, ["phase"])
    )


def _group_by_stage(events_df: DataFrame) -> GroupedData:
    """Group each stage's events with the job start events that reference it, avoiding a join."""
    stage_id = F.explode(
        F.expr(f"if({_IS_JOB}, array_compact(stage_ids), array(stage_id))")
    )
    return events_df.withColumn("stage_id", stage_id).groupBy("app_id", "stage_id")


def compute_phase_costs(log_df: DataFrame) -> DataFrame:
    """Aggregate time, shuffle, spill and failures by application and phase, attributing stages to their first job."""
    metrics = {
        "run_ms": "executor_run_time",
        "cpu_ns": "executor_cpu_time",
        "gc_ms": "jvm_gc_time",
        "shuffle_bytes": "shuffle_bytes_written",
        "spill_bytes": "disk_bytes_spilled",
    }
    fields = [
        "stage_id",
        "stage_ids",
        "phase",
        "end_reason",
        "launch_time",
        "finish_time",
        *metrics.values(),
    ]
    stages_df = _group_by_stage(
        parse_events(log_df, [JOB_START, TASK_END], fields)
    ).agg(
        F.expr(
            f"coalesce(min_by(phase, line_no) FILTER (WHERE {_IS_JOB}), '{NO_PHASE}') AS phase"
        ),
        F.expr(f"count_if({_IS_TASK}) AS task_attempts"),
        *(_total(metric, name) for name, metric in metrics.items()),
        F.expr(f"count_if({_IS_FAILED_TASK}) AS lost_attempts"),
        _total(_FAILED_TASK_TIME, "lost_ms"),
    )
    metric_cols = ["task_attempts", *metrics, "lost_attempts", "lost_ms"]
    return (
        stages_df.filter("task_attempts > 0")
        .groupBy("app_id", "phase")
        .agg(*map(_total, metric_cols))
    )


def compute_duration_quantiles(
    log_df: DataFrame, quantiles: Mapping[str, float], relative_error: float = 0.001
) -> DataFrame:
    """Compute the count, max duration and named approximate duration quantiles of successful tasks per application."""
    tasks_df = parse_events(
        log_df, [TASK_END], ["end_reason", "launch_time", "finish_time"]
    ).filter("end_reason = 'Success'")
    approx_quantiles = F.percentile_approx(
        "duration_ms", list(quantiles.values()), int(1 / relative_error)
    )
    return (
        tasks_df.selectExpr("app_id", f"{_TASK_DURATION} AS duration_ms")
        .dropna()
        .groupBy("app_id")
        .agg(
            F.count("*").alias("tasks"),
            F.max("duration_ms").alias("max_ms"),
            *(approx_quantiles[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def compute_executor_usage(log_df: DataFrame) -> DataFrame:
    """Compute attempt counts, total and failed task time, and CPU and GC time ratios per application and executor."""
    fields = ["executor_id", "host", "end_reason", "launch_time", "finish_time"]
    tasks_df = parse_events(
        log_df,
        [TASK_END],
        [*fields, "executor_run_time", "executor_cpu_time", "jvm_gc_time"],
    )
    return tasks_df.groupBy("app_id", "executor_id", "host").agg(
        F.expr("count(*) AS task_attempts"),
        F.expr(f"count_if({_IS_FAILED_TASK}) AS lost_attempts"),
        _total(_TASK_DURATION, "busy_ms"),
        _total(_FAILED_TASK_TIME, "lost_ms"),
        F.expr(
            "try_divide(sum(executor_cpu_time / 1e6), sum(executor_run_time)) AS cpu_share"
        ),
        F.expr("try_divide(sum(jvm_gc_time), sum(executor_run_time)) AS gc_share"),
    )


def compute_stage_skew(log_df: DataFrame) -> DataFrame:
    """Compute max-to-mean ratios of run time and records read over each stage attempt's successful tasks.

    If both ratios are high, the data is skewed. A high `time_skew` alone indicates a straggler with another cause.
    """
    fields = [
        "stage_id",
        "stage_attempt_id",
        "end_reason",
        "executor_run_time",
        "records_read",
        "total_records_read",
    ]
    return (
        parse_events(log_df, [TASK_END], fields)
        .filter("end_reason = 'Success'")
        .dropna(subset=list(STAGE_ATTEMPT))
        .withColumn(
            "records", F.expr("nvl(records_read, 0) + nvl(total_records_read, 0)")
        )
        .groupBy(*STAGE_ATTEMPT)
        .agg(
            F.expr("count(*) AS tasks"),
            F.expr("max(executor_run_time) AS max_run_ms"),
            F.expr(
                "try_divide(max(executor_run_time), avg(executor_run_time)) AS time_skew"
            ),
            F.expr("try_divide(max(records), avg(records)) AS record_skew"),
        )
    )


def compute_stage_progress(log_df: DataFrame) -> DataFrame:
    """Aggregate metrics per stage attempt, including incomplete attempts. `log_df` may be a streaming DataFrame."""
    metrics = {
        "run_ms": "executor_run_time",
        "shuffle_bytes": "shuffle_bytes_written",
        "peak_bytes": "peak_execution_memory",
    }
    fields = ["stage_id", "stage_attempt_id", "end_reason", *metrics.values()]
    return (
        parse_events(log_df, [STAGE_COMPLETED, TASK_END], fields)
        .dropna(subset=list(STAGE_ATTEMPT))
        .groupBy(*STAGE_ATTEMPT)
        .agg(
            F.expr(f"bool_or({_IS_STAGE}) AS completed"),
            F.expr(f"count_if({_IS_TASK}) AS task_attempts"),
            F.expr(f"count_if({_IS_FAILED_TASK}) AS lost_attempts"),
            *(_total(metric, name) for name, metric in metrics.items()),
        )
    )
