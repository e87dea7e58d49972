"""Jobs that profile previous experiment runs from their Spark event logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from modelyard.jobs.datasets import table
from modelyard.jobs.running import resolve_output_dir
from modelyard.operators import execution_metrics, run_costs
from modelyard.operators.execution_metrics import (
    LEVELS,
    STAGE_ATTEMPT,
    check_level,
    build_metrics_table,
    build_phase_table,
)
from modelyard.plans.experiment import FIT, MEASURED_PHASES
from modelyard.runtime import files
from modelyard.runtime.frames import union_by_name
from modelyard.runtime.scratch import store
from modelyard.sources.delimited import write_delimited
from modelyard.sources.event_log import parse_events, read_event_logs


def _load_run_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "run_logs", spread=True)


def _export_metrics(
    metrics_df: DataFrame, level: str, output_dir: str | None
) -> DataFrame:
    """Write the metrics as CSV to `<output_dir>/<level>_metrics` and return a DataFrame that reads them back."""
    return write_delimited(
        metrics_df,
        files.join(
            resolve_output_dir(metrics_df.sparkSession, output_dir), f"{level}_metrics"
        ),
    )


def task_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export one row per task attempt, with its time, memory, input, output and shuffle metrics."""
    return _export_metrics(
        build_metrics_table(_load_run_logs(spark, data_dir), "task"), "task", output_dir
    )


def stage_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export one row per completed stage attempt, with its aggregated task metrics."""
    return _export_metrics(
        build_metrics_table(_load_run_logs(spark, data_dir), "stage"),
        "stage",
        output_dir,
    )


def log_folder_metrics(
    spark: SparkSession,
    log_dir: str,
    output_dir: str | None = None,
    level: str = "task",
) -> DataFrame:
    """Export task or stage metrics directly from an event log directory such as `spark.eventLog.dir`."""
    check_level(level)
    return _export_metrics(
        build_metrics_table(read_event_logs(spark, log_dir), level), level, output_dir
    )


def scoped_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    levels: Sequence[str] = LEVELS,
) -> DataFrame:
    """Export metrics at each of `levels` for the fit and score phases only, and return timings per event log line."""
    levels = [check_level(level) for level in levels]
    events_df = execution_metrics.filter_by_phases(
        store(parse_events(_load_run_logs(spark, data_dir)), "events"), MEASURED_PHASES
    )
    metrics_by_level = {
        level: _export_metrics(build_phase_table(events_df, level), level, output_dir)
        for level in levels
    }
    return union_by_name(
        _times_by_line(events_df, level, metrics_df)
        for level, metrics_df in metrics_by_level.items()
    )


def _times_by_line(
    events_df: DataFrame, level: str, metrics_df: DataFrame
) -> DataFrame:
    lines_df = metrics_df
    if level == "stage":
        totals_df = metrics_df.select(*STAGE_ATTEMPT, "executor_run_time")
        completions_df = execution_metrics.get_stage_completions(events_df).selectExpr(
            "*", "bigint(null) AS task_id"
        )
        lines_df = completions_df.join(totals_df, list(STAGE_ATTEMPT), "left")
    return lines_df.selectExpr(
        *(
            "app_id",
            "line_no",
            f"'{level}' AS metrics_level",
            "stage_id",
            "stage_attempt_id",
            "task_id",
            "duration_ms",
        ),
        "coalesce(executor_run_time, 0) AS run_ms",
    )


def phase_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the execution cost of each run by phase, including work lost to failed tasks."""
    return execution_metrics.compute_phase_costs(_load_run_logs(spark, data_dir))


def task_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's p50, p95 and p99 task durations to identify skew and stragglers."""
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    return execution_metrics.compute_duration_quantiles(
        _load_run_logs(spark, data_dir), quantiles
    )


def executor_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-executor usage for each run, to distinguish a slow or failing node from a slow model."""
    return execution_metrics.compute_executor_usage(_load_run_logs(spark, data_dir))


def stage_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure task skew within each stage to identify where adding executors would not help."""
    return execution_metrics.compute_stage_skew(_load_run_logs(spark, data_dir))


def configuration_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare total time, fit time and workload by run name and executor count."""
    return run_costs.compute_configuration_costs(_load_run_logs(spark, data_dir), FIT)


def task_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time each run spent at each task concurrency level, including idle, during fitting and scoring."""
    return run_costs.compute_task_concurrency(
        _load_run_logs(spark, data_dir), MEASURED_PHASES
    )
