"""Whole runs compared, from their event logs: by how they were configured, and by how parallel they really were."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelyard.operators.execution_metrics import filter_by_phases
from modelyard.operators.ordering import compute_medians, with_running_totals
from modelyard.runtime.frames import union_by_name
from modelyard.runtime.scratch import store
from modelyard.sources.event_log import (
    APP_END,
    APP_START,
    ENVIRONMENT,
    JOB_START,
    TASK_END,
    parse_events,
)

NO_NAME = "(none)"

_TASK_TIMING_COLUMNS = ["stage_id", "stage_ids", "phase", "launch_time", "finish_time"]


def compute_configuration_costs(log: DataFrame, fit_phase: str) -> DataFrame:
    """Per application name and number of executors: the runs, and the usual times and work of the finished ones.

    The fit time reaches from the first launch to the last finish among the tasks of `fit_phase`. Work is the run time
    of all tasks, failed ones included. A run that does not state its executors as a plain number has 0.
    """
    needed = [
        *_TASK_TIMING_COLUMNS,
        "executor_run_time",
        "app_name",
        "timestamp",
        "executor_instances",
    ]
    events = store(
        parse_events(
            log, [APP_START, APP_END, ENVIRONMENT, JOB_START, TASK_END], needed
        ),
        "events",
    )
    fitting = filter_by_phases(
        events.filter(F.col("event").isin(JOB_START, TASK_END)), [fit_phase]
    )

    def last(value: str, kind: str) -> str:
        return f"max_by({value}, line_no) FILTER (WHERE event = '{kind}')"

    instances = rf"try_cast(regexp_extract({last('executor_instances', ENVIRONMENT)}, r'\A([0-9]{{1,9}})\z') AS int)"
    figures = {
        "app_name": last(f"coalesce(app_name, '{NO_NAME}')", APP_START),
        "executors": f"coalesce({instances}, 0)",
        "wall": f"{last('timestamp', APP_END)} - {last('timestamp', APP_START)}",
        "fit": "max(fit_end) - min(fit_start)",
        "work": f"coalesce(sum(executor_run_time) FILTER (WHERE event = '{TASK_END}'), 0)",
    }
    marked = union_by_name(
        [
            events,
            fitting.selectExpr(
                "app_id", "launch_time AS fit_start", "finish_time AS fit_end"
            ),
        ]
    )
    runs = marked.groupBy("app_id").agg(
        *(F.expr(sql).alias(name) for name, sql in figures.items())
    )
    runs = store(runs.filter("app_name IS NOT NULL"), "runs")
    keys = ["app_name", "executors"]

    times = runs.filter("wall IS NOT NULL").unpivot(keys, ["wall", "fit"], "kind", "ms")
    return (
        union_by_name([runs, compute_medians(times, [*keys, "kind"], "ms")])
        .groupBy(*keys)
        .agg(
            F.expr("count(app_id) AS runs"),
            F.expr("count(wall) AS finished_runs"),
            *(
                F.expr(
                    f"max(median) FILTER (WHERE kind = '{kind}') AS median_{kind}_ms"
                )
                for kind in ("wall", "fit")
            ),
            F.expr("avg(work) FILTER (WHERE wall IS NOT NULL) AS mean_work_ms"),
        )
    )


def compute_task_concurrency(log: DataFrame, phases: Sequence[str]) -> DataFrame:
    """Per application and number of `running_tasks` of `phases`: how long that many ran at once, also as a `share`.

    The time counted reaches from the first launch to the last finish, so it includes the gaps with no task.
    """
    events = store(
        parse_events(log, [JOB_START, TASK_END], _TASK_TIMING_COLUMNS), "events"
    )
    tasks = filter_by_phases(events, phases).filter("finish_time > launch_time")
    ends = tasks.selectExpr(
        "app_id", "stack(2, launch_time, 1L, finish_time, -1L) AS (at, change)"
    )
    changes = ends.groupBy("app_id", "at").agg(F.sum("change").alias("change"))
    levels = with_running_totals(
        changes, ["app_id"], [F.col("at")], {"level": "change"}
    )
    # A level lasts from each moment that enters it to the next that leaves it, so no moment needs its neighbour.
    moments = levels.selectExpr(
        "app_id",
        "at",
        "stack(2, level, -1, level - change, 1) AS (running_tasks, sign)",
    )
    # The first moment leaves level 0 without having entered it, and the last enters it for good.
    duration = "bigint(sum(sign * CAST(at AS decimal(20)))) + if(running_tasks = 0, max(at) - min(at), 0)"
    durations = moments.groupBy("app_id", "running_tasks").agg(
        F.expr(duration).alias("duration_ms")
    )
    span = F.sum("duration_ms").over(Window.partitionBy("app_id"))
    return durations.filter("duration_ms > 0").withColumn(
        "share", F.col("duration_ms") / span
    )
