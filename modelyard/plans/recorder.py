"""Record a Spark event log for part of a running application."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.errors import ExperimentError
from modelyard.operators.execution_metrics import filter_by_phases
from modelyard.runtime import files
from modelyard.runtime.scratch import new_scratch_path, store
from modelyard.runtime.session import job_property
from modelyard.sources.event_log import (
    PHASE_PROPERTY,
    RUN_PROPERTY,
    STAGE_COMPLETED,
    parse_events,
)

_DRAIN_TIMEOUT_MS = 300_000
_QUEUE_CAPACITY_HINT = "raise spark.scheduler.listenerbus.eventqueue.capacity"


@dataclass(frozen=True)
class RecordedEventLog:
    """An event log in the shared folder, readable once its `record_events` block has exited."""

    spark: SparkSession
    folder: str
    run_id: str

    def events(self, phases: Sequence[str]) -> DataFrame:
        """Return the recording thread's task and stage events for `phases`, excluding other jobs in the session.

        Raises `ExperimentError` if any of these events are missing from the log.
        """
        log_df = self.spark.read.text(self.folder).select(
            F.lit(self.spark.sparkContext.applicationId).alias("app_id"),
            (F.monotonically_increasing_id() + 1).alias("line_no"),
            F.col("value").alias("line"),
        )
        events_df = filter_by_phases(
            store(parse_events(log_df, phase_property=PHASE_PROPERTY), "events"),
            phases,
            self.run_id,
        )
        _require_complete_log(events_df)
        return events_df


def _require_complete_log(events_df: DataFrame) -> None:
    """Check that every stage has a completion event and that successful stages have a success event per task."""
    stages_df = events_df.groupBy("stage_id").agg(
        F.expr(f"bool_or(event = '{STAGE_COMPLETED}') AS ended"),
        F.expr("max(if(failure_reason IS NULL, number_of_tasks, 0)) AS tasks"),
        F.expr("count_if(end_reason = 'Success') AS successes"),
    )
    if incomplete_stage := stages_df.filter("NOT ended OR successes < tasks").first():
        raise ExperimentError(
            f"the profile lacks events of stage {incomplete_stage.stage_id}; {_QUEUE_CAPACITY_HINT}"
        )


@contextmanager
def record_events(spark: SparkSession) -> Iterator[RecordedEventLog]:
    """Record Spark events for the duration of the block.

    `spark.eventLog.enabled` cannot be turned on in a running session, and its log covers the whole application.
    This attaches a separate `EventLoggingListener` instead, which requires neither configuration nor the web UI.
    Raises `ExperimentError` on exit if the listener queue dropped any events.
    """
    sc = spark.sparkContext
    jvm, scala_sc = sc._jvm, sc._jsc.sc()
    event_log = RecordedEventLog(
        spark, new_scratch_path(spark, "event-log"), uuid.uuid4().hex
    )
    log_conf = (
        scala_sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = getattr(jvm, "org.apache.spark.scheduler.EventLoggingListener")(
        sc.applicationId,
        getattr(jvm, "scala.Option").empty(),
        files.make_folder(spark, event_log.folder),
        log_conf,
        scala_sc.hadoopConfiguration(),
    )
    dropped_counter = (
        scala_sc.listenerBus()
        .metrics()
        .metricRegistry()
        .counter("queue.shared.numDroppedEvents")
    )
    dropped_before = dropped_counter.getCount()
    listener.start()
    scala_sc.addSparkListener(listener)
    try:
        with job_property(spark, RUN_PROPERTY, event_log.run_id):
            yield event_log
        # Drain the listener bus: events are delivered asynchronously and can arrive after their job returns.
        scala_sc.listenerBus().waitUntilEmpty(_DRAIN_TIMEOUT_MS)
        if num_dropped := dropped_counter.getCount() - dropped_before:
            raise ExperimentError(
                f"the profile lacks {num_dropped} events that overflowed their queue; {_QUEUE_CAPACITY_HINT}"
            )
    finally:
        scala_sc.removeSparkListener(listener)
        listener.stop()
