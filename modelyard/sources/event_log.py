"""Read and parse Spark JSON event logs into DataFrames.

A *log* has one row per line: `app_id`, `line_no` and `line`. Parsing it produces *events*: typed rows for job
starts, stage completions and task ends, consumed by `modelyard.operators.execution_metrics`.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.functions.expressions import with_pushdown_barrier, quoted
from modelyard.operators.lookup import SkewAwareLookup
from modelyard.sources.tables import SparkReader
from modelyard.streaming.copies import deduplicate_by_sequence

APP_START = "SparkListenerApplicationStart"
APP_END = "SparkListenerApplicationEnd"
ENVIRONMENT = "SparkListenerEnvironmentUpdate"
JOB_START = "SparkListenerJobStart"
STAGE_COMPLETED = "SparkListenerStageCompleted"
TASK_END = "SparkListenerTaskEnd"

JOB_GROUP_PROPERTY = "spark.jobGroup.id"
# Local properties that experiments use to tag their jobs without overwriting the caller's job group.
PHASE_PROPERTY = "modelyard.phase"
RUN_PROPERTY = "modelyard.run"

# Numeric fields under "Task Metrics", keyed by the path of their parent object.
_TASK_METRICS = {
    (): [
        "Executor Deserialize Time",
        "Executor Deserialize CPU Time",
        "Executor Run Time",
        "Executor CPU Time",
        "Peak Execution Memory",
        "Result Size",
        "JVM GC Time",
        "Result Serialization Time",
        "Memory Bytes Spilled",
        "Disk Bytes Spilled",
    ],
    ("Shuffle Read Metrics",): [
        "Remote Blocks Fetched",
        "Local Blocks Fetched",
        "Fetch Wait Time",
        "Remote Bytes Read",
        "Remote Bytes Read To Disk",
        "Local Bytes Read",
        "Total Records Read",
    ],
    ("Shuffle Write Metrics",): [
        "Shuffle Bytes Written",
        "Shuffle Write Time",
        "Shuffle Records Written",
    ],
    ("Input Metrics",): ["Bytes Read", "Records Read"],
    ("Output Metrics",): ["Bytes Written", "Records Written"],
}
MEASURE_PATHS = {
    name.lower().replace(" ", "_"): ("Task Metrics", *parent_path, name)
    for parent_path, names in _TASK_METRICS.items()
    for name in names
}
MEASURES = tuple(MEASURE_PATHS)


class _EventField(NamedTuple):
    """A column's data type and JSON paths. If there are two paths, the first applies to stage completion events.

    If `data_type` is None, the column indicates whether the object exists; one of its fields must also be parsed.
    """

    data_type: str | None
    paths: list[tuple[str, ...]]


_FIELDS = {
    "event": _EventField("string", [("Event",)]),
    "stage_id": _EventField("bigint", [("Stage Info", "Stage ID"), ("Stage ID",)]),
    "stage_attempt_id": _EventField(
        "int", [("Stage Info", "Stage Attempt ID"), ("Stage Attempt ID",)]
    ),
    "stage_ids": _EventField("array<bigint>", [("Stage IDs",)]),
    "phase": _EventField("string", [("Properties", JOB_GROUP_PROPERTY)]),
    "run_id": _EventField("string", [("Properties", RUN_PROPERTY)]),
    "stage_name": _EventField("string", [("Stage Info", "Stage Name")]),
    "number_of_tasks": _EventField("int", [("Stage Info", "Number of Tasks")]),
    "submission_time": _EventField("bigint", [("Stage Info", "Submission Time")]),
    "completion_time": _EventField("bigint", [("Stage Info", "Completion Time")]),
    "failure_reason": _EventField("string", [("Stage Info", "Failure Reason")]),
    "task_id": _EventField("bigint", [("Task Info", "Task ID")]),
    "task_index": _EventField("int", [("Task Info", "Index")]),
    "attempt": _EventField("int", [("Task Info", "Attempt")]),
    "executor_id": _EventField("string", [("Task Info", "Executor ID")]),
    "host": _EventField("string", [("Task Info", "Host")]),
    "locality": _EventField("string", [("Task Info", "Locality")]),
    "speculative": _EventField("boolean", [("Task Info", "Speculative")]),
    "end_reason": _EventField("string", [("Task End Reason", "Reason")]),
    "launch_time": _EventField("bigint", [("Task Info", "Launch Time")]),
    "finish_time": _EventField("bigint", [("Task Info", "Finish Time")]),
    "has_metrics": _EventField(None, [("Task Metrics",)]),
    **{name: _EventField("bigint", [path]) for name, path in MEASURE_PATHS.items()},
}
# Parsed only when explicitly requested.
_APPLICATION_FIELDS = {
    "app_name": _EventField("string", [("App Name",)]),
    "timestamp": _EventField("bigint", [("Timestamp",)]),
    "executor_instances": _EventField(
        "string", [("Spark Properties", "spark.executor.instances")]
    ),
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches "app-17", "app-17.zstd.inprogress", or "events_3_app-17.zstd" (the third file of a rolling log).
_FILE_NAME_PATTERN = (
    r"^(?:events_(\d+)_)?(.*?)(?:\.(?:json|jsonl|log|txt|gz|bz2|zstd|inprogress))*$"
)


def parse_events(
    log_df: DataFrame,
    event_types: Sequence[str] = (JOB_START, STAGE_COMPLETED, TASK_END),
    columns: Iterable[str] = tuple(_FIELDS),
    phase_property: str = JOB_GROUP_PROPERTY,
) -> DataFrame:
    """Return deduplicated events of the given types, with `app_id`, `line_no`, `event` and `columns`.

    Missing fields are null, and lines that are not a single complete JSON object are skipped. Only the requested
    fields are parsed, and deduplication runs afterwards to avoid shuffling raw text. Supports streaming input.
    A job's `phase` is read from `phase_property`.
    """
    known_fields = {
        **_FIELDS,
        **_APPLICATION_FIELDS,
        "phase": _EventField("string", [("Properties", phase_property)]),
    }
    fields = {name: known_fields[name] for name in ("event", *columns)}
    # Spark ignores trailing content after a JSON value. Wrap the line in a two-element array to detect it.
    json_array = F.expr("concat('[', line, ',null]')")
    objects = F.from_json(
        json_array,
        f"array<{_build_json_schema(fields.values())}>",
        _STRICT_JSON_OPTIONS,
    )
    # A cheap prefilter avoids parsing long lines of other event types. Keep \u escapes, which could encode a name.
    prefilter = " OR ".join(
        f"contains(line, r'{substring}')" for substring in (*event_types, r"\u00")
    )
    return (
        log_df.select(
            "app_id",
            "line_no",
            with_pushdown_barrier(F.when(F.expr(prefilter), objects)).alias("objects"),
        )
        .filter("array_size(objects) = 2 AND get(objects, 1) IS NULL")
        .selectExpr(
            "app_id",
            "line_no",
            *(f"{_field_sql(field)} AS {name}" for name, field in fields.items()),
        )
        .filter(F.col("event").isin(*event_types))
        .transform(_deduplicate_events)
    )


def _deduplicate_events(events: DataFrame) -> DataFrame:
    # Duplicates match on every column, so batch deduplication needs no key and remains a hash aggregate.
    return (
        deduplicate_by_sequence(events, ["app_id"], "line_no")
        if events.isStreaming
        else events.distinct()
    )


def _field_sql(field: _EventField) -> str:
    expr, *fallbacks = (
        ".".join(["get(objects, 0)", *map(quoted, path)]) for path in field.paths
    )
    if fallbacks:
        expr = (
            f"if(get(objects, 0).Event = '{STAGE_COMPLETED}', {expr}, {fallbacks[0]})"
        )
    return expr if field.data_type else f"{expr} IS NOT NULL"


def _build_json_schema(fields: Iterable[_EventField]) -> str:
    tree: dict = {}
    for field in fields:
        for *parents, name in field.paths:
            node = tree
            for parent in parents:
                node = node.setdefault(parent, {})
            if field.data_type:
                node[name] = field.data_type

    def to_ddl(node: dict | str) -> str:
        if isinstance(node, str):
            return node
        return (
            "struct<"
            + ", ".join(
                f"{quoted(name)}: {to_ddl(child)}" for name, child in node.items()
            )
            + ">"
        )

    return to_ddl(tree)


def read_event_logs(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read a directory with one log file or rolling log directory per application. Line numbers are 1-based.

    Files may be uncompressed or use zstd, gzip or bzip2. Large files remain split across tasks: the first pass
    counts the lines in each split to compute offsets, and the second applies them to assign line numbers.
    """
    options = {"recursiveFileLookup": True}
    text_df = SparkReader(format="text", location=log_dir, options=options).read(spark)
    lines_df = text_df.select(
        F.regexp_extract("_metadata.file_name", _FILE_NAME_PATTERN, 2).alias("app_id"),
        F.regexp_extract("_metadata.file_name", _FILE_NAME_PATTERN, 1)
        .try_cast("bigint")
        .alias("piece"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line"),
    )
    split_keys = ["file_path", "file_block_start"]
    cumulative_window = Window.partitionBy("app_id").orderBy("piece", *split_keys)
    offsets_df = (
        lines_df.groupBy("app_id", "piece", *split_keys)
        .agg(F.count("*").alias("lines"), F.max("position").alias("last"))
        .select(
            *split_keys,
            "lines",
            (F.sum("lines").over(cumulative_window) - F.col("last")).alias("shift"),
        )
    )
    joined_df = SkewAwareLookup.build(offsets_df, split_keys, uses="lines").attach(
        lines_df, {"shift": "shift"}
    )
    return joined_df.selectExpr("app_id", "position + shift AS line_no", "line")
