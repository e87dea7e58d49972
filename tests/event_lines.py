"""Builders for synthetic Spark event log lines used in tests."""

from __future__ import annotations

import json


def application_event(
    event_suffix: str, timestamp: int, name: str | None = None
) -> str:
    return json.dumps(
        {
            "Event": f"SparkListenerApplication{event_suffix}",
            "Timestamp": timestamp,
            "App Name": name,
        }
    )


def environment_event(num_executors: str) -> str:
    properties = {"spark.executor.instances": num_executors}
    return json.dumps(
        {"Event": "SparkListenerEnvironmentUpdate", "Spark Properties": properties}
    )


def job_start_event(stage_ids: list[int], job_group: str | None = None) -> str:
    properties = {"spark.jobGroup.id": job_group} if job_group else {}
    return json.dumps(
        {
            "Event": "SparkListenerJobStart",
            "Stage IDs": stage_ids,
            "Properties": properties,
        }
    )


def task_end_event(
    stage: int | None,
    task: int,
    run_ms: int | None,
    reason: str | None = "Success",
    attempt: int = 0,
) -> str:
    event = {
        "Event": "SparkListenerTaskEnd",
        "Stage ID": stage,
        "Stage Attempt ID": attempt,
        "Task End Reason": {"Reason": reason} if reason else {},
        "Task Info": {
            "Task ID": task,
            "Launch Time": 1000,
            "Finish Time": 1005 + (run_ms or 0),
            "Host": ' a,"b"\n',
        },
    }
    if run_ms is not None:
        event["Task Metrics"] = {
            "Executor Run Time": run_ms,
            "Peak Execution Memory": 10 * run_ms,
            "Input Metrics": {"Bytes Read": 1000 * run_ms + 7919 * (task % 13)},
        }
    return json.dumps(event)


def stage_completed_event(
    stage: int | None, name: str = "stage", attempt: int = 0, failure: str | None = None
) -> str:
    info = {"Stage ID": stage, "Stage Attempt ID": attempt, "Stage Name": name}
    info |= {"Submission Time": 1000, "Completion Time": 1100} | (
        {"Failure Reason": failure} if failure else {}
    )
    return json.dumps({"Event": "SparkListenerStageCompleted", "Stage Info": info})
