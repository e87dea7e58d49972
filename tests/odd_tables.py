"""The standard tables extended with edge-case rows allowed by their data contracts. All added data is synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from modelyard.jobs.datasets import MEASURES, SAMPLES
from tests.event_lines import (
    application_event,
    environment_event,
    job_start_event,
    stage_completed_event,
    task_end_event,
)

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "null",
        "NULL",
        "\\N",
        "NaN",
        '"',
        '""',
        "\\",
        '\\"',
        "a\tb",
        "a\nb",
        "a\r\nb",
        "\r",
        "#x",
    ),
    *(
        " padded ",
        "ﬁ\uffff",
        "🙂",
        "é",
        "e\u0301",
        "ΑΒΓ ٣٤",
        "it&#039;s",
        "long " * 9000,
    ),
]
# Falls in the hour skipped by daylight saving time in the test time zone.
_DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 0, 123456)
_HEADER = "\tdrug\tcondition\treview\trating\tdate\tvotes\n"


def _make_segment_edge_cases(rows: list[dict]) -> list[dict]:
    overrides = {
        "plain": {},
        "a.b.C": {"y": None},
        "dot.": {"y": 9},
        "zero.R1": dict.fromkeys(SAMPLES, 0),
        "flat.R1": dict.fromkeys(SAMPLES, 7),
        "gap.R2": {"x178": None},
        'a,"b".R3': {"y": 0},
    }
    return [
        rows[i] | {"segment_id": segment_id} | override
        for i, (segment_id, override) in enumerate(overrides.items())
    ]


def _make_collision_edge_cases(rows: list[dict]) -> list[dict]:
    overrides = [
        {column: value}
        for column in ["label", *MEASURES]
        for value in (None, nan, inf, -inf, -0.0)
    ]
    overrides += [{"label": 2.0}, {"label": -1.0}, dict.fromkeys(MEASURES, 0.0)]
    edge_cases = [row | override for row, override in zip(rows, overrides)] + [
        rows[0]
    ] * 250
    return [row | {"collision_id": 2**40 + i} for i, row in enumerate(edge_cases)]


def _make_review_edge_cases(rows: list[dict]) -> list[dict]:
    dates = [
        "MARCH 5, 2019",
        "march 05, 2019",
        "Mar 5, 2019",
        "February 29, 2023",
        "March 5, 2019\n",
        " May 1, 2020",
    ]
    overrides = [
        {column: text}
        for column in ("drug_name", "condition_name", "review", "review_date")
        for text in EDGE_CASE_TEXTS
    ]
    overrides += [{"review_date": date} for date in dates]
    overrides += [
        {"rating": rating} for rating in (None, nan, inf, 0.0, 6.0, 6.5, 11.0)
    ]
    overrides += [{"useful_count": votes} for votes in (None, -3, 0, 1, 5, 20, 100)]
    overrides += [
        {"drug_name": "Hot", "condition_name": "Hot", "review": "the same words again"}
    ] * 300
    edge_cases = [
        row | override | {"review_id": -i}
        for i, (row, override) in enumerate(zip(rows, overrides))
    ]
    return edge_cases + edge_cases[:20] + edge_cases[-1:] * 50


def _make_review_file_edge_cases(rows: list[dict]) -> list[dict]:
    bodies = [
        "",
        _HEADER,
        _HEADER
        + '1\tnull\t""\t"a\tb\r\n""c""\\"\t1e1\t x \t-2\n\n2\t\t\t\t\t\t\n1\tlater\t\t\t\t\t',
        f"{_HEADER}1\tbad\t\t\tten\t\t\n\tno id\t\t\t\t\t\n2\tshort\n"
        "3\t\t\t\t\t\t\t\n4\t\t\t\t\t\t2.5\n5\t\t\t\t.5\t\t+1\n",
    ]
    return [
        {"file_id": 900 + i, "arrived_at": _DST_GAP_TIMESTAMP, "body": body}
        for i, body in enumerate(bodies)
    ]


def _make_url_line_edge_cases(rows: list[dict]) -> list[dict]:
    lines = [
        *(
            "",
            "  ",
            "# note",
            "1",
            " -1  ",
            "+1  3:0  4:-0.0 5:2e-1 ",
            "1 3231961:.5",
            "-1 007:1.",
            "0 1:1",
            "1.0 1:1",
        ),
        *(
            "1 0:1",
            "1 3231962:1",
            "1 99999999999999999999:1",
            "1 2:1 2:1",
            "1 3:1 2:1",
            "1 2:",
            "1 :2",
            "1 2:1:3",
        ),
        *(
            "1 2:nan",
            "1 2:inf",
            "1 2:1e999",
            "1 -2:1",
            "1 2.5:1",
            "1\t2:1",
            "1 2:1\n",
            '1 "2":1',
            "1 2:1,5",
            "1 🙂:1",
        ),
    ]
    lines += [rows[0]["line"]] * 40
    return [
        {"line_id": 9000 + i, "day_no": 45, "line": line}
        for i, line in enumerate(lines)
    ]


def _make_abstract_word_edge_cases(rows: list[dict]) -> list[dict]:
    triples = [
        (-1, 5, None),
        (-1, 6, 0),
        (-1, 7, -4),
        (-2, 2**40, 3),
        (-3, 5, -1),
        *[(-3, 5, 2**31 - 1)] * 2,
    ]
    triples += [(-4, word_id, 1 + word_id % 3) for word_id in range(1, 700)]
    return [dict(zip(rows[0], triple)) for triple in triples] + rows[:30]


def _make_run_log_edge_cases(rows: list[dict]) -> list[dict]:
    valid_event = task_end_event(1, 1, 10)
    lines = [
        *(
            job_start_event([1, 2]),
            job_start_event([2, 3, 3, 9], "fit"),
            job_start_event([3, 4], "score"),
            job_start_event([5], "Fit"),
        ),
        *(
            valid_event,
            task_end_event(2, 2, None, "ExecutorLostFailure"),
            task_end_event(3, 3, 7, None),
            task_end_event(None, 4, 5),
        ),
        *(
            task_end_event(3, 5, 8, attempt=1),
            task_end_event(5, 6, 9),
            task_end_event(6, 7, 9),
        ),
        *(
            stage_completed_event(3, "first", failure="lost"),
            stage_completed_event(3, ""),
        ),
        *(stage_completed_event(4), stage_completed_event(None)),
        *(
            valid_event[:-1],
            valid_event[:70],
            valid_event + valid_event,
            valid_event + " x",
            f"[{valid_event}]",
            "",
            "null",
            "{}",
            valid_event.replace('"', "'"),
        ),
        *(task_end_event(2, 100 + i, i * i % 977) for i in range(120)),
        # Events with fields from other event types or from modelyard's own runs.
        json.dumps(
            {
                **json.loads(task_end_event(3, 8, 4)),
                "Stage Info": {"Stage ID": 6, "Stage Attempt ID": 2},
            }
        ),
        json.dumps(
            {
                **json.loads(job_start_event([6])),
                "Properties": {"modelyard.phase": "fit"},
            }
        ),
        *(
            application_event("Start", 5, "first"),
            application_event("Start", 7),
            application_event("End", 50),
            application_event("End", 40),
        ),
        *(environment_event("4"), environment_event("8\n")),
    ]
    edge_cases = [
        {"app_id": "odd", "line_no": i, "logged_at": _DST_GAP_TIMESTAMP, "line": line}
        for i, line in enumerate(lines)
    ]
    return edge_cases + edge_cases[:15]


def _make_scored_example_edge_cases(rows: list[dict]) -> list[dict]:
    values = [None, nan, inf, -0.0, 0.0, 0.5, 1.0, 2.0]
    examples = [
        (-1, problem, label, prediction, prediction)
        for problem in ("binary", "multiclass", "regression", "other")
        for label in values
        for prediction in values
    ]
    examples += [
        (-2, "binary", 1.0, 0.0, 0.0),
        (-3, "regression", 0.1, 0.2, None),
        (-3, "regression", 0.1, 0.3, None),
    ]
    examples += [(-4, "binary", float(i % 2), 1.0, 0.25) for i in range(900)]
    examples += [
        (-5, "binary", float(i % 3 == 0), 1.0, 1e9 + i * 1e-5) for i in range(200)
    ]
    columns = ("model_id", "problem", "label", "prediction", "score")
    return [
        dict(zip(columns, example), example_id=1, scored_at=_DST_GAP_TIMESTAMP)
        for example in examples
    ]


_EDGE_CASE_BUILDERS = {
    "eeg_segments": _make_segment_edge_cases,
    "collisions": _make_collision_edge_cases,
    "drug_reviews": _make_review_edge_cases,
    "review_files": _make_review_file_edge_cases,
    "url_lines": _make_url_line_edge_cases,
    "abstract_words": _make_abstract_word_edge_cases,
    "vocabulary": lambda rows: [],
    "run_logs": _make_run_log_edge_cases,
    "scored_examples": _make_scored_example_edge_cases,
}


def write_edge_case_tables(
    source_dir: str, target_dir: Path, num_files: int = 3
) -> str:
    for table_name, build_edge_cases in _EDGE_CASE_BUILDERS.items():
        table = pq.read_table(Path(source_dir) / f"{table_name}.parquet")
        rows = table.to_pylist()
        rows += build_edge_cases(rows)
        random.Random(table_name).shuffle(rows)
        table_dir = target_dir / f"{table_name}.parquet"
        table_dir.mkdir()
        for part in range(num_files):
            pq.write_table(
                pa.Table.from_pylist(rows[part::num_files], table.schema),
                table_dir / f"part-{part}.parquet",
            )
    return str(target_dir)
