"""Shared test helpers."""

from __future__ import annotations

import json
import math
import os
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from modelyard.plans.recorder import record_events
from modelyard.runtime.session import job_property, start_session


def get_tables_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def start_test_session(shared_dir: Path) -> SparkSession:
    spark = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(shared_dir),
            "spark.sql.warehouse.dir": str(shared_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            # Use a non-UTC time zone to catch jobs that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def query_duckdb(data_dir: str, sql: str, key: str | list[str]) -> pd.DataFrame:
    return connect_duckdb(data_dir).sql(sql).df().set_index(key).sort_index()


def to_indexed_pandas(rows: DataFrame, key: str | list[str]) -> pd.DataFrame:
    """Convert to a pandas DataFrame indexed and sorted by `key`, which must be unique."""
    return rows.toArrow().to_pandas().set_index(key, verify_integrity=True).sort_index()


def to_matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy())


def collect_tuples(rows: DataFrame) -> list[tuple]:
    return [tuple(row) for row in rows.collect()]


def _sort_key(value: object) -> tuple:
    if isinstance(value, (list, tuple)):
        return 3, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, float(f"{value:.6g}"))
    return (0,) if value is None else (2, value)


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-7, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, counting duplicates and comparing floats with a tolerance."""
    actual_rows = sorted(collect_tuples(actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert _is_close(left, right), f"{left!r:.600} != {right!r:.600}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match the result of running `sql` in DuckDB."""
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    assert_rows_equal(actual, (row.values() for row in expected.to_pylist()))


def get_final_plan(rows: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def jobs_started(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs started in the block."""
    group_id, job_ids = uuid.uuid4().hex, []
    with job_property(spark, "spark.jobGroup.id", group_id):
        yield job_ids
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += spark.sparkContext.statusTracker().getJobIdsForGroup(group_id)


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of each query run in the block."""
    plans = []
    with record_events(spark) as recording:
        yield plans
    sql_start_df = spark.read.text(recording.folder).where(
        "contains(value, 'SparkListenerSQLExecutionStart')"
    )
    plans += [
        json.loads(line)["physicalPlanDescription"]
        for (line,) in sql_start_df.collect()
    ]


@contextmanager
def tasks_run(spark: SparkSession) -> Iterator[list[dict]]:
    """Yield a list that is populated on exit with the logged metrics of each task run in the block."""
    task_metrics = []
    with record_events(spark) as recording:
        yield task_metrics
    task_end_df = spark.read.text(recording.folder).where(
        "contains(value, 'SparkListenerTaskEnd')"
    )
    task_metrics += filter(
        None,
        (json.loads(line).get("Task Metrics") for (line,) in task_end_df.collect()),
    )


def get_max_input_bytes(task_metrics: list[dict]) -> int:
    """Return the maximum number of bytes that a single task read from files and caches."""
    return max(metrics["Input Metrics"]["Bytes Read"] for metrics in task_metrics)


def assert_approx_quantile(
    values: pd.Series, actual: float, quantile: float, relative_error: float
) -> None:
    """Assert that `actual` is in `values`, ranked within `relative_error` of `quantile`. Any tied rank may match."""
    min_rank = (values < actual).sum() + 1
    max_rank = (values <= actual).sum()
    tolerance = relative_error * len(values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
    )


def pairwise_silhouette(gram_matrix: np.ndarray, labels: np.ndarray) -> float:
    """Compute the mean silhouette score from pairwise dot products, using squared Euclidean distance."""
    distances = (
        np.add.outer(gram_matrix.diagonal(), gram_matrix.diagonal()) - 2 * gram_matrix
    )
    membership = labels[:, None] == np.unique(labels)
    distance_sums = distances @ membership
    cluster_sizes = membership.sum(axis=0)
    peer_counts = membership @ cluster_sizes - 1
    intra_dist = distance_sums[membership] / np.maximum(peer_counts, 1)
    nearest_dist = np.where(membership, np.inf, distance_sums / cluster_sizes).min(
        axis=1
    )
    return float(
        np.where(
            peer_counts > 0,
            (nearest_dist - intra_dist) / np.maximum(intra_dist, nearest_dist),
            0,
        ).mean()
    )


def read_directory_contents(directory: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def read_single_csv(directory: Path) -> pd.DataFrame:
    (part_file,) = directory.glob("part-*.csv")
    return pd.read_csv(part_file, float_precision="round_trip")
