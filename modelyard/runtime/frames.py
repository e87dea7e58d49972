"""DataFrame utilities: schema checks, literal tables and input parallelism."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SPLIT_BYTES = 128 * 1024 * 1024


def find_column(rows: DataFrame, name: str) -> str | None:
    """Return the column name matching `name`, or None. Matching is case-insensitive, as in Spark by default."""
    columns = rows.columns
    return (
        name
        if name in columns
        else next(
            (column for column in columns if column.lower() == name.lower()), None
        )
    )


def require_columns(rows: DataFrame, names: Iterable[str]) -> list[str]:
    """Resolve `names` to the column names in the schema. Raises `ValueError` if any are missing."""
    resolved = [(name, find_column(rows, name)) for name in names]
    if missing := [name for name, column in resolved if column is None]:
        raise ValueError(f"missing input columns: {', '.join(missing)}")
    return [column for _, column in resolved]


def require_absent(rows: DataFrame, names: Iterable[str]) -> None:
    if existing := [name for name in names if find_column(rows, name) is not None]:
        raise ValueError(f"output columns already exist: {', '.join(existing)}")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def force_evaluation(rows: DataFrame) -> None:
    """Evaluate all rows and columns with a no-op write. A count would let Catalyst prune the columns."""
    rows.write.format("noop").mode("append").save()


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local values, using Arrow so that its plan needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def estimate_table_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, based on input file sizes, without triggering a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def spread(scan_df: DataFrame, task_bytes: int = 512 * 1024) -> DataFrame:
    """Repartition a file scan if it has too few files to use the available cores.

    Use this before expensive per-row work; `task_bytes` is the target input size per task. An input with a full
    split for every core is never shuffled. Do not follow this directly with an operation whose result depends on
    partitioning; see `partition_by_key`.
    """
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_table_bytes(scan_df)
    if size_bytes >= num_cores * _SPLIT_BYTES:
        return scan_df
    num_partitions = min(num_cores, math.ceil(size_bytes / task_bytes))
    return (
        scan_df.repartition(num_partitions)
        if num_partitions >= 2 * max(1, len(scan_df.inputFiles()))
        else scan_df
    )


def partition_by_key(
    rows: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Repartition and sort within partitions by `keys`, making row placement independent of the input file layout.

    MLlib samples by partition and row position, so seeded training needs this to be reproducible. Regardless of
    data size, `num_partitions` defaults to `spark.sql.shuffle.partitions`, or to one per core if that is not set.
    """
    return rows.repartition(
        num_partitions or get_shuffle_partitions(rows.sparkSession), *keys
    ).sortWithinPartitions(*keys)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )
