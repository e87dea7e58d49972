"""Store intermediate tables in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from modelyard.runtime import files
from modelyard.runtime.session import job_property

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SCOPE_PROPERTY = "modelyard.scratch"

_folders: WeakKeyDictionary[SparkContext, dict[str, str]] = WeakKeyDictionary()
_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, falling back to the system temp folder only in local mode."""
    sc = spark.sparkContext
    if folder := spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir():
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, cleaned up when the enclosing `scratch_scope` or application exits."""
    return files.join(_get_scratch_folder(spark), f"{prefix}-{uuid.uuid4().hex[:12]}")


def _get_scratch_folder(spark: SparkSession) -> str:
    return spark.sparkContext.getLocalProperty(
        _SCOPE_PROPERTY
    ) or _get_application_folder(spark)


def _get_application_folder(spark: SparkSession) -> str:
    parent = get_shared_folder(spark)
    with _lock:
        folders_by_parent = _folders.setdefault(spark.sparkContext, {})
        if parent not in folders_by_parent:
            folders_by_parent[parent] = files.make_temporary_folder(spark, parent)
    return folders_by_parent[parent]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit. DataFrames and models created in it must not be used afterwards."""
    with files.temporary_folder(
        spark, get_shared_folder(spark)
    ) as folder, job_property(spark, _SCOPE_PROPERTY, folder):
        yield


def store(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize `rows` as a Parquet scratch table and return a DataFrame that reads it.

    This truncates the lineage and prevents random values from being recomputed. Unlike a cache, it does not need
    to be unpersisted, survives executor loss, and lets downstream steps read only the columns they need.
    """
    path = new_scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class ScratchTable:
    """A DataFrame materialized as in `store`, for iterative algorithms. `rows` is readable until `free` is called."""

    def __init__(self, rows: DataFrame) -> None:
        spark = rows.sparkSession
        folder, self.free = files.make_removable_folder(
            spark, _get_scratch_folder(spark)
        )
        rows.write.parquet(files.join(folder, "rows"))
        self.rows = spark.read.schema(rows.schema).parquet(files.join(folder, "rows"))
