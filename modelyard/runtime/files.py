"""Path utilities for any Hadoop file system, and idempotent writes that never overwrite existing output."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_FINISHED_MARKER = "_FINISHED"


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def join(folder: object, *names: str) -> str:
    return posixpath.join(str(folder), *names)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that equivalent paths compare equal."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding marker and checksum files. A missing folder is treated as empty."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, folder: str) -> JavaObject:
    """Create a folder and return its fully qualified `java.net.URI`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toUri()


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder under `parent` that is deleted when the application exits."""
    folder = join(parent, f"modelyard-{uuid.uuid4().hex}")
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def make_removable_folder(
    spark: SparkSession, parent: str
) -> tuple[str, Callable[[], object]]:
    """Create a uniquely named folder under `parent` and return its path and a callback that deletes it."""
    folder = make_temporary_folder(spark, parent)
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return folder, lambda: file_system.delete(hadoop_path, True)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder under `parent` that is deleted when the block exits."""
    folder, cleanup = make_removable_folder(spark, parent)
    try:
        yield folder
    finally:
        cleanup()


def new_attempt_path(folder: str) -> str:
    """Return a unique path under `folder` for a new write attempt."""
    return join(folder, f"attempt-{uuid.uuid4().hex}")


def mark_finished(spark: SparkSession, attempt_path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, join(attempt_path, _FINISHED_MARKER)
    )
    file_system.create(hadoop_path).close()


def find_finished_attempt(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the first attempt in `folder` with a completion marker, or None."""
    attempt_paths = (join(folder, name) for name in list_folder(spark, folder))
    return next(
        (path for path in attempt_paths if exists(spark, join(path, _FINISHED_MARKER))),
        None,
    )


def write_once(spark: SparkSession, folder: str, write: Callable[[str], object]) -> str:
    """Return the path of the finished attempt in `folder`, calling `write(path)` to create one if none exists.

    A crashed attempt has no completion marker, so readers ignore it. Nothing is renamed or deleted, so this
    is as safe on an object store as it is on HDFS.
    """
    attempt_path = find_finished_attempt(spark, folder)
    if attempt_path is None:
        attempt_path = new_attempt_path(folder)
        write(attempt_path)
        mark_finished(spark, attempt_path)
    return attempt_path
