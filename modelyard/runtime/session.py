"""Utilities for creating a SparkSession and temporarily overriding its configuration."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

Item = TypeVar("Item")
Outcome = TypeVar("Outcome")


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with `settings`. The Spark UI is disabled by default."""
    return SparkSession.builder.config(
        map={"spark.ui.enabled": "false", **(settings or {})}
    ).getOrCreate()


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply session settings and restore the previous values on exit. Static configs are logged and skipped."""
    previous: dict[str, str | None] = {}
    try:
        for key, value in settings.items():
            current = spark.conf.get(key, None)
            if current == value:
                continue
            if _try_set_conf(spark, key, value):
                previous[key] = current
            else:
                log.warning(
                    "%s cannot change in a running session and keeps its value", key
                )
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _try_set_conf(spark: SparkSession, key: str, value: str) -> bool:
    # Setting these on a running session succeeds but has no effect.
    if key in ("spark.master", "spark.app.name"):
        return False
    try:
        spark.conf.set(key, value)
    except AnalysisException:
        return False
    return True


@contextmanager
def job_property(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a local property to tag this thread's jobs in the event log without changing the job group."""
    sc = spark.sparkContext
    previous = sc.getLocalProperty(key)
    sc.setLocalProperty(key, value)
    try:
        yield
    finally:
        sc.setLocalProperty(key, previous)


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Outcome],
    items: Iterable[Item],
    parallelism: int,
) -> list[Outcome]:
    """Apply `func` to `items` concurrently so that independent Spark jobs, such as model fits, can use idle cores."""
    if parallelism == 1:
        return [func(item) for item in items]
    with ThreadPoolExecutor(parallelism) as pool:
        # Wrap once per item so that each thread gets its own copy of the caller's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
