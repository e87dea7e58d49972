"""Named storage levels and context-managed DataFrame caching."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from modelyard.runtime.session import scoped_settings

# Spark storage levels keyed by JVM name: (useDisk, useMemory, useOffHeap, deserialized, replication).
# PySpark's own constants are all serialized and lack the _SER names.
STORAGE_LEVELS = {
    "NONE": StorageLevel(False, False, False, False),
    "DISK_ONLY": StorageLevel(True, False, False, False),
    "DISK_ONLY_2": StorageLevel(True, False, False, False, 2),
    "DISK_ONLY_3": StorageLevel(True, False, False, False, 3),
    "MEMORY_ONLY": StorageLevel(False, True, False, True),
    "MEMORY_ONLY_2": StorageLevel(False, True, False, True, 2),
    "MEMORY_ONLY_SER": StorageLevel(False, True, False, False),
    "MEMORY_ONLY_SER_2": StorageLevel(False, True, False, False, 2),
    "MEMORY_AND_DISK": StorageLevel(True, True, False, True),
    "MEMORY_AND_DISK_2": StorageLevel(True, True, False, True, 2),
    "MEMORY_AND_DISK_SER": StorageLevel(True, True, False, False),
    "MEMORY_AND_DISK_SER_2": StorageLevel(True, True, False, False, 2),
    "OFF_HEAP": StorageLevel(True, True, True, False),
}

# Let AQE coalesce small shuffle partitions in cached plans; otherwise each one adds overhead to every training pass.
_CACHED_PLAN_AQE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
_lock = threading.Lock()


def _is_persistent(level: StorageLevel) -> bool:
    return level.useMemory or level.useDisk


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = STORAGE_LEVELS["MEMORY_AND_DISK"]
) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. An existing cache is reused and is not unpersisted on exit."""
    with _lock:
        owns_cache = _is_persistent(level) and not _is_persistent(rows.storageLevel)
        if owns_cache:
            with scoped_settings(rows.sparkSession, _CACHED_PLAN_AQE_CONF):
                rows.persist(level)
    try:
        yield rows
    finally:
        if owns_cache:
            rows.unpersist()
