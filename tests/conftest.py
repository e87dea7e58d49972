from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from modelyard.operators.lookup import BROADCAST_BYTES_SETTING
from modelyard.runtime.session import scoped_settings
from tests.odd_tables import write_edge_case_tables
from tests.support import start_test_session, get_tables_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return start_test_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_tables_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Provide a larger dataset for models that need more training data."""
    return get_tables_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Provide small multi-file tables with edge cases and a hot key that accounts for a third of the rows."""
    return write_edge_case_tables(
        get_tables_dir("sf0.001"), tmp_path_factory.mktemp("odd")
    )


@pytest.fixture
def tiny_broadcasts(spark) -> Iterator[None]:
    """Force every lookup to use the fallback for tables that are too large to broadcast."""
    with scoped_settings(
        spark,
        {BROADCAST_BYTES_SETTING: "256", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield


@pytest.fixture
def many_partitions(spark) -> Iterator[None]:
    """Disable AQE partition coalescing so that results span partition boundaries."""
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def few_partitions(spark) -> Iterator[None]:
    """Reduce shuffle partitions for models that run hundreds of iterations over a few thousand rows."""
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture(params=["usual", "odd"])
def data_dir(request) -> str:
    if request.param == "usual":
        return request.getfixturevalue("small_dir")
    request.getfixturevalue("tiny_broadcasts")
    return request.getfixturevalue("odd_dir")


@pytest.fixture(autouse=True)
def leaves_session_clean(spark) -> Iterator[None]:
    yield
    has_cache_leak = not spark._jsparkSession.sharedState().cacheManager().isEmpty()
    spark.catalog.clearCache()
    assert not has_cache_leak, "a cache was not released"
    assert not spark.streams.active
