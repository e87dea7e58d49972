from pathlib import Path
from types import SimpleNamespace

import pytest

from modelyard.runtime import files
from modelyard.runtime.caching import STORAGE_LEVELS, cached
from modelyard.runtime.frames import create_literal_table, spread
from modelyard.runtime.scratch import scratch_scope, get_shared_folder, store
from modelyard.runtime.session import job_property, map_concurrently, scoped_settings
from tests.support import assert_rows_equal, collect_tuples


def make_session_stub(master, **settings):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_store_materializes_tables_in_shared_checkpoint_dir(spark):
    stored_df = store(spark.range(10).selectExpr("id", "rand() AS draw"), "draws")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in stored_df.inputFiles()
    )
    assert_rows_equal(stored_df, collect_tuples(stored_df))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    before_df = store(spark.range(3), "before")
    with scratch_scope(spark):
        scoped_dfs = map_concurrently(
            spark, lambda label: store(spark.range(3), label), ["a", "b"], 2
        )
    after_df = store(spark.range(3), "after")
    assert not any(
        files.exists(spark, path) for df in scoped_dfs for path in df.inputFiles()
    )
    assert before_df.count() == after_df.count() == 3


def test_cluster_never_falls_back_to_local_dir():
    assert (
        get_shared_folder(
            make_session_stub("yarn", **{"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    assert get_shared_folder(make_session_stub("local[2]"))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session_stub("yarn"))


def test_write_once_ignores_and_preserves_failed_attempt(spark, tmp_path):
    def write(attempt_dir, crash=False):
        Path(attempt_dir).mkdir()
        if crash:
            raise OSError("disk full")

    with pytest.raises(OSError):
        files.write_once(
            spark, str(tmp_path), lambda attempt_dir: write(attempt_dir, crash=True)
        )
    assert files.find_finished_attempt(spark, str(tmp_path)) is None
    finished_attempt = files.write_once(spark, str(tmp_path), write)
    assert files.write_once(spark, str(tmp_path), pytest.fail) == finished_attempt
    assert len(list(tmp_path.iterdir())) == 2


def test_settings_are_restored_after_error(spark, caplog):
    static_settings = {"spark.executor.memory": "9g", "spark.master": "yarn"}
    settings = {"spark.sql.shuffle.partitions": "3", "own.key": "1", **static_settings}
    with pytest.raises(KeyError), scoped_settings(spark, settings):
        assert (
            spark.conf.get("spark.sql.shuffle.partitions"),
            spark.conf.get("own.key"),
        ) == ("3", "1")
        raise KeyError
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("own.key", None),
    ) == ("8", None)
    assert (
        "spark.executor.memory cannot change" in caplog.text
        and "spark.master cannot change" in caplog.text
    )


def test_cached_preserves_existing_cache(spark):
    with cached(spark.range(5), STORAGE_LEVELS["DISK_ONLY"]) as outer_df:
        with cached(spark.range(5)):
            pass
        assert outer_df.storageLevel == STORAGE_LEVELS["DISK_ONLY"]
    assert outer_df.storageLevel == STORAGE_LEVELS["NONE"]


@pytest.mark.parametrize("name", STORAGE_LEVELS)
def test_storage_levels_match_jvm(spark, name):
    jvm_level = spark._jvm.org.apache.spark.storage.StorageLevel.fromString(name)
    assert spark.sparkContext._getJavaStorageLevel(STORAGE_LEVELS[name]).equals(
        jvm_level
    )


def test_threads_inherit_job_properties_without_sharing_them(spark):
    def set_and_read_properties(value):
        with job_property(spark, "inner", value):
            return spark.sparkContext.getLocalProperty(
                "outer"
            ), spark.sparkContext.getLocalProperty("inner")

    with job_property(spark, "outer", "all"):
        assert map_concurrently(spark, set_and_read_properties, "abc", 3) == [
            ("all", "a"),
            ("all", "b"),
            ("all", "c"),
        ]
    assert spark.sparkContext.getLocalProperty("outer") is None


def test_spread_repartitions_only_small_inputs_with_few_files(spark, tmp_path):
    for num_files in (1, 8):
        spark.range(400_000).selectExpr("rand()").repartition(num_files).write.parquet(
            f"{tmp_path}/{num_files}"
        )
    single_file_df = spark.read.parquet(f"{tmp_path}/1")
    multi_file_df = spark.read.parquet(f"{tmp_path}/8")
    large_df = spark.range(10**13)
    assert spread(single_file_df).rdd.getNumPartitions() == min(
        7, spark.sparkContext.defaultParallelism
    )
    assert spread(multi_file_df) is multi_file_df and spread(large_df) is large_df


def test_literal_table_distinguishes_null_from_nan(spark):
    rows = [("a", None), ("b", float("nan"))]
    assert_rows_equal(
        create_literal_table(spark, rows, "name string, value double"), rows
    )
