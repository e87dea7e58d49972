"""Read Parquet streams and run streaming queries with the `availableNow` trigger."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from modelyard.runtime import files
from modelyard.runtime.session import scoped_settings

# Late data is always accepted, so state is never evicted. RocksDB stores it on disk instead of on the heap, and
# changelog checkpointing uploads only each batch's changes.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Spark rejects chained stateful operators because a watermark could drop rows between them. None is set here.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}


def read_parquet_stream(
    spark: SparkSession, location: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream with an explicit schema."""
    parent, name = posixpath.split(location.rstrip("/"))
    # Spark requires a literal path to be a directory, but a glob can match either a file or a directory.
    glob_pattern = posixpath.join(parent, f"{{{name}}}")
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(glob_pattern)
    )


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str
) -> None:
    """Resume from the checkpoint in `output_dir`, process all available data, then stop."""
    with scoped_settings(spark, _ROCKSDB_STATE_CONF):
        query = (
            writer.option("checkpointLocation", files.join(output_dir, "checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
