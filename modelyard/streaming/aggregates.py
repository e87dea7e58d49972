"""Upsert streaming aggregation results into a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.runtime import files
from modelyard.runtime.frames import force_evaluation
from modelyard.streaming.queries import run_available_now
from modelyard.streaming.tables import UpsertTable


def upsert_aggregate(
    agg_df: DataFrame, keys: Sequence[str], output_dir: str
) -> DataFrame:
    """Upsert a streaming aggregation grouped by `keys` into the table in `output_dir` and return its contents.

    Each micro-batch upserts only the groups it changed. There is no watermark, so late data is always included.
    """

    def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state only as a batch is consumed, so even a replayed batch must be fully evaluated.
        if not table.upsert(with_batch_id(batch_df, batch_id), batch_id):
            force_evaluation(batch_df)

    spark = agg_df.sparkSession
    table = UpsertTable(
        files.join(output_dir, "table"),
        with_batch_id(agg_df, 0).schema,
        keys,
        version=["batch_id"],
    )
    run_available_now(
        spark,
        agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        output_dir,
    )
    return table.read(spark).drop("batch_id")
