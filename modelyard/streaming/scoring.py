"""Score streaming data with a batch-trained model."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from modelyard.runtime import files
from modelyard.streaming.queries import run_available_now


def load_or_fit_model(
    spark: SparkSession, model_dir: str, fit: Callable[[], PipelineModel]
) -> PipelineModel:
    """Load the model from `model_dir`, or train one with `fit` and save it if none exists."""
    if model_path := files.find_finished_attempt(spark, model_dir):
        return PipelineModel.load(model_path)
    model = fit()
    files.write_once(spark, model_dir, model.save)
    return model


def append_stream(rows: DataFrame, output_dir: str) -> DataFrame:
    """Append a stream's new rows exactly once to the Parquet table in `output_dir` and return its contents."""
    spark = rows.sparkSession
    table_path = files.join(output_dir, "table")
    run_available_now(
        spark, rows.writeStream.format("parquet").option("path", table_path), output_dir
    )
    return spark.read.schema(rows.schema).parquet(table_path)
