"""Streaming jobs that incrementally update a table as new input arrives.

Each call processes the available input and returns the table's contents. Call again with the same `work_dir` to resume,
whether the previous run completed or was interrupted.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.functions.numeric import is_finite
from modelyard.jobs.datasets import SCHEMAS, holdout_splitter, table, table_path
from modelyard.jobs.evaluation import filter_classified_examples
from modelyard.jobs.running import resolve_output_dir
from modelyard.operators.execution_metrics import STAGE_ATTEMPT, compute_stage_progress
from modelyard.runtime import files
from modelyard.sources.delimited import parse_records
from modelyard.streaming.aggregates import upsert_aggregate
from modelyard.streaming.queries import read_parquet_stream
from modelyard.streaming.records import upsert_latest_records
from modelyard.streaming.scoring import append_stream, load_or_fit_model


def _read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return read_parquet_stream(
        spark, table_path(data_dir, table_name), SCHEMAS[table_name]
    )


def stream_scoring(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Predict the total mass of collisions as they arrive. The first call fits the model and later ones reuse it."""
    output_dir = resolve_output_dir(spark, work_dir)
    feature_cols = ["m_wbb", "m_jlv", "lepton_pt", "jet1_pt"]

    def fit_model() -> PipelineModel:
        valid_df = table(spark, data_dir, "collisions").filter(
            is_finite("m_wwbb", *feature_cols)
        )
        train_df, _ = holdout_splitter("collision_id").split(valid_df)
        assembler = VectorAssembler(
            inputCols=feature_cols, outputCol="features", handleInvalid="keep"
        )
        return Pipeline(
            stages=[assembler, LinearRegression(labelCol="m_wwbb", solver="normal")]
        ).fit(train_df)

    scored = load_or_fit_model(
        spark, files.join(output_dir, "model"), fit_model
    ).transform(_read_table_stream(spark, data_dir, "collisions"))
    prediction = F.when(is_finite(*feature_cols), F.col("prediction"))
    return append_stream(
        scored.select("collision_id", prediction.alias("prediction")), output_dir
    )


def stream_evaluation(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert daily accuracy per classifier. Late-arriving examples count towards the day they were scored."""
    daily_accuracy = (
        filter_classified_examples(
            _read_table_stream(spark, data_dir, "scored_examples")
        )
        .groupBy("model_id", F.to_date("scored_at").alias("scored_on"))
        .agg(
            F.expr("count(*) AS examples"),
            F.expr("count_if(label = prediction) AS correct"),
        )
        .selectExpr("*", "correct / examples AS accuracy")
    )
    return upsert_aggregate(
        daily_accuracy, ["model_id", "scored_on"], resolve_output_dir(spark, work_dir)
    )


def stream_review_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the latest version of each review as review files arrive. Invalid records go to `quarantine`."""
    schema = StructType.fromDDL(SCHEMAS["drug_reviews"])
    records = parse_records(
        _read_table_stream(spark, data_dir, "review_files"), "body", schema
    )
    version_cols = ["arrived_at", "file_id", "record_no"]
    reviews, _ = upsert_latest_records(
        records, ["review_id"], version_cols, resolve_output_dir(spark, work_dir)
    )
    return reviews.select("review_id", "file_id", *schema.names[1:])


def stream_stage_metrics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert totals per stage attempt from the event logs of running experiments, deduplicating log lines."""
    totals = compute_stage_progress(_read_table_stream(spark, data_dir, "run_logs"))
    return upsert_aggregate(totals, STAGE_ATTEMPT, resolve_output_dir(spark, work_dir))
