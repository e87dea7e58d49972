"""Categorical feature engineering jobs for the drug reviews."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.vectors import sparse_columns, vector_indices, vector_size
from modelyard.jobs.datasets import load_distinct_reviews, holdout_splitter, side, table
from modelyard.jobs.running import (
    load_bundled_spec,
    get_lazy_results,
    prepare_lazy_splits,
)
from modelyard.operators.categories import FrequencyIndexer, IndicatorEncoder
from modelyard.operators.columns import ColumnRenamer, RowFilter
from modelyard.operators.fitting import fit_and_apply, fit_stages


def index_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index drugs and conditions by training set frequency. Null and unseen values share one extra index."""
    reviews = table(spark, data_dir, "drug_reviews")
    train_df, _ = holdout_splitter("review_id").split(reviews)
    index_cols = ["drug_index", "condition_index"]
    indexer = FrequencyIndexer(
        inputCols=["drug_name", "condition_name"], outputCols=index_cols
    ).fit(train_df)
    return indexer.transform(reviews).select(
        "review_id", side("review_id"), *(F.col(c).cast("int") for c in index_cols)
    )


def prepare_mixed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index five columns (two nearly unique) and assemble them with the vote count, using the rating as the label."""
    categorical_cols = [
        "review_id",
        "drug_name",
        "condition_name",
        "review",
        "review_date",
    ]
    index_cols = [f"{name}_index" for name in categorical_cols]
    stages = [
        FrequencyIndexer(
            inputCols=categorical_cols, outputCols=index_cols, decodable=False
        ),
        RowFilter(finiteCols=["useful_count"]),
        VectorAssembler(inputCols=[*index_cols, "useful_count"], outputCol="features"),
        ColumnRenamer(existingName="rating", newName="label"),
    ]
    _, prepared_df = fit_and_apply(
        stages, table(spark, data_dir, "drug_reviews", spread=True)
    )
    return prepared_df.select(
        "review_id", "label", vector_to_array(F.col("features")).alias("features")
    )


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each review's condition and drug into a single sparse vector, fitting on the training set."""
    reviews = load_distinct_reviews(spark, data_dir, "condition_name", "drug_name")
    train_df, _ = holdout_splitter("review_id").split(reviews)
    index_cols = ["condition_index", "drug_index"]
    stages = [
        FrequencyIndexer(
            inputCols=["condition_name", "drug_name"], outputCols=index_cols
        ),
        IndicatorEncoder(inputCols=index_cols),
    ]
    encoded_df = fit_stages(stages, train_df).transform(reviews)
    return encoded_df.select(
        "review_id",
        vector_size("features").alias("width"),
        vector_indices("features").alias("ones"),
    )


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test review's condition from its drug, training on indexed labels and decoding them to strings."""
    return get_lazy_results(
        spark, load_bundled_spec("condition_from_drug", data=data_dir)
    ).selectExpr(
        "review_id",
        "condition_name",
        "int(prediction) AS predicted_index",
        "predicted_condition",
    )


def formula_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a formula to build rating prediction features from vote count, condition and their interaction."""
    examples = prepare_lazy_splits(
        spark, load_bundled_spec("rating_formula", data=data_dir)
    ).test
    return examples.select("review_id", "label", *sparse_columns("features"))
