"""Regression jobs that predict collision masses, review votes, ratings and task durations."""

from __future__ import annotations

from functools import partial

from pyspark.ml.regression import (
    AFTSurvivalRegression,
    DecisionTreeRegressor,
    GBTRegressor,
    GeneralizedLinearRegression,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.numeric import is_finite
from modelyard.functions.vectors import vector_element
from modelyard.jobs.datasets import (
    MEASURES,
    load_collision_vectors,
    load_distinct_reviews,
    features,
    holdout_splitter,
    table,
)
from modelyard.jobs.running import score_holdout, train
from modelyard.operators.factorization import RatingFactorizer
from modelyard.operators.fitting import fit_stage
from modelyard.operators.isotonic import fit_isotonic_curve
from modelyard.params import DEFAULT_SEED
from modelyard.runtime.caching import cached
from modelyard.runtime.frames import partition_by_key
from modelyard.runtime.scratch import store
from modelyard.runtime.session import map_concurrently
from modelyard.sources.event_log import TASK_END, parse_events

# Offsetting years by this value keeps the normal equations well conditioned without affecting predictions.
_BASE_YEAR = 2020


def _load_total_mass_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load collisions whose measures are all finite, with total mass `m_wwbb` and the other 27 as `features`."""
    feature_cols = [name for name in MEASURES if name != "m_wwbb"]
    return load_collision_vectors(spark, data_dir, feature_cols, "m_wwbb").filter(
        is_finite("m_wwbb")
    )


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a collision's total mass from its other measures by least squares."""
    # The tolerance only matters if the features are collinear and MLlib falls back to an iterative solver.
    estimator = LinearRegression(
        labelCol="m_wwbb", solver="normal", tol=1e-14, maxIter=1000
    )
    scored = score_holdout(
        [estimator], _load_total_mass_examples(spark, data_dir), "collision_id"
    )
    return scored.select("collision_id", "m_wwbb", "prediction")


def tree_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict total mass with decision tree, random forest and GBT models, fit concurrently and scored in one pass."""
    common_params = {"labelCol": "m_wwbb", "maxDepth": 5, "seed": DEFAULT_SEED}
    estimators = [
        DecisionTreeRegressor(predictionCol="tree", **common_params),
        RandomForestRegressor(predictionCol="forest", numTrees=20, **common_params),
        GBTRegressor(predictionCol="boosted", maxIter=20, **common_params),
    ]
    train_df, scored = holdout_splitter("collision_id").split(
        _load_total_mass_examples(spark, data_dir)
    )
    with cached(partition_by_key(train_df, ["collision_id"])) as cached_df:
        for model in map_concurrently(
            spark, partial(fit_stage, rows=cached_df), estimators, len(estimators)
        ):
            scored = model.transform(scored)
    prediction_cols = [estimator.getPredictionCol() for estimator in estimators]
    predictions = scored.unpivot(
        ["collision_id", "m_wwbb"], prediction_cols, "model", "prediction"
    )
    return predictions.select("model", "collision_id", "m_wwbb", "prediction")


def isotonic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a non-decreasing curve of total mass against `m_wbb` and evaluate it at each distinct `m_wbb`."""
    collisions = table(spark, data_dir, "collisions").filter(
        is_finite("m_wbb", "m_wwbb")
    )
    return fit_isotonic_curve(collisions, "m_wbb", "m_wwbb")


def poisson_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a review's vote count from its rating and year using a Poisson GLM with a log link."""
    reviews = (
        load_distinct_reviews(spark, data_dir, "rating", "useful_count", "review_date")
        .withColumn(
            "year",
            F.regexp_extract("review_date", r"(\d{4})\z", 1).try_cast("int")
            - _BASE_YEAR,
        )
        .filter(is_finite("rating", "year") & (F.col("useful_count") >= 0))
        .withColumn("reviews", F.lit(1))
    )
    train_df, test_df = holdout_splitter("review_id").split(reviews)
    # The count and mean per (rating, year) are sufficient statistics, so fit on aggregates instead of raw reviews.
    group_stats = train_df.groupBy("rating", "year").agg(
        F.sum("reviews").alias("reviews"), F.avg("useful_count").alias("useful_count")
    )
    glm = GeneralizedLinearRegression(
        family="poisson",
        labelCol="useful_count",
        weightCol="reviews",
        predictionCol="expected_votes",
        tol=1e-9,
    )
    model = train(
        [glm], group_stats.select("*", features(["rating", "year"])), "rating", "year"
    )
    scored = model.transform(test_df.select("*", features(["rating", "year"])))
    return scored.select("review_id", "useful_count", "expected_votes")


def survival_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull AFT model of task duration on bytes read and predict each task's median duration.

    Failed or killed attempts are right-censored: their observed duration is only a lower bound.
    """
    byte_cols = ["bytes_read", "remote_bytes_read", "local_bytes_read"]
    required_cols = [
        "has_metrics",
        "end_reason",
        "launch_time",
        "finish_time",
        *byte_cols,
    ]
    attempts = parse_events(
        table(spark, data_dir, "run_logs", spread=True), [TASK_END], required_cols
    )
    tasks = attempts.filter("has_metrics AND finish_time > launch_time").selectExpr(
        "app_id",
        "line_no",
        "finish_time - launch_time AS duration_ms",
        "double(end_reason <=> 'Success') AS finished",
        f"log1p({' + '.join(f'greatest(double({name}), 0D)' for name in byte_cols)}) AS log_bytes",
    )
    examples = store(tasks, "tasks").select("*", features(["log_bytes"]))
    aft = AFTSurvivalRegression(
        labelCol="duration_ms",
        censorCol="finished",
        quantileProbabilities=[0.5],
        quantilesCol="median",
        tol=1e-13,
    )
    return (
        fit_stage(aft, examples)
        .transform(examples)
        .select(
            "app_id",
            "line_no",
            "duration_ms",
            (F.col("finished") == 0).alias("censored"),
            vector_element("median", 0).alias("median_ms"),
        )
    )


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict drug ratings per condition by rank-10 matrix factorization, dropping unseen drugs and conditions."""
    reviews = load_distinct_reviews(
        spark, data_dir, "condition_name", "drug_name", "rating"
    ).filter(is_finite("rating"))
    train_df, test_df = holdout_splitter("review_id").split(reviews)
    factorizer = RatingFactorizer(
        userCol="condition_name", itemCol="drug_name", rank=10, regParam=0.3
    )
    return (
        factorizer.fit(train_df)
        .transform(test_df)
        .select("review_id", "rating", "prediction")
        .dropna()
    )
