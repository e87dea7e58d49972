"""Jobs that each run a single step of an experiment and return its output."""

from __future__ import annotations

from dataclasses import replace
from itertools import product

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.vectors import array_sum, vector_values
from modelyard.jobs.datasets import table
from modelyard.jobs.running import (
    load_bundled_spec,
    get_lazy_results,
    prepare_lazy_splits,
    resolve_output_dir,
    run_bundled_spec,
    score_holdout,
)
from modelyard.operators.columns import filter_finite
from modelyard.operators.splitters import KeyedSplitter, RandomSplitter
from modelyard.params import DEFAULT_SEED
from modelyard.plans.experiment import prepare_sides
from modelyard.runtime.frames import create_literal_table, union_by_name

# A window over raw reviews would be skewed: all rows for the most common drug or condition would land in one task.
# Instead, salt the reviews, run the windows over per-salt aggregates, and include the salt in the join keys.
REVIEW_CONTEXT_STATEMENT = """
WITH reviews AS (
    SELECT DISTINCT review_id, drug_name, condition_name, rating, useful_count, pmod(hash(review_id), {salts}) AS salt
    FROM __THIS__
), drugs AS (
    SELECT drug_name, salt, sum(count(*)) OVER drug AS drug_total, sum(sum(rating)) OVER drug AS rating_total
    FROM reviews GROUP BY drug_name, salt
    WINDOW drug AS (PARTITION BY drug_name)
), ranks AS (
    SELECT *, dense_rank() OVER (PARTITION BY condition_name ORDER BY useful_count DESC) AS useful_rank
    FROM (SELECT DISTINCT condition_name, useful_count, salt FROM reviews WHERE useful_count IS NOT NULL)
)
SELECT review_id, drug_total, try_divide(rating_total - rating, drug_total - 1) AS others_mean, useful_rank
FROM reviews AS r
LEFT JOIN drugs AS d ON r.drug_name <=> d.drug_name AND r.salt = d.salt
LEFT JOIN ranks AS k ON r.condition_name <=> k.condition_name AND r.useful_count = k.useful_count AND r.salt = k.salt
"""


def split_random(
    spark: SparkSession, data_dir: str, seed: int | None = DEFAULT_SEED
) -> DataFrame:
    """Randomly split collisions 80/20 into training and test sets."""
    collisions = table(spark, data_dir, "collisions").select("collision_id", "label")
    splits = RandomSplitter(weights=[8, 2], seed=seed).split(collisions)
    return union_by_name(
        df.withColumn("side", F.lit(name))
        for name, df in zip(("train", "test"), splits)
    )


def split_seeded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split segments 80/10/10 by recording, so that no recording leaks across splits."""
    recording_expr = "substr(segment_id, instr(segment_id, '.') + 1) AS recording"
    segments = table(spark, data_dir, "eeg_segments").selectExpr(
        "segment_id", recording_expr
    )
    splits = KeyedSplitter(weights=[8, 1, 1], keys=["recording"], seed=42).split(
        segments
    )
    return union_by_name(
        df.withColumn("part_no", F.lit(index)) for index, df in enumerate(splits)
    )


def split_none(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression using a spec without a splitter and return its in-sample residuals."""
    results = get_lazy_results(spark, load_bundled_spec("in_sample_fit", data=data_dir))
    return results.selectExpr(
        "collision_id", "m_wwbb", "prediction", "m_wwbb - prediction AS residual"
    )


def custom_splitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split reviews by date with a custom splitter. Rows excluded from both splits are labelled `undated`."""
    splits = prepare_lazy_splits(
        spark, load_bundled_spec("review_date_split", data=data_dir)
    )
    reviews = splits.preparation.transform(splits.source)
    undated = reviews.filter("reviewed_on IS NULL").withColumn("side", F.lit("undated"))
    return union_by_name([splits.together(), undated]).select(
        "review_id", "reviewed_on", "side"
    )


def sql_stage(
    spark: SparkSession, data_dir: str, statement: str | None = None
) -> DataFrame:
    """Use a spec's SQL stage to enrich each review with per-drug aggregates and its vote rank within its condition."""
    statement = statement or REVIEW_CONTEXT_STATEMENT.format(
        salts=spark.conf.get("spark.sql.shuffle.partitions")
    )
    return prepare_lazy_splits(
        spark, load_bundled_spec("review_context", data=data_dir, statement=statement)
    ).test


def custom_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract signal features for each segment with a custom transformer and a custom estimator."""
    segments = prepare_lazy_splits(
        spark, load_bundled_spec("signal_features", data=data_dir)
    ).together()
    return segments.select(
        "segment_id", "side", "line_length", "peak_to_peak", "relative_length"
    )


def preprocess_on_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise a mass column in a preprocessor, which is fitted on the training set only."""
    splits = prepare_lazy_splits(
        spark, load_bundled_spec("standardised_mass", data=data_dir)
    )
    return splits.together().select("collision_id", "side", "scaled")


def transform_before_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise a mass column in a transformer, which is fitted on all rows, including the test set."""
    spec = load_bundled_spec("standardised_mass", data=data_dir)
    pre_split_spec = replace(
        spec, transformers=[*spec.transformers, *spec.preprocessors], preprocessors=[]
    )
    return (
        prepare_lazy_splits(spark, pre_split_spec)
        .together()
        .select("collision_id", "side", "scaled")
    )


def materialize_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute split statistics for each storage level, eager and lazy, to show that caching does not affect results."""
    l1_norm = array_sum(
        F.transform(vector_values("features"), lambda value: F.abs(value))
    )
    stats = []
    for storage_level, is_lazy in product(
        ("MEMORY_ONLY", "MEMORY_AND_DISK", "DISK_ONLY"), (False, True)
    ):
        spec = load_bundled_spec(
            "collision_sides", data=data_dir, storage=storage_level, lazily=is_lazy
        )
        with prepare_sides(spark, spec) as splits:
            totals = (
                splits.together()
                .groupBy("side")
                .agg(F.count("*"), F.expr("count_if(label = 1)"), F.sum(l1_norm))
            )
            split_totals = {name: values for name, *values in totals.collect()}
        stats += [
            (storage_level, is_lazy, name, *split_totals.get(name, (0, 0, 0.0)))
            for name in ("train", "test")
        ]
    schema = "storage string, lazily boolean, side string, row_count bigint, signal_count bigint, abs_total double"
    return create_literal_table(spark, stats, schema)


def fit_estimators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain two linear regressions, using the first model's prediction as a feature of the second."""
    mass_cols = ["m_bb", "m_jj", "m_jlv", "m_wbb", "m_wwbb"]
    collisions = filter_finite(table(spark, data_dir, "collisions"), mass_cols).select(
        "collision_id", *mass_cols
    )
    stages = [
        VectorAssembler(inputCols=["m_bb", "m_jj"], outputCol="first_features"),
        LinearRegression(
            featuresCol="first_features",
            labelCol="m_wbb",
            predictionCol="first_guess",
            solver="normal",
        ),
        VectorAssembler(inputCols=["first_guess", "m_jlv"], outputCol="features"),
        LinearRegression(labelCol="m_wwbb", solver="normal"),
    ]
    scored = score_holdout(stages, collisions, "collision_id")
    return scored.select("collision_id", "m_wwbb", "first_guess", "prediction")


def postprocess_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise predictions in a postprocessor, which is fitted on the scored test set, and report the outliers."""
    outcome = run_bundled_spec(
        spark,
        "standardised_predictions",
        data=data_dir,
        output=resolve_output_dir(spark, output_dir),
    )
    return outcome.results.select("collision_id", "prediction", "scaled")
