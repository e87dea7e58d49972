"""End-to-end experiment jobs, each configured by a spec in `specs/` and writing its own reports."""

from __future__ import annotations

import statistics
from collections import Counter
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.jobs.running import (
    COLUMN_LISTS,
    load_bundled_spec,
    resolve_output_dir,
    run_bundled_spec,
    read_spec_text,
)
from modelyard.plans.experiment import (
    Outcome,
    prepare_sides,
    run_experiment,
    train_and_report,
)
from modelyard.plans.reports import read_report
from modelyard.plans.series import Series
from modelyard.plans.spec import Spec
from modelyard.runtime import files
from modelyard.runtime.frames import create_literal_table
from modelyard.runtime.scratch import scratch_scope
from modelyard.sources.tables import SparkWriter


def _mllib_spec(classname: str, **parameters: object) -> dict:
    return {"classname": f"org.apache.spark.ml.{classname}", "parameters": parameters}


def _tree_spec(max_depth: int) -> dict:
    return _mllib_spec("classification.DecisionTreeClassifier", maxDepth=max_depth)


CLASSIFIERS = {
    "tree": _tree_spec(10),
    "svm": _mllib_spec("classification.LinearSVC", regParam=0.001),
    "logistic": _mllib_spec("classification.LogisticRegression", regParam=0.001),
    "forest": _mllib_spec(
        "classification.RandomForestClassifier", numTrees=20, maxDepth=5
    ),
}
_CLASSIFICATION_EVALUATORS = {
    name: {"classname": "ClassificationQuality", "parameters": {"metricName": name}}
    for name in ("accuracy", "f1")
}


def _build_metrics_row(outcome: Outcome, *metrics: str) -> DataFrame:
    """Return a single-row DataFrame with the train, test and rejected row counts and the requested metrics."""
    source_df = outcome.sides.source
    train_count, test_count = outcome.sides.count_rows()
    row = [
        train_count,
        test_count,
        source_df.count() - train_count - test_count,
        *map(outcome.metrics.get, metrics),
    ]
    columns = [
        "train_count bigint, test_count bigint, rejected_count bigint",
        *(f"{name} double" for name in metrics),
    ]
    return create_literal_table(source_df.sparkSession, [row], ", ".join(columns))


def _read_report_without_timings(spark: SparkSession, run_dir: str) -> DataFrame:
    """Read a run's report, excluding the nondeterministic timing metrics."""
    return read_report(spark, files.join(run_dir, "report")).filter(
        "name NOT IN ('fitTime', 'transformTime')"
    )


def _collision_run_variables(
    data_dir: str, estimator: dict, **overrides: object
) -> dict:
    """Build the variables for one run of the `collision_model` spec."""
    defaults = {
        "evaluators": _CLASSIFICATION_EVALUATORS,
        "storage": "MEMORY_AND_DISK",
        "lazily": False,
    }
    return {
        **COLUMN_LISTS,
        **defaults,
        **overrides,
        "data": data_dir,
        "estimator": estimator,
    }


def _read_series_metrics(
    spark: SparkSession, series: Series, key_expr: str
) -> DataFrame:
    """Read one row of metrics from each run's report. `key_expr` is a SQL expression over the `run` name column."""
    summary_df = series.summary(
        spark, ["trainCount", "testCount", *_CLASSIFICATION_EVALUATORS]
    )
    return summary_df.selectExpr(
        key_expr,
        "bigint(trainCount) AS train_count",
        "bigint(testCount) AS test_count",
        *_CLASSIFICATION_EVALUATORS,
    )


def seizure_tree_experiment(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify EEG segments from CSV files with a decision tree."""
    outcome = run_bundled_spec(
        spark,
        "seizure_tree",
        input=csv_dir,
        output=resolve_output_dir(spark, output_dir),
    )
    return _build_metrics_row(outcome, "accuracy", "f1")


def drug_rating_experiment(
    spark: SparkSession, tsv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read reviews from TSV files and predict ratings from five indexed categorical features and the vote count."""
    outcome = run_bundled_spec(
        spark,
        "drug_rating",
        input=tsv_dir,
        output=resolve_output_dir(spark, output_dir),
    )
    return _build_metrics_row(outcome, "accuracy", "f1")


def collision_svm_experiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify collisions as signal or background with a linear SVM on standardised features."""
    outcome = run_bundled_spec(
        spark,
        "collision_svm",
        data=data_dir,
        output=resolve_output_dir(spark, output_dir),
    )
    return _build_metrics_row(outcome, "accuracy", "f1", "roc_area")


def url_svm_experiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect malicious URLs with a linear SVM over millions of sparse features."""
    outcome = run_bundled_spec(
        spark, "url_svm", data=data_dir, output=resolve_output_dir(spark, output_dir)
    )
    return _build_metrics_row(outcome, "accuracy", "f1")


def abstract_kmeans_experiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster all abstracts by their TF-IDF vectors and return the assignments with the overall silhouette score."""
    run_dir = resolve_output_dir(spark, output_dir)
    outcome = run_bundled_spec(spark, "abstract_kmeans", data=data_dir, output=run_dir)
    clusters_df = spark.read.parquet(files.join(run_dir, "clusters"))
    return clusters_df.withColumn(
        "silhouette", F.lit(outcome.metrics["silhouette"]).cast("double")
    )


def review_text_experiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict whether a review's rating is low, medium or high from its text."""
    run_dir = resolve_output_dir(spark, output_dir)
    run_bundled_spec(spark, "review_text", data=data_dir, output=run_dir)
    return spark.read.parquet(files.join(run_dir, "predictions"))


def mass_regression_experiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a collision's total mass with a spec that configures every component, and return its report."""
    run_dir = resolve_output_dir(spark, output_dir)
    run_bundled_spec(spark, "mass_regression", data=data_dir, output=run_dir)
    return _read_report_without_timings(spark, run_dir)


def metrics_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate existing multiclass predictions using a spec with no train/test split or model."""
    run_dir = resolve_output_dir(spark, output_dir)
    run_bundled_spec(spark, "logged_predictions", data=data_dir, output=run_dir)
    return _read_report_without_timings(spark, run_dir)


def own_run_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    level: str = "stage",
) -> DataFrame:
    """Fit and apply a decision tree, and return stage- or task-level execution metrics for only those two phases."""
    run_dir = resolve_output_dir(spark, output_dir)
    spec = replace(
        load_bundled_spec(
            "collision_model",
            **_collision_run_variables(data_dir, CLASSIFIERS["tree"]),
            output=run_dir,
        ),
        profile_level=level,
        profile_writer=SparkWriter(
            format="csv",
            location=files.join(run_dir, "profile"),
            options={"header": True},
        ),
    )
    return run_experiment(spark, spec).profile


def fit_score_timing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Benchmark a decision tree, an SVM and k-means sequentially at each input storage level.

    A lazy run persists nothing, so its storage level is `NONE`. Its `fit_ms` includes reading the input, and its
    `score_ms` covers only query planning. Each model has an unreported warm-up run so that JVM warm-up does not
    inflate the timings of the first storage level.
    """
    estimators = {
        "tree": _tree_spec(5),
        "svm": _mllib_spec("classification.LinearSVC", regParam=0.001),
        "kmeans": _mllib_spec("clustering.KMeans", k=2),
    }
    storage_configs = {"warmup": {"storage": "MEMORY_ONLY"}}
    storage_configs |= {
        level: {"storage": level}
        for level in ("MEMORY_ONLY", "MEMORY_AND_DISK", "DISK_ONLY")
    }
    storage_configs |= {"NONE": {"storage": "NONE", "lazily": True}}
    runs = {
        f"{model_name}-{config_name}": _collision_run_variables(
            data_dir, estimator, evaluators={}, **config
        )
        for config_name, config in storage_configs.items()
        for model_name, estimator in estimators.items()
    }
    series = Series(
        read_spec_text("collision_model"), runs, resolve_output_dir(spark, output_dir)
    )
    series.run(spark)
    timings_df = series.summary(
        spark, ["trainCount", "testCount", "fitTime", "transformTime"]
    )
    return timings_df.filter("NOT endswith(run, '-warmup')").selectExpr(
        "split_part(run, '-', 1) AS model",
        "split_part(run, '-', 2) AS storage",
        "endswith(run, '-NONE') AS lazily",
        "bigint(trainCount) AS train_count",
        "bigint(testCount) AS test_count",
        "fitTime AS fit_ms",
        "transformTime AS score_ms",
    )


def model_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train four classifiers in parallel on one cached split, and flag the one with the highest F1."""
    runs = {
        name: _collision_run_variables(data_dir, estimator)
        for name, estimator in CLASSIFIERS.items()
    }
    series = Series(
        read_spec_text("collision_model"), runs, resolve_output_dir(spark, output_dir)
    )
    series.run(spark, parallelism=len(runs))
    metrics_df = _read_series_metrics(spark, series, "run AS model")
    best_model_name = metrics_df.orderBy(F.desc("f1"), "model").first().model
    return metrics_df.withColumn("is_best", F.col("model") == best_model_name)


def tree_depth_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_after: int = 2,
) -> DataFrame:
    """Sweep five decision tree depths, stopping after `stop_after` runs and then resuming the remaining runs."""
    runs = {
        f"depth-{depth}": _collision_run_variables(data_dir, _tree_spec(depth))
        for depth in (2, 4, 6, 8, 10)
    }
    series = Series(
        read_spec_text("collision_model"), runs, resolve_output_dir(spark, output_dir)
    )
    series.run(spark, max_runs=stop_after, parallelism=len(runs))
    series.run(spark, parallelism=len(runs))
    return _read_series_metrics(
        spark, series, "int(split_part(run, '-', 2)) AS max_depth"
    )


def repeated_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 3
) -> DataFrame:
    """Predict ratings with a decision tree on repeated random splits to measure how its metrics vary across splits.

    Returns one row per run and rating, with the counts underlying the run's `accuracy` and `f1`. `f1_deviation` is the
    sample standard deviation over all runs, so at least two runs are required.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    rows = []
    f1_scores = []
    for run_no in range(1, runs + 1):
        with scratch_scope(spark):
            outcome = run_bundled_spec(
                spark,
                "rating_holdout",
                data=data_dir,
                output=files.join(base_dir, f"run-{run_no}"),
            )
            train_counts = Counter(
                dict(outcome.sides.train.groupBy("label").count().collect())
            )
            test_counts, pred_counts, correct_counts = Counter(), Counter(), Counter()
            for label, prediction, count in (
                outcome.results.groupBy("label", "prediction").count().collect()
            ):
                test_counts[label] += count
                pred_counts[prediction] += count
                correct_counts[label] += count * (label == prediction)
        f1_scores.append(outcome.metrics["f1"])
        for label in range(1, 11):
            counts = (
                train_counts[label] + test_counts[label],
                test_counts[label],
                pred_counts[label],
                correct_counts[label],
            )
            rows.append(
                (run_no, label, *counts, outcome.metrics["accuracy"], f1_scores[-1])
            )
    counts_schema = ", ".join(
        f"{name}_rows bigint" for name in ("label", "test", "predicted", "correct")
    )
    metrics_df = create_literal_table(
        spark,
        rows,
        f"run_no int, label int, {counts_schema}, accuracy double, f1 double",
    )
    return metrics_df.withColumn("f1_deviation", F.lit(statistics.stdev(f1_scores)))


def fit_time_by_size(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layouts: Sequence[tuple[int, int]] = (
        (100, 4),
        (100, 8),
        (100, 16),
        (25, 8),
        (50, 8),
    ),
) -> DataFrame:
    """Benchmark a decision tree, an SVM and k-means sequentially across sample sizes and partition counts.

    Each layout pairs a percentage of the collisions, sampled by hash, with a partition count. `quality` is the test
    set accuracy, or the test set silhouette score for k-means.

    The partition count is fixed regardless of row count, so partitions are cached in memory in serialized form, which
    PySpark compresses (`spark.rdd.compress`). Timings include decompression and deserialization.
    """
    accuracy = _CLASSIFICATION_EVALUATORS["accuracy"]
    silhouette = {"classname": "Silhouette"}
    models = {
        "tree": (_tree_spec(10), accuracy, lambda model: None),
        "svm": (
            _mllib_spec("classification.LinearSVC"),
            accuracy,
            lambda model: model.summary().totalIterations,
        ),
        "kmeans": (
            _mllib_spec("clustering.KMeans", k=8, solver="row"),
            silhouette,
            lambda model: model.summary.numIter,
        ),
    }
    base_dir = resolve_output_dir(spark, output_dir)

    def load_validated_spec(name: str, percent: int, num_partitions: int) -> Spec:
        estimator, evaluator, _ = models[name]
        run_dir = files.join(base_dir, f"{name}-{percent}-{num_partitions}")
        variables = {
            "percent": percent,
            "partitions": num_partitions,
            "estimator": estimator,
            "evaluator": evaluator,
        }
        spec = load_bundled_spec(
            "collision_share", data=data_dir, output=run_dir, **variables
        )
        spec.check_outputs(spark)
        return spec

    specs = {
        layout: {name: load_validated_spec(name, *layout) for name in models}
        for layout in layouts
    }
    rows = []
    for layout, specs_by_model in specs.items():
        with scratch_scope(spark), prepare_sides(
            spark, specs_by_model["tree"]
        ) as splits:
            for name, spec in specs_by_model.items():
                outcome, get_iterations = (
                    train_and_report(spec, splits),
                    models[name][-1],
                )
                metric_values = map(
                    outcome.metrics.get, ("fitTime", "transformTime", "quality")
                )
                rows.append(
                    (
                        name,
                        *layout,
                        *splits.count_rows(),
                        get_iterations(outcome.model.stages[-1]),
                        *metric_values,
                    )
                )
    run_schema = "model string, size_percent int, partitions int, train_count bigint, test_count bigint, rounds int"
    return create_literal_table(
        spark, rows, f"{run_schema}, fit_ms double, transform_ms double, quality double"
    )
