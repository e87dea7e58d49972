"""Jobs that evaluate existing predictions for all logged models at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelyard.functions.numeric import is_finite
from modelyard.jobs.datasets import load_segment_vectors, table
from modelyard.jobs.running import load_bundled_spec, prepare_lazy_splits
from modelyard.operators import metrics
from modelyard.operators.evaluators import evaluate_groups
from modelyard.operators.silhouette import silhouette
from modelyard.runtime.caching import cached
from modelyard.runtime.frames import create_literal_table
from modelyard.runtime.session import map_concurrently

_MODEL_KEY = ["model_id"]


def filter_classified_examples(examples: DataFrame) -> DataFrame:
    """Return the classification examples that have a finite label and prediction."""
    return examples.filter("problem IN ('binary', 'multiclass')").filter(
        is_finite("label", "prediction")
    )


def _load_binary_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    examples = table(spark, data_dir, "scored_examples")
    return examples.filter("problem = 'binary' AND label IN (0, 1)").filter(
        is_finite("score")
    )


def eval_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and weighted F1, precision and recall for each classifier."""
    return metrics.compute_classification_metrics(
        filter_classified_examples(table(spark, data_dir, "scored_examples")),
        _MODEL_KEY,
    )


def eval_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 for each classifier, since averages hide performance on rare classes."""
    return metrics.compute_per_class_metrics(
        filter_classified_examples(table(spark, data_dir, "scored_examples")),
        _MODEL_KEY,
    )


def eval_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact areas under the ROC and precision-recall curves for each binary model."""
    return metrics.compute_auc_metrics(_load_binary_scores(spark, data_dir), _MODEL_KEY)


def eval_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each binary model's ROC AUC to within 0.005, without sorting its scores."""
    return metrics.approximate_roc_area(
        _load_binary_scores(spark, data_dir), _MODEL_KEY, error=0.005
    )


def eval_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for each regression model."""
    examples = table(spark, data_dir, "scored_examples").filter(
        "problem = 'regression'"
    )
    return metrics.compute_regression_metrics(
        examples.filter(is_finite("label", "prediction")), _MODEL_KEY
    )


def eval_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute squared Euclidean and cosine silhouette scores, treating the EEG segment classes as clusters."""
    distance_measures = {"squared_euclidean": "squaredEuclidean", "cosine": "cosine"}
    with cached(
        load_segment_vectors(spark, data_dir)
        .select("y", "features")
        .filter("y IS NOT NULL")
    ) as segments:

        def compute_silhouette(name: str) -> tuple:
            return name, *silhouette(
                segments, cluster="y", distance=distance_measures[name]
            )

        rows = map_concurrently(
            spark, compute_silhouette, distance_measures, len(distance_measures)
        )
    return create_literal_table(
        spark, rows, "distance string, segments bigint, silhouette double"
    )


def custom_evaluator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss and Brier score for each binary model, using custom evaluators configured in a spec."""
    spec = load_bundled_spec("probability_quality", data=data_dir)
    return evaluate_groups(
        prepare_lazy_splits(spark, spec).test, spec.evaluators, _MODEL_KEY
    )
