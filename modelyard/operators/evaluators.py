"""Evaluators for use in specs. Unlike MLlib's, they can compute several metrics in one pass and per group."""

from __future__ import annotations

from abc import abstractmethod
from collections import defaultdict
from collections.abc import Hashable, Iterator, Mapping, Sequence

from pyspark.ml.evaluation import Evaluator
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.expressions import quoted
from modelyard.functions.vectors import vector_element
from modelyard.operators import metrics
from modelyard.operators.silhouette import silhouette
from modelyard.params import Configurable, Setting, one_of, text
from modelyard.runtime.frames import union_by_name


class GroupEvaluator(Configurable, Evaluator):
    """Base class for per-group evaluators. Evaluators with the same `batch_key` are computed together."""

    @abstractmethod
    def batch_key(self) -> Hashable:
        """Return a key shared by all evaluators that can be computed in a single `evaluate_batch` call."""

    @abstractmethod
    def evaluate_batch(
        self, rows: DataFrame, keys: Sequence[str], batch: Mapping[str, GroupEvaluator]
    ) -> DataFrame:
        """Return one row per group, with `keys` and a column for each named evaluator in `batch`."""

    def _evaluate(self, dataset: DataFrame) -> float | None:
        return evaluate_named(dataset, {"value": self})["value"]


class AggregateEvaluator(GroupEvaluator):
    """Base class for metrics defined by an aggregate expression. This is the simplest way to add a metric."""

    @abstractmethod
    def expression(self) -> Column:
        """Return the aggregate expression, e.g. `F.avg(F.abs(F.col("label") - F.col("prediction")))`."""

    def batch_key(self) -> Hashable:
        return AggregateEvaluator

    def evaluate_batch(
        self, rows: DataFrame, keys: Sequence[str], batch: Mapping[str, GroupEvaluator]
    ) -> DataFrame:
        return rows.groupBy(*keys).agg(
            *(evaluator.expression().alias(name) for name, evaluator in batch.items())
        )


class _SummaryEvaluator(GroupEvaluator):
    """Base class for evaluators that select the `metricName` column from a summary of related metrics."""

    labelCol = Setting("the truth", text, "label")

    @abstractmethod
    def summarize(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute all related metrics for each group."""

    def batch_key(self) -> Hashable:
        return type(self), *(
            value
            for name, value in sorted(vars(self.settings).items())
            if name != "metricName"
        )

    def evaluate_batch(
        self, rows: DataFrame, keys: Sequence[str], batch: Mapping[str, GroupEvaluator]
    ) -> DataFrame:
        metric_cols = (
            F.col(evaluator.settings.metricName).alias(name)
            for name, evaluator in batch.items()
        )
        return self.summarize(rows, keys).select(*keys, *metric_cols)


class ClassificationQuality(_SummaryEvaluator):
    """Evaluates accuracy or support-weighted F1, precision or recall."""

    metricName = Setting(
        "which measure",
        one_of("accuracy", "f1", "weighted_precision", "weighted_recall"),
        "f1",
    )
    predictionCol = Setting("the predicted class", text, "prediction")

    def summarize(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        return metrics.compute_classification_metrics(
            rows, keys, self.settings.labelCol, self.settings.predictionCol
        )


class RegressionQuality(_SummaryEvaluator):
    """Evaluates regression predictions using RMSE, MSE, MAE or R-squared."""

    metricName = Setting("which measure", one_of("rmse", "mse", "mae", "r2"), "rmse")
    predictionCol = Setting("the predicted value", text, "prediction")

    def summarize(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        return metrics.compute_regression_metrics(
            rows, keys, self.settings.labelCol, self.settings.predictionCol
        )

    def isLargerBetter(self) -> bool:
        return self.settings.metricName == "r2"


class RankingQuality(_SummaryEvaluator):
    """Evaluates the exact area under the ROC or precision-recall curve. MLlib's evaluator bins scores by default."""

    metricName = Setting("which area", one_of("roc_area", "pr_area"), "roc_area")
    scoreCol = Setting(
        "the score for label 1, or a vector with one score per class",
        text,
        "rawPrediction",
    )

    def summarize(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        score_col = self.settings.scoreCol
        score = (
            vector_element(score_col, 1)
            if isinstance(rows.schema[score_col].dataType, VectorUDT)
            else F.col(score_col)
        )
        return metrics.compute_auc_metrics(
            rows.withColumn(score_col, score), keys, self.settings.labelCol, score_col
        )


class Silhouette(Configurable, Evaluator):
    """Evaluates the mean silhouette score. Returns None for a single cluster, where MLlib's evaluator fails."""

    featuresCol = Setting("the vectors", text, "features")
    predictionCol = Setting("their clusters", text, "prediction")
    distanceMeasure = Setting(
        "how vectors are compared",
        one_of("squaredEuclidean", "cosine"),
        "squaredEuclidean",
    )

    def _evaluate(self, dataset: DataFrame) -> float | None:
        settings = self.settings
        return silhouette(
            dataset,
            settings.featuresCol,
            settings.predictionCol,
            settings.distanceMeasure,
        )[1]


def _evaluate_batches(
    rows: DataFrame, evaluators: Mapping[str, Evaluator], keys: Sequence[str]
) -> Iterator[DataFrame]:
    batches: dict[Hashable, dict[str, GroupEvaluator]] = defaultdict(dict)
    for name, evaluator in evaluators.items():
        if isinstance(evaluator, GroupEvaluator):
            batches[evaluator.batch_key()][name] = evaluator
    for batch in batches.values():
        yield next(iter(batch.values())).evaluate_batch(rows, keys, batch)


def evaluate_named(
    rows: DataFrame, evaluators: Mapping[str, Evaluator]
) -> dict[str, float | None]:
    """Return each evaluator's metric over all of `rows`, keyed by name. MLlib evaluators are also supported."""
    results = {}
    for metrics_df in _evaluate_batches(rows, evaluators, keys=()):
        results.update(metrics_df.first().asDict())
    results.update(
        {
            name: evaluator.evaluate(rows)
            for name, evaluator in evaluators.items()
            if name not in results
        }
    )
    return {
        name: None if results[name] is None else float(results[name])
        for name in evaluators
    }


def evaluate_groups(
    rows: DataFrame, evaluators: Mapping[str, GroupEvaluator], keys: Sequence[str]
) -> DataFrame:
    """Group by `keys` and return one row per group, with a column for each named evaluator."""
    if not evaluators or not all(
        isinstance(evaluator, GroupEvaluator) for evaluator in evaluators.values()
    ):
        raise TypeError("evaluation per group needs one or more GroupEvaluators")
    metric_dfs = list(_evaluate_batches(rows, evaluators, keys))
    if len(metric_dfs) == 1:
        return metric_dfs[0]
    return (
        union_by_name(metric_dfs)
        .groupBy(*keys)
        .agg(*(F.max(quoted(name)).alias(name) for name in evaluators))
    )
