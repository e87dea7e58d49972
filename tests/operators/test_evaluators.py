import numpy as np
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
    RegressionEvaluator,
)
from pyspark.ml.linalg import Vectors

from modelyard.operators.evaluators import (
    ClassificationQuality,
    RankingQuality,
    RegressionQuality,
    Silhouette,
    evaluate_groups,
    evaluate_named,
)
from modelyard.operators.lookup import BROADCAST_BYTES_SETTING
from modelyard.operators.metrics import (
    approximate_roc_area,
    compute_auc_metrics,
    compute_regression_metrics,
)
from modelyard.runtime.session import scoped_settings
from tests.support import (
    assert_rows_equal,
    jobs_started,
    pairwise_silhouette,
    collect_tuples,
)


@pytest.fixture
def scored(spark):
    return spark.range(400).selectExpr(
        "id % 2 AS model",
        "double(id % 3 = 0) AS label",
        "double(id % 7 % 3) AS prediction",
        "double(id % 11 - id % 3) AS score",
    )


def test_metrics_match_mllib(scored, many_partitions):
    classification_metrics = {
        "accuracy": "accuracy",
        "f1": "f1",
        "weighted_precision": "weightedPrecision",
    }
    auc_metrics = {"roc_area": "areaUnderROC", "pr_area": "areaUnderPR"}
    evaluators, mllib_evaluators = {}, {}
    for name, mllib_name in classification_metrics.items():
        evaluators[name] = ClassificationQuality(metricName=name)
        mllib_evaluators[name] = MulticlassClassificationEvaluator(
            metricName=mllib_name
        )
    for name, mllib_name in auc_metrics.items():
        evaluators[name] = RankingQuality(metricName=name, scoreCol="score")
        mllib_evaluators[name] = BinaryClassificationEvaluator(
            metricName=mllib_name, rawPredictionCol="score", numBins=0
        )
    for name in ("rmse", "mse", "mae", "r2"):
        evaluators[name], mllib_evaluators[name] = RegressionQuality(
            metricName=name
        ), RegressionEvaluator(metricName=name)
    assert evaluate_named(scored, evaluators) == pytest.approx(
        evaluate_named(scored, mllib_evaluators)
    )


def test_related_metrics_are_computed_in_one_pass(spark, scored):
    evaluators = {
        name: ClassificationQuality(metricName=name)
        for name in ("accuracy", "f1", "weighted_recall")
    }
    with jobs_started(spark) as single_metric_jobs:
        evaluators["f1"].evaluate(scored)
    with jobs_started(spark) as all_metrics_jobs:
        evaluate_named(scored, evaluators)
    assert len(all_metrics_jobs) == len(single_metric_jobs)


def test_metrics_are_computed_per_group(scored):
    evaluators = {
        "my.f1": ClassificationQuality(),
        "area": RankingQuality(scoreCol="score"),
    }
    expected = [
        (model, *evaluate_named(scored.filter(f"model = {model}"), evaluators).values())
        for model in (0, 1)
    ]
    assert_rows_equal(evaluate_groups(scored, evaluators, ["model"]), expected)


def test_metrics_are_none_for_empty_input(scored):
    evaluators = {
        "f1": ClassificationQuality(),
        "rmse": RegressionQuality(),
        "area": RankingQuality(scoreCol="score"),
    }
    assert evaluate_named(scored.filter("model > 1"), evaluators) == dict.fromkeys(
        evaluators
    )


def test_regression_metrics_are_invariant_to_large_offset(scored):
    shifted_df = scored.selectExpr(
        "label + 1e8 AS label", "prediction + 1e8 AS prediction"
    )
    assert_rows_equal(
        compute_regression_metrics(shifted_df),
        collect_tuples(compute_regression_metrics(scored)),
    )


@pytest.mark.parametrize(
    "score", ["x", "exp(40 * x)", "1e6 + x / 1e6", "if(id % 3 = 0, 0.5, x)", "int(x)"]
)
def test_approximate_auc_is_robust_to_score_scale_and_ties(spark, score):
    df = spark.range(0, 60_000, 1, 30).selectExpr(
        "id", "int(id % 5 = 0) AS label", "randn(1) + label AS x"
    )
    df = df.selectExpr("label", f"double({score}) AS score")
    assert approximate_roc_area(df).first().roc_area == pytest.approx(
        compute_auc_metrics(df).first().roc_area, abs=0.005
    )


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([(0, 0.0), (0, 1.0)], None),
        ([(0, 0.0), (0, 1.0), (1, 3.0)], (8 / 9 + 3 / 4 + 0) / 3),
        ([(0, 0.1)] * 3 + [(1, 0.1)] * 7, 0.0),
    ],
)
def test_silhouette_handles_single_cluster_singletons_and_identical_points(
    spark, points, expected
):
    rows = [(cluster, Vectors.dense(x, 0.7)) for cluster, x in points]
    df = spark.createDataFrame(rows, ["prediction", "features"])
    assert Silhouette().evaluate(df) == pytest.approx(expected)


@pytest.mark.parametrize("budget", ["16000000", "3000"])
def test_silhouette_handles_many_clusters_of_high_dimensional_vectors(spark, budget):
    rng = np.random.default_rng(0)
    num_features = 3_231_961
    dense = rng.random((120, 30)) * (rng.random((120, 30)) < 0.2)
    clusters = np.minimum(np.arange(1, 121) // 2, 49)
    vectors = [
        Vectors.sparse(num_features, 100_000 * np.flatnonzero(row), row[row > 0])
        for row in dense
    ]
    df = spark.createDataFrame(
        zip(clusters.tolist(), vectors), ["prediction", "features"]
    ).coalesce(2)
    with scoped_settings(spark, {BROADCAST_BYTES_SETTING: budget}):
        assert Silhouette().evaluate(df) == pytest.approx(
            pairwise_silhouette(dense @ dense.T, clusters)
        )
