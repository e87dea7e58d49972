"""Test SparseLinearSVC, an SVM with a partitioned weight vector, against MLlib's LinearSVC."""

import random

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC
from pyspark.ml.linalg import Vectors

from modelyard import ExperimentError
from modelyard.operators.svm import SparseLinearSVC


@pytest.fixture
def examples(spark):
    rng = random.Random(3)
    feature_maps = [
        {rng.randrange(1, 90): rng.gauss(i % 2, 2) for _ in range(6)} | {0: 0.1}
        for i in range(300)
    ]
    rows = [
        (i, i % 2, Vectors.sparse(100, features))
        for i, features in enumerate(feature_maps)
    ]
    return spark.createDataFrame(rows, ["id", "label", "features"]).coalesce(2)


@pytest.mark.parametrize("partitions", [1, 3])
def test_objective_history_and_model_match_mllib(spark, examples, partitions):
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    model = SparseLinearSVC(regParam=0.01, maxIter=13, partitions=partitions).fit(
        examples
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids
    mllib_model = LinearSVC(regParam=0.01, maxIter=13, standardization=False).fit(
        examples
    )
    np.testing.assert_allclose(
        model.summary.objectiveHistory, mllib_model.summary().objectiveHistory
    )
    np.testing.assert_allclose(
        [*model.coefficients, model.intercept],
        [*mllib_model.coefficients, mllib_model.intercept],
    )
    assert not model.coefficients[[0, *range(90, 100)]].any()
    for actual, expected in zip(
        model.transform(examples).collect(),
        mllib_model.transform(examples).collect(),
        strict=True,
    ):
        assert (
            actual.asDict().keys() == expected.asDict().keys()
            and actual.prediction == expected.prediction
        )
        np.testing.assert_allclose(actual.rawPrediction, expected.rawPrediction)


@pytest.mark.parametrize("label", ["2 * label - 1", "label / 2", "nullif(label, 0)"])
def test_fit_rejects_invalid_labels(examples, label):
    with pytest.raises(ValueError, match="labels must be 0 or 1"):
        SparseLinearSVC().fit(examples.selectExpr(f"{label} AS label", "features"))


def test_transform_raises_after_fit_on_empty_input(examples):
    with pytest.raises(ExperimentError, match="no rows to learn from"):
        SparseLinearSVC().fit(examples.limit(0)).transform(examples)
