"""Tests for running MLlib stages and evaluators from a spec using their JVM class names."""

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from modelyard import Reader, run_experiment
from tests.plans.specs import component, make_tree_spec

NUMERIC_PARAMS = {"inputCol": "x", "outputCol": "out"}
VECTOR_PARAMS = {"inputCol": "features", "outputCol": "out"}
TEXT_PARAMS = {"inputCol": "text", "outputCol": "out"}
TOKEN_PARAMS = {"inputCol": "items", "outputCol": "out"}
FAST_FIT_PARAMS = {"maxIter": 2}

STAGES = {
    "feature.Binarizer": NUMERIC_PARAMS,
    "feature.BucketedRandomProjectionLSH": VECTOR_PARAMS | {"bucketLength": 2},
    "feature.Bucketizer": NUMERIC_PARAMS | {"splits": [0, 3, 10]},
    "feature.ChiSqSelector": {"numTopFeatures": 1, "outputCol": "out"},
    "feature.CountVectorizer": TOKEN_PARAMS,
    "feature.DCT": VECTOR_PARAMS,
    "feature.FeatureHasher": {"inputCols": ["x", "text"], "outputCol": "out"},
    "feature.HashingTF": TOKEN_PARAMS,
    "feature.IDF": VECTOR_PARAMS,
    "feature.Imputer": {"inputCols": ["x"], "outputCols": ["out"]},
    "feature.IndexToString": {
        "inputCol": "label",
        "outputCol": "out",
        "labels": ["no", "yes"],
    },
    "feature.Interaction": {"inputCols": ["x", "features"], "outputCol": "out"},
    "feature.MaxAbsScaler": VECTOR_PARAMS,
    "feature.MinHashLSH": VECTOR_PARAMS,
    "feature.MinMaxScaler": VECTOR_PARAMS,
    "feature.NGram": TOKEN_PARAMS,
    "feature.Normalizer": VECTOR_PARAMS,
    "feature.OneHotEncoderEstimator": {"inputCols": ["x"], "outputCols": ["out"]},
    "feature.PCA": VECTOR_PARAMS | {"k": 1},
    "feature.PolynomialExpansion": VECTOR_PARAMS,
    "feature.QuantileDiscretizer": NUMERIC_PARAMS,
    "feature.RFormula": {"formula": "label ~ x + text", "featuresCol": "out"},
    "feature.RegexTokenizer": TEXT_PARAMS,
    "feature.SQLTransformer": {
        "statement": "SELECT *, max(x) OVER (PARTITION BY id) AS out FROM __THIS__"
    },
    "feature.StandardScaler": VECTOR_PARAMS,
    "feature.StopWordsRemover": TOKEN_PARAMS,
    "feature.StringIndexer": TEXT_PARAMS,
    "feature.Tokenizer": TEXT_PARAMS,
    "feature.VectorIndexer": VECTOR_PARAMS,
    "feature.VectorSizeHint": {"inputCol": "features", "size": 2},
    "feature.VectorSlicer": VECTOR_PARAMS | {"indices": [1]},
    "feature.Word2Vec": TOKEN_PARAMS | {"vectorSize": 3},
    "classification.GBTClassifier": FAST_FIT_PARAMS,
    "classification.LinearSVC": FAST_FIT_PARAMS,
    "classification.LogisticRegression": FAST_FIT_PARAMS,
    "classification.MultilayerPerceptronClassifier": FAST_FIT_PARAMS
    | {"layers": [2, 2]},
    "classification.NaiveBayes": {},
    "classification.RandomForestClassifier": {"numTrees": 2},
    "regression.AFTSurvivalRegression": FAST_FIT_PARAMS
    | {"labelCol": "rating", "censorCol": "label"},
    "regression.DecisionTreeRegressor": {},
    "regression.GBTRegressor": FAST_FIT_PARAMS,
    "regression.GeneralizedLinearRegression": {},
    "regression.IsotonicRegression": {},
    "regression.LinearRegression": {},
    "regression.RandomForestRegressor": {"numTrees": 2},
    "clustering.BisectingKMeans": FAST_FIT_PARAMS,
    "clustering.GaussianMixture": FAST_FIT_PARAMS,
    "clustering.KMeans": FAST_FIT_PARAMS,
    "clustering.LDA": FAST_FIT_PARAMS | {"k": 2},
    "recommendation.ALS": FAST_FIT_PARAMS | {"userCol": "x", "itemCol": "label"},
    "fpm.FPGrowth": {},
}


class MixedReader(Reader):
    def read(self, spark):
        df = spark.range(0, 30, numPartitions=1).selectExpr(
            "id",
            "double(id % 7) AS x",
            "double(id % 2) AS label",
            "double(1 + id % 5) AS rating",
            "concat('a b', id % 3) AS text",
        )
        assembler = VectorAssembler(inputCols=["x", "rating"], outputCol="features")
        return assembler.transform(df.withColumn("items", F.split("text", " ")))


def run(spark, stages, evaluators):
    def build_component_specs(components):
        return {
            name: component(f"org.apache.spark.ml.{name}", **params)
            for name, params in components.items()
        }

    workflow = {
        "transformers": [],
        "estimators": list(build_component_specs(stages).values()),
        "evaluators": build_component_specs(evaluators),
    }
    spec = make_tree_spec(reader=component("mixed"), splitter=None, **workflow)
    return run_experiment(spark, spec, components={"mixed": MixedReader})


@pytest.mark.parametrize("name", STAGES)
def test_stage_runs_from_spec(spark, name):
    rows = run(spark, {name: STAGES[name]}, {}).results.collect()
    assert len(rows) == 30 and all(row[-1] is not None for row in rows)


def test_evaluators_run_from_spec(spark):
    evaluator_types = (
        "BinaryClassification",
        "MulticlassClassification",
        "Regression",
        "Clustering",
    )
    evaluators = {
        f"evaluation.{evaluator_type}Evaluator": {}
        for evaluator_type in evaluator_types
    }
    metrics = run(
        spark, {"classification.DecisionTreeClassifier": {}}, evaluators
    ).metrics
    assert all(-1 <= metrics[name] <= 1 for name in evaluators)
