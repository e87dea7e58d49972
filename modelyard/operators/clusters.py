"""Spherical k-means, plus per-row metrics that MLlib's models do not provide: centroid distance and cluster size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.errors import ExperimentError
from modelyard.functions.expressions import literal_array
from modelyard.functions.vectors import (
    array_sum,
    infer_vector_size,
    is_nonzero,
    literal_vector,
)
from modelyard.operators.columns import ColumnSelector
from modelyard.operators.fitting import EmptyInputModel
from modelyard.params import (
    DEFAULT_SEED,
    Learner,
    Setting,
    Stage,
    to_int,
    positive_integer,
    text,
)

MODEL_BYTES_SETTING = "spark.modelyard.modelBytes"
DEFAULT_MODEL_BYTES = 1024 * 1024 * 1024

_DIRECTION = "_direction"


def check_dense_model_size(rows: DataFrame, features_col: str, k: int) -> None:
    """Fail before training if a model of `k` dense vectors would be too large to collect and broadcast."""
    model_bytes = 8 * k * infer_vector_size(rows, features_col)
    max_bytes = int(
        rows.sparkSession.conf.get(MODEL_BYTES_SETTING, str(DEFAULT_MODEL_BYTES))
    )
    if model_bytes > max_bytes:
        raise ExperimentError(
            f"the model would take {model_bytes} bytes; hash the features or raise {MODEL_BYTES_SETTING}"
        )


class SphericalKMeans(Learner):
    """K-means with unit-length centres. For unit vectors, cosine and Euclidean distance give the same nearest centre.

    On sparse text, an unnormalized centre shrinks towards the origin as its cluster grows and then attracts nearly
    every row, leaving the other clusters as singletons. MLlib's cosine k-means avoids this but fails on zero vectors.
    Zero vectors are equidistant from all centres, so they are excluded from training and assigned to a single cluster.
    """

    k = Setting("the most clusters to find", positive_integer)
    featuresCol = Setting("the vectors", text, "features")
    predictionCol = Setting("each row's cluster, from 0", text, "prediction")
    maxIter = Setting("the most passes over the rows", positive_integer, 20)
    seed = Setting("decides the starting centres", to_int, DEFAULT_SEED)

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        settings = self.settings
        check_dense_model_size(dataset, settings.featuresCol, settings.k)
        imputer = ZeroVectorImputer(
            inputCol=settings.featuresCol,
            size=infer_vector_size(dataset, settings.featuresCol),
        )
        kmeans = KMeans(
            **vars(settings)
            | {"featuresCol": _DIRECTION, "distanceMeasure": "cosine", "solver": "row"}
        )
        nonzero_df = dataset.filter(is_nonzero(settings.featuresCol))
        model = kmeans.fit(
            imputer.transform(dataset if nonzero_df.isEmpty() else nonzero_df)
        )
        return PipelineModel(
            [imputer, model, ColumnSelector(columns=[f"* EXCEPT ({_DIRECTION})"])]
        )


class ZeroVectorImputer(Stage):
    """Copies a vector column, replacing zero vectors with the unit vector along the first axis."""

    inputCol = Setting("the vectors", text)
    size = Setting("their length", positive_integer)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        settings = self.settings
        basis_vector = literal_vector(settings.size, [0], [1.0])
        imputed = F.when(
            is_nonzero(settings.inputCol), F.col(settings.inputCol)
        ).otherwise(basis_vector)
        return dataset.withColumn(_DIRECTION, imputed)


def _squared_distance(
    centres: Sequence[Sequence[float]], features_col: str, cluster_col: str
) -> Column:
    centre = F.array(*(literal_array(centre, "double") for centre in centres))[
        F.col(cluster_col)
    ]
    return array_sum(
        F.zip_with(
            vector_to_array(F.col(features_col)), centre, lambda x, c: (x - c) * (x - c)
        )
    )


def with_centre_distance(
    df: DataFrame,
    model: KMeansModel | EmptyInputModel,
    features_col: str,
    cluster_col: str,
) -> DataFrame:
    """Add the `squared_distance` from each row's dense vector to the model's centre for its assigned cluster."""
    centres = [()] if isinstance(model, EmptyInputModel) else model.clusterCenters()
    return df.withColumn(
        "squared_distance", _squared_distance(centres, features_col, cluster_col)
    )


def with_cluster_spread(
    df: DataFrame, k: int, features_col: str, cluster_col: str
) -> DataFrame:
    """Add `cluster_size` and the `squared_distance` to the cluster mean. Cluster ids must be from 0 to `k` - 1."""
    summaries = (
        df.groupBy(cluster_col)
        .agg(F.count("*"), Summarizer.mean(F.col(features_col)))
        .collect()
    )
    sizes, means = [0] * k, [()] * k
    for cluster_id, size, mean in summaries:
        sizes[cluster_id], means[cluster_id] = size, mean
    return df.withColumns(
        {
            "cluster_size": literal_array(sizes, "bigint")[F.col(cluster_col)],
            "squared_distance": _squared_distance(means, features_col, cluster_col),
        }
    )
