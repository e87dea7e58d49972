"""Unsupervised learning jobs: clustering, topic modelling and association rules."""

from __future__ import annotations

from pyspark.ml.clustering import LDA, BisectingKMeans, KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.vectors import array_sum, vector_values
from modelyard.jobs.datasets import (
    MASSES,
    load_abstract_bags,
    load_collision_vectors,
    table,
)
from modelyard.jobs.running import train
from modelyard.operators.clusters import (
    check_dense_model_size,
    with_centre_distance,
    with_cluster_spread,
)
from modelyard.operators.fitting import fit_and_apply
from modelyard.operators.mixtures import fit_gaussian_mixture, with_mixture_posterior
from modelyard.operators.rules import suggest_terms
from modelyard.operators.terms import BagVectorizer
from modelyard.params import DEFAULT_SEED
from modelyard.runtime.caching import cached
from modelyard.runtime.frames import partition_by_key
from modelyard.runtime.scratch import store


def kmeans(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Cluster collisions by their masses with k-means and compute each one's distance to its centroid."""
    collisions = load_collision_vectors(spark, data_dir, MASSES)
    # MLlib's block solver fails if there are fewer than `k` distinct vectors.
    estimator = KMeans(k=k, solver="row", predictionCol="cluster", seed=DEFAULT_SEED)
    (model,) = train([estimator], collisions, "collision_id").stages
    return with_centre_distance(
        model.transform(collisions), model, "features", "cluster"
    ).drop("features")


def bisecting_clusters(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Cluster collisions by their masses into `k` clusters with bisecting k-means."""
    with cached(
        partition_by_key(
            load_collision_vectors(spark, data_dir, MASSES), ["collision_id"]
        )
    ) as collisions:
        estimator = BisectingKMeans(k=k, predictionCol="cluster", seed=DEFAULT_SEED)
        _, assignments = fit_and_apply([estimator], collisions)
        return with_cluster_spread(assignments, k, "features", "cluster").drop(
            "features"
        )


def gaussian_mixture(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Soft-cluster collisions by three masses with a `k`-component Gaussian mixture model."""
    collisions = load_collision_vectors(spark, data_dir, ["m_bb", "m_wbb", "m_wwbb"])
    return with_mixture_posterior(
        collisions, fit_gaussian_mixture(collisions, k, "collision_id")
    ).drop("features")


def topic_model(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Fit a `k`-topic LDA model on the abstracts' word counts and return each abstract's topic distribution."""
    vectorizer = BagVectorizer(
        documentCol="abstract_id", termCol="word_id", countCol="occurrences"
    )
    _, counts = fit_and_apply([vectorizer], table(spark, data_dir, "abstract_words"))
    abstracts = store(counts, "abstracts")
    check_dense_model_size(abstracts, "features", k)
    lda = LDA(
        k=k,
        subsamplingRate=1.0,
        learningOffset=1.0,
        docConcentration=[1.0],
        seed=DEFAULT_SEED,
    )
    doc_topics = (
        train([lda], abstracts, "abstract_id")
        .transform(abstracts)
        .select(
            "abstract_id",
            array_sum(vector_values("features")).cast("bigint").alias("tokens"),
            vector_to_array(F.col("topicDistribution")).alias("topic_mix"),
        )
    )
    return doc_topics.withColumn(
        "top_topic", F.expr("int(array_position(topic_mix, array_max(topic_mix)) - 1)")
    )


def basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest words missing from each abstract by applying association rules to the words it contains."""
    return suggest_terms(
        load_abstract_bags(spark, data_dir), min_support=0.125, min_confidence=0.75
    )
