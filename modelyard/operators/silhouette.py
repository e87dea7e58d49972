"""Mean silhouette score of a clustering, computed without pairwise distances.

The mean squared distance from x to a cluster's members is |x|^2 - 2 x.mean + mean(|member|^2), so per-cluster summary
statistics are enough. Cosine distance is half the squared distance between unit vectors and gives the same scores.

Centroids are stored as a sparse table of non-zero entries and broadcast in batches of clusters. Each batch exceeds the
broadcast budget by at most one centroid, so there is no limit on the number of features or clusters.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.arrow import flatten_vectors
from modelyard.functions.vectors import is_nonzero, vector_indices, vector_values
from modelyard.operators.lookup import get_broadcast_budget
from modelyard.runtime.frames import union_by_name
from modelyard.runtime.scratch import store

# Sentinel feature index set to 1 in every vector, so that its sum is the cluster size.
_EVERYWHERE = -1
_ENTRY_BYTES = 12

# Relative tolerance: a distance below this fraction of its squared-norm terms is floating-point noise and is set to 0.
_EPSILON = 1e-13


def silhouette(
    rows: DataFrame,
    features_col: str = "features",
    cluster: str = "prediction",
    distance: str = "squaredEuclidean",
) -> tuple[int, float | None]:
    """Return the number of rows used and their mean silhouette score, which is None with fewer than two clusters.

    Points in singleton clusters score 0. Rows with a null cluster are excluded, as are zero vectors under `cosine`.
    """
    points_df = rows.select(
        F.col(cluster).cast("string").alias("cluster"),
        F.col(features_col).alias("point"),
    ).dropna()
    if distance == "cosine":
        normalized_df = Normalizer(inputCol="point", outputCol="unit").transform(
            points_df.where(is_nonzero("point"))
        )
        points_df = normalized_df.selectExpr("cluster", "unit AS point")

    indices = F.array_prepend(vector_indices("point"), _EVERYWHERE)
    values = F.array_prepend(vector_values("point"), 1.0)
    entries_df = points_df.select(
        "cluster", F.inline(F.arrays_zip(indices, values)).alias("slot", "value")
    )
    agg_exprs = [
        F.expr("sum(value) AS total"),
        F.expr(f"sum(if(slot = {_EVERYWHERE}, 0, value * value)) AS squares"),
    ]
    sums_df = store(
        entries_df.groupBy("cluster", "slot").agg(*agg_exprs), "cluster-sums"
    )
    clusters_df = sums_df.groupBy("cluster").agg(
        F.count("*"), F.expr(f"max(total) FILTER (WHERE slot = {_EVERYWHERE})")
    )
    batches = defaultdict(list)
    total_bytes = 0
    num_points = 0
    for cluster_id, num_entries, size in clusters_df.collect():
        batches[total_bytes // get_broadcast_budget(rows.sparkSession)].append(
            cluster_id
        )
        total_bytes = total_bytes + _ENTRY_BYTES * num_entries
        num_points = num_points + int(size)
    if sum(map(len, batches.values())) < 2:
        return num_points, None

    # With multiple batches, points need stable IDs so that their distances can be merged across batches.
    points_df = points_df.withColumn("id", F.monotonically_increasing_id())
    points_df = store(points_df, "points") if len(batches) > 1 else points_df
    distances_df = union_by_name(
        _compute_mean_distances(
            points_df, sums_df.where(F.col("cluster").isin(cluster_ids))
        )
        for cluster_ids in batches.values()
    )
    if len(batches) > 1:
        distances_df = distances_df.groupBy("id").agg(
            F.max("own").alias("own"), F.min("nearest").alias("nearest")
        )
    return (
        num_points,
        distances_df.selectExpr(
            "avg(coalesce(try_divide(nearest - own, greatest(own, nearest)), 0))"
        ).first()[0],
    )


def _compute_mean_distances(points_df: DataFrame, sums_df: DataFrame) -> DataFrame:
    """Compute each point's mean distance to the rest of its `own` cluster and to the `nearest` other cluster.

    Only the clusters in `sums_df` are considered.
    """
    cluster_stats = {}
    for cluster_id, entries in (
        sums_df.toArrow().to_pandas().sort_values("slot").groupby("cluster")
    ):
        size = entries["total"].iloc[0]
        cluster_stats[cluster_id] = (
            size,
            entries["slot"].to_numpy(),
            entries["total"].to_numpy() / size,
            entries["squares"].sum(),
        )
    broadcast_stats = points_df.sparkSession.sparkContext.broadcast(cluster_stats)

    @F.arrow_udf("own double, nearest double")
    def compute_distances(vectors: pa.Array, assignments: pa.Array) -> pa.Array:
        indices, values, row_indices = flatten_vectors(vectors)
        num_points = len(vectors)
        cluster_ids = assignments.to_numpy(zero_copy_only=False)
        squared_norms = np.bincount(row_indices, values * values, num_points)
        intra_distances = np.full(num_points, np.nan)
        nearest_distances = np.full(num_points, np.inf)
        for cluster_id, (
            size,
            centroid_indices,
            centroid,
            sum_squares,
        ) in broadcast_stats.value.items():
            positions = np.searchsorted(centroid_indices, indices, "right") - 1
            dot_products = np.bincount(
                row_indices,
                values * centroid[positions] * (centroid_indices[positions] == indices),
                num_points,
            )
            distance = squared_norms + sum_squares / size - 2 * dot_products
            distance[distance < _EPSILON * (squared_norms + sum_squares / size)] = 0
            is_member = cluster_ids == cluster_id
            intra_distances[is_member] = (
                distance[is_member] * size / (size - 1) if size > 1 else np.nan
            )
            nearest_distances[~is_member] = np.minimum(nearest_distances, distance)[
                ~is_member
            ]
        return pa.StructArray.from_arrays(
            [pa.array(intra_distances, from_pandas=True), nearest_distances],
            ["own", "nearest"],
        )

    try:
        distances_df = points_df.select(
            "id", compute_distances(F.unwrap_udt("point"), "cluster").alias("distances")
        )
        return store(distances_df.select("id", "distances.*"), "distances")
    finally:
        broadcast_stats.destroy()
