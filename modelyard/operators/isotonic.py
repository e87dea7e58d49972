"""Distributed isotonic regression for more distinct feature values than fit in one process.

The solution is the slope of the lower convex hull of the cumulative sums. Each range partition is fitted locally, then
clipped to the hull's slopes at its two boundaries to give the global fit. These slopes are found iteratively: estimate
them from the known hull vertices, then query each partition for its lowest vertex relative to each boundary slope.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.functions.expressions import literal_array
from modelyard.runtime.scratch import store

# Cumulative weight and cumulative weighted sum within a partition, up to and including a given point.
HullVertex = tuple[float, float]


def fit_isotonic_curve(rows: DataFrame, feature_col: str, label_col: str) -> DataFrame:
    """Fit a non-decreasing least-squares curve, returning `row_count` and `fitted` per distinct feature value.

    Both input columns must be finite. The driver collects up to two hull vertices per partition per iteration.
    """
    points_df = rows.groupBy(feature_col).agg(
        F.count("*").alias("row_count"), F.sum(label_col).cast("double").alias("_total")
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            partition = pa.concat_batches(batch_list)
            weights = partition["row_count"].to_numpy().astype(float)
            weighted_sums = partition["_total"].to_numpy()
            fit_arrays = [
                pool_adjacent_violators(weights, weighted_sums),
                np.cumsum(weights),
                np.cumsum(weighted_sums),
            ]
            yield pa.record_batch([*partition.columns, *fit_arrays], schema.names)

    schema = StructType(
        [
            *points_df.schema,
            *StructType.fromDDL("_own double, _weight_so_far double, _so_far double"),
        ]
    )
    fitted_df = (
        points_df.repartitionByRange(feature_col)
        .sortWithinPartitions(feature_col)
        .mapInArrow(fit_partition, schema)
    )
    local_fits_df = store(
        fitted_df.withColumn("_block", F.spark_partition_id()), "isotonic-blocks"
    )
    vertex = F.struct("_weight_so_far", "_so_far")

    vertices = {
        part_id: {(0.0, 0.0), tuple(end)}
        for part_id, end in local_fits_df.groupBy("_block").agg(F.max(vertex)).collect()
    }
    while True:
        lower, upper = _boundary_slopes(vertices)
        lowest_vertices = (
            F.max(F.when(F.col("_own") < slope, vertex)) for slope in (lower, upper)
        )
        candidate_rows = (
            local_fits_df.groupBy("_block").agg(*lowest_vertices).collect()
            if len(vertices) > 1
            else []
        )
        candidates = [
            (part_id, tuple(point))
            for part_id, *pair in candidate_rows
            for point in pair
            if point
        ]
        if all(point in vertices[part_id] for part_id, point in candidates):
            return local_fits_df.select(
                feature_col,
                "row_count",
                F.least(F.greatest("_own", lower), upper).alias("fitted"),
            )
        for part_id, point in candidates:
            vertices[part_id].add(point)


def _boundary_slopes(vertices: dict[int, set[HullVertex]]) -> tuple[Column, Column]:
    """Return the hull slopes at the lower and upper boundaries of each row's partition, given the known vertices."""
    part_ids = sorted(vertices)
    segments = [np.diff(sorted(vertices[part_id]), axis=0) for part_id in part_ids]
    slopes = pool_adjacent_violators(*np.concatenate([np.zeros((0, 2)), *segments]).T)
    boundaries = np.cumsum(
        [len(part_segments) for part_segments in segments[:-1]], dtype=int
    )
    boundary_slopes = [
        -np.inf,
        *(slopes[boundaries - 1] + slopes[boundaries]) / 2,
        np.inf,
    ]
    bounds = np.zeros((2, max(part_ids, default=0) + 1))
    bounds[:, part_ids] = (
        boundary_slopes[: len(part_ids)],
        boundary_slopes[1 : len(part_ids) + 1],
    )
    return tuple(literal_array(bound, "double")[F.col("_block")] for bound in bounds)


def pool_adjacent_violators(
    weights: Sequence[float], weighted_sums: Sequence[float]
) -> np.ndarray:
    """Compute the isotonic fit of ordered points from their weights and weighted sums (PAVA)."""
    pools: list[tuple[float, float, int]] = []
    for weight, total in zip(weights, weighted_sums):
        size = 1
        while pools and pools[-1][1] / pools[-1][0] >= total / weight:
            prev_pool = pools.pop()
            weight, total, size = (
                weight + prev_pool[0],
                total + prev_pool[1],
                size + prev_pool[2],
            )
        pools.append((weight, total, size))
    return np.repeat(
        [total / weight for weight, total, _ in pools], [size for *_, size in pools]
    )
