"""Gaussian mixture models that stay numerically stable with duplicate vectors and outliers."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.expressions import quoted
from modelyard.params import DEFAULT_SEED
from modelyard.runtime.caching import cached

_DRAWS_PER_START = 5


class GaussianComponent(NamedTuple):
    """A single component of a Gaussian mixture."""

    weight: float
    mean: np.ndarray
    covariance: np.ndarray


def fit_gaussian_mixture(
    rows: DataFrame,
    k: int,
    key_col: str,
    variance_floor: float = 1e-6,
    tolerance: float = 3e-4,
    max_rounds: int = 100,
    seed: int = DEFAULT_SEED,
) -> list[GaussianComponent]:
    """Fit `k` Gaussians to `features`, stopping when the mean log-likelihood improves by less than `tolerance`.

    A component that collapses onto a heavily duplicated vector would get a singular covariance. To prevent this,
    `variance_floor` times each feature's overall variance is added to every covariance diagonal, which MLlib does not
    support. Initial means come from rows sampled by the unique `key_col`. The fit is invariant to feature scale.
    """
    with cached(
        rows.select(key_col, vector_to_array(F.col("features")).alias("_x"))
    ) as points_df:
        samples = (
            points_df.orderBy(F.xxhash64(F.lit(seed), quoted(key_col)))
            .limit(_DRAWS_PER_START * k)
            .collect()
        )
        if not samples:
            return []
        dim = len(samples[0]["_x"])
        initial_means = np.resize(
            [row["_x"] for row in samples], (k, _DRAWS_PER_START, dim)
        ).mean(axis=1)
        (global_fit,), _ = _run_em_step(
            points_df,
            [GaussianComponent(1.0, initial_means[0], np.eye(dim))],
            np.zeros(dim),
        )
        variances = global_fit.covariance.diagonal()
        reg_covar = variance_floor * np.where(
            variances > (1e-12 * global_fit.mean) ** 2, variances, 1.0
        )
        components, prev_log_likelihood = [
            GaussianComponent(1 / k, mean, np.diag(variances + reg_covar))
            for mean in initial_means
        ], -math.inf
        for _ in range(max_rounds):
            components, log_likelihood = _run_em_step(points_df, components, reg_covar)
            if log_likelihood - prev_log_likelihood < tolerance:
                break
            prev_log_likelihood = log_likelihood
    return components


def _run_em_step(
    points_df: DataFrame, components: Sequence[GaussianComponent], reg_covar: np.ndarray
) -> tuple[list[GaussianComponent], float]:
    """Run one expectation-maximisation step. Return the updated components and the pre-update mean log-likelihood."""
    weights, means, covariances = map(np.array, zip(*components))
    whitening = np.linalg.inv(np.linalg.cholesky(covariances)).swapaxes(1, 2)
    log_constants = (
        np.log(weights) - 0.5 * np.linalg.slogdet(2 * math.pi * covariances)[1]
    )
    k, dim = means.shape

    def compute_sufficient_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stats = np.zeros(1 + k * (dim + 1) ** 2)
        for batch in batches:
            offsets = (
                batch["_x"].flatten().to_numpy().reshape(1, -1, dim) - means[:, None]
            )
            log_probs = log_constants[:, None] - 0.5 * np.square(
                offsets @ whitening
            ).sum(axis=2)
            log_densities = np.logaddexp.reduce(log_probs)
            # Prepend 1 to each offset so that one matrix product yields the zeroth, first and second moments.
            augmented = np.insert(offsets, 0, 1, axis=2)
            stats += np.append(
                log_densities.sum(),
                (augmented * np.exp(log_probs - log_densities)[:, :, None]).swapaxes(
                    1, 2
                )
                @ augmented,
            )
        yield pa.record_batch({"slot": np.arange(len(stats)), "value": stats})

    partition_stats_df = points_df.select("_x").mapInArrow(
        compute_sufficient_stats, "slot long, value double"
    )
    log_likelihood, *moment_sums = (
        total
        for _, total in sorted(
            partition_stats_df.groupBy("slot").sum("value").collect()
        )
    )
    moments = np.reshape(moment_sums, (k, dim + 1, dim + 1))
    soft_counts = np.maximum(moments[:, 0, 0], 1e-100)
    updated_components = []
    for soft_count, mean, component_moments in zip(soft_counts, means, moments):
        shift = component_moments[0, 1:] / soft_count
        covariance = (
            component_moments[1:, 1:] / soft_count
            - np.outer(shift, shift)
            + np.diag(reg_covar)
        )
        updated_components.append(
            GaussianComponent(soft_count / soft_counts.sum(), mean + shift, covariance)
        )
    return updated_components, log_likelihood / soft_counts.sum()


def with_mixture_posterior(
    rows: DataFrame, components: Sequence[GaussianComponent]
) -> DataFrame:
    """Add the most likely `component` for `features`, its posterior `probability` and the mixture's `log_density`.

    Computation is done in log space. MLlib's posterior underflows to a uniform distribution for outliers.
    """
    log_probs_sql = ", ".join(
        _weighted_log_density_sql(*component) for component in components
    )
    return (
        rows.withColumn("_x", vector_to_array(F.col("features")))
        .selectExpr("*", f"CAST(array({log_probs_sql}) AS array<double>) AS _logs")
        .selectExpr("*", "array_max(_logs) AS _top")
        .selectExpr(
            "*",
            "aggregate(_logs, 0D, (total, part) -> total + exp(part - _top)) AS _ratio",
        )
        .selectExpr(
            "* EXCEPT (_x, _logs, _top, _ratio)",
            "int(array_position(_logs, _top) - 1) AS component",
            "1 / _ratio AS probability",
            "_top + ln(_ratio) AS log_density",
        )
    )


def _weighted_log_density_sql(
    weight: float, mean: np.ndarray, covariance: np.ndarray
) -> str:
    """Build SQL for the log of one component's weighted density at `_x`."""
    whitening = np.linalg.inv(np.linalg.cholesky(covariance))
    log_constant = (
        math.log(weight) - 0.5 * np.linalg.slogdet(2 * math.pi * covariance)[1]
    )
    offsets = [f"(_x[{i}] - {feature_mean}D)" for i, feature_mean in enumerate(mean)]
    squares = [
        f"pow({' + '.join(f'{w}D * {offset}' for w, offset in zip(axis, offsets))}, 2)"
        for axis in whitening
    ]
    return f"{log_constant}D - 0.5D * ({' + '.join(squares) or '0D'})"
