"""Calibration of raw classifier scores into probabilities, using a histogram of all labelled rows."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_NEWTON_STEPS = 100


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Histogram(NamedTuple):
    """Total and positive counts of labelled rows for each distinct `evidence` vector."""

    evidence: np.ndarray
    totals: np.ndarray
    positives: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, num_features: int) -> Histogram:
        """Aggregate rows with a 0/1 `label` by `evidence`: `num_features` integers, each from a small fixed range."""
        bins = sorted(
            rows.groupBy("evidence").agg(F.count("*"), F.sum("label")).collect()
        )
        matrix = np.array(
            [[*evidence, *counts] for evidence, *counts in bins], float
        ).reshape(-1, num_features + 2)
        return cls(
            matrix[:, :num_features],
            matrix[:, num_features],
            matrix[:, num_features + 1],
        )


class Calibration(NamedTuple):
    """Logistic model that maps evidence vectors to probabilities."""

    slopes: np.ndarray
    intercept: float

    def probabilities(self, evidence: np.ndarray) -> np.ndarray:
        return sigmoid((evidence * self.slopes).sum(axis=1) + self.intercept)

    @classmethod
    def fit(
        cls, histogram: Histogram, l2_penalty: float = 0.2, prior_logit: float = -2.0
    ) -> Calibration:
        """Fit by Newton's method, regularizing towards a constant `prior_logit` (the result for an empty histogram)."""
        evidence, totals, positives = histogram
        design_matrix = np.column_stack([evidence, np.ones(len(evidence))])

        def loss(weights: np.ndarray) -> float:
            logits = design_matrix @ weights + prior_logit
            return (
                totals @ np.logaddexp(0, logits)
                - positives @ logits
                + l2_penalty / 2 * weights @ weights
            )

        weights = np.zeros(design_matrix.shape[1])
        for _ in range(_MAX_NEWTON_STEPS):
            probs = sigmoid(design_matrix @ weights + prior_logit)
            hessian = (
                design_matrix.T * totals * probs * (1 - probs)
            ) @ design_matrix + l2_penalty * np.eye(len(weights))
            step = np.linalg.solve(
                hessian,
                design_matrix.T @ (positives - totals * probs) - l2_penalty * weights,
            )
            while loss(weights + step) > loss(weights):
                step /= 2
            weights += step
            if np.abs(step).max() < 1e-9:
                break
        return cls(weights[:-1], float(weights[-1] + prior_logit))
