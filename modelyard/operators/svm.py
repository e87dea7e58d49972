"""A linear support vector machine that keeps its weights and gradients on the executors during training.

MLlib's `LinearSVC` collects a full-size gradient on every pass. Here the rows are partitioned into blocks and the
weights into the same number of slices. In each pass, the slices send each block the weights it needs and receive its
partial gradients. The next step is computed from dot products alone (vector-free L-BFGS; Chen, Wang and Zhou, 2014).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from functools import partial
from operator import itemgetter
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Model, Transformer
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param.shared import HasMaxIter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.arrow import flatten_vectors
from modelyard.functions.expressions import quoted
from modelyard.functions.vectors import infer_vector_size, vector_size_metadata
from modelyard.operators.fitting import EmptyInputModel
from modelyard.params import Learner, Setting, Settings, number, positive_integer, text
from modelyard.runtime import files
from modelyard.runtime.frames import require_absent, require_columns
from modelyard.runtime.scratch import scratch_scope, get_shared_folder, store

# Target values per task: use the lower bound while cores are idle; the upper bound is a soft limit.
_FEWEST_TASK_VALUES = 2 << 20
_MOST_TASK_VALUES = 8 << 20
_CHECKPOINT_INTERVAL = 10

# The L-BFGS and line search settings match `LinearSVC`, so both optimizers take the same steps.
_REMEMBERED_STEPS = 10
_REMEMBERED_LOSSES = 20
_TRIALS = 19
_DECREASE = 1e-4
_CURVATURE = 0.9
_GROWTH = 2.1
_SHORTEST_STEP = 1e-10

_PACKED_BATCH_SCHEMA = "row_count long, entries long, valid boolean, signs binary, rows binary, slots binary, values binary"


class SparseLinearSVC(Learner):
    """Minimizes mean hinge loss plus an L2 penalty, like `LinearSVC(standardization=False)`, for any feature count.

    Only the final weights are collected to the driver. Features that are constant in the training data get weight 0.
    """

    featuresCol = Setting("the vectors", text, "features")
    labelCol = Setting("the label, 0 or 1", text, "label")
    regParam = Setting(
        "the penalty on half the sum of the squared weights", number, 0.0
    )
    maxIter = Setting("the most rounds", positive_integer, 100)
    tol = Setting(
        "the change of the loss, or length of the gradient, at which learning ends",
        number,
        1e-6,
    )
    partitions = Setting(
        "how many blocks and slices to make; by default it follows the data",
        positive_integer,
        None,
    )

    def _check(self, settings: Settings) -> None:
        if not (0 <= settings.regParam < math.inf and settings.tol >= 0):
            raise ValueError(
                "regParam must be finite, and neither it nor tol may be negative"
            )

    def _fit(self, dataset: DataFrame) -> Transformer:
        settings = self.settings
        spark = dataset.sparkSession
        features, label = require_columns(
            dataset, [settings.featuresCol, settings.labelCol]
        )
        train_df = dataset.select(
            F.col(quoted(label)).cast("double"),
            F.unwrap_udt(quoted(features)).alias("_vector"),
        )
        with scratch_scope(spark):
            packed_df = store(
                train_df.mapInArrow(_pack_batches, _PACKED_BATCH_SCHEMA), "examples"
            )
            num_rows, num_entries, is_valid = packed_df.agg(
                F.sum("row_count"), F.sum("entries"), F.every("valid")
            ).first()
            if not num_rows:
                return EmptyInputModel(LinearSVC(featuresCol=features, labelCol=label))
            if not is_valid:
                raise ValueError(
                    "labels must be 0 or 1, and vectors must be finite and not null"
                )
            num_features = infer_vector_size(dataset, features)
            num_values = max(
                num_entries, (2 * _REMEMBERED_STEPS + 1) * (num_features + 1)
            )
            parallelism = min(
                spark.sparkContext.defaultParallelism,
                math.ceil(num_values / _FEWEST_TASK_VALUES),
            )
            num_partitions = settings.partitions or max(
                parallelism, math.ceil(num_values / _MOST_TASK_VALUES)
            )
            with closing(
                _HingeLoss(
                    packed_df, num_rows, num_features, num_partitions, settings.regParam
                )
            ) as loss:
                history = _minimise(loss, settings.maxIter, settings.tol)
                return SparseLinearSVCModel(
                    settings,
                    *loss.solution(),
                    TrainingSummary(history, len(history) - 1),
                )


class TrainingSummary(NamedTuple):
    """The regularized loss before training and after each iteration."""

    objectiveHistory: list[float]
    totalIterations: int


class SparseLinearSVCModel(Model, HasMaxIter):
    """Adds `rawPrediction`, whose second entry is the margin, and `prediction`, which is 1 for a positive margin."""

    def __init__(
        self,
        settings: Settings,
        weights: np.ndarray,
        intercept: float,
        summary: TrainingSummary,
    ) -> None:
        super().__init__()
        self._set(maxIter=settings.maxIter)
        self.settings = settings
        self.coefficients = weights
        self.intercept = intercept
        self.summary = summary

    def _transform(self, dataset: DataFrame) -> DataFrame:
        (features,) = require_columns(dataset, [self.settings.featuresCol])
        require_absent(dataset, ["rawPrediction", "prediction"])
        broadcast_weights = dataset.sparkSession.sparkContext.broadcast(
            self.coefficients
        )
        intercept = self.intercept

        @F.arrow_udf("double")
        def compute_margins(vectors: pa.Array) -> pa.Array:
            indices, values, row_ids = flatten_vectors(vectors)
            return pa.array(
                np.bincount(
                    row_ids, values * broadcast_weights.value[indices], len(vectors)
                )
                + intercept
            )

        margin = F.col("_margin")
        return dataset.withColumn(
            "_margin", compute_margins(F.unwrap_udt(quoted(features)))
        ).select(
            *map(quoted, dataset.columns),
            array_to_vector(F.array(-margin, margin)).alias(
                "rawPrediction", metadata=vector_size_metadata(2)
            ),
            (margin > 0).cast("double").alias("prediction"),
        )


class _LineSearchResult(NamedTuple):
    """The loss after a step, the directional derivatives before and after it, and the Gram matrix of `vectors`."""

    loss: float
    slopes: np.ndarray
    products: np.ndarray


class _HingeLoss:
    """Distributed hinge loss over row blocks and weight slices, both keyed by partition index in `range(parts)`.

    Feature `i` belongs to slice `i % parts`. The intercept is an extra feature that is 1 in every row.
    """

    def __init__(
        self, pieces: DataFrame, rows: int, width: int, parts: int, penalty: float
    ) -> None:
        self.spark = pieces.sparkSession
        self.rows = rows
        self.width = width
        self.parts = parts
        self.penalty = penalty
        grouped_batches = (
            pieces.rdd.zipWithIndex()
            .map(lambda pair: (pair[1] % parts, pair[::-1]))
            .groupByKey(parts)
        )
        self.blocks = grouped_batches.mapValues(partial(_block, width, parts)).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        moments = self.blocks.flatMap(
            lambda pair: _compute_block_moments(*pair)
        ).groupByKey(parts)
        slices = moments.map(
            lambda pair: _init_weight_slice(rows, width, parts, *pair),
            preservesPartitioning=True,
        )
        self.slices = slices.persist(StorageLevel.MEMORY_AND_DISK)
        self.tried = None
        self.rounds = 0
        self.free_saved = lambda: None

    def attempt(
        self, mix: np.ndarray, step: float, remembered: int
    ) -> _LineSearchResult:
        """Evaluate a trial `step` along the linear combination `mix` of the slices' `vectors`, in one data pass."""
        self._forget_attempt()
        weights = self.slices.flatMap(lambda pair: _weights_by_block(mix, step, *pair))
        gradients = self._deliver(weights, self.blocks, _gradient_by_slice, stays=False)
        update_fn = partial(
            _update_slice, mix, step, remembered, self.rows, self.penalty
        )
        self.tried = self._deliver(
            gradients, self.slices, update_fn, stays=True
        ).persist(StorageLevel.MEMORY_AND_DISK)
        partial_results = self.tried.map(lambda pair: pair[1].share).collect()
        self.tried.cleanShuffleDependencies()
        return _LineSearchResult(*map(sum, zip(*partial_results)))

    def accept(self) -> None:
        """Accept the last trial step. Periodic checkpoints limit recomputation after an executor failure."""
        self.slices.unpersist()
        self.slices, self.tried, self.rounds = self.tried, None, self.rounds + 1
        if self.rounds % _CHECKPOINT_INTERVAL == 0:
            checkpoint_dir, cleanup = files.make_removable_folder(
                self.spark, get_shared_folder(self.spark)
            )
            self.slices.saveAsPickleFile(
                checkpoint_path := files.join(checkpoint_dir, "slices")
            )
            self.slices.unpersist()
            self.free_saved()
            checkpointed = self.spark.sparkContext.pickleFile(
                checkpoint_path, self.parts
            ).partitionBy(self.parts)
            self.slices, self.free_saved = (
                checkpointed.persist(StorageLevel.MEMORY_AND_DISK),
                cleanup,
            )

    def solution(self) -> tuple[np.ndarray, float]:
        """Collect the weights and intercept in the original (unscaled, uncentered) feature space."""
        weights, offset = np.zeros(self.width + 1), 0.0
        for key, (slice_weights, slice_offset) in self.slices.mapValues(
            lambda s: _unscale_weights(s, s.weights)
        ).collect():
            weights[key :: self.parts] = slice_weights
            offset += slice_offset
        return weights[:-1], float(weights[-1] + offset)

    def close(self) -> None:
        self._forget_attempt()
        self.slices.unpersist()
        self.blocks.unpersist()
        self.free_saved()

    def _forget_attempt(self) -> None:
        if self.tried is not None:
            self.tried.unpersist()

    def _deliver(
        self,
        messages: RDD,
        receivers: RDD,
        handler: Callable[..., Iterator],
        stays: bool,
    ) -> RDD:
        """Apply `handler` to each receiver and its messages, shuffling only `messages`.

        A union of co-partitioned RDDs places each receiver before its messages.
        """

        def process_partition(pairs: Iterator[tuple]) -> Iterator[tuple]:
            values_by_key: dict[int, list] = {}
            for key, value in pairs:
                values_by_key.setdefault(key, []).append(value)
            for key, (receiver, *received) in values_by_key.items():
                yield from handler(key, receiver, _sort_by_sender(received))

        return receivers.union(messages.partitionBy(self.parts)).mapPartitions(
            process_partition, preservesPartitioning=stays
        )


def _minimise(loss: _HingeLoss, max_iter: int, tolerance: float) -> list[float]:
    """Run L-BFGS and return the loss history.

    A failed line search resets the curvature history; two consecutive failures stop the optimization.
    """
    current = loss.attempt(np.zeros(1), 0.0, 0)
    loss.accept()
    history = [float(current.loss)]
    accepted_losses = [math.inf]
    failures = 0
    while len(accepted_losses) <= max_iter and failures < 2:
        gradient_converged = math.sqrt(current.products[0, 0]) <= max(tolerance, 1e-8)
        if (
            gradient_converged
            or abs(current.loss - max(accepted_losses[-_REMEMBERED_LOSSES:]))
            <= tolerance
        ):
            break
        if result := _line_search(loss, current, is_first=len(accepted_losses) == 1):
            loss.accept()
            current, failures = result, 0
            accepted_losses.append(result.loss)
        else:
            current = current._replace(products=current.products[:1, :1])
            failures = failures + 1
        history.append(float(current.loss))
    return history


def _line_search(
    loss: _HingeLoss, start: _LineSearchResult, is_first: bool
) -> _LineSearchResult | None:
    """Adjust the step size until it satisfies the strong Wolfe conditions or the trial limit is reached."""
    if (coefficients := _direction(start.products)) is None:
        return None
    step, shrink_factor = (
        (0.05 / math.sqrt(start.products[0, 0]), 0.1) if is_first else (0.5, 0.5)
    )
    for _ in range(_TRIALS):
        if step < _SHORTEST_STEP:
            return None
        trial = loss.attempt(
            coefficients, step, min(len(coefficients) // 2 + 1, _REMEMBERED_STEPS)
        )
        start_slope, trial_slope = trial.slopes
        if (
            not trial.loss <= start.loss + _DECREASE * step * start_slope
            or trial_slope > -_CURVATURE * start_slope
        ):
            step *= shrink_factor
        elif trial_slope < _CURVATURE * start_slope:
            step *= _GROWTH
        else:
            break
    return trial


def _direction(gram_matrix: np.ndarray) -> np.ndarray | None:
    """Compute the search direction with the L-BFGS two-loop recursion.

    Returns coefficients for the slices' `vectors`, or None if the curvature history yields no valid direction.
    """
    coefficients = -np.eye(len(gram_matrix))[0]
    step_indices = range(1, len(gram_matrix), 2)
    if not step_indices:
        return coefficients
    if not gram_matrix[1, 2] > 0 or not all(
        gram_matrix[i, i + 1] for i in step_indices
    ):
        return None
    alphas = {}
    for i in step_indices:
        alphas[i] = gram_matrix[i] @ coefficients / gram_matrix[i, i + 1]
        coefficients[i + 1] -= alphas[i]
    coefficients *= gram_matrix[1, 2] / gram_matrix[2, 2]
    for i in reversed(step_indices):
        coefficients[i] += (
            alphas[i] - gram_matrix[i + 1] @ coefficients / gram_matrix[i, i + 1]
        )
    return coefficients


def _sort_by_sender(messages: Iterable[tuple]) -> list[tuple]:
    """Sort messages by sender so that floating-point sums are deterministic across task retries."""
    return sorted(messages, key=itemgetter(0))


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each batch of labels and vectors into a single row of flat arrays."""
    for batch in batches:
        labels = batch[0].to_numpy(zero_copy_only=False)
        vectors = batch[1]
        indices, values, row_ids = flatten_vectors(vectors.drop_null())
        is_valid = bool(
            np.isin(labels, (0, 1)).all()
            and np.isfinite(values).all()
            and not vectors.null_count
        )
        arrays = {
            "signs": 2 * labels - 1,
            "rows": row_ids.astype(np.int32),
            "slots": indices.astype(np.int32),
        }
        packed = {
            name: array.tobytes()
            for name, array in (arrays | {"values": values}).items()
        }
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "row_count": len(batch),
                    "entries": len(row_ids),
                    "valid": is_valid,
                    **packed,
                }
            ]
        )


def _block(width: int, parts: int, pieces: Iterable[tuple]) -> SimpleNamespace:
    """Build a sparse matrix from packed batches.

    Its `columns` index the active features, grouped by weight slice; `places` holds their indices within the slices.
    """
    signs = []
    row_ids = []
    indices = []
    values = []
    num_rows = 0
    for _, batch in _sort_by_sender(pieces):
        signs.append(np.frombuffer(batch["signs"]))
        row_ids.append(np.frombuffer(batch["rows"], np.int32) + num_rows)
        indices.append(np.frombuffer(batch["slots"], np.int32))
        values.append(np.frombuffer(batch["values"]))
        num_rows += batch["row_count"]
    indices = np.concatenate([*indices, np.full(num_rows, width, np.int32)])
    slice_size = width // parts + 1
    keys = indices % parts * slice_size + indices // parts
    is_active = np.zeros(parts * slice_size, bool)
    is_active[keys] = True
    return SimpleNamespace(
        signs=np.concatenate(signs),
        rows=np.concatenate([*row_ids, np.arange(num_rows, dtype=np.int32)]),
        columns=np.cumsum(is_active, dtype=np.int32)[keys] - 1,
        values=np.concatenate([*values, np.ones(num_rows)]),
        places=(np.flatnonzero(is_active) % slice_size).astype(np.int32),
        borders=np.cumsum(is_active.reshape(parts, slice_size).sum(axis=1))[:-1],
    )


def _compute_block_moments(key: int, block: SimpleNamespace) -> Iterator[tuple]:
    """Return, per slice, the block's active indices and their entries' count, mean and sum of squared deviations."""
    columns, values = block.columns, block.values
    counts, means = np.bincount(columns), np.zeros(len(block.places))
    # Shift each feature by one of its own values so that rounding cannot give a constant feature non-zero variance.
    means[columns] = values
    with np.errstate(all="ignore"):
        means += np.bincount(columns, values - means[columns]) / counts
        m2 = np.bincount(columns, (values - means[columns]) ** 2)
    split_arrays = (
        np.split(array, block.borders) for array in (block.places, counts, means, m2)
    )
    return enumerate((key, *arrays) for arrays in zip(*split_arrays))


def _init_weight_slice(
    rows: int, width: int, parts: int, key: int, moments: Iterable[tuple]
) -> tuple[int, SimpleNamespace]:
    """Merge the block moments and initialize a slice with zero `weights` for the standardized features.

    `vectors` holds the gradient, followed by the L-BFGS history of (weight delta, gradient delta) pairs, newest first.
    """
    is_feature = np.arange(key, width + 1, parts) < width
    indices_by_block = {}
    counts, means, m2 = np.zeros((3, len(is_feature)))
    with np.errstate(all="ignore"):
        for block_id, indices, block_counts, block_means, block_m2 in _sort_by_sender(
            moments
        ):
            delta, block_fraction = block_means - means[indices], block_counts / (
                counts[indices] + block_counts
            )
            m2[indices] += block_m2 + delta * counts[indices] * delta * block_fraction
            means[indices] += delta * block_fraction
            counts[indices] += block_counts
            indices_by_block[block_id] = indices
        stddevs = np.sqrt(
            (m2 + means**2 * counts * (rows - counts) / rows) / (rows - 1)
        )
        has_variance = (stddevs > 0) & np.isfinite(stddevs)
        scales, means = np.where(has_variance, 1 / stddevs, ~is_feature), np.where(
            has_variance, means * counts / rows, 0
        )
    state = {"weights": np.zeros(len(scales)), "vectors": np.zeros((1, len(scales)))}
    return key, SimpleNamespace(
        scales=scales,
        means=means,
        is_feature=is_feature,
        wanted=indices_by_block,
        **state,
    )


def _step_weights(
    own: SimpleNamespace, mix: np.ndarray, step: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the search direction and updated weights for the slice `own`.

    Non-descent components of the direction are zeroed, and weights that would change sign are clipped to zero.
    """
    direction = np.einsum("k,kn->n", mix, own.vectors[: len(mix)])
    direction = np.where(direction * own.vectors[0] < 0, direction, 0)
    weights = own.weights + step * direction
    return direction, np.where(weights * own.weights < 0, 0, weights)


def _unscale_weights(
    own: SimpleNamespace, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the weights on the original feature scale and the margin offset introduced by centering."""
    unscaled = weights * own.scales
    return unscaled, -(unscaled * own.means).sum()


def _weights_by_block(
    mix: np.ndarray, step: float, key: int, own: SimpleNamespace
) -> Iterator[tuple]:
    weights, offset = _unscale_weights(own, _step_weights(own, mix, step)[1])
    return (
        (block_id, (key, weights[indices], offset))
        for block_id, indices in own.wanted.items()
    )


def _gradient_by_slice(
    key: int, block: SimpleNamespace, messages: list[tuple]
) -> Iterator[tuple]:
    _, weights, offsets = zip(*messages)
    margin_terms = np.concatenate(weights).take(block.columns) * block.values
    losses = np.maximum(
        1 - block.signs * (np.bincount(block.rows, margin_terms) + sum(offsets)), 0
    )
    slopes = np.where(losses > 0, -block.signs, 0)
    gradient = np.bincount(block.columns, slopes.take(block.rows) * block.values)
    totals = slopes.sum(), losses.sum() / len(messages)
    return enumerate(
        (key, partial_gradient, *totals)
        for partial_gradient in np.split(gradient, block.borders)
    )


def _update_slice(
    mix: np.ndarray,
    step: float,
    remembered: int,
    rows: int,
    penalty: float,
    key: int,
    own: SimpleNamespace,
    messages: list[tuple],
) -> Iterator[tuple]:
    """Yield the updated slice, with its contribution to the `_LineSearchResult` in `share`."""
    direction, weights = _step_weights(own, mix, step)
    _, partial_gradients, slopes, losses = zip(*messages)
    gradient_sum = -sum(slopes) * own.means
    penalized_weights = weights * own.scales * own.is_feature
    for indices, partial_gradient in zip(
        own.wanted.values(), partial_gradients, strict=True
    ):
        gradient_sum[indices] += partial_gradient
    gradient = (
        np.where(own.scales > 0, gradient_sum, 0) / rows + penalty * penalized_weights
    ) * own.scales
    latest_vectors = [gradient, weights - own.weights, gradient - own.vectors[0]]
    vectors = np.stack([*latest_vectors, *own.vectors[1:]][: 2 * remembered + 1])
    partial_result = (
        sum(losses) / rows + penalty / 2 * (penalized_weights**2).sum(),
        np.array([(direction * own.vectors[0]).sum(), (direction * gradient).sum()]),
        vectors @ vectors.T,
    )
    yield key, SimpleNamespace(
        **vars(own) | {"weights": weights, "vectors": vectors, "share": partial_result}
    )
