"""Run a single experiment: read, transform, split, preprocess, fit, score, postprocess, evaluate and write."""

from __future__ import annotations

import time
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager, nullcontext
from dataclasses import dataclass, field
from typing import Any

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.errors import ExperimentError
from modelyard.operators.categories import merge_indexers
from modelyard.operators.evaluators import evaluate_named
from modelyard.operators.execution_metrics import build_phase_table
from modelyard.operators.fitting import fit_and_apply, fit_stages
from modelyard.plans.recorder import record_events
from modelyard.plans.reports import build_report_table
from modelyard.plans.spec import Spec, SpecSource, load_spec
from modelyard.runtime.caching import cached
from modelyard.runtime.frames import force_evaluation
from modelyard.runtime.session import job_property, scoped_settings
from modelyard.sources.event_log import PHASE_PROPERTY

PREPARE = "prepare"
FIT = "fit"
SCORE = "score"
EVALUATE = "evaluate"
MEASURED_PHASES = (FIT, SCORE)


@dataclass
class TrainTestData:
    """The preprocessed training and test sets, along with their source DataFrame."""

    source: DataFrame
    train: DataFrame
    test: DataFrame
    preparation: PipelineModel
    _counts: tuple[int, int] | None = field(default=None, init=False)

    def count_rows(self) -> tuple[int, int]:
        """Return the training and test row counts, memoized after the first call."""
        if self._counts is None:
            self._counts = self._count()
        return self._counts

    def _count(self) -> tuple[int, int]:
        if self.test is self.train:
            return (self.train.count(),) * 2
        # Count both sets in one query so that their caches are populated in parallel.
        flags_df = self.train.selectExpr("true AS trains").union(
            self.test.selectExpr("false AS trains")
        )
        return tuple(
            flags_df.selectExpr("count_if(trains)", "count_if(NOT trains)").first()
        )

    def together(self) -> DataFrame:
        """Union the training and test sets, with a `side` column identifying each row's split."""
        return self.train.withColumn("side", F.lit("train")).unionByName(
            self.test.withColumn("side", F.lit("test"))
        )


@dataclass(frozen=True)
class Outcome:
    """The result of a run. Its DataFrames are no longer cached, so any action recomputes them."""

    sides: TrainTestData
    model: PipelineModel
    results: DataFrame
    metrics: Mapping[str, float | None]
    profile: DataFrame | None

    @property
    def report(self) -> DataFrame:
        """The metrics as a DataFrame with `name` and `value` columns."""
        return build_report_table(self.results.sparkSession, self.metrics)


def run_experiment(
    spark: SparkSession,
    spec: Spec | SpecSource,
    variables: Mapping[str, Any] | None = None,
    components: Mapping[str, type] | None = None,
) -> Outcome:
    """Run a spec, given as a file path, inline JSON, a mapping or a `Spec`, on the caller's session.

    The spec and its output locations are validated before any data is read. Afterwards the session stays active,
    its settings are restored and the run's cached DataFrames are unpersisted.
    """
    if not isinstance(spec, Spec):
        spec = load_spec(spec, variables, components)
    spec.check_outputs(spark)
    with prepare_sides(spark, spec) as data:
        return train_and_report(spec, data)


@contextmanager
def prepare_sides(spark: SparkSession, spec: Spec) -> Iterator[TrainTestData]:
    """Yield the prepared training and test sets with the spec's settings applied, caching both unless the run is lazy."""
    with scoped_settings(spark, spec.settings), ExitStack() as caches:
        with _timed_phase(spark, PREPARE), ExitStack() as preparation_caches:
            source_df = spec.reader.read(spark)
            pre_split_model, transformed_df = fit_and_apply(
                merge_indexers(spec.transformers), source_df
            )
            train_df, test_df = _split(spec, transformed_df)
            if not spec.lazily and any(
                isinstance(stage, Estimator) for stage in spec.preprocessors
            ):
                # These rows are read both to fit the preprocessors and to populate the training set's cache.
                preparation_caches.enter_context(cached(train_df, spec.storage))
            post_split_model, prepared_train_df = fit_and_apply(
                merge_indexers(spec.preprocessors), train_df
            )
            if prepared_train_df.sameSemantics(train_df):
                caches.enter_context(preparation_caches.pop_all())
            prepared_test_df = (
                prepared_train_df
                if test_df is train_df
                else post_split_model.transform(test_df)
            )
            data = TrainTestData(
                source_df,
                prepared_train_df,
                prepared_test_df,
                PipelineModel([pre_split_model, post_split_model]),
            )
            if not spec.lazily:
                caches.enter_context(cached(data.train, spec.storage))
                caches.enter_context(cached(data.test, spec.storage))
                data.count_rows()
        yield data


def train_and_report(spec: Spec, data: TrainTestData) -> Outcome:
    """Fit the model, score and evaluate the test set, and write the outputs.

    In an eager run, `fitTime` and `transformTime` measure only fitting and scoring. In a lazy run, `fitTime` also
    includes reading and preparing the training set, and `transformTime` measures only query planning.
    """
    spark = data.test.sparkSession
    is_test_empty = data.test.isEmpty() if spec.lazily else data.count_rows()[1] == 0
    if is_test_empty:
        raise ExperimentError("the test side has no rows")

    recorder = record_events(spark) if spec.profile_writer else nullcontext()
    with ExitStack() as caches:
        with recorder as event_log:
            with _timed_phase(spark, FIT) as fit_timing:
                model = fit_stages(spec.estimators, data.train)
            with _timed_phase(spark, SCORE) as score_timing:
                scored_df = model.transform(data.test)
                if spec.estimators and not spec.lazily:
                    force_evaluation(
                        caches.enter_context(cached(scored_df, spec.storage))
                    )

        with _timed_phase(spark, EVALUATE):
            _, results_df = fit_and_apply(spec.postprocessors, scored_df)
            num_consumers = len(spec.evaluators) + (spec.results_writer is not None)
            if num_consumers > 1:
                caches.enter_context(cached(results_df, spec.storage))
            train_count, test_count = data.count_rows()
            metrics = evaluate_named(results_df, spec.evaluators) | {
                "fitTime": fit_timing.milliseconds,
                "transformTime": score_timing.milliseconds,
                "trainCount": float(train_count),
                "testCount": float(test_count),
                "resultsFirstRowSize": float(len(results_df.columns)),
            }
            profile_df = (
                build_phase_table(event_log.events(MEASURED_PHASES), spec.profile_level)
                if event_log
                else None
            )
            outcome = Outcome(data, model, results_df, metrics, profile_df)
            _write_outputs(spec, outcome)
    return outcome


def _split(spec: Spec, rows: DataFrame) -> Sequence[DataFrame]:
    if spec.splitter is None:
        return rows, rows
    splits = spec.splitter.split(rows)
    if len(splits) != 2:
        raise ExperimentError(
            f"the splitter must deliver a training and a test part, not {len(splits)} parts"
        )
    return splits


def _write_outputs(spec: Spec, outcome: Outcome) -> None:
    """Write the configured outputs. The report is written last, so its presence indicates a completed run."""
    if spec.results_writer:
        spec.results_writer.write(outcome.results)
    if spec.profile_writer:
        spec.profile_writer.write(outcome.profile)
    if spec.report_writer:
        spec.report_writer.write(outcome.report)


@dataclass
class _Timing:
    milliseconds: float = 0.0


@contextmanager
def _timed_phase(spark: SparkSession, name: str) -> Iterator[_Timing]:
    """Tag the block's Spark jobs with a phase name and measure its wall-clock time."""
    timing = _Timing()
    with job_property(spark, PHASE_PROPERTY, name):
        start_time = time.perf_counter()
        yield timing
        timing.milliseconds = (time.perf_counter() - start_time) * 1000
