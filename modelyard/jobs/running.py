"""Shared job helpers for bundled specs, output directories and training on cached data."""

from __future__ import annotations

from collections.abc import Sequence
from importlib import resources
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from modelyard.jobs.datasets import MEASURES, SAMPLES, holdout_splitter
from modelyard.operators.fitting import PipelineStage, fit_and_apply, fit_stages
from modelyard.plans.experiment import (
    Outcome,
    TrainTestData,
    prepare_sides,
    run_experiment,
)
from modelyard.plans.spec import Spec, load_spec
from modelyard.runtime.caching import cached
from modelyard.runtime.frames import partition_by_key
from modelyard.runtime.scratch import new_scratch_path

# Column lists that the bundled specs use as `${measures}` and `${samples}`.
COLUMN_LISTS = {"measures": MEASURES, "samples": SAMPLES}


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if set, otherwise a new scratch path that is cleaned up when the application ends."""
    return str(output_dir) if output_dir else new_scratch_path(spark, "output")


def read_spec_text(name: str) -> str:
    """Read a bundled spec's JSON as a package resource, which also works when the package is zipped."""
    return (resources.files(__package__) / "specs" / f"{name}.json").read_text(
        encoding="utf-8"
    )


def load_bundled_spec(name: str, **variables: Any) -> Spec:
    return load_spec(read_spec_text(name), COLUMN_LISTS | variables)


def run_bundled_spec(spark: SparkSession, name: str, **variables: Any) -> Outcome:
    return run_experiment(spark, read_spec_text(name), COLUMN_LISTS | variables)


def prepare_lazy_splits(spark: SparkSession, spec: Spec) -> TrainTestData:
    """Prepare the train/test splits of a lazy spec. They are not cached, so they can outlive the context manager."""
    with prepare_sides(spark, spec) as splits:
        return splits


def get_lazy_results(spark: SparkSession, spec: Spec) -> DataFrame:
    """Return the results of a lazy spec, skipping the extra passes over the data that a report requires."""
    with prepare_sides(spark, spec) as splits:
        scored = fit_stages(spec.estimators, splits.train).transform(splits.test)
        _, results = fit_and_apply(spec.postprocessors, scored)
        return results


def train(
    stages: Sequence[PipelineStage], rows: DataFrame, *keys: str
) -> PipelineModel:
    """Fit multi-pass stages on `rows`, cached and partitioned by the identifying columns `keys`."""
    with cached(partition_by_key(rows, keys)) as cached_df:
        return fit_stages(stages, cached_df)


def score_holdout(
    stages: Sequence[PipelineStage], rows: DataFrame, key: str
) -> DataFrame:
    """Fit on the training set of the standard holdout split and return the scored test set."""
    train_df, test_df = holdout_splitter(key).split(rows)
    return train(stages, train_df, key).transform(test_df)
