"""Helpers for fitting sequences of pipeline stages."""

from __future__ import annotations

import json
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.wrapper import JavaEstimator
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from modelyard.errors import ExperimentError

PipelineStage = Estimator | Transformer


class EmptyInputModel(Transformer):
    """Placeholder for a model with no training data. Returns empty output for empty input and raises otherwise."""

    def __init__(self, estimator: JavaEstimator) -> None:
        super().__init__()
        self.estimator = estimator

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if not dataset.isEmpty():
            raise ExperimentError(
                f"{type(self.estimator).__name__} had no rows to learn from"
            )
        schema = self.estimator._to_java().transformSchema(dataset._jdf.schema())
        return dataset.sparkSession.createDataFrame(
            [], StructType.fromJson(json.loads(schema.json()))
        )


def fit_stage(stage: PipelineStage, rows: DataFrame) -> Transformer:
    """Fit `stage` if it is an estimator. Return an `EmptyInputModel` if an MLlib estimator fails on empty input."""
    if not isinstance(stage, Estimator):
        return stage
    try:
        return stage.fit(rows)
    except (Py4JJavaError, PySparkException):
        if isinstance(stage, JavaEstimator) and rows.isEmpty():
            return EmptyInputModel(stage)
        raise


def fit_and_apply(
    stages: Sequence[PipelineStage], rows: DataFrame
) -> tuple[PipelineModel, DataFrame]:
    """Fit a pipeline and return it with the transformed rows. Each stage is applied once, since it may write data."""
    fitted_stages = []
    for stage in stages:
        fitted_stages.append(fit_stage(stage, rows))
        rows = fitted_stages[-1].transform(rows)
    return PipelineModel(fitted_stages), rows


def fit_stages(stages: Sequence[PipelineStage], rows: DataFrame) -> PipelineModel:
    """Fit each stage on the output of the preceding stages. Only stages before the last estimator are applied."""
    estimator_indices = [
        i for i, stage in enumerate(stages) if isinstance(stage, Estimator)
    ]
    if not estimator_indices:
        return PipelineModel(list(stages))
    last_index = estimator_indices[-1]
    upstream_model, rows = fit_and_apply(stages[:last_index], rows)
    return PipelineModel(
        [
            *upstream_model.stages,
            fit_stage(stages[last_index], rows),
            *stages[last_index + 1 :],
        ]
    )
