"""Standardisation and imputation for scalar numeric columns. MLlib's scalers cover vector columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.expressions import quoted
from modelyard.functions.numeric import finite_or_null
from modelyard.params import (
    Learner,
    Setting,
    Settings,
    Stage,
    number,
    numbers,
    one_of,
    positive_integer,
    text,
    to_string_list,
)
from modelyard.runtime.frames import require_absent, require_columns


class Standardizer(Learner):
    """Standardises a column using the mean and sample standard deviation of its finite values."""

    inputCol = Setting("the numeric column", text)
    outputCol = Setting("where the standardised value goes", text)

    def _fit(self, dataset: DataFrame) -> StandardizerModel:
        settings = self.settings
        finite_value = finite_or_null(
            *require_columns(dataset, [settings.inputCol])
        ).cast("double")
        mean, stddev = dataset.agg(
            F.avg(finite_value), F.stddev_samp(finite_value)
        ).first()
        return StandardizerModel(
            **vars(settings), mean=mean or 0.0, deviation=stddev or 0.0
        )


class StandardizerModel(Stage):
    """Standardises a column with a given mean and standard deviation."""

    inputCol = Setting("the numeric column", text)
    outputCol = Setting("where the standardised value goes", text)
    mean = Setting("what is subtracted", number)
    deviation = Setting("what is divided by; if it is 0, so is every result", number)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        settings = self.settings
        require_absent(dataset, [settings.outputCol])
        centred = F.col(quoted(settings.inputCol)) - settings.mean
        scaled = centred / settings.deviation if settings.deviation else F.lit(0.0)
        return dataset.withColumn(settings.outputCol, scaled)


class GapFiller(Learner):
    """Imputes null, NaN and infinite values with the column's mean or median. MLlib's `Imputer` keeps infinities.

    Fitting raises `ValueError` if a column has no finite values.
    """

    inputCols = Setting("the numeric columns", to_string_list)
    outputCols = Setting(
        "where the filled values go; by default they replace the inputs",
        to_string_list,
        None,
    )
    strategy = Setting(
        "which statistic of the finite values to use", one_of("mean", "median"), "mean"
    )
    accuracy = Setting(
        "the median's rank is off by at most one row in this many",
        positive_integer,
        10_000,
    )

    def _check(self, settings: Settings) -> None:
        if len(settings.outputCols or settings.inputCols) != len(settings.inputCols):
            raise ValueError("inputCols and outputCols must be equally long")

    def _fit(self, dataset: DataFrame) -> NonFiniteImputerModel:
        settings = self.settings
        input_cols = require_columns(dataset, settings.inputCols)
        median_template = f"percentile_approx({{}}, 0.5, {settings.accuracy})"
        agg_template = "avg({})" if settings.strategy == "mean" else median_template
        finite_df = dataset.select(*map(finite_or_null, input_cols)).toDF(*input_cols)
        fill_values = finite_df.selectExpr(
            *(agg_template.format(quoted(name)) for name in input_cols)
        ).first()
        if empty_cols := [
            name
            for name, fill_value in zip(input_cols, fill_values)
            if fill_value is None
        ]:
            raise ValueError(
                f"no finite value to learn from in {', '.join(empty_cols)}"
            )
        return NonFiniteImputerModel(
            inputCols=input_cols,
            outputCols=settings.outputCols or input_cols,
            fills=list(fill_values),
        )


class NonFiniteImputerModel(Stage):
    """Replaces null, NaN and infinite values with a per-column fill value."""

    inputCols = Setting("the numeric columns", to_string_list)
    outputCols = Setting("where the filled values go, as doubles", to_string_list)
    fills = Setting("the number for each column", numbers)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        settings = self.settings
        column_fills = zip(
            require_columns(dataset, settings.inputCols), settings.fills, strict=True
        )
        imputed_cols = [
            F.coalesce(finite_or_null(name), F.lit(fill_value))
            for name, fill_value in column_fills
        ]
        return dataset.withColumns(
            dict(zip(settings.outputCols, imputed_cols, strict=True))
        )
