"""Pipeline stages that select, rename and assemble columns, or filter rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from modelyard.functions.expressions import quoted
from modelyard.functions.numeric import is_finite
from modelyard.functions.vectors import vector_max
from modelyard.operators.lookup import estimate_row_bytes
from modelyard.params import (
    Setting,
    Stage,
    one_of,
    positive_integer,
    sql_expression,
    sql_expressions,
    text,
    to_string_list,
)
from modelyard.runtime.frames import (
    partition_by_key,
    require_absent,
    require_columns,
    get_shuffle_partitions,
)
from modelyard.runtime.scratch import store


def filter_finite(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in any of the given columns."""
    columns = require_columns(rows, columns)
    fractional_cols = [
        name
        for name in columns
        if not isinstance(rows.schema[name].dataType, IntegralType)
    ]
    integer_cols = [quoted(name) for name in columns if name not in fractional_cols]
    # With hundreds of integer columns, a single dropna is much faster to plan than one predicate per column.
    return (rows.dropna(subset=integer_cols) if integer_cols else rows).filter(
        is_finite(*fractional_cols)
    )


class ColumnRenamer(Stage):
    """Renames a column, preserving its position, type and metadata. The old name must exist and the new one must not."""

    existingName = Setting("the column to rename", text)
    newName = Setting("its new name", text)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        settings = self.settings
        (existing_col,) = require_columns(dataset, [settings.existingName])
        require_absent(dataset.drop(existing_col), [settings.newName])
        return dataset.withColumnRenamed(existing_col, settings.newName)


class ColumnSelector(Stage):
    """Selects the listed columns or SQL expressions. Use it early in a spec to avoid caching unused columns."""

    columns = Setting(
        "column names, or expressions such as 'm_wwbb AS label'", sql_expressions
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.selectExpr(*self.settings.columns)


class RowFilter(Stage):
    """Keeps rows that satisfy a condition and have finite values in the listed columns."""

    condition = Setting("an SQL condition", sql_expression, "true")
    finiteCols = Setting(
        "columns that must not be null, NaN or infinite", to_string_list, []
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        settings = self.settings
        return filter_finite(dataset, settings.finiteCols).filter(settings.condition)


class Materializer(Stage):
    """Writes the DataFrame to the shared directory, so later passes do not recompute an expensive read or join."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return store(dataset, "stage")


class KeyPartitioner(Stage):
    """Repartitions and sorts rows by key, so a seeded model does not depend on the input's file layout.

    If `partitionBytes` is set, an extra pass estimates the data size, including strings and arrays, and scales up the
    partition count to match.
    """

    keys = Setting("the columns that identify a row", to_string_list)
    partitions = Setting(
        "how many to make; by default spark.sql.shuffle.partitions",
        positive_integer,
        None,
    )
    partitionBytes = Setting(
        "make more of them if each would exceed roughly this size",
        positive_integer,
        None,
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        settings = self.settings
        keys = [quoted(key) for key in require_columns(dataset, settings.keys)]
        num_partitions = settings.partitions or get_shuffle_partitions(
            dataset.sparkSession
        )
        if settings.partitionBytes:
            (total_bytes,) = dataset.agg(F.sum(estimate_row_bytes(dataset))).first()
            num_partitions = max(
                num_partitions, math.ceil((total_bytes or 0) / settings.partitionBytes)
            )
        return partition_by_key(dataset, keys, num_partitions)


class Confidence(Stage):
    """Adds the probability of a classifier's predicted class."""

    inputCol = Setting("the vector of class probabilities", text, "probability")
    outputCol = Setting("the largest of them", text, "confidence")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.settings.outputCol, vector_max(self.settings.inputCol)
        )


class WideTableAssembler(Stage):
    """Assembles numbered columns into a `features` vector, in numeric order, and renames the target to `label`."""

    prefix = Setting("what the numbered columns' names start with", text, "X")
    count = Setting("how many there are, numbered from 1", positive_integer, 178)
    labelCol = Setting("the column that becomes the label", text, "y")
    handleInvalid = Setting(
        "what a missing value does to its row", one_of("error", "skip", "keep"), "error"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        settings = self.settings
        feature_cols = require_columns(
            dataset, (f"{settings.prefix}{n}" for n in range(1, settings.count + 1))
        )
        require_absent(dataset, ["features"])
        labelled = ColumnRenamer(
            existingName=settings.labelCol, newName="label"
        ).transform(dataset)
        assembler = VectorAssembler(
            inputCols=feature_cols,
            outputCol="features",
            handleInvalid=settings.handleInvalid,
        )
        return assembler.transform(labelled)
