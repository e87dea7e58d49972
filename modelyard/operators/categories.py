"""Indexing, encoding and decoding for categorical columns of any cardinality.

MLlib's `StringIndexer` collects every distinct value in one process, which fails on ids and free text. Here the
index is stored as a table in the shared directory, and an indexed column references it through its metadata.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.arrow import sparse_vector
from modelyard.functions.expressions import quoted
from modelyard.functions.text import DIGEST_BYTES, compact_key
from modelyard.functions.vectors import nominal_metadata, vector_size_metadata
from modelyard.operators.fitting import PipelineStage
from modelyard.operators.lookup import FIELD_BYTES, SkewAwareLookup
from modelyard.operators.ordering import RowNumbering, number_rows
from modelyard.params import (
    Learner,
    Setting,
    Settings,
    Stage,
    to_bool,
    one_of,
    text,
    to_string_list,
)
from modelyard.runtime.frames import require_absent, require_columns

_METADATA_KEY = "modelyard.categories"


@dataclass(frozen=True)
class Categories:
    """A column's distinct values as strings, indexed from 0 by descending frequency, with ties in code point order."""

    numbering: RowNumbering

    @classmethod
    def learn(
        cls, rows: DataFrame, columns: Sequence[str], decodable: bool = True
    ) -> list[Categories]:
        """Index the non-null values of several columns in a single scan.

        Encoding needs only a compact key per value, so the full strings are stored only if `decodable` is true.
        """
        cast_exprs = ", ".join(
            f"string({quoted(column)})" for column in require_columns(rows, columns)
        )
        counts = (
            rows.selectExpr(f"posexplode(array({cast_exprs})) AS (source, value)")
            .filter("value IS NOT NULL")
            .groupBy("source", "value")
            .agg(F.count("*").alias("frequency"))
            .withColumn("key", compact_key("value"))
        )
        sort_order = [F.desc("frequency"), F.asc("value")]
        drop_cols = [] if decodable else ["value"]
        return list(
            map(
                cls,
                number_rows(
                    counts, sort_order, "source", len(columns), "frequency", drop_cols
                ),
            )
        )

    @classmethod
    def of_column(cls, rows: DataFrame, column: str) -> Categories:
        """Load the categories from the metadata of a `FrequencyIndexer` output column."""
        (column,) = require_columns(rows, [column])
        metadata = rows.schema[column].metadata.get(_METADATA_KEY)
        if metadata is None:
            raise ValueError(f"column {column} was not numbered by a FrequencyIndexer")
        return cls(RowNumbering(**metadata))

    @property
    def size(self) -> int:
        return self.numbering.size

    @property
    def metadata(self) -> dict:
        return {_METADATA_KEY: asdict(self.numbering)}

    def encode(self, rows: DataFrame, key: Column, output_col: str) -> DataFrame:
        """Add each value's category index, or null if it is unseen. `key` is the value's `compact_key`."""
        table = self.numbering.rows(rows.sparkSession)
        lookup = SkewAwareLookup(
            table,
            ["key"],
            "frequency",
            self.size,
            self.numbering.weight,
            DIGEST_BYTES + 2 * FIELD_BYTES,
        )
        return lookup.attach(rows, {output_col: "number"}, on=[key])

    def decode(self, rows: DataFrame, index: Column, output_col: str) -> DataFrame:
        """Add the string value for each category index, or null if the index is unknown."""
        table = self.numbering.rows(rows.sparkSession).drop("key")
        if "value" not in table.columns:
            raise ValueError("these categories were numbered with decodable turned off")
        lookup = SkewAwareLookup.measure(table, ["number"], "frequency")
        return lookup.attach(rows, {output_col: "value"}, on=[index.try_cast("bigint")])


class FrequencyIndexer(Learner):
    """Indexes each column's K distinct values from 0 to K-1 by descending frequency, using exact string matching."""

    inputCols = Setting("the columns to number", to_string_list, [])
    outputCols = Setting("where their numbers go, as doubles", to_string_list, [])
    inputCol = Setting("a single column to number", text, None)
    outputCol = Setting("where its numbers go", text, None)
    handleInvalid = Setting(
        "null and unseen values get the number K (keep), lose their row (skip) or fail (error)",
        one_of("keep", "skip", "error"),
        "keep",
    )
    nominalCols = Setting(
        "the outputs that trees are to treat as unordered categories",
        to_string_list,
        [],
    )
    decodable = Setting(
        "store the values' whole texts, which only an IndexDecoder needs", to_bool, True
    )

    @property
    def settings(self) -> Settings:
        """The settings, with `inputCol` and `outputCol` merged into `inputCols` and `outputCols`."""
        params = vars(super().settings)
        for name in ("inputCol", "outputCol"):
            params[f"{name}s"] = [
                *params[f"{name}s"],
                *filter(None, [params.pop(name)]),
            ]
        return Settings(**params)

    def _check(self, settings: Settings) -> None:
        if not settings.inputCols or len(settings.inputCols) != len(
            settings.outputCols
        ):
            raise ValueError(
                "there must be as many output columns as input columns, and at least one"
            )
        if not set(settings.nominalCols) <= set(settings.outputCols):
            raise ValueError("nominalCols must be among the output columns")

    def _fit(self, dataset: DataFrame) -> FrequencyIndexerModel:
        settings = self.settings
        require_absent(dataset, settings.outputCols)
        return FrequencyIndexerModel(
            settings, Categories.learn(dataset, settings.inputCols, settings.decodable)
        )


def merge_indexers(stages: Sequence[PipelineStage]) -> list[PipelineStage]:
    """Merge adjacent, independent `FrequencyIndexer` stages with compatible settings so they share a single scan."""
    merged: list[PipelineStage] = []
    for stage in stages:
        if merged and type(stage) is type(merged[-1]) is FrequencyIndexer:
            previous, current = vars(merged[-1].settings), vars(stage.settings)
            outputs, inputs = (
                {name.lower() for name in names}
                for names in (previous["outputCols"], current["inputCols"])
            )
            if (
                all(
                    previous[name] == current[name]
                    for name in ("handleInvalid", "decodable")
                )
                and not outputs & inputs
            ):
                merged_cols = {
                    name: previous[name] + current[name]
                    for name in ("inputCols", "outputCols", "nominalCols")
                }
                merged[-1] = FrequencyIndexer(**previous | merged_cols)
                continue
        merged.append(stage)
    return merged


class FrequencyIndexerModel(Model):
    """Model fitted by `FrequencyIndexer`. `categories` has one entry per input column, in order."""

    def __init__(self, settings: Settings, categories: Sequence[Categories]) -> None:
        super().__init__()
        self.settings = settings
        self.categories = categories

    def _transform(self, dataset: DataFrame) -> DataFrame:
        settings = self.settings
        require_absent(dataset, settings.outputCols)
        # Compute all join keys before the first join, so string columns dropped downstream are never shuffled.
        keys = {
            f"_key_of_{output_col}": compact_key(name)
            for name, output_col in zip(settings.inputCols, settings.outputCols)
        }
        rows, index_cols = dataset.withColumns(keys), []
        for input_col, key, output_col, categories in zip(
            settings.inputCols, keys, settings.outputCols, self.categories
        ):
            rows = categories.encode(rows, F.col(quoted(key)), output_col)
            fail_on_invalid = settings.handleInvalid == "error"
            fallback = (
                F.raise_error(f"null or unseen value in column {input_col}")
                if fail_on_invalid
                else F.lit(categories.size)
            )
            index = F.coalesce(quoted(output_col), fallback).cast("double")
            index_cols.append(
                index.alias(output_col, metadata=self._metadata(categories, output_col))
            )
        if settings.handleInvalid == "skip":
            rows = rows.dropna(
                subset=[quoted(output_col) for output_col in settings.outputCols]
            )
        return rows.select(*map(quoted, dataset.columns), *index_cols)

    def _metadata(self, categories: Categories, output_col: str) -> dict:
        num_values = categories.size + (self.settings.handleInvalid == "keep")
        nominal = (
            nominal_metadata(num_values)
            if output_col in self.settings.nominalCols
            else {}
        )
        return {**categories.metadata, **nominal}


class IndexDecoder(Stage):
    """Maps category indices, such as predicted labels, back to their string values."""

    inputCol = Setting("the numbers", text, "prediction")
    outputCol = Setting("where the text goes", text)
    numberedLike = Setting(
        "the FrequencyIndexer output whose numbering applies", text, "label"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        settings = self.settings
        require_absent(dataset, [settings.outputCol])
        categories = Categories.of_column(dataset, settings.numberedLike)
        return categories.decode(
            dataset, F.col(quoted(settings.inputCol)), settings.outputCol
        )


class IndicatorEncoder(Stage):
    """One-hot encodes indexed columns into one sparse vector, with a block per column. Unseen values encode as zeros."""

    inputCols = Setting("outputs of a FrequencyIndexer", to_string_list)
    outputCol = Setting("the indicator vector", text, "features")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        settings = self.settings
        require_absent(dataset, [settings.outputCol])
        width, index_exprs = 0, []
        for name in settings.inputCols:
            cardinality = Categories.of_column(dataset, name).size
            index_exprs.append(
                f"CASE WHEN {quoted(name)} < {cardinality} THEN int({width} + {quoted(name)}) END"
            )
            width += cardinality
        indices = F.expr(f"array_compact(array({', '.join(index_exprs)}))")
        vector = sparse_vector(
            width, indices, F.array_repeat(F.lit(1.0), F.array_size(indices))
        )
        return dataset.select(
            "*", vector.alias(settings.outputCol, metadata=vector_size_metadata(width))
        )
