"""Parse and format LIBSVM text: a label followed by `index:value` pairs with strictly increasing 1-based indices.

Spark's `libsvm` source reads the same syntax but fails on the first invalid line. This parser flags invalid lines
with a rejection reason and continues.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.functions.arrow import owners, build_sparse_vectors
from modelyard.functions.expressions import quoted
from modelyard.functions.vectors import (
    vector_indices,
    vector_values,
    vector_size_metadata,
)
from modelyard.params import Setting, Stage, positive_integer, text
from modelyard.runtime.frames import require_absent, require_columns
from modelyard.sources.base import Reader
from modelyard.sources.quarantine import (
    RAW_COL,
    REASON_COL,
    get_valid_records,
    quarantine,
)
from modelyard.sources.tables import SparkReader

_PARSED_SCHEMA = (
    StructType()
    .add("label", "double")
    .add("features", VectorUDT())
    .add(REASON_COL, "string")
)

_POSITIVE_LABEL_PATTERN = r"^ *\+?1( |$)"
_NEGATIVE_LABEL_PATTERN = r"^ *-1( |$)"
_LINE_PATTERN = r"^ *[^ ]+( +\d+:[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)* *$"


def parse_sparse_lines(
    lines_df: DataFrame, width: int, input_col: str = "line"
) -> DataFrame:
    """Replace a column of binary-labelled LIBSVM lines with `label` and the sparse vector `features`.

    Labels `+1` and `1` map to 1, and `-1` maps to 0. Output indices are 0-based, and explicit zeros are dropped.
    Blank lines and `#` comments are skipped. Other invalid lines are retained with a `reason` and their `raw` text.
    """
    (input_col,) = require_columns(lines_df, [input_col])
    require_absent(lines_df, [*_PARSED_SCHEMA.names, RAW_COL])
    line = F.col(quoted(input_col))

    # Vectorized Arrow parsing is five times as fast as Spark's regex and array functions.
    @F.arrow_udf(_PARSED_SCHEMA)
    def parse(batch: pa.Array) -> pa.Array:
        return _parse_batch(batch, width)

    return (
        lines_df.filter(~line.rlike(r"\A\s*+(?:#|\z)"))
        .select("*", F.inline_outer(F.array(parse(line))))
        .withColumn(RAW_COL, F.when(F.col(REASON_COL).isNotNull(), line))
        .withMetadata("features", vector_size_metadata(width))
        .drop(input_col)
    )


def _parse_batch(lines: pa.Array, width: int) -> pa.Array:
    is_positive, is_negative, is_well_formed = (
        pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)
        for pattern in (_POSITIVE_LABEL_PATTERN, _NEGATIVE_LABEL_PATTERN, _LINE_PATTERN)
    )
    has_valid_label = is_positive | is_negative
    sanitized_lines = pc.ascii_trim(
        pc.if_else(has_valid_label & is_well_formed, lines, "1"), " "
    )
    tokens = pc.list_slice(
        pc.ascii_split_whitespace(pc.replace_substring(sanitized_lines, ":", " ")), 1
    )
    indices, values = tokens.flatten().cast(pa.float64()).to_numpy().reshape(-1, 2).T
    row_ids = owners(tokens)[::2]

    def any_per_row(pair_mask: np.ndarray) -> np.ndarray:
        return np.bincount(row_ids[pair_mask], minlength=len(lines)) > 0

    has_previous_pair = np.diff(row_ids, prepend=-1) == 0
    error_masks = {
        "unknown label": ~has_valid_label,
        "malformed pair": ~is_well_formed,
        "index out of range": any_per_row((indices < 1) | (indices > width)),
        "indexes do not rise": any_per_row(
            has_previous_pair & (indices <= np.roll(indices, 1))
        ),
        "value is not finite": any_per_row(~np.isfinite(values)),
    }
    error_matrix = np.array(list(error_masks.values()))
    is_valid = ~error_matrix.any(axis=0)
    reasons = pa.array(list(error_masks)).take(
        pa.array(error_matrix.argmax(axis=0), mask=is_valid)
    )
    keep_mask = is_valid[row_ids] & (values != 0)
    features = build_sparse_vectors(
        width, indices[keep_mask] - 1, values[keep_mask], row_ids[keep_mask], len(lines)
    )
    return pa.StructArray.from_arrays(
        [is_positive.astype(float), features, reasons], _PARSED_SCHEMA.names
    )


def format_sparse_line(label_col: str, features_col: str) -> Column:
    """Format a label and feature vector as a LIBSVM line, preserving full precision and omitting zeros."""
    pairs = F.zip_with(
        vector_indices(features_col),
        vector_values(features_col),
        lambda index, value: F.when(value != 0, F.concat_ws(":", index + 1, value)),
    )
    return F.concat_ws(" ", F.col(label_col).cast("string"), pairs)


class SparseLineParser(Stage):
    """Parses a column of LIBSVM text into `label` and `features`, dropping invalid lines.

    If `quarantine` is set, each transform writes to that directory, so run this stage before the train/test split.
    """

    inputCol = Setting("the column of lines, which is consumed", text, "line")
    numFeatures = Setting(
        "the vectors' width, which is the highest valid index", positive_integer
    )
    quarantine = Setting("a new folder for the bad lines and their reasons", text, None)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        settings = self.settings
        parsed_df = parse_sparse_lines(dataset, settings.numFeatures, settings.inputCol)
        if settings.quarantine is None:
            return get_valid_records(parsed_df)
        return quarantine(
            parsed_df, dataset.drop(settings.inputCol).columns, settings.quarantine
        )


class SparseTextReader(Reader):
    """Reads a directory of LIBSVM text files into `file_name`, `label` and `features`."""

    location = Setting("file, folder or glob", text)
    numFeatures = Setting(
        "the vectors' width, which is the highest valid index", positive_integer
    )
    quarantine = Setting("a new folder for the bad lines and their reasons", text, None)

    def read(self, spark: SparkSession) -> DataFrame:
        settings = self.settings
        text_df = SparkReader(format="text", location=settings.location).read(spark)
        parser = SparseLineParser(
            inputCol="value",
            numFeatures=settings.numFeatures,
            quarantine=settings.quarantine,
        )
        return parser.transform(text_df.select("_metadata.file_name", "value"))
