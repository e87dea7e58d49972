"""Helpers for building and inspecting MLlib vectors without densifying high-dimensional sparse vectors."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from modelyard.functions.expressions import quoted

# Spark stores a vector as a struct of type, size, indices and values. This is the type code for sparse vectors.
SPARSE = 0
_VECTOR_WRAPPER_SCHEMA = StructType([StructField("vector", VectorUDT())])


def dense_vector(names: Sequence[str]) -> Column:
    """Assemble the named numeric columns into a dense vector. The columns must not contain nulls."""
    # Adding zero normalizes -0.0 to 0.0. If a feature contains both, MLlib's `VectorIndexer` loses category zero.
    return array_to_vector(
        F.expr(f"array({', '.join(f'{quoted(name)} + 0D' for name in names)})")
    )


def literal_vector(
    size: int, indices: Sequence[int] = (), values: Sequence[float] = ()
) -> Column:
    """Build a constant sparse vector. Spark has no vector literal, but it constant-folds `from_json` during planning."""
    fields = {
        "type": SPARSE,
        "size": size,
        "indices": list(indices),
        "values": list(values),
    }
    return F.from_json(
        F.lit(json.dumps({"vector": fields})),
        _VECTOR_WRAPPER_SCHEMA,
        {"mode": "FAILFAST"},
    )["vector"]


def vector_indices(vector: Column | str) -> Column:
    """Return the stored indices of a sparse vector, or all indices of a dense vector."""
    fields = F.unwrap_udt(vector)
    return F.coalesce(
        fields["indices"], F.transform(fields["values"], lambda _, index: index)
    )


def vector_values(vector: Column | str) -> Column:
    """Return the stored values of a vector, aligned with `vector_indices`."""
    return F.unwrap_udt(vector)["values"]


def vector_size(vector: Column | str) -> Column:
    fields = F.unwrap_udt(vector)
    return F.coalesce(fields["size"], F.array_size(fields["values"]))


def sparse_columns(vector: str) -> list[Column]:
    """Unpack a vector into plain, format-independent columns: `width`, `slots` and `slot_values`."""
    return [
        vector_size(vector).alias("width"),
        vector_indices(vector).alias("slots"),
        vector_values(vector).alias("slot_values"),
    ]


def is_nonzero(vector: Column | str) -> Column:
    return F.exists(vector_values(vector), lambda value: value != 0)


def nonzero_indices(vector: Column | str) -> Column:
    indices = vector_indices(vector)
    values = vector_values(vector)
    # Sparse vectors rarely store explicit zeros, and checking for one is much cheaper than filtering.
    return F.when(
        F.array_contains(values, 0.0), F.filter(indices, lambda _, i: values[i] != 0)
    ).otherwise(indices)


def vector_element(vector: str, index: int) -> Column:
    """Return one element of a low-dimensional vector, such as a class probability."""
    return vector_to_array(F.col(vector))[index]


def vector_max(vector: str) -> Column:
    return F.array_max(vector_to_array(F.col(vector)))


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def vector_size_metadata(size: int) -> dict:
    """Build column metadata that declares the vector size, so MLlib does not run a job to infer it."""
    return {"ml_attr": {"num_attrs": size}}


def nominal_metadata(num_values: int) -> dict:
    """Build MLlib metadata that marks a column as nominal, with `num_values` categories or classes."""
    return {"ml_attr": {"type": "nominal", "num_vals": num_values}}


def infer_vector_size(rows: DataFrame, vector: str) -> int:
    """Infer a column's vector size from its metadata, falling back to the first row."""
    declared_size = rows.schema[vector].metadata.get("ml_attr", {}).get("num_attrs")
    if declared_size is not None:
        return declared_size
    first_row = rows.select(vector_size(vector)).first()
    return first_row[0] if first_row else 0
