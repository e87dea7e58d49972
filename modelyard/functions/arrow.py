"""Helpers for vectorised UDFs that process a batch of lists as a flat array plus each element's row index."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.functions.vectors import SPARSE


def owners(lists: pa.Array) -> np.ndarray:
    """Return the row index of each element in `lists.flatten()`."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0))


def group_into_lists(
    elements: np.ndarray | pa.Array, rows: np.ndarray, row_count: int
) -> pa.Array:
    """Group flat elements into one list per row. The row indices in `rows` must be in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(row_count + 1)), elements
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list of doubles per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.astype(float).ravel()
    )


def flatten_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices, values and row indices of all stored entries in a batch of dense or sparse MLlib vectors."""
    rows = owners(vectors.field("values"))
    indices = (
        np.arange(len(rows)) - np.searchsorted(rows, np.arange(len(vectors)))[rows]
    )
    is_sparse = vectors.field("type").to_numpy() == SPARSE
    indices[is_sparse[rows]] = vectors.field("indices").flatten().to_numpy()
    return indices, vectors.field("values").flatten().to_numpy(), rows


def build_sparse_vectors(
    size: int, indices: np.ndarray, values: np.ndarray, rows: np.ndarray, row_count: int
) -> pa.Array:
    """Build one sparse MLlib vector per row, in Spark's underlying struct representation."""
    fields = {
        "type": np.full(row_count, SPARSE, np.int8),
        "size": np.full(row_count, size, np.int32),
        "indices": group_into_lists(indices.astype(np.int32), rows, row_count),
        "values": group_into_lists(values, rows, row_count),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column from ascending zero-based indices and their values.

    Spark has no built-in expression for this. Its JSON reader can build one, but takes about three times as long.
    """

    @F.arrow_udf(VectorUDT())
    def assemble_vectors(index_lists: pa.Array, value_lists: pa.Array) -> pa.Array:
        flat_indices = index_lists.flatten().to_numpy()
        flat_values = value_lists.flatten().to_numpy()
        return build_sparse_vectors(
            size, flat_indices, flat_values, owners(index_lists), len(index_lists)
        )

    return assemble_vectors(indices.cast("array<int>"), values.cast("array<double>"))
