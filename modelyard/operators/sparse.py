"""Dimensionality reduction and feature selection for high-dimensional sparse vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml import Model, PipelineModel, Transformer
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.arrow import build_sparse_vectors, flatten_vectors
from modelyard.functions.vectors import (
    literal_vector,
    nonzero_indices,
    vector_size_metadata,
)
from modelyard.params import Learner, Setting, Settings, positive_integer, text
from modelyard.runtime.frames import require_absent
from modelyard.runtime.scratch import store


class SlotCompactor(Learner):
    """Drops features that are zero in every training row and reindexes the rest.

    MLlib's linear models transfer dense weight and gradient vectors on every iteration, so their cost scales with the
    vector size. Unused features get weight 0 anyway, so dropping them yields an equivalent model. The active indices
    are broadcast; at four bytes each they take at most half the space of one such dense vector.
    """

    featuresCol = Setting("the vector column, which is replaced", text, "features")

    def _fit(self, dataset: DataFrame) -> Transformer:
        settings = self.settings
        indices_df = dataset.select(
            F.explode(nonzero_indices(settings.featuresCol)).alias("slot")
        )
        active_indices = indices_df.distinct().toArrow()
        if not len(active_indices):
            return PipelineModel([])
        return SlotCompactorModel(
            settings.featuresCol, np.sort(active_indices["slot"].to_numpy())
        )


class SlotCompactorModel(Model):
    """Reindexes vectors so that output index `i` holds the value at input index `slots[i]`."""

    def __init__(self, column: str, slots: np.ndarray) -> None:
        super().__init__()
        self.column = column
        self.slots = slots

    def _transform(self, dataset: DataFrame) -> DataFrame:
        broadcast_indices = dataset.sparkSession.sparkContext.broadcast(self.slots)

        @F.arrow_udf(VectorUDT())
        def compact_vectors(vectors: pa.Array) -> pa.Array:
            active_indices = broadcast_indices.value
            old_indices, values, row_ids = flatten_vectors(vectors)
            new_indices = np.searchsorted(active_indices, old_indices).clip(
                max=len(active_indices) - 1
            )
            mask = active_indices[new_indices] == old_indices
            return build_sparse_vectors(
                len(active_indices),
                new_indices[mask],
                values[mask],
                row_ids[mask],
                len(vectors),
            )

        compacted = compact_vectors(F.unwrap_udt(self.column))
        return dataset.withColumn(self.column, compacted).withMetadata(
            self.column, vector_size_metadata(len(self.slots))
        )


def compute_presence_chi_square(
    rows: DataFrame, features_col: str = "features", label_col: str = "label"
) -> DataFrame:
    """Compute Pearson's chi-squared statistic for each feature's presence (non-zero value) against a 0/1 label.

    Returns `slot`, `present` (non-zero row count) and `chi_square` for features where the statistic is defined. The
    cost scales with the number of non-zero entries, whereas MLlib's test scans every feature of every row.
    """
    sentinel_index = -1
    # Append a sentinel index to every row to get the contingency table's marginal totals in the same pass.
    counts_df = store(
        rows.select(
            label_col,
            F.explode(
                F.array_append(nonzero_indices(features_col), sentinel_index)
            ).alias("slot"),
        )
        .groupBy("slot")
        .agg(
            F.count("*").alias("present"),
            F.count_if(F.col(label_col) == 1).alias("positive"),
        ),
        "presence",
    )
    _, total, positives = counts_df.filter(F.col("slot") == sentinel_index).first() or (
        sentinel_index,
        0,
        0,
    )
    if not 0 < positives < total:
        return counts_df.selectExpr("slot", "present", "0D AS chi_square").limit(0)
    determinant = f"(double(positive) * {total} - double(present) * {positives})"
    marginal_product = (
        f"(double(present) * ({total} - present) * {positives} * {total - positives})"
    )
    valid_df = counts_df.filter(f"present < {total}")
    return valid_df.selectExpr(
        "slot",
        "present",
        f"{total} * pow({determinant}, 2) / {marginal_product} AS chi_square",
    )


class PresenceSelector(Learner):
    """Selects the top features by a chi-squared test of their presence against a 0/1 label."""

    featuresCol = Setting("the sparse vectors", text, "features")
    labelCol = Setting("the label", text, "label")
    outputCol = Setting("the chosen slots, in their old order", text, "selected")
    numTopFeatures = Setting(
        "how many to keep; ties to six decimals go to the lower slot",
        positive_integer,
        50,
    )

    def _fit(self, dataset: DataFrame) -> PresenceSelectorModel:
        settings = self.settings
        scores_df = compute_presence_chi_square(
            dataset, settings.featuresCol, settings.labelCol
        )
        top_features_df = scores_df.orderBy(
            F.round("chi_square", 6).desc(), "slot"
        ).limit(settings.numTopFeatures)
        return PresenceSelectorModel(settings, top_features_df.toArrow())


class PresenceSelectorModel(Model):
    """Slices vectors to the selected features. `chosen` holds their `slot`, `present` and `chi_square`, best first."""

    def __init__(self, settings: Settings, selected_features: pa.Table) -> None:
        super().__init__()
        self.settings = settings
        self.chosen = selected_features

    def _transform(self, dataset: DataFrame) -> DataFrame:
        settings = self.settings
        require_absent(dataset, [settings.outputCol])
        indices = sorted(self.chosen["slot"].to_pylist())
        if not indices:
            return dataset.withColumn(settings.outputCol, literal_vector(0))
        slicer = VectorSlicer(
            inputCol=settings.featuresCol, outputCol=settings.outputCol, indices=indices
        )
        return slicer.transform(dataset)
