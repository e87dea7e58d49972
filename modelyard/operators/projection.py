"""PCA with deterministic component signs, independent of the linear algebra library."""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import PCA, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame

from modelyard.operators.columns import ColumnSelector
from modelyard.operators.fitting import EmptyInputModel, fit_stage
from modelyard.params import Learner, Setting, positive_integer, text


class SignedPCA(Learner):
    """Projects uncentred vectors onto the top principal components.

    Each component's sign is chosen so that its largest-magnitude loading is positive.
    """

    k = Setting("the number of components", positive_integer)
    inputCol = Setting("the vectors", text, "features")
    outputCol = Setting("their projections, largest variance first", text, "components")

    def _fit(self, dataset: DataFrame) -> Transformer:
        settings = self.settings
        # MLlib needs two rows. Duplicating a single row keeps the variance at zero, so any orthonormal axes are valid.
        train_df = (
            dataset.union(dataset) if len(dataset.select().take(2)) == 1 else dataset
        )
        pca_model = fit_stage(PCA(**vars(settings)), train_df)
        if isinstance(pca_model, EmptyInputModel):
            return pca_model
        loadings = pca_model.setOutputCol("_unsigned").pc.toArray()
        signs = np.sign(loadings[np.abs(loadings).argmax(axis=0), range(settings.k)])
        sign_flip = ElementwiseProduct(
            scalingVec=Vectors.dense(signs),
            inputCol="_unsigned",
            outputCol=settings.outputCol,
        )
        return PipelineModel(
            [pca_model, sign_flip, ColumnSelector(columns=["* EXCEPT (_unsigned)"])]
        )
