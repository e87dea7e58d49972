"""Row-level jobs return an empty result when there are no valid input rows, even if they fit a model first."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.ml.feature import StandardScaler

from modelyard import ExperimentError
from modelyard.jobs.datasets import load_segment_vectors
from modelyard.operators.fitting import fit_stages


@pytest.fixture(scope="module")
def empty_dir(odd_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for table_path in Path(odd_dir).iterdir():
        pq.write_table(
            pq.read_table(table_path).slice(0, 0), output_dir / table_path.name
        )
    return str(output_dir)


def test_stage_fitted_on_empty_data_rejects_non_empty_input(spark, empty_dir, odd_dir):
    model = fit_stages(
        [StandardScaler(inputCol="features")], load_segment_vectors(spark, empty_dir)
    )
    with pytest.raises(ExperimentError, match="StandardScaler had no rows"):
        model.transform(load_segment_vectors(spark, odd_dir))
