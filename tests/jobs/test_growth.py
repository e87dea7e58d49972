"""Scalability tests for driver result size and per-task input size. All test data is synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from modelyard.jobs import experiments, text_features
from modelyard.jobs.datasets import MEASURES
from modelyard.jobs.running import load_bundled_spec
from modelyard.plans.experiment import prepare_sides
from tests.support import get_max_input_bytes, tasks_run

pytestmark = pytest.mark.usefixtures("few_partitions")

LINES, FEATURES_PER_LINE = 60, 1000
# Upper bound on the metrics and metadata included in every task result.
TASK_RESULT_OVERHEAD_BYTES = 10_000


def write_table(folder, name, **columns):
    pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture
def wide_dir(tmp_path):
    feature_indices = np.arange(1, 1 + LINES * FEATURES_PER_LINE).reshape(LINES, -1)
    lines = [
        " ".join([str(row % 2 * 2 - 1), *(f"{index}:1" for index in indices)])
        for row, indices in enumerate(feature_indices)
    ]
    days = 2 * np.arange(LINES, dtype=np.int32)
    return write_table(
        tmp_path, "url_lines", line_id=range(LINES), day_no=days, line=lines
    )


def estimate_collected_weight_vectors(tasks):
    return sum(
        max(0, task["Result Size"] - TASK_RESULT_OVERHEAD_BYTES) for task in tasks
    ) / (8 * LINES * FEATURES_PER_LINE)


def test_url_svm_does_not_collect_gradients_to_driver(spark, wide_dir):
    with tasks_run(spark) as tasks:
        row = experiments.url_svm_experiment(spark, wide_dir).first()
    assert row.train_count + row.test_count == LINES
    assert estimate_collected_weight_vectors(tasks) < 2


def test_fit_timing_task_input_stays_close_to_raw_feature_size(spark, tmp_path):
    values = np.random.default_rng(0).normal(size=(len(MEASURES), 4000)).round(2)
    columns = {
        "collision_id": range(4000),
        "label": np.arange(4000.0) % 2,
        **dict(zip(MEASURES, values)),
    }
    data_dir = write_table(tmp_path, "collisions", **columns)
    with tasks_run(spark) as tasks:
        run = experiments.fit_time_by_size(spark, data_dir, layouts=[(100, 1)]).first()
    assert get_max_input_bytes(tasks) < 1.6 * run.train_count * len(MEASURES) * 8


@pytest.fixture
def reviews(tmp_path):
    """Write synthetic reviews and return the data directory and total text size in bytes."""
    words = np.random.default_rng(0).choice(
        ["good", "poor", "pill", "week", "pain"], (2000, 100)
    )
    columns = {
        "review_id": range(2000),
        "review": list(map(" ".join, words)),
        "rating": np.arange(2000.0) % 10,
    }
    return write_table(tmp_path, "drug_reviews", **columns), sum(
        map(len, columns["review"])
    )


def test_word_vectors_task_input_is_smaller_than_raw_text(spark, reviews):
    data_dir, text_bytes = reviews
    with tasks_run(spark) as tasks:
        words = text_features.word_vectors(spark, data_dir).collect()
    assert sum(word.occurrences for word in words) == 200_000
    assert get_max_input_bytes(tasks) < text_bytes


def test_review_partition_count_scales_to_bound_partition_size(
    spark, reviews, tmp_path
):
    data_dir, text_bytes = reviews
    spec = load_bundled_spec(
        "review_text", data=data_dir, output=str(tmp_path / "output")
    )
    partitioner = spec.transformers[-1]
    assert partitioner.settings.partitionBytes
    partitioner.set(partitioner.partitionBytes, text_bytes // 5)
    with tasks_run(spark) as tasks, prepare_sides(spark, spec) as splits:
        assert (
            sum(splits.count_rows()) == 2000
            and splits.train.rdd.getNumPartitions() >= 5
        )
    assert get_max_input_bytes(tasks) < text_bytes / 2
