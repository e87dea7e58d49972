"""Tests for jobs that read raw files or write output files."""

import pandas as pd
import pytest
from modelyard.jobs import profiling, profiling_sql, workflow
from modelyard.sources.event_log import MEASURES
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    query_duckdb,
    to_indexed_pandas,
)


def test_log_folder_metrics_match_log_table_metrics(spark, odd_dir, tmp_path):
    sql = "SELECT app_id, list(line ORDER BY line_no) FROM (SELECT DISTINCT * FROM run_logs) GROUP BY app_id"
    for app_id, lines in connect_duckdb(odd_dir).sql(sql).fetchall():
        (tmp_path / app_id).write_text("\n".join(lines))
    stages_df = profiling.log_folder_metrics(spark, str(tmp_path), level="stage")
    assert_matches_sql(stages_df, profiling_sql.STAGE_ATTEMPTS, odd_dir)


@pytest.mark.parametrize("level", ["task", "stage"])
def test_scoped_metrics_writes_all_metrics_for_requested_level(
    spark, odd_dir, tmp_path, level
):
    assert set(
        profiling.scoped_metrics(spark, odd_dir, tmp_path, [level])
        .toPandas()
        .metrics_level
    ) == {level}
    (output_dir,) = tmp_path.iterdir()
    assert set(MEASURES) < set(pd.read_csv(next(output_dir.glob("part-*"))).columns)


def test_scoped_metrics_rejects_unknown_level(spark, odd_dir):
    with pytest.raises(ValueError, match="unknown level 'job'"):
        profiling.scoped_metrics(spark, odd_dir, levels=["job"])


def test_random_split_preserves_rows_and_approximates_train_ratio(spark, data_dir):
    splits = to_indexed_pandas(workflow.split_random(spark, data_dir), "collision_id")
    assert splits.label.equals(
        query_duckdb(data_dir, "FROM collisions", "collision_id").label
    )
    for subset in (splits, splits[splits.label == 1], splits.iloc[-200:]):
        assert (
            abs((subset.side == "train").sum() - 0.8 * len(subset))
            <= 2 * len(subset) ** 0.5
        )
