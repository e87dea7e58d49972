"""Tests that streaming jobs produce the same final table regardless of input arrival order or restarts."""

import shutil
from pathlib import Path

import numpy as np
import pytest

from modelyard.jobs import streams, streams_sql
from modelyard.jobs.datasets_sql import all_finite, trains
from tests.support import assert_matches_sql, query_duckdb, to_indexed_pandas


def copy_part_file(source: str, target: Path, table: str, part: int) -> None:
    (target / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
    shutil.copy(
        f"{source}/{table}.parquet/part-{part}.parquet", target / f"{table}.parquet"
    )


def delete_last_commit(work_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = work_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (streams.stream_evaluation, "scored_examples", streams_sql.DAILY_ACCURACY),
        (streams.stream_review_files, "review_files", streams_sql.LATEST_REVIEWS),
        (streams.stream_stage_metrics, "run_logs", streams_sql.STAGE_PROGRESS),
    ],
    ids=["evaluation", "reviews", "stages"],
)
def test_output_is_unaffected_by_restarts_and_batch_replay(
    spark, odd_dir, tmp_path, job, table, sql
):
    input_dir = tmp_path / "arrived"
    work_dir = tmp_path / "work"
    for part in (2, 0):
        copy_part_file(odd_dir, input_dir, table, part)
        job(spark, str(input_dir), work_dir)
    delete_last_commit(work_dir)
    copy_part_file(odd_dir, input_dir, table, 1)
    job(spark, str(input_dir), work_dir)
    assert_matches_sql(job(spark, str(input_dir), work_dir), sql, odd_dir)


def test_bad_review_records_are_quarantined_once(spark, odd_dir, tmp_path):
    streams.stream_review_files(spark, odd_dir, tmp_path)
    delete_last_commit(tmp_path)
    streams.stream_review_files(spark, odd_dir, tmp_path)
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/*/*").where(
        "file_id = 903"
    )
    assert sorted(row.record_no for row in quarantined_df.collect()) == [1, 2, 3, 4, 5]


def test_scoring_reuses_initial_model_and_scores_each_row_exactly_once(
    spark, odd_dir, tmp_path
):
    input_dir = tmp_path / "arrived"
    work_dir = tmp_path / "work"
    feature_cols = ["m_wbb", "m_jlv", "lepton_pt", "jet1_pt"]
    copy_part_file(odd_dir, input_dir, "collisions", 0)
    sql = f"FROM collisions WHERE {all_finite('m_wwbb', *feature_cols)} AND {trains('collision_id')}"
    train = query_duckdb(str(input_dir), sql, "collision_id")
    weights, *_ = np.linalg.lstsq(train[feature_cols].assign(intercept=1), train.m_wwbb)
    streams.stream_scoring(spark, str(input_dir), work_dir)
    copy_part_file(odd_dir, input_dir, "collisions", 1)
    streams.stream_scoring(spark, str(input_dir), work_dir)
    delete_last_commit(work_dir)
    copy_part_file(odd_dir, input_dir, "collisions", 2)

    scored_df = streams.stream_scoring(spark, str(input_dir), work_dir)
    design = query_duckdb(odd_dir, "FROM collisions", "collision_id")[
        feature_cols
    ].assign(intercept=1)
    expected = design.where(np.isfinite(design)) @ weights
    np.testing.assert_allclose(
        to_indexed_pandas(scored_df, "collision_id").prediction, expected
    )
    assert scored_df.where("prediction IS NULL").count() == expected.isna().sum() > 0


def test_deduplication_state_has_far_fewer_rows_than_input(spark, small_dir, tmp_path):
    streams.stream_stage_metrics(spark, small_dir, tmp_path)
    checkpoint = f"{tmp_path}/checkpoint"
    operators_df = spark.read.format("state-metadata").load(checkpoint)
    (operator_id,) = (
        operators_df.where("operatorName = 'applyInPandasWithState'")
        .select("operatorId")
        .first()
    )
    state_df = (
        spark.read.format("statestore")
        .option("operatorId", operator_id)
        .load(checkpoint)
    )
    assert (
        0
        < 20 * state_df.count()
        < spark.read.parquet(f"{small_dir}/run_logs.parquet").count()
    )
