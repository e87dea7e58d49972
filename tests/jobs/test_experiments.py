"""End-to-end tests of the experiment jobs: row counts, model quality and output files."""

import numpy as np
import pandas as pd
import pytest

from modelyard import OutputExistsError
from modelyard.jobs import experiments
from modelyard.jobs.datasets_sql import (
    COMPLETE_SEGMENTS,
    DISTINCT_REVIEWS,
    LABELLED_COLLISIONS,
    VALID_URL_LINES,
    WORD_COUNTS,
    trains,
)
from modelyard.jobs.running import run_bundled_spec
from modelyard.plans.spec import BUILT_IN_METRICS
from tests.support import (
    connect_duckdb,
    query_duckdb,
    read_directory_contents,
    to_indexed_pandas,
    pairwise_silhouette,
    plans_run,
    read_single_csv,
)

pytestmark = pytest.mark.usefixtures("few_partitions")


def expected_counts(data_dir, table, valid_rows_sql, key):
    split_counts_sql = (
        f"count(*) FILTER ({trains(key)}), count(*) FILTER (NOT {trains(key)})"
    )
    rejected_count_sql = f"(SELECT count(*) FROM {table}) - count(*)"
    return (
        connect_duckdb(data_dir)
        .sql(f"SELECT {split_counts_sql}, {rejected_count_sql} FROM {valid_rows_sql}")
        .fetchall()[0]
    )


def expected_collision_counts(data_dir):
    return expected_counts(data_dir, "collisions", LABELLED_COLLISIONS, "collision_id")


def read_report_metrics(output_dir):
    return read_single_csv(output_dir / "report").set_index("name").value


def test_seizure_tree_reads_csv_and_does_not_overwrite_reports(
    spark, small_dir, tmp_path
):
    source = tmp_path / "segments.csv"
    output = tmp_path / "output"
    segments_sql = "(FROM eeg_segments UNION ALL BY NAME SELECT 'two' || chr(10) || 'lines' AS segment_id)"
    connect_duckdb(small_dir).sql(f"FROM {segments_sql}").write_csv(str(source))
    with plans_run(spark) as plans:
        row = experiments.seizure_tree_experiment(spark, str(source), output).first()
    assert sum("Scan csv" in plan for plan in plans) == 1
    valid_rows_sql = f"{COMPLETE_SEGMENTS} WHERE y BETWEEN 1 AND 5"
    assert row[:3] == expected_counts(
        small_dir, segments_sql, valid_rows_sql, "segment_id"
    )
    assert row.accuracy > 0.55 and row.f1 > 0.55

    report = read_report_metrics(output)
    assert set(report.index) == {"accuracy", "f1", *BUILT_IN_METRICS}
    assert (report.trainCount, report.f1) == (row.train_count, row.f1)
    assert read_single_csv(output / "profile").task_id.is_unique

    before = read_directory_contents(output)
    with pytest.raises(OutputExistsError):
        experiments.seizure_tree_experiment(spark, str(source), output)
    assert read_directory_contents(output) == before


def test_drug_rating_handles_high_cardinality_features(spark, large_dir, tmp_path):
    source = str(tmp_path / "reviews.tsv")
    connect_duckdb(large_dir).sql("FROM drug_reviews").write_csv(source, sep="\t")
    with plans_run(spark) as plans:
        row = experiments.drug_rating_experiment(spark, source).first()
    assert sum("Scan csv" in plan for plan in plans) == 1
    valid_rows_sql = (
        "drug_reviews WHERE useful_count IS NOT NULL AND rating IN (FROM range(1, 11))"
    )
    assert row[:3] == expected_counts(
        large_dir, "drug_reviews", valid_rows_sql, "review_id"
    )
    assert row.accuracy > 0.27 and row.f1 > 0.18


def test_collision_svm(spark, small_dir, tmp_path):
    row = experiments.collision_svm_experiment(spark, small_dir, tmp_path).first()
    assert row[:3] == expected_collision_counts(small_dir)
    assert row.accuracy > 0.7 and row.f1 > 0.7 and row.roc_area > 0.78
    assert read_report_metrics(tmp_path).roc_area == row.roc_area
    assert read_single_csv(tmp_path / "profile").task_attempts.min() > 0


def test_url_svm(spark, large_dir):
    row = experiments.url_svm_experiment(spark, large_dir).first()
    assert row[:3] == expected_counts(
        large_dir, "url_lines", VALID_URL_LINES, "line_id"
    )
    assert row.accuracy > 0.85 and row.f1 > 0.85


def test_url_svm_skips_malformed_lines(spark, odd_dir):
    row = experiments.url_svm_experiment(spark, odd_dir).first()
    assert row[:3] == expected_counts(odd_dir, "url_lines", VALID_URL_LINES, "line_id")


@pytest.mark.parametrize(("tables", "floor"), [("odd_dir", -1), ("large_dir", 0.02)])
def test_abstract_kmeans_silhouette_matches_reference(
    spark, request, tmp_path, tables, floor
):
    data_dir = request.getfixturevalue(tables)
    actual = to_indexed_pandas(
        experiments.abstract_kmeans_experiment(spark, data_dir, tmp_path), "abstract_id"
    )
    counts = query_duckdb(
        data_dir, f"FROM {WORD_COUNTS}", ["abstract_id", "word_id"]
    ).uses.unstack(fill_value=0)
    assert actual.words.to_dict() == (counts > 0).sum(axis=1).to_dict()

    tfidf = counts.to_numpy() * np.log(
        (len(counts) + 1) / ((counts.to_numpy() > 0).sum(axis=0) + 1)
    )
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True)
    (silhouette,) = actual.silhouette.unique()
    assert silhouette == pytest.approx(
        pairwise_silhouette(tfidf @ tfidf.T, actual.cluster.to_numpy())
    )
    assert silhouette > floor
    assert (
        list(read_report_metrics(tmp_path)[["trainCount", "testCount"]])
        == [len(counts)] * 2
    )


@pytest.mark.parametrize(("tables", "floor"), [("odd_dir", 0.5), ("small_dir", 0.75)])
def test_review_text_predicts_rating_bucket(spark, request, tables, floor):
    data_dir = request.getfixturevalue(tables)
    actual = to_indexed_pandas(
        experiments.review_text_experiment(spark, data_dir), "review_id"
    )
    sql = (
        f"FROM {DISTINCT_REVIEWS} WHERE isfinite(rating) AND NOT {trains('review_id')}"
    )
    buckets = pd.cut(
        query_duckdb(data_dir, sql, "review_id").rating,
        [-np.inf, 5, 7, np.inf],
        right=False,
        labels=False,
    )
    assert actual.label.to_dict() == buckets.to_dict()
    assert actual.confidence.between(1 / 3, 1).all()
    assert (actual.label == actual.prediction).mean() > floor


@pytest.mark.parametrize("level", ["task", "stage"])
def test_run_profile_covers_only_fit_and_score_phases(spark, odd_dir, level):
    profile = experiments.own_run_profile(spark, odd_dir, level=level).toPandas()
    assert set(profile.phase) == {"fit", "score"}
    assert profile.groupby("phase").executor_cpu_time.sum().min() > 0
    assert profile.bytes_written.sum() == 0
    if level == "stage":
        assert set(profile.phase[profile.stage_name.str.contains("RandomForest")]) == {
            "fit"
        }


def test_timing_covers_every_model_and_storage_combination(spark, small_dir):
    timings = to_indexed_pandas(
        experiments.fit_score_timing(spark, small_dir), ["model", "storage"]
    )
    assert len(timings) == 12 and timings.lazily.sum() == 3
    assert set(zip(timings.train_count, timings.test_count)) == {
        expected_collision_counts(small_dir)[:2]
    }
    assert (timings[["fit_ms", "score_ms"]] > 0).all().all()


def test_model_comparison_marks_highest_f1_as_best(spark, small_dir, tmp_path):
    models = to_indexed_pandas(
        experiments.model_comparison(spark, small_dir, tmp_path), "model"
    )
    assert list(models.index) == ["forest", "logistic", "svm", "tree"]
    assert set(zip(models.train_count, models.test_count)) == {
        expected_collision_counts(small_dir)[:2]
    }
    assert list(models.index[models.is_best]) == [models.f1.idxmax()]
    assert models[["accuracy", "f1"]].min().min() > 0.68 and models.f1.max() > 0.75
    assert len(list(tmp_path.glob("*/*/report/*.csv"))) == 4


def test_sweep_runs_each_depth_once(spark, large_dir, tmp_path):
    results = to_indexed_pandas(
        experiments.tree_depth_sweep(spark, large_dir, tmp_path), "max_depth"
    )
    assert list(results.index) == [2, 4, 6, 8, 10]
    assert (
        results[["accuracy", "f1"]].min().min() > 0.68
        and results.accuracy[6] > results.accuracy[2]
    )
    before = read_directory_contents(tmp_path)
    assert to_indexed_pandas(
        experiments.tree_depth_sweep(spark, large_dir, tmp_path), "max_depth"
    ).equals(results)
    assert read_directory_contents(tmp_path) == before


@pytest.mark.parametrize("spec", ["collision_svm", "url_svm", "review_text"])
def test_solvers_run_until_convergence_or_max_iterations(
    spark, small_dir, tmp_path, spec
):
    model = run_bundled_spec(spark, spec, data=small_dir, output=tmp_path).model.stages[
        -1
    ]
    *_, previous_loss, final_loss = history = (
        model.summary() if callable(model.summary) else model.summary
    ).objectiveHistory
    assert model.getMaxIter() == 100
    assert len(history) > 100 or previous_loss - final_loss < 1e-6


def test_repeated_holdout_counts_match_per_run_reports(spark, odd_dir, tmp_path):
    results = to_indexed_pandas(
        experiments.repeated_holdout(spark, odd_dir, tmp_path, runs=2),
        ["run_no", "label"],
    )
    rating_counts = query_duckdb(
        odd_dir, "FROM drug_reviews WHERE useful_count IS NOT NULL", "review_id"
    ).rating.value_counts()
    for run_no, run in results.groupby("run_no"):
        report = read_report_metrics(tmp_path / f"run-{run_no}")
        test_count = run.test_rows.sum()
        assert list(run.label_rows) == [
            rating_counts.get(label, 0) for label in range(1, 11)
        ]
        assert test_count == run.predicted_rows.sum() == report.testCount
        f1 = (
            2 * run.correct_rows / (run.test_rows + run.predicted_rows) * run.test_rows
        ).sum() / test_count
        assert [report.accuracy, report.f1] == pytest.approx(
            [run.correct_rows.sum() / test_count, f1]
        )
        assert set(zip(run.accuracy, run.f1)) == {(report.accuracy, report.f1)}
    assert results.f1_deviation.unique() == pytest.approx(
        [results.f1.groupby("run_no").first().std()]
    )


def test_fit_times_cover_each_model_and_sample_size(spark, small_dir, tmp_path):
    timings_df = experiments.fit_time_by_size(
        spark, small_dir, tmp_path, layouts=[(100, 2), (25, 1)]
    )
    runs = to_indexed_pandas(timings_df, ["size_percent", "model"])
    sample_sql = (
        f"(FROM {LABELLED_COLLISIONS}) WHERE md5('42:' || collision_id)[-1] < '4'"
    )
    for percent, valid_rows_sql in [(100, LABELLED_COLLISIONS), (25, sample_sql)]:
        counts = expected_counts(
            small_dir, "collisions", valid_rows_sql, "collision_id"
        )[:2]
        assert set(zip(runs.train_count[percent], runs.test_count[percent])) == {counts}
    full_runs = runs.loc[100]
    assert (
        np.isnan(full_runs.rounds.tree)
        and 1 <= full_runs.rounds.kmeans <= 20 < full_runs.rounds.svm <= 100
    )
    assert (
        min(full_runs.quality.tree, full_runs.quality.svm) > 0.68
        and full_runs.quality.kmeans > 0.03
    )
    assert (runs[["fit_ms", "transform_ms"]] > 0).all().all() and len(
        list(tmp_path.glob("*/report/*.csv"))
    ) == 6
