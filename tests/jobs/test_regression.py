"""Tests for the regression jobs, using NumPy reference implementations or holdout error."""

import numpy as np
import pytest

from modelyard.jobs import regression
from modelyard.jobs.datasets import MEASURES
from modelyard.jobs.datasets_sql import (
    DISTINCT_REVIEWS,
    FINITE_COLLISIONS,
    all_finite,
    trains,
)
from modelyard.jobs.profiling_sql import TASK_ATTEMPTS
from tests.support import query_duckdb, to_indexed_pandas


def fetch_complete_collisions(data_dir):
    return query_duckdb(
        data_dir,
        f"SELECT *, {trains('collision_id')} AS trains FROM {FINITE_COLLISIONS}",
        "collision_id",
    )


def fetch_rated_reviews(data_dir):
    sql = f"""SELECT *, {trains("review_id")} AS trains FROM {DISTINCT_REVIEWS}
              WHERE isfinite(rating) AND condition_name IS NOT NULL AND drug_name IS NOT NULL"""
    return query_duckdb(data_dir, sql, "review_id")


def test_linear_regression_matches_least_squares(spark, data_dir):
    source = fetch_complete_collisions(data_dir)
    design = np.column_stack([np.ones(len(source)), source[MEASURES[:-1]]])
    weights, *_ = np.linalg.lstsq(design[source.trains], source.m_wwbb[source.trains])
    scored = to_indexed_pandas(
        regression.linear_regression(spark, data_dir), "collision_id"
    )
    assert scored.m_wwbb.equals(source.m_wwbb[~source.trains])
    np.testing.assert_allclose(
        scored.prediction, design[~source.trains] @ weights, rtol=1e-8
    )


@pytest.mark.parametrize(
    ("tables", "unexplained"), [("odd_dir", 1.0), ("large_dir", 0.35)]
)
def test_tree_regressors_explain_the_variance(spark, request, tables, unexplained):
    data_dir = request.getfixturevalue(tables)
    source = fetch_complete_collisions(data_dir)
    y_train = source.m_wwbb[source.trains]
    y_test = source.m_wwbb[~source.trains]
    scored = to_indexed_pandas(
        regression.tree_regression(spark, data_dir), ["model", "collision_id"]
    )
    for model in ("tree", "forest", "boosted"):
        assert scored.loc[model].m_wwbb.equals(y_test)
        assert (
            (scored.loc[model].prediction - y_test) ** 2
        ).mean() < unexplained * y_test.var(ddof=0)
    assert scored.loc["tree"].prediction.nunique() <= 2**5
    assert (
        scored.loc[["tree", "forest"]]
        .prediction.between(y_train.min(), y_train.max())
        .all()
    )


def test_isotonic_regression_matches_pool_adjacent_violators(
    spark, data_dir, many_partitions
):
    sql = f"""SELECT m_wbb, count(*) AS n, sum(m_wwbb) AS total
              FROM collisions WHERE {all_finite("m_wbb", "m_wwbb")} GROUP BY m_wbb"""
    points = query_duckdb(data_dir, sql, "m_wbb")
    pools = []
    for n, total in zip(points.n, points.total):
        pools.append(np.array([total, n, 1]))
        while (
            len(pools) > 1 and pools[-2][0] / pools[-2][1] > pools[-1][0] / pools[-1][1]
        ):
            pools[-2:] = [pools[-2] + pools[-1]]
    actual = to_indexed_pandas(regression.isotonic_regression(spark, data_dir), "m_wbb")
    assert actual.row_count.to_dict() == points.n.to_dict()
    np.testing.assert_allclose(
        actual.fitted, [total / n for total, n, size in pools for _ in range(int(size))]
    )


def test_poisson_regression_matches_row_level_maximum_likelihood_fit(spark, data_dir):
    sql = rf"""SELECT *, review_date[-4:]::INTEGER AS year, {trains("review_id")} AS trains
               FROM {DISTINCT_REVIEWS}
               WHERE isfinite(rating) AND useful_count >= 0 AND regexp_matches(review_date, '\d{{4}}$')"""
    source = query_duckdb(data_dir, sql, "review_id")
    design = np.column_stack([np.ones(len(source)), source.rating, source.year - 2020])
    x = design[source.trains]
    y = source.useful_count[source.trains].to_numpy(float)
    weights = np.array([np.log(y.mean()), 0, 0])
    for _ in range(30):
        mean = np.exp(x @ weights)
        weights += np.linalg.solve(x.T @ (x * mean[:, None]), x.T @ (y - mean))
    scored = to_indexed_pandas(
        regression.poisson_regression(spark, data_dir), "review_id"
    )
    assert scored.index.equals(source.index[~source.trains])
    np.testing.assert_allclose(
        scored.expected_votes, np.exp(design[~source.trains] @ weights), rtol=1e-7
    )


def test_survival_regression_maximises_the_censored_likelihood(spark, data_dir):
    sql = f"""SELECT app_id, line_no, duration_ms, end_reason IS DISTINCT FROM 'Success' AS censored,
                     ln(1 + greatest(bytes_read, 0) + greatest(remote_bytes_read, 0)
                          + greatest(local_bytes_read, 0)) AS x
              FROM ({TASK_ATTEMPTS}) WHERE executor_run_time IS NOT NULL AND duration_ms > 0"""
    source = query_duckdb(data_dir, sql, ["app_id", "line_no"])
    # The log-likelihood is concave in (a/s, b/s, 1/s), so damped Newton steps converge to its maximum.
    design = np.column_stack(
        [-np.ones(len(source)), -source.x, np.log(source.duration_ms)]
    )
    uncensored = ~source.censored.to_numpy()
    theta = np.array([np.log(source.duration_ms.mean()), 0, 1])
    for _ in range(200):
        hazard = np.exp(design @ theta)
        gradient = design.T @ (uncensored - hazard) + [
            0,
            0,
            uncensored.sum() / theta[2],
        ]
        neg_hessian = design.T @ (design * hazard[:, None]) + np.diag(
            [0, 0, uncensored.sum() / theta[2] ** 2]
        )
        theta += 0.3 * np.linalg.solve(neg_hessian, gradient)
    a, b, s = np.array([theta[0], theta[1], 1]) / theta[2]

    scored = to_indexed_pandas(
        regression.survival_regression(spark, data_dir), ["app_id", "line_no"]
    )
    assert scored[["duration_ms", "censored"]].equals(
        source[["duration_ms", "censored"]]
    )
    np.testing.assert_allclose(
        scored.median_ms, np.exp(a + b * source.x) * np.log(2) ** s, rtol=1e-7
    )


def test_ratings_are_predicted_for_known_conditions_and_drugs_only(
    spark, odd_dir, tiny_broadcasts
):
    source = fetch_rated_reviews(odd_dir)
    train = source[source.trains]
    test = source[~source.trains]
    expected = test[
        test.condition_name.isin(train.condition_name)
        & test.drug_name.isin(train.drug_name)
    ]
    scored = to_indexed_pandas(regression.predict_ratings(spark, odd_dir), "review_id")
    assert scored.rating.equals(expected.rating)
    assert np.isfinite(scored.prediction).all()
    assert (
        scored.prediction.groupby([expected.condition_name, expected.drug_name])
        .nunique()
        .max()
        == 1
    )


def test_predicted_ratings_have_lower_rmse_than_mean_baseline(spark, large_dir):
    source = fetch_rated_reviews(large_dir)
    scored = regression.predict_ratings(spark, large_dir).toPandas()
    baseline_rmse = (
        (scored.rating - source.rating[source.trains].mean()) ** 2
    ).mean() ** 0.5
    assert (
        (scored.rating - scored.prediction) ** 2
    ).mean() ** 0.5 < 0.95 * baseline_rmse
