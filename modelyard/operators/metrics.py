"""Model evaluation metrics, aggregated per group of `keys`, or globally if no keys are given.

Any number of models can be evaluated in one job, and the work stays distributed even when the data is skewed toward
one model. Inputs must be finite, so filter out non-finite values first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.expressions import literal_array
from modelyard.operators.ordering import with_running_totals


def compute_class_counts(
    rows: DataFrame,
    keys: Sequence[str] = (),
    label_col: str = "label",
    prediction_col: str = "prediction",
) -> DataFrame:
    """Count the `actual`, `predicted` and `correct` (true positive) rows for each `class`."""
    confusion_df = rows.groupBy(
        *keys, F.col(label_col).alias("truth"), F.col(prediction_col).alias("answer")
    ).count()
    counts_sql = """inline(array(
        (truth AS class, count AS actual, 0L AS predicted, if(truth = answer, count, 0L) AS correct),
        (answer AS class, 0L AS actual, count AS predicted, 0L AS correct)
    ))"""
    agg_exprs = [F.sum(name).alias(name) for name in ("actual", "predicted", "correct")]
    return (
        confusion_df.select(*keys, F.expr(counts_sql))
        .groupBy(*keys, "class")
        .agg(*agg_exprs)
    )


def compute_per_class_metrics(
    rows: DataFrame,
    keys: Sequence[str] = (),
    label_col: str = "label",
    prediction_col: str = "prediction",
) -> DataFrame:
    """Extend `compute_class_counts` with per-class `precision`, `recall` and `f1`. A zero denominator yields 0."""
    return compute_class_counts(rows, keys, label_col, prediction_col).selectExpr(
        "*",
        "correct / greatest(predicted, 1) AS precision",
        "correct / greatest(actual, 1) AS recall",
        "2 * correct / (actual + predicted) AS f1",
    )


def compute_classification_metrics(
    rows: DataFrame,
    keys: Sequence[str] = (),
    label_col: str = "label",
    prediction_col: str = "prediction",
) -> DataFrame:
    """Compute `examples`, `accuracy`, and the F1, precision and recall weighted by class support."""
    return (
        compute_per_class_metrics(rows, keys, label_col, prediction_col)
        .groupBy(*keys)
        .agg(
            F.expr("sum(actual) AS examples"),
            F.expr("sum(correct) / sum(actual) AS accuracy"),
            F.expr("sum(f1 * actual) / sum(actual) AS f1"),
            F.expr("sum(precision * actual) / sum(actual) AS weighted_precision"),
            F.expr("sum(correct) / sum(actual) AS weighted_recall"),
        )
    )


def compute_regression_metrics(
    rows: DataFrame,
    keys: Sequence[str] = (),
    label_col: str = "label",
    prediction_col: str = "prediction",
) -> DataFrame:
    """Compute `examples`, `mse`, `rmse`, `mae` and `r2`. `r2` is null if all labels are equal."""
    label = F.col(label_col).cast("double")
    errors_df = rows.select(
        *keys, label.alias("truth"), (F.col(prediction_col) - label).alias("error")
    )
    return errors_df.groupBy(*keys).agg(
        F.expr("count(*) AS examples"),
        F.expr("avg(error * error) AS mse"),
        F.expr("sqrt(avg(error * error)) AS rmse"),
        F.expr("avg(abs(error)) AS mae"),
        F.expr(
            "if(min(truth) < max(truth), 1 - try_divide(avg(error * error), var_pop(truth)), null) AS r2"
        ),
    )


def compute_auc_metrics(
    rows: DataFrame,
    keys: Sequence[str] = (),
    label_col: str = "label",
    score_col: str = "score",
) -> DataFrame:
    """Compute `positives`, `negatives` and exact `roc_area` and `pr_area`. The areas are null unless both labels occur.

    Tied scores form a single point on each curve. The precision-recall curve starts at recall 0 with the first
    point's precision, and both areas use the trapezoidal rule.
    """
    counts_df = rows.groupBy(*keys, F.col(score_col).alias("threshold")).agg(
        F.count_if(F.col(label_col) == 1).alias("ones"),
        F.count_if(F.col(label_col) == 0).alias("zeros"),
    )
    curve_df = with_running_totals(
        counts_df, keys, [F.desc("threshold")], {"hits": "ones", "misses": "zeros"}
    )
    precision = "try_divide(hits, hits + misses)"
    prev_precision = (
        f"coalesce(try_divide(hits - ones, hits - ones + misses - zeros), {precision})"
    )
    has_both_labels = "sum(ones) > 0 AND sum(zeros) > 0"
    return curve_df.groupBy(*keys).agg(
        F.expr("sum(ones) AS positives"),
        F.expr("sum(zeros) AS negatives"),
        F.expr(
            f"if({has_both_labels}, sum(zeros * (hits - ones / 2)) / sum(ones) / sum(zeros), null) AS roc_area"
        ),
        F.expr(
            f"if({has_both_labels}, sum(ones * ({precision} + {prev_precision}) / 2) / sum(ones), null) AS pr_area"
        ),
    )


def approximate_roc_area(
    rows: DataFrame,
    keys: Sequence[str] = (),
    label_col: str = "label",
    score_col: str = "score",
    error: float = 0.005,
) -> DataFrame:
    """Compute exact `positives` and `negatives`, and a `roc_area` within `error` of the exact AUC, in a single pass.

    A mergeable sketch reduces each label's scores to evenly spaced quantiles. The error in each CDF is at most half
    a quantile step plus the sketch's rank error. The AUC error is at most the sum of the two CDF errors, regardless
    of score scale or ties.
    """
    num_quantiles = int(1.25 / error) + 1
    accuracy = int(20 / error)
    probabilities = literal_array(
        [(i + 0.5) / num_quantiles for i in range(num_quantiles)], "double"
    )
    quantiles_df = rows.groupBy(*keys).agg(
        F.count_if(F.col(label_col) == 1).alias("positives"),
        F.count_if(F.col(label_col) == 0).alias("negatives"),
        F.percentile_approx(
            F.when(F.col(label_col) == 1, F.col(score_col)), probabilities, accuracy
        ).alias("high"),
        F.percentile_approx(
            F.when(F.col(label_col) == 0, F.col(score_col)), probabilities, accuracy
        ).alias("low"),
    )

    def rank_sum_sql(tie_order: int) -> str:
        """Build SQL summing the positive quantiles' zero-based ranks, after (1) or before (-1) tied negatives."""
        merged = f"concat(transform(high, q -> (q, {tie_order} AS mark)), transform(low, q -> (q, 0 AS mark)))"
        ranks = f"transform(sort_array({merged}), (entry, place) -> abs(entry.mark) * place)"
        return f"aggregate({ranks}, 0L, (total, place) -> total + place)"

    u_statistic = f"({rank_sum_sql(1)} + {rank_sum_sql(-1)}) / 2 - {num_quantiles * (num_quantiles - 1) // 2}"
    return quantiles_df.select(
        *keys,
        "positives",
        "negatives",
        F.expr(f"({u_statistic}) / {num_quantiles * num_quantiles} AS roc_area"),
    )
