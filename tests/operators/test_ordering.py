import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from modelyard.operators.ordering import (
    compute_medians,
    number_rows,
    with_running_totals,
)
from modelyard.runtime.session import scoped_settings
from tests.support import assert_rows_equal, collect_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def rows(spark):
    team_expr = "CASE WHEN id % 10 < 6 THEN 0 WHEN id % 10 < 9 THEN 2 END AS team"
    return spark.range(500).selectExpr(
        team_expr, "hash(id) AS rank", "id % 4 AS amount"
    )


def test_row_numbers_are_consecutive_across_blocks_for_single_group(spark, rows):
    (numbering,) = number_rows(
        rows.withColumn("team", F.lit(0)), [F.col("rank")], "team", 1, "amount"
    )
    assert len(numbering.block_starts) > 4
    assert_rows_equal(
        numbering.rows(spark).select("number", "rank"),
        enumerate(sorted(row.rank for row in rows.collect())),
    )


def test_row_numbers_are_consecutive_across_blocks_per_group(spark, rows, monkeypatch):
    monkeypatch.setattr("modelyard.operators.ordering._MIN_BLOCK_BYTES", 1)
    rows = rows.fillna(3)
    numberings = number_rows(rows, [F.desc("rank")], "team", 4, "amount")
    assert [numbering.size for numbering in numberings] == [300, 0, 150, 50]
    assert len(numberings[0].block_starts) > 4
    for team, numbering in enumerate(numberings):
        sorted_rows = sorted(
            collect_tuples(rows.filter(f"team = {team}").drop("team")), reverse=True
        )
        assert_rows_equal(
            numbering.rows(spark),
            [(*row, row_number) for row_number, row in enumerate(sorted_rows)],
        )
        assert numbering.weight == sum(amount for _, amount in sorted_rows)


@pytest.mark.parametrize("keys", [["team"], []])
def test_running_totals_match_window_sum(rows, keys):
    window = Window.partitionBy(*keys).orderBy(F.desc("rank"))
    expected = collect_tuples(rows.withColumn("total", F.sum("amount").over(window)))
    with scoped_settings(
        rows.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}
    ):
        assert_rows_equal(
            with_running_totals(rows, keys, [F.desc("rank")], {"total": "amount"}),
            expected,
        )


@pytest.mark.parametrize("value", ["amount", "nullif(rank % 100, 7)"])
def test_medians_match_spark_median(rows, value):
    values_df = rows.fillna(3).selectExpr("team", f"{value} AS value")
    assert_rows_equal(
        compute_medians(values_df, ["team"], "value"),
        collect_tuples(values_df.groupBy("team").agg(F.median("value"))),
    )
