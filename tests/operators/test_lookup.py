from pyspark.sql import functions as F

from modelyard.operators.lookup import SkewAwareLookup
from modelyard.runtime.session import scoped_settings
from tests.support import assert_rows_equal, get_final_plan


def make_skewed_df(spark):
    """Return a DataFrame whose join key is 0 for a third of the rows, null for a third, and unique for the rest."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN null ELSE id END AS key"
    return spark.range(0, 3000, numPartitions=40).selectExpr("id", key_expr)


def build_lookup(rows):
    lookup_df = (
        rows.filter("key < 2000")
        .groupBy("key")
        .count()
        .withColumn("value", F.col("key") + 1)
    )
    return SkewAwareLookup.build(lookup_df, ["key"], "count")


def expected(rows):
    return [
        (row_id, key, key + 1 if key is not None and key < 2000 else None)
        for row_id, key in rows.collect()
    ]


def test_small_lookup_is_broadcast_without_shuffle(spark):
    df = make_skewed_df(spark)
    joined_df = build_lookup(df).attach(df, {"found": "value"})
    assert_rows_equal(joined_df, expected(df))
    assert "hashpartitioning" not in get_final_plan(joined_df)


def test_large_lookup_is_joined_without_partition_skew(spark, tiny_broadcasts):
    df = make_skewed_df(spark)
    lookup = build_lookup(df)
    assert [row.key for row in lookup.broadcast_part().collect()] == [0]
    with scoped_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        joined_df = lookup.attach(df, {"found": "value"})
        assert_rows_equal(joined_df, expected(df))
        assert (
            max(
                size
                for _, size in joined_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            )
            < 3000 / 6
        )


def test_empty_lookup_returns_nulls(spark):
    df = make_skewed_df(spark)
    assert (
        build_lookup(df.limit(0))
        .attach(df, {"found": "value"})
        .filter("found IS NULL")
        .count()
        == 3000
    )
