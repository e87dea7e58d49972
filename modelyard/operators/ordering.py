"""Row numbers and running totals over groups that are too large for one task.

A window function sends each group to a single task. These operators instead range-partition and sort the rows,
process each partition independently, and combine the results using per-partition offsets.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from modelyard.functions.expressions import literal_array
from modelyard.operators.lookup import SkewAwareLookup
from modelyard.runtime.frames import estimate_table_bytes
from modelyard.runtime.scratch import new_scratch_path, store

# monotonically_increasing_id() holds the partition ID in its upper bits and a row counter in the lower 33.
_COUNTER_BITS = 33

_MIN_BLOCK_BYTES = 512 * 1024


@dataclass(frozen=True)
class RowNumbering:
    """A reference to materialized rows numbered consecutively from 0.

    All fields are plain values so that it can be serialized into column metadata.
    """

    location: str
    schema: str
    series: int
    block_starts: Sequence[int]
    size: int
    weight: int

    def rows(self, spark: SparkSession) -> DataFrame:
        """Read the rows of this series and add their row `number`."""
        stored_df = (
            spark.read.schema(self.schema)
            .parquet(self.location)
            .filter(f"_series = {self.series}")
        )
        offset = literal_array(self.block_starts, "bigint")[
            F.expr(f"int(shiftright(_id, {_COUNTER_BITS}))")
        ]
        return stored_df.withColumn(
            "number", offset + F.expr(f"_id & {2**_COUNTER_BITS - 1}")
        ).drop("_series", "_id")


def number_rows(
    rows: DataFrame,
    order_by: Sequence[Column],
    series_col: str,
    num_series: int,
    weight_col: str,
    drop_cols: Sequence[str] = (),
) -> list[RowNumbering]:
    """Assign row numbers to several series in a single sort, and sum `weight_col` for each.

    `series_col` holds each row's zero-based series index. `order_by` must have no ties within a series.
    Columns in `drop_cols` are used only for sorting and are not written.
    """
    spark = rows.sparkSession
    sorted_df = (
        rows.orderBy(*order_by)
        if num_series == 1
        else _sort_into_balanced_blocks(rows, [F.col(series_col), *order_by])
    )
    pruned_df = sorted_df.drop(*drop_cols) if drop_cols else sorted_df
    indexed_df = pruned_df.withColumnRenamed(series_col, "_series").withColumn(
        "_id", F.monotonically_increasing_id()
    )
    location = new_scratch_path(spark, "numbering")
    schema = indexed_df.schema.toDDL()
    indexed_df.write.parquet(location)

    stored_df = spark.read.schema(schema).parquet(location)
    stats_df = stored_df.groupBy(F.shiftright("_id", _COUNTER_BITS), "_series").agg(
        F.count("*"), F.sum(weight_col)
    )
    partition_sizes = Counter()
    series_sizes = Counter()
    series_weights = Counter()
    # The data is sorted by series, so this collects fewer rows than the partition count plus the series count.
    for partition_id, series_id, row_count, total_weight in stats_df.collect():
        partition_sizes[partition_id] += row_count
        series_sizes[series_id] += row_count
        series_weights[series_id] += total_weight
    partition_starts = list(
        accumulate(
            (partition_sizes[i] for i in range(max(partition_sizes, default=0))),
            initial=0,
        )
    )
    series_starts = accumulate(
        (series_sizes[series_id] for series_id in range(num_series - 1)), initial=0
    )
    return [
        RowNumbering(
            location,
            schema,
            series_id,
            [start - series_start for start in partition_starts],
            series_sizes[series_id],
            series_weights[series_id],
        )
        for series_id, series_start in enumerate(series_starts)
    ]


def _sort_into_balanced_blocks(
    rows: DataFrame, order_by: Sequence[Column]
) -> DataFrame:
    """Sort into range partitions with balanced row counts.

    A plain sort lets Spark coalesce partitions by byte size, which can put millions of short IDs in one partition
    when other rows hold long text.
    """
    max_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(
        max_partitions, 1 + estimate_table_bytes(rows) // _MIN_BLOCK_BYTES
    )
    return rows.repartitionByRange(num_partitions, *order_by).sortWithinPartitions(
        *order_by
    )


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    column_map: Mapping[str, str],
) -> DataFrame:
    """Add inclusive cumulative sums within each group of `keys`. `order_by` must have no ties within a group.

    `column_map` maps each output column to the non-null bigint column that it sums.
    """
    group_key = F.to_json(F.struct(*keys)) if keys else F.lit("")
    sorted_df = (
        rows.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumn("_group", group_key)
    )
    schema = StructType(
        [*sorted_df.schema, *(StructField(name, LongType()) for name in column_map)]
    )
    value_cols = list(column_map.values())

    def accumulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        prev_group, prev_totals = None, 0
        for batch in batches:
            group_ends = pc.run_end_encode(batch["_group"]).run_ends.to_numpy()
            sums = np.cumsum(
                [batch[value_col].to_numpy() for value_col in value_cols],
                axis=1,
                dtype=np.int64,
            )
            group_offsets = np.insert(
                sums[:, group_ends[:-1] - 1],
                0,
                -prev_totals if batch["_group"][0] == prev_group else 0,
                axis=1,
            )
            sums -= group_offsets.repeat(np.diff(group_ends, prepend=0), axis=1)
            prev_group = batch["_group"][-1]
            prev_totals = sums[:, -1]
            yield pa.record_batch([*batch.columns, *sums], schema.names)

    partial_sums_df = store(
        sorted_df.mapInArrow(accumulate_partition, schema).withColumn(
            "_block", F.spark_partition_id()
        ),
        "blocks",
    )
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier partition, so there are fewer offset rows than partitions.
    offsets_df = (
        partial_sums_df.groupBy("_group", "_block")
        .agg(*(F.sum(value_col).alias(name) for name, value_col in column_map.items()))
        .select(
            "_group",
            "_block",
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in column_map
            ),
        )
        .dropna(how="all", subset=[f"_before_{name}" for name in column_map])
    )
    total_exprs = [
        (F.col(name) + F.coalesce(f"_before_{name}", F.lit(0))).alias(name)
        for name in column_map
    ]
    return partial_sums_df.join(
        F.broadcast(offsets_df), ["_group", "_block"], "left"
    ).select(*rows.columns, *total_exprs)


def compute_medians(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact `median` of `value_col` per group of `keys`, ignoring null values. Keys must not be null."""
    counts_df = (
        rows.dropna(subset=[value_col])
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_rows"))
    )
    ranked_df = with_running_totals(
        counts_df, keys, [F.col(value_col)], {"_rank": "_rows"}
    )
    size_lookup = SkewAwareLookup.build(
        ranked_df.groupBy(*keys).agg(F.sum("_rows").alias("_size")), keys, "_size"
    )
    middle_df = size_lookup.attach(ranked_df, {"_size": "_size"}).filter(
        "_size BETWEEN 2 * (_rank - _rows) AND 2 * _rank"
    )
    return middle_df.groupBy(*keys).agg(F.avg(value_col).alias("median"))
