"""Skew-aware joins between a lookup table of any size and the DataFrame it was derived from."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

from modelyard.functions.expressions import quoted
from modelyard.runtime.scratch import store

BROADCAST_BYTES_SETTING = "spark.modelyard.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 * 1024 * 1024

FIELD_BYTES = 16


@dataclass(frozen=True)
class SkewAwareLookup:
    """A materialized lookup table with one entry per key, whose `uses` column holds the row count for that key.

    The whole table is broadcast if it fits the broadcast budget. Otherwise only the hot keys are broadcast, and the
    rest use a sort-merge join. At most `n` keys can each account for more than `1 / n` of the rows, which bounds
    both the broadcast size and the row count of any key left to the sort-merge join.
    """

    table: DataFrame
    keys: Sequence[str]
    uses: str
    entries: int
    total_uses: int
    entry_bytes: int

    @classmethod
    def build(cls, table: DataFrame, keys: Sequence[str], uses: str) -> SkewAwareLookup:
        """Materialize `table` and create a lookup from it."""
        return cls.measure(store(table, "lookup"), keys, uses)

    @classmethod
    def measure(
        cls, table: DataFrame, keys: Sequence[str], uses: str
    ) -> SkewAwareLookup:
        """Create a lookup by computing size statistics for a table that is already cheap to read."""
        stats_df = table.agg(
            F.count("*"), F.sum(quoted(uses)), F.max(estimate_row_bytes(table))
        )
        num_entries, total_uses, entry_bytes = stats_df.first()
        return cls(
            table, keys, uses, num_entries, total_uses or 0, entry_bytes or FIELD_BYTES
        )

    def fits_broadcast(self) -> bool:
        return self.entries <= self._capacity()

    def broadcast_part(self) -> DataFrame:
        """Return the whole table if it fits the broadcast budget, otherwise the hot keys that are guaranteed to fit."""
        if self.fits_broadcast():
            return self.table
        return self.table.filter(
            f"{quoted(self.uses)} > {self.total_uses // self._capacity()}"
        )

    def _capacity(self) -> int:
        return max(1, get_broadcast_budget(self.table.sparkSession) // self.entry_bytes)

    def attach(
        self,
        rows: DataFrame,
        column_map: Mapping[str, str],
        on: Sequence[Column] | None = None,
    ) -> DataFrame:
        """Left join lookup columns onto `rows`. `column_map` maps each output name to a lookup table column.

        `on` gives the join keys of `rows` and defaults to the table's key names. Null and unmatched keys yield nulls.
        """
        join_keys = [f"_key{i}" for i in range(len(self.keys))]
        keyed_df = rows.withColumns(
            dict(
                zip(
                    join_keys,
                    on or [F.col(quoted(key)) for key in self.keys],
                    strict=True,
                )
            )
        )
        input_cols = [quoted(name) for name in rows.columns]

        def select_lookup_columns(table: DataFrame, prefix: str) -> DataFrame:
            return table.selectExpr(
                *(
                    f"{quoted(source)} AS {key}"
                    for source, key in zip(self.keys, join_keys)
                ),
                *(
                    f"{quoted(source)} AS {quoted(prefix + name)}"
                    for name, source in column_map.items()
                ),
            )

        if self.fits_broadcast():
            lookup_df = F.broadcast(select_lookup_columns(self.table, ""))
            return keyed_df.join(lookup_df, join_keys, "left").selectExpr(
                *input_cols, *map(quoted, column_map)
            )

        hot_df = select_lookup_columns(self.broadcast_part(), "_hot_").withColumn(
            "_hot", F.lit(True)
        )
        cold_df = select_lookup_columns(self.table, "_cold_").withColumn(
            "_route", F.xxhash64(*join_keys)
        )
        # Hot and null keys need no match in the shuffle. Salt them by input partition ID, which is stable on retries.
        is_hot_or_null = F.expr(
            " OR ".join(["_hot", *(f"{key} IS NULL" for key in join_keys)])
        )
        salt = F.when(is_hot_or_null, F.spark_partition_id()).otherwise(
            F.xxhash64(*join_keys)
        )
        value_exprs = [
            f"coalesce({quoted('_hot_' + name)}, {quoted('_cold_' + name)}) AS {quoted(name)}"
            for name in column_map
        ]
        return (
            keyed_df.join(F.broadcast(hot_df), join_keys, "left")
            .withColumn("_route", salt)
            .join(cold_df.hint("merge"), [*join_keys, "_route"], "left")
            .selectExpr(*input_cols, *value_exprs)
        )


def get_broadcast_budget(spark: SparkSession) -> int:
    """Return the maximum number of bytes the library broadcasts for one join."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return an upper bound on each row's in-memory size. Supports scalar and numeric array columns."""
    return F.expr(" + ".join(map(_field_bytes_sql, df.schema)))


def _field_bytes_sql(field: StructField) -> str:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"{FIELD_BYTES} + coalesce(octet_length({quoted(field.name)}), 0)"
    if isinstance(field.dataType, ArrayType):
        return f"{2 * FIELD_BYTES} + 9 * coalesce(array_size({quoted(field.name)}), 0)"
    return str(FIELD_BYTES)
