"""Column profiling for DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from modelyard.functions.expressions import quoted
from modelyard.runtime.frames import create_literal_table, union_by_name


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return one row of statistics per column, computed in a single pass regardless of the number of columns.

    The result has `column_name`, `ordinal` (1-based), `is_integer` (integral type and not all null), `filled_count`
    (non-null count), `null_count` and `total` (the sum, for integer columns only).
    """
    integral_flags = [isinstance(field.dataType, IntegralType) for field in rows.schema]
    cells_sql = ", ".join(
        f"bigint({quoted(name)})" if is_integral else f"nvl2({quoted(name)}, 0L, null)"
        for name, is_integral in zip(rows.columns, integral_flags)
    )
    # Unpivot first: three aggregates in total fit in whole-stage codegen, whereas three per column would not.
    stats_df = (
        rows.selectExpr(f"posexplode(array({cells_sql})) AS (place, cell)")
        .groupBy("place")
        .agg(
            F.count("*").alias("cells"),
            F.count("cell").alias("filled"),
            F.sum("cell").alias("total"),
        )
    )
    metadata_df = create_literal_table(
        rows.sparkSession,
        zip(range(len(integral_flags)), rows.columns, integral_flags),
        "place int, column_name string, whole boolean",
    )
    profile_df = (
        union_by_name([metadata_df, stats_df])
        .groupBy("place")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("column_name", "whole", "cells", "filled", "total")
            )
        )
    )
    return profile_df.fillna(0, ["cells", "filled"]).selectExpr(
        "column_name",
        "place + 1 AS ordinal",
        "whole AND filled > 0 AS is_integer",
        "filled AS filled_count",
        "cells - filled AS null_count",
        "if(whole, total, null) AS total",
    )
