"""Quarantine invalid records. Parsers flag them with a `reason` and preserve their `raw` text instead of failing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from modelyard.runtime.scratch import store
from modelyard.sources.tables import SparkWriter

REASON_COL = "reason"
RAW_COL = "raw"


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid records without the `reason` and `raw` columns."""
    return parsed_df.filter(f"{REASON_COL} IS NULL").drop(REASON_COL, RAW_COL)


def get_rejected_records(
    parsed_df: DataFrame, lineage_cols: Sequence[str]
) -> DataFrame:
    """Return the lineage columns, rejection reason and raw text of each invalid record."""
    return parsed_df.filter(f"{REASON_COL} IS NOT NULL").select(
        *lineage_cols, REASON_COL, RAW_COL
    )


def quarantine(
    parsed_df: DataFrame, lineage_cols: Sequence[str], location: str
) -> DataFrame:
    """Write invalid records to a new Parquet directory and return the valid ones. The input is parsed only once."""
    writer = SparkWriter(format="parquet", location=location)
    writer.check_target(parsed_df.sparkSession)
    materialized_df = store(parsed_df, "parsed")
    writer.write(get_rejected_records(materialized_df, lineage_cols))
    return get_valid_records(materialized_df)
