"""Upsert a stream of parsed records into a table, handling invalid and stale records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from modelyard.runtime import files
from modelyard.runtime.caching import cached
from modelyard.sources.quarantine import get_valid_records, get_rejected_records
from modelyard.streaming.queries import run_available_now
from modelyard.streaming.tables import AppendTable, UpsertTable


def upsert_latest_records(
    parsed_df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    output_dir: str,
) -> tuple[DataFrame, DataFrame]:
    """Upsert valid records by `keys` and quarantine the rest. Return the current table and all quarantined records.

    The latest record per key is determined by `version_cols`, regardless of arrival order. The same columns
    identify the source of each quarantined record.
    """
    spark = parsed_df.sparkSession
    table = UpsertTable(
        files.join(output_dir, "table"),
        get_valid_records(parsed_df).schema,
        keys,
        version_cols,
    )
    quarantine = AppendTable(
        files.join(output_dir, "quarantine"),
        get_rejected_records(parsed_df, version_cols).schema,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            quarantine.append(get_rejected_records(batch_df, version_cols), batch_id)
            table.upsert(get_valid_records(batch_df), batch_id)

    run_available_now(
        spark, parsed_df.writeStream.foreachBatch(process_batch), output_dir
    )
    return table.read(spark), quarantine.read(spark)
