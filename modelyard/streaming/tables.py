"""Parquet tables with idempotent micro-batch writes. Replaying a batch after a failure is a no-op."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.runtime import files

_CHANGES, _SNAPSHOT = "changes", "snapshot"


def _write_batch(
    rows: DataFrame, table_dir: str, batch_id: int, batch_type: str
) -> None:
    files.write_once(
        rows.sparkSession,
        files.join(table_dir, f"{batch_id:012d}-{batch_type}"),
        rows.write.parquet,
    )


def _iter_batches_newest_first(
    spark: SparkSession, table_dir: str
) -> Iterator[tuple[int, str, str]]:
    """Yield the ID, type and location of each committed batch in `table_dir`, newest first."""
    for name in reversed(files.list_folder(spark, table_dir)):
        if attempt_path := files.find_finished_attempt(
            spark, files.join(table_dir, name)
        ):
            batch_id, batch_type = name.split("-")
            yield int(batch_id), batch_type, attempt_path


@dataclass(frozen=True)
class AppendTable:
    """An append-only table that retains all rows from every batch."""

    folder: str
    schema: StructType

    def append(self, rows: DataFrame, batch_id: int) -> None:
        _write_batch(rows, self.folder, batch_id, _CHANGES)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(
            *(
                location
                for *_, location in _iter_batches_newest_first(spark, self.folder)
            )
        )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that exposes the latest row per key, as determined by the `version` columns.

    Each batch writes only its changes to avoid the cost of a full table rewrite. After `max_changes` such batches,
    the next one compacts them into a snapshot. Directories older than the latest snapshot are never read again and
    can be removed by a retention policy.
    """

    folder: str
    schema: StructType
    keys: Sequence[str]
    version: Sequence[str]
    max_changes: int = 16

    def upsert(self, rows: DataFrame, batch_id: int) -> bool:
        """Upsert a batch. Return False without evaluating `rows` if the batch is already committed."""
        spark = rows.sparkSession
        active_batches = self._live(spark)
        if batch_id in active_batches:
            return False
        batch_type = (
            _CHANGES if 0 < len(active_batches) <= self.max_changes else _SNAPSHOT
        )
        if active_batches and batch_type == _SNAPSHOT:
            rows = rows.unionByName(
                spark.read.schema(self.schema).parquet(*active_batches.values())
            )
        _write_batch(self._current(rows), self.folder, batch_id, batch_type)
        return True

    def read(self, spark: SparkSession) -> DataFrame:
        active_batches = self._live(spark)
        df = spark.read.schema(self.schema).parquet(*active_batches.values())
        return self._current(df) if len(active_batches) > 1 else df

    def _live(self, spark: SparkSession) -> dict[int, str]:
        """Return the locations of the latest snapshot and subsequent changes, keyed by batch ID."""
        active_batches = {}
        for batch_id, batch_type, location in _iter_batches_newest_first(
            spark, self.folder
        ):
            active_batches[batch_id] = location
            if batch_type == _SNAPSHOT:
                break
        return active_batches

    def _current(self, rows: DataFrame) -> DataFrame:
        # Use an aggregate rather than a window so that partial aggregation reduces hot keys before the shuffle.
        values = F.struct(
            *(name for name in self.schema.names if name not in self.keys)
        )
        latest_df = rows.groupBy(*self.keys).agg(
            F.max_by(values, F.struct(*self.version)).alias("_row")
        )
        return latest_df.select(*self.keys, "_row.*").select(*self.schema.names)
