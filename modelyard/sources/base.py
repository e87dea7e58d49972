"""Base classes for the readers and writers configured in a spec."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession

from modelyard.params import Configurable


class Reader(Configurable):
    """Loads an experiment's input data."""

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Return the input as a DataFrame."""


class Writer(Configurable):
    """Writes a report or result table to a sink."""

    def target(self, spark: SparkSession) -> str | None:
        """Return the fully qualified directory or table that this writer needs exclusive use of, if any."""

    def check_target(self, spark: SparkSession) -> None:
        """Raise if `write` would be rejected. Experiments call this before training to fail fast."""

    @abstractmethod
    def write(self, rows: DataFrame) -> None:
        """Write `rows` to the sink."""
