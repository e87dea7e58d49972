"""Build, write and read run reports, which have one (`name`, `value`) row per metric."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from modelyard.runtime.frames import create_literal_table
from modelyard.sources.tables import SparkReader, SparkWriter

REPORT_SCHEMA = "name string, value double"


def build_report_table(
    spark: SparkSession, metrics: Mapping[str, float | None]
) -> DataFrame:
    return create_literal_table(spark, metrics.items(), REPORT_SCHEMA).coalesce(1)


def report_writer(location: str) -> SparkWriter:
    """Return a writer for the standard report format: a folder containing one CSV part file with a header."""
    return SparkWriter(
        format="csv", location=location, options={"header": True}, coalesce=1
    )


def read_report(spark: SparkSession, location: str) -> DataFrame:
    return SparkReader(
        format="csv", location=location, options={"header": True}, schema=REPORT_SCHEMA
    ).read(spark)
