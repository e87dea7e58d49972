"""Generic reader and writer for any Spark data source."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from modelyard.errors import OutputExistsError, SourceError
from modelyard.params import (
    Setting,
    Settings,
    to_bool,
    one_of,
    positive_integer,
    sql_expressions,
    text,
    text_options,
)
from modelyard.runtime import files
from modelyard.runtime.frames import spread
from modelyard.runtime.scratch import store
from modelyard.sources.base import Reader, Writer

_FILE_FORMATS = frozenset(
    {"avro", "binaryfile", "csv", "json", "libsvm", "orc", "parquet", "text", "xml"}
)


def _check_location(settings: Settings) -> None:
    if settings.format.lower() in _FILE_FORMATS and not (
        settings.location or settings.options.get("path")
    ):
        raise ValueError(f"format {settings.format!r} needs a location")


@contextmanager
def _translate_jvm_errors(settings: Settings) -> Iterator[None]:
    """Translate JVM errors for an unknown format, missing path or existing output into concise exceptions."""
    target = (
        settings.location
        or settings.options.get("dbtable")
        or settings.options.get("path")
    )
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        message = str(error)
        if (
            "DATA_SOURCE_NOT_FOUND" in message
            or "Failed to find data source" in message
        ):
            raise SourceError(f"unknown format {settings.format!r}") from error
        if "PATH_NOT_FOUND" in message:
            raise SourceError(f"{target} does not exist") from error
        if "PATH_ALREADY_EXISTS" in message or "SaveMode: ErrorIfExists" in message:
            raise OutputExistsError(f"{target} already exists") from error
        raise


class SparkReader(Reader):
    """Reads from a single location in any Spark format."""

    format = Setting("a Spark data source, such as csv, parquet, libsvm or jdbc", text)
    location = Setting(
        "file, folder or glob; left out when the options say where the data is",
        text,
        None,
    )
    options = Setting("the format's own options", text_options, {})
    schema = Setting(
        "columns and types in DDL, which saves the pass that infers them", text, None
    )
    spread = Setting(
        "deal a small input of few files out over all cores, for work that is heavy per row",
        to_bool,
        False,
    )
    materialize = Setting(
        "parse the input once, into a scratch table that all later passes read",
        to_bool,
        False,
    )

    def _check(self, settings: Settings) -> None:
        _check_location(settings)

    def read(self, spark: SparkSession) -> DataFrame:
        settings = self.settings
        with _translate_jvm_errors(settings):
            df = spark.read.options(**settings.options).load(
                settings.location, settings.format, settings.schema
            )
        df = store(df, "source") if settings.materialize else df
        return spread(df) if settings.spread else df


class SparkWriter(Writer):
    """Writes to a single location in any Spark format. Never overwrites existing data."""

    format = Setting("a Spark data source, such as csv, parquet or jdbc", text)
    location = Setting(
        "the folder to create; left out when the options say where the data goes",
        text,
        None,
    )
    options = Setting("the format's own options", text_options, {})
    coalesce = Setting(
        "the most part files to write; the last stage runs as many tasks",
        positive_integer,
        None,
    )
    columns = Setting(
        "the columns or SQL expressions to write; all by default", sql_expressions, None
    )
    mode = Setting(
        "what to do if the target exists", one_of("error", "append", "ignore"), "error"
    )

    def _check(self, settings: Settings) -> None:
        _check_location(settings)

    def target(self, spark: SparkSession) -> str | None:
        settings = self.settings
        if settings.mode == "append":
            return None
        if path := settings.location or settings.options.get("path"):
            return files.qualify_path(spark, path)
        table = settings.options.get("dbtable")
        return (
            table
            and f"{table} in {settings.options.get('url', '').partition(';')[0].partition('?')[0]}"
        )

    def check_target(self, spark: SparkSession) -> None:
        settings = self.settings
        path = settings.location or settings.options.get("path")
        table = settings.options.get("dbtable")
        is_jdbc = settings.format.lower() == "jdbc"
        # Planning a read resolves the format and, for JDBC, fetches the table schema without triggering a job.
        reader = (
            spark.read.options(**settings.options)
            if is_jdbc
            else spark.read.schema("value string")
        )
        target_exists = bool(path) and files.exists(spark, path)
        with suppress(PySparkException, Py4JJavaError), _translate_jvm_errors(settings):
            reader.load(format=settings.format)
            target_exists |= is_jdbc
        if target_exists and settings.mode == "error":
            raise OutputExistsError(f"{path or table} already exists")

    def write(self, rows: DataFrame) -> None:
        settings = self.settings
        if settings.columns:
            rows = rows.selectExpr(*settings.columns)
        if settings.coalesce:
            rows = rows.coalesce(settings.coalesce)
        with _translate_jvm_errors(settings):
            rows.write.options(**settings.options).save(
                settings.location, settings.format, settings.mode
            )
