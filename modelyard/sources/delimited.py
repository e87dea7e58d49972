"""Read and write delimited text whose fields may contain separators, quotes and line breaks.

Such fields are enclosed in double quotes, and embedded quotes are escaped by doubling. Backslashes are literal,
and an unquoted line feed terminates a record.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from modelyard.functions.expressions import with_pushdown_barrier
from modelyard.functions.text import matches_fully, parse_as
from modelyard.sources.quarantine import RAW_COL, REASON_COL
from modelyard.sources.tables import SparkReader, SparkWriter

_CORRUPT_RECORD_COL = "_misshapen"


def _dialect_options(separator: str) -> dict[str, object]:
    return {
        "sep": separator,
        "lineSep": "\n",
        "header": True,
        "quote": '"',
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }


def csv_write_options(separator: str = ",") -> dict[str, object]:
    """Return lossless CSV write options: null is written as an empty field and an empty string as `""`."""
    return {**_dialect_options(separator), "nullValue": "", "emptyValue": '""'}


def csv_read_options(separator: str = ",") -> dict[str, object]:
    """Return CSV read options that round-trip data written with `csv_write_options`."""
    # Spark substitutes `nullValue` for unquoted empty fields, then converts every matching value to null. A unique
    # sentinel keeps null distinct from "" and from all other values.
    return {
        **_dialect_options(separator),
        "multiLine": True,
        "nullValue": uuid.uuid4().hex,
    }


def write_delimited(
    rows: DataFrame, location: str, separator: str = ",", max_files: int | None = None
) -> DataFrame:
    """Write `rows` losslessly to a new directory of delimited files with headers, and read them back."""
    SparkWriter(
        format="csv",
        location=location,
        options=csv_write_options(separator),
        coalesce=max_files,
    ).write(rows)
    reader = SparkReader(
        format="csv",
        location=location,
        options=csv_read_options(separator),
        schema=rows.schema.toDDL(),
    )
    return reader.read(rows.sparkSession)


def read_records(
    spark: SparkSession, location: str, schema: StructType, separator: str = "\t"
) -> DataFrame:
    """Read a directory of delimited files with headers, validating each record against `schema`.

    Fields are mapped by position, so blank or misspelled headers are tolerated. The result contains `file_name`,
    the typed fields, and the `reason` and `raw` text for invalid records; see `modelyard.sources.quarantine`.

    Uses `parse_records` because Spark's CSV parser aborts the whole file if one record has too many fields.
    Each task holds one file at a time in memory.
    """
    text_df = SparkReader(
        format="text", location=location, options={"wholetext": True}
    ).read(spark)
    return parse_records(
        text_df.select("_metadata.file_name", "value"), "value", schema, separator
    ).drop("record_no")


def parse_records(
    files_df: DataFrame, content_col: str, schema: StructType, separator: str = "\t"
) -> DataFrame:
    """Parse and validate the whole-file contents in `content_col`, as described in `read_records`.

    Supports batch and streaming input. Other columns are preserved, and `record_no` is the position within the file.
    """
    # Possessive quantifiers prevent backtracking, so long fields match in linear time without overflowing the stack.
    sep_pattern = rf"\Q{separator}\E"
    field_pattern = rf'(?:"[^"]*+"?+)*+[^{sep_pattern}\n]*+'
    record_pattern = rf"(?=[^\n]){field_pattern}(?:{sep_pattern}{field_pattern})*+"
    raw_records = F.posexplode(
        F.regexp_extract_all(content_col, F.lit(record_pattern), 0)
    ).alias("record_no", "_record")
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(separator), "_record"),
        F.lit(f"{sep_pattern}({field_pattern})"),
        1,
    )
    fields = F.struct(
        *(
            F.get("_texts", index).alias(name)
            for index, name in enumerate(schema.names)
        ),
        F.when(F.array_size("_texts") != len(schema), F.col("_record")).alias(
            _CORRUPT_RECORD_COL
        ),
    )
    records_df = (
        files_df.select("*", raw_records)
        .filter("record_no > 0")
        .withColumn("_texts", with_pushdown_barrier(F.transform(raw_fields, _unquote)))
        .withColumn("_fields", fields)
        .drop(content_col, "_record", "_texts")
    )
    return _cast_and_validate(records_df, schema, separator)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(matches_fully(field, '(?:"[^"]*+")++'), unquoted)
        .otherwise(field)
    )


def _cast_and_validate(
    records_df: DataFrame, schema: StructType, separator: str
) -> DataFrame:
    """Expand the string struct `_fields` into typed columns and report each record's first validation error."""
    fields = F.col("_fields")
    reason = F.when(fields[_CORRUPT_RECORD_COL].isNotNull(), "wrong number of fields")
    typed_cols: dict[str, Column] = {}
    for field in schema:
        raw_value = fields[field.name]
        typed_cols[field.name] = parse_as(raw_value, field.dataType)
        if not field.nullable:
            reason = reason.when(raw_value.isNull(), f"{field.name} is missing")
        if not isinstance(field.dataType, StringType):
            cast_failed = raw_value.isNotNull() & typed_cols[field.name].isNull()
            reason = reason.when(
                cast_failed,
                f"{field.name} is not of type {field.dataType.simpleString()}",
            )
    raw = F.coalesce(
        fields[_CORRUPT_RECORD_COL],
        F.array_join(F.array(*(fields[name] for name in schema.names)), separator, ""),
    )
    validated_record = F.struct(
        *(value.alias(name) for name, value in typed_cols.items()),
        reason.alias(REASON_COL),
        F.when(reason.isNotNull(), raw).alias(RAW_COL),
    )
    return records_df.select("*", F.inline_outer(F.array(validated_record))).drop(
        "_fields"
    )
