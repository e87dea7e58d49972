"""Column expressions and DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.operators.lookup import SkewAwareLookup
from modelyard.runtime.scratch import store
from modelyard.runtime.session import scoped_settings

DOC_KEY = ["id_hash", "text_hash"]

_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Python workers keep several copies of each batch off-heap, and process it in smaller shards anyway.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8000000",
}


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_texts(docs: DataFrame, *passthrough_cols: str | Column) -> DataFrame:
    """Select `passthrough_cols` and `text` as non-null, valid UTF-8 that Python can decode."""
    return docs.select(
        *passthrough_cols, F.make_valid_utf8(text_or_empty()).alias("text")
    )


def build_result_schema(rows: DataFrame, result_ddl: str) -> StructType:
    """Return the schema of `rows` without `text`, followed by the fields in `result_ddl`."""
    return StructType([*rows.drop("text").schema, *StructType.fromDDL(result_ddl)])


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the `text` column in bytes."""
    return docs.agg(F.sum(F.octet_length(text_or_empty()))).first()[0] or 0


def key_columns() -> list[Column]:
    """Return the non-null `DOC_KEY` columns, which distinguish documents that differ in either ID or text."""
    return [
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def key_documents(docs: DataFrame) -> DataFrame:
    """Return each document's `DOC_KEY`, with the original columns nested in a `row` struct."""
    return docs.select(*key_columns(), F.struct("*").alias("row"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `body`. Catalyst would otherwise inline it at every reference."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def split_on_whitespace(text: Column) -> Column:
    """Split `text` on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def deterministic_uniform(*columns: str | Column) -> Column:
    """Hash `columns` to a pseudorandom number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def settle(rows: DataFrame, label: str) -> DataFrame:
    """Materialise `rows` to shared storage and clean up its shuffle files, so they do not accumulate across steps."""
    with scoped_settings(rows.sparkSession, _LOW_FOOTPRINT_CONF):
        return store(rows, label)


def materialize_lookup(
    table: DataFrame, join_keys: Sequence[str], label: str
) -> SkewAwareLookup:
    """Materialise `table` as a lookup for skew-aware joins. Its `uses` column must hold each key's frequency."""
    return SkewAwareLookup.measure(settle(table, label), join_keys, "uses")


def exclude_documents(rows: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join the output of `key_documents` with `excluded_keys` on `DOC_KEY` and return the original columns.

    No text is shuffled if `excluded_keys` is small.
    """
    lookup = materialize_lookup(
        excluded_keys.groupBy(*DOC_KEY).agg(F.count("*").alias("uses")),
        DOC_KEY,
        "unwanted",
    )
    return (
        lookup.attach(rows, {"listed": "uses"}).filter("listed IS NULL").select("row.*")
    )
