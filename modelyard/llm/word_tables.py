"""Corpus word counts and per-document word vector sums that scale to any vocabulary size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate, batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.arrow import matrix_to_list_array, group_into_lists
from modelyard.llm.corpus import build_result_schema, settle
from modelyard.llm.shards import TokenizedShard, iter_shards
from modelyard.operators.lookup import get_broadcast_budget

Splitter = Callable[[pa.Array], TokenizedShard]

# Batch the lookups: Arrow rehashes all known words on every call, which costs more than tokenizing a shard.
_SHARDS_PER_LOOKUP = 4
# Each task aggregates and flushes its partial counts once it has buffered this many rows.
_TASK_COUNTS = 1 << 20


class ShardMetric(NamedTuple):
    """Extra columns for a shard: `fields` is their DDL schema and `of` computes them from the texts."""

    fields: str
    of: Callable[[pa.Array], dict[str, np.ndarray]]


def count_words(rows: DataFrame, tokenize: Splitter) -> DataFrame:
    """Count words in `text` by integer `group`, returning partial (`word`, `group`, `count`) rows to be summed."""

    def count_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in batch["group"].unique():
                for shard in iter_shards(
                    [batch.filter(pc.equal(batch["group"], group))]
                ):
                    words = tokenize(shard["text"])
                    counts = np.bincount(words.ids)
                    groups = pa.repeat(group, len(counts))
                    yield pa.record_batch(
                        {"word": words.vocabulary, "group": groups, "count": counts}
                    )

    texts_df = rows.select("text", F.col("group").cast("int"))
    return texts_df.mapInArrow(
        lambda batches: _combine_partial_counts(count_shards(batches)),
        "word string, group int, count long",
    )


def _combine_partial_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate partial counts within a task. Summing a row in Arrow is cheaper than transferring it to Spark."""
    for first_batch in batches:
        buffer, num_rows = [first_batch], len(first_batch)
        while num_rows < _TASK_COUNTS and (batch := next(batches, None)) is not None:
            buffer.append(batch)
            num_rows += len(batch)
        by_word = pa.Table.from_batches(buffer).group_by(
            ["word", "group"], use_threads=False
        )
        yield from by_word.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        ).to_batches()


def vector_sum(column: str, width: int) -> Column:
    """Return an aggregate expression for the element-wise sum of arrays of length `width`."""
    return F.array(*(F.sum(F.col(column)[i]) for i in range(width)))


def sum_word_vectors(
    rows: DataFrame,
    table: DataFrame,
    width: int,
    tokenize: Splitter,
    oov_fallback: Callable[[DataFrame], DataFrame] | None = None,
    extra_metric: ShardMetric | None = None,
) -> DataFrame:
    """Replace each row's `text` with its word count (`n_words`) and the sum of its word vectors (`sums`).

    `table` is a materialized table of `word`, its frequency `uses` and a `vector` of `width` doubles. The most frequent
    words that fit the broadcast budget are summed map-side; the remaining rare words are joined to the table.
    `oov_fallback` supplies vectors for a DataFrame of out-of-vocabulary words. Words without a vector contribute zero.
    `extra_metric` adds its columns in the same pass, so each task needs only one Python worker.
    """
    common_words = _select_broadcast_words(table, width).toArrow()
    vectors = (
        common_words["vector"].combine_chunks().flatten().to_numpy().reshape(-1, width)
    )
    broadcast_lookup = rows.sparkSession.sparkContext.broadcast(
        (common_words["word"].combine_chunks(), vectors)
    )
    passthrough_cols = rows.drop("text").columns
    fields = "n_words long, common array<double>, rare array<string>"
    schema = build_result_schema(
        rows, f"{fields}, {extra_metric.fields}" if extra_metric else fields
    )

    def sum_common_vectors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        known_words, known_vectors = broadcast_lookup.value
        for shard, words, indices in _lookup_shard_words(
            iter_shards(batches), tokenize, known_words
        ):
            shard_vectors = np.zeros((width, len(indices)))
            shard_vectors[:, indices >= 0] = known_vectors[indices[indices >= 0]].T
            word_rows, is_rare = words.rows, (indices < 0)[words.ids]
            sums = np.column_stack(
                [
                    np.bincount(word_rows, component[words.ids], len(shard))
                    for component in shard_vectors
                ]
            )
            rare_words = group_into_lists(
                words.vocabulary.take(words.ids[is_rare]),
                word_rows[is_rare],
                len(shard),
            )
            output_cols = {
                "n_words": words.counts,
                "common": matrix_to_list_array(sums),
                "rare": rare_words,
            }
            output_cols |= extra_metric.of(shard["text"]) if extra_metric else {}
            yield pa.record_batch(
                {name: shard[name] for name in passthrough_cols} | output_cols
            )

    partial_sums = settle(
        rows.mapInArrow(sum_common_vectors, schema).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "sums",
    )
    rare_df = partial_sums.select("row", F.explode("rare").alias("word"))
    vectors_df = table.select("word", "vector")
    if oov_fallback is not None:
        vectors_df = vectors_df.unionByName(
            oov_fallback(
                rare_df.select("word").distinct().join(table, "word", "left_anti")
            )
        )
    rare_sums = (
        rare_df.join(vectors_df.hint("merge"), "word")
        .groupBy("row")
        .agg(vector_sum("vector", width).alias("rest"))
    )
    sums = F.coalesce(
        F.zip_with("common", "rest", lambda left, right: left + right), "common"
    )
    return (
        partial_sums.join(rare_sums, "row", "left")
        .withColumn("sums", sums)
        .drop("row", "common", "rare", "rest")
    )


def _lookup_shard_words(
    shards: Iterator[pa.RecordBatch], tokenize: Splitter, known: pa.Array
) -> Iterator[tuple[pa.RecordBatch, TokenizedShard, np.ndarray]]:
    """Yield each shard with its tokens and the index of each vocabulary word in `known` (-1 if missing)."""
    for shard_group in batched(shards, _SHARDS_PER_LOOKUP):
        tokenized = [tokenize(shard["text"]) for shard in shard_group]
        indices = (
            pc.index_in(
                pa.chunked_array([words.vocabulary for words in tokenized]), known
            )
            .fill_null(-1)
            .to_numpy()
        )
        yield from zip(
            shard_group,
            tokenized,
            np.split(
                indices, np.cumsum([len(words.vocabulary) for words in tokenized])
            ),
        )


def _select_broadcast_words(table: DataFrame, width: int) -> DataFrame:
    """Select the most frequent words, in whole frequency buckets, that fit within the broadcast budget."""
    bucket = F.floor(8 * F.log2("uses"))
    bucket_sizes = sorted(
        table.groupBy(bucket)
        .agg(F.sum(F.octet_length("word") + 8 * (width + 1)))
        .collect(),
        reverse=True,
    )
    budget = get_broadcast_budget(table.sparkSession)
    selected_buckets = [
        row[0]
        for row, total in zip(bucket_sizes, accumulate(row[1] for row in bucket_sizes))
        if total <= budget
    ]
    return table.filter(
        bucket >= selected_buckets[-1] if selected_buckets else F.lit(False)
    ).select("word", "vector")
