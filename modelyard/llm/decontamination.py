"""Detect benchmark contamination in training documents by searching each shard's suffix array for benchmark suffixes.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A window is a word n-gram from a
single benchmark item; an item with at least one word but fewer than n counts as a single window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.arrow import group_into_lists
from modelyard.llm.corpus import (
    DOC_KEY,
    key_columns,
    key_documents,
    let,
    build_result_schema,
    settle,
    select_texts,
    exclude_documents,
)
from modelyard.llm.shards import (
    ALPHANUMERIC_TABLE,
    ROW_BYTES,
    TokenizedShard,
    concat_ranges,
    iter_shards,
    split_words,
)
from modelyard.llm.suffix_array import NO_MATCH, SuffixArray
from modelyard.runtime.frames import union_by_name

BLOCK_BYTES = 8 << 20
MAX_ITEM_BYTES = 64 << 20

_MATCH_SCHEMA = (
    "n_words long, spans array<struct<start: long, end: long>>, item_ids array<string>, "
    "longest struct<length: long, start: long, item_id: string, item_start: long>"
)


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Compute each document's overlap with `benchmark` (`item_id`, `text`). Positions are zero-based word offsets.

    - `n_words`, `n_hit`: the total word count and the number of words covered by a matching window;
    - `spans`: the `start` and `end` of each covered range;
    - `item_ids`: the distinct non-null ids of the items with a matching window, as sorted strings;
    - `longest`: the `length`, `start`, `item_id` and `item_start` of the longest exact match, with no minimum length;
      ties go to the earliest match in the document, and the value is null if no word matches;
    - `contaminated`: whether `n_hit` is positive and at least `min_percent` percent of `n_words`.

    The benchmark is broadcast in blocks of about `block_bytes`, with one pass over the documents per block.
    Null text is treated as empty in both tables. Returns one row per input row, including duplicates and null ids.
    """
    return _compute_overlap(docs, benchmark, window, min_percent, block_bytes).drop(
        *DOC_KEY
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the documents that `benchmark_overlap` flags as contaminated. Documents with no words are kept."""
    contaminated = _compute_overlap(
        docs, benchmark, window, min_percent, BLOCK_BYTES
    ).where("contaminated")
    return exclude_documents(key_documents(docs), contaminated)


def _compute_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    min_percent: int,
    block_bytes: int,
) -> DataFrame:
    items = settle(
        select_texts(benchmark, F.col("item_id").cast("string")).distinct(), "benchmark"
    )
    item_bytes = F.octet_length(F.concat_ws("", "item_id", "text")) + ROW_BYTES
    total_bytes, max_bytes = (
        value or 0 for value in items.agg(F.sum(item_bytes), F.max(item_bytes)).first()
    )
    if max_bytes > MAX_ITEM_BYTES:
        raise ValueError(
            f"a benchmark item has {max_bytes} bytes; at most {MAX_ITEM_BYTES} can be broadcast"
        )
    n_blocks = 1 + total_bytes // block_bytes
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    rows = select_texts(docs, "doc_id", *key_columns())
    block_matches = [
        _search_block(rows, items.where(block_id == i), window) for i in range(n_blocks)
    ]

    match_order = F.expr(
        "struct(-longest.length, longest.start, longest.item_id, longest.item_start)"
    )
    merged = (
        union_by_name(matches.dropDuplicates(DOC_KEY) for matches in block_matches)
        .groupBy(*DOC_KEY)
        .agg(
            let(F.sort_array(F.flatten(F.collect_list("spans"))), _merge_spans).alias(
                "spans"
            ),
            F.sort_array(
                F.array_distinct(F.array_compact(F.flatten(F.collect_list("item_ids"))))
            ).alias("item_ids"),
            F.min_by(
                "longest", F.when(F.col("longest").isNotNull(), match_order)
            ).alias("longest"),
        )
    )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return (
        block_matches[0]
        .select("doc_id", *DOC_KEY, "n_words")
        .join(merged, DOC_KEY)
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            "spans",
            "item_ids",
            "longest",
            *DOC_KEY,
        )
        .withColumn(
            "contaminated",
            F.expr(f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words"),
        )
    )


def _merge_spans(spans: Column) -> Column:
    """Merge sorted spans that overlap or touch. With ends also sorted, a start past the previous end marks a gap."""

    def merge_bounds(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return let(
        spans["start"],
        lambda starts: let(
            F.sort_array(spans["end"]), lambda ends: merge_bounds(starts, ends)
        ),
    )


def _search_block(rows: DataFrame, items: DataFrame, window: int) -> DataFrame:
    sorted_items = items.toArrow().sort_by(
        [("item_id", "ascending"), ("text", "ascending")], null_placement="at_start"
    )
    broadcast_items = rows.sparkSession.sparkContext.broadcast(sorted_items)
    schema = build_result_schema(rows, _MATCH_SCHEMA)

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids = broadcast_items.value["item_id"].combine_chunks()
        item_words = split_words(
            broadcast_items.value["text"].combine_chunks(), ALPHANUMERIC_TABLE
        )
        for shard in iter_shards(batches):
            results = _search_shard(
                split_words(shard["text"], ALPHANUMERIC_TABLE),
                item_words,
                item_ids,
                window,
            )
            yield pa.record_batch([*shard.columns[:-1], *results], schema.names)

    matches = settle(rows.mapInArrow(search_shards, schema), "benchmark-matches")
    broadcast_items.destroy()
    return matches


def _concat_with_sentinels(
    words: TokenizedShard, symbols: np.ndarray, sentinels: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the symbols with a sentinel after each text, plus each position's text index and offset in that text."""
    sizes = words.counts + 1
    text_idx = np.repeat(np.arange(len(sizes)), sizes)
    return (
        np.insert(symbols, words.bounds[1:], sentinels),
        text_idx,
        concat_ranges(np.zeros_like(sizes), sizes),
    )


def _search_shard(
    docs: TokenizedShard, items: TokenizedShard, item_ids: pa.Array, window: int
) -> list[pa.Array]:
    n_docs = len(docs.counts)
    symbols, doc_idx, doc_offsets = _concat_with_sentinels(
        docs, docs.ids, len(docs.vocabulary) + np.arange(n_docs)
    )
    vocab_map = (
        pc.index_in(items.vocabulary, docs.vocabulary).fill_null(NO_MATCH).to_numpy()
    )
    pattern, item_idx, item_offsets = _concat_with_sentinels(
        items, vocab_map[items.ids], NO_MATCH
    )
    window_sizes = np.where(
        item_offsets == 0, np.minimum(items.counts[item_idx], window), window
    )
    index = SuffixArray.build(symbols)

    # Per start position: the longest match's length, its offset in the pattern, and the longest matching window.
    match_lengths, pattern_offsets, covered_lengths = np.zeros(
        (3, len(symbols)), np.int64
    )
    packed_pairs = [np.zeros(0, np.int64)]
    for length, starts, low, high in index.search(pattern):
        # Ranges for one match length are identical or disjoint. Deduplicate them to avoid a blowup on repetitive text.
        range_starts, first_idx, match_ranges = np.unique(
            low, return_index=True, return_inverse=True
        )
        sizes = high[first_idx] - range_starts
        positions = index.order[concat_ranges(range_starts, sizes)]
        range_idx = np.repeat(np.arange(len(sizes)), sizes)
        match_lengths[positions], pattern_offsets[positions] = (
            length,
            starts[first_idx][range_idx],
        )
        if (is_window := window_sizes[starts] == length).any():
            is_hit = np.isin(range_idx, match_ranges[is_window])
            covered_lengths[positions[is_hit]] = length
            doc_hits = pd.DataFrame(
                {"range": range_idx[is_hit], "doc": doc_idx[positions[is_hit]]}
            ).drop_duplicates()
            item_hits = pd.DataFrame(
                {"range": match_ranges[is_window], "item": item_idx[starts[is_window]]}
            )
            pairs = doc_hits.merge(item_hits.drop_duplicates())
            packed_pairs.append(
                pairs["doc"].to_numpy() << 32 | pairs["item"].to_numpy()
            )

    all_positions = np.arange(len(symbols))
    bounds = np.flatnonzero(
        np.diff(
            np.maximum.accumulate(all_positions + covered_lengths) > all_positions,
            prepend=False,
        )
    )
    spans = pa.StructArray.from_arrays(
        [doc_offsets[bounds[::2]], doc_offsets[bounds[1::2]]], ["start", "end"]
    )
    unique_pairs = np.unique(np.concatenate(packed_pairs))
    best_pos = -np.maximum.reduceat(
        match_lengths * len(symbols) - all_positions, np.flatnonzero(doc_offsets == 0)
    ) % len(symbols)
    best_pos = best_pos[match_lengths[best_pos] > 0]
    pattern_pos = pattern_offsets[best_pos]
    longest = pa.StructArray.from_arrays(
        [
            match_lengths[best_pos],
            doc_offsets[best_pos],
            item_ids.take(item_idx[pattern_pos]),
            item_offsets[pattern_pos],
        ],
        ["length", "start", "item_id", "item_start"],
    )
    return [
        pa.array(docs.counts),
        group_into_lists(spans, doc_idx[bounds[::2]], n_docs),
        group_into_lists(
            item_ids.take(unique_pairs & 0xFFFFFFFF), unique_pairs >> 32, n_docs
        ),
        longest.take(
            pc.index_in(pa.array(np.arange(n_docs)), pa.array(doc_idx[best_pos]))
        ),
    ]
