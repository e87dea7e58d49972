"""Distributed context counting and cell lookup for a corpus with any number of contexts.

Counts are materialised in a table partitioned by context into slices. The most frequent events are broadcast, up to
the broadcast budget. For the rest, texts are bucketed into lanes, and each lane sends each slice a single lookup
request for its missing events.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.llm.context_mixing import (
    CELL_BYTES,
    EventCounts,
    EncodedTexts,
    EventTable,
    KeyCounts,
)
from modelyard.llm.corpus import settle
from modelyard.llm.shards import (
    offsets,
    run_start_mask,
    runs,
    iter_shards,
    singleton_mask,
)
from modelyard.operators.lookup import get_broadcast_budget

Batches = Iterator[pa.RecordBatch]

_SHARD_BYTES = 4 << 20
# A task flushes its partial counts once they reach this many entries.
_TASK_ENTRIES = 3 << 19
# A slice's partial counts are merged whenever this many new events are buffered.
_MAX_BUFFERED_EVENTS = 1 << 19
# Each task processes several slices or lanes, as task startup can cost as much as processing one of them.
_GROUPS_PER_TASK = 3
_EVENT_BYTES = _USES_BYTES = 8

_CHUNK_DDL = "slice long, lane long, events binary, payload binary"
_CHUNK_SCHEMA = pa.schema(
    {
        "slice": pa.int64(),
        "lane": pa.int64(),
        "events": pa.binary(),
        "payload": pa.binary(),
    }
)
# Sentinel lane for count rows, which sorts them before the lookup requests.
_NO_LANE = -1


def count_contexts(
    rows: DataFrame, num_slices: int, previous_counts: DataFrame | None = None
) -> DataFrame:
    """Count the events in all texts and materialise the result as one row per slice.

    Any `previous_counts` are merged in and must have the same number of slices.
    """

    def count_partition(batches: Batches) -> Batches:
        for key_counts in _iter_partial_counts(batches):
            yield _build_count_chunks(num_slices, key_counts.counts())

    def merge_slice_counts(batches: Batches) -> Batches:
        for _, slice_batches in runs(batches, "slice"):
            yield _build_count_chunks(
                num_slices, _total(map(_counts, _rows(slice_batches)))
            )

    partials = rows.mapInArrow(count_partition, _CHUNK_DDL)
    partials = (
        partials if previous_counts is None else partials.unionByName(previous_counts)
    )
    return settle(
        _repartition_and_sort(partials, num_slices, "slice").mapInArrow(
            merge_slice_counts, _CHUNK_DDL
        ),
        "context-counts",
    )


@dataclass(frozen=True)
class ContextTable:
    """The `stored` counts of `events` distinct events, and a broadcast table (`common`) of some or all of them."""

    stored: DataFrame
    slices: int
    events: int
    common: Broadcast
    is_whole: bool

    @classmethod
    def of(cls, counts_df: DataFrame, num_slices: int) -> ContextTable:
        """Measure the output of `count_contexts` and broadcast the most frequent events that fit the budget."""

        def count_levels(batches: Batches) -> Batches:
            for counts in map(_counts, _rows(batches)):
                yield pa.record_batch(
                    list(np.unique(_frequency_levels(counts), return_counts=True)),
                    ["level", "events"],
                )

        histogram = (
            counts_df.mapInArrow(count_levels, "level long, events long")
            .groupBy("level")
            .sum("events")
        )
        levels = sorted(histogram.collect(), reverse=True)
        spark = counts_df.sparkSession
        num_events = sum(row[1] for row in levels)
        budget = get_broadcast_budget(spark)
        if num_events * (_EVENT_BYTES + _USES_BYTES + CELL_BYTES) <= budget:
            full_table = EventTable.of(
                EventCounts.total([_counts(row) for row in counts_df.collect()])
            )
            return cls(
                counts_df,
                num_slices,
                num_events,
                spark.sparkContext.broadcast(full_table),
                True,
            )

        cumulative_bytes = accumulate(
            row[1] * (_EVENT_BYTES + CELL_BYTES) for row in levels
        )
        min_level = min(
            (row[0] for row, size in zip(levels, cumulative_bytes) if size <= budget),
            default=math.inf,
        )

        def select_frequent(batches: Batches) -> Batches:
            for counts in map(_counts, _rows(batches)):
                frequent_events = counts.events[_frequency_levels(counts) >= min_level]
                yield _build_chunks(
                    _NO_LANE, num_slices, frequent_events, counts.cells(frequent_events)
                )

        chunks = sorted(
            counts_df.mapInArrow(select_frequent, _CHUNK_DDL).collect(),
            key=lambda row: row["slice"],
        )
        frequent_table = EventTable.joined([_decode_table(row) for row in chunks])
        return cls(
            counts_df,
            num_slices,
            num_events,
            spark.sparkContext.broadcast(frequent_table),
            False,
        )

    def map_lanes(
        self,
        rows: DataFrame,
        num_lanes: int,
        work: Callable[[Batches, EventTable], Batches],
        schema: StructType | str,
        *sort_cols: Column,
    ) -> DataFrame:
        """Apply `work` to each lane's rows, ordered by `sort_cols`, with a table covering all events in their `text`.

        The `lane` column must be deterministic across evaluations of `rows`.
        """
        broadcast_table = self.common
        input_cols = rows.drop("lane").columns

        def process_lanes(batches: Batches) -> Batches:
            for _, lane_batches in runs(batches, "lane"):
                table = broadcast_table.value
                for is_text, group in runs(lane_batches, "is_text"):
                    if is_text:
                        yield from work(
                            (batch.select(input_cols) for batch in group), table
                        )
                    else:
                        table = EventTable.joined(
                            [table, *map(_decode_table, _rows(group))]
                        )

        combined = rows.withColumn("is_text", F.lit(1))
        if not self.is_whole:
            lookup_results = (
                self._answers(rows, num_lanes)
                .drop("slice")
                .withColumn("is_text", F.lit(0))
            )
            combined = combined.unionByName(lookup_results, allowMissingColumns=True)
        return _repartition_and_sort(
            combined, num_lanes, "lane", "is_text", *sort_cols
        ).mapInArrow(process_lanes, schema)

    def _answers(self, rows: DataFrame, num_lanes: int) -> DataFrame:
        """Look up the cells of each lane's events that are missing from the broadcast table."""
        broadcast_table = self.common
        num_slices = self.slices

        def build_requests(batches: Batches) -> Batches:
            for lane, lane_batches in runs(batches, "lane"):
                required = np.zeros(0, np.uint64)
                for shard in iter_shards(lane_batches, _SHARD_BYTES):
                    required = EncodedTexts(shard["text"]).union(required)
                yield _build_chunks(
                    lane,
                    num_slices,
                    _find_missing_events(required, broadcast_table.value.events),
                )

        def resolve_requests(batches: Batches) -> Batches:
            for _, slice_batches in runs(batches, "slice"):
                table = EventTable.of(EventCounts.total([]))
                for batch in slice_batches:
                    chunks = batch.to_pylist()
                    if chunks[0]["lane"] == _NO_LANE:
                        table = EventTable.of(_counts(chunks.pop(0)))
                    if chunks:
                        yield _lookup_chunks(chunks, table)

        requests = _repartition_and_sort(
            rows.select("lane", "text"), num_lanes, "lane"
        ).mapInArrow(build_requests, _CHUNK_DDL)
        copartitioned = _repartition_and_sort(
            self.stored.unionByName(requests), num_slices, "slice", "lane"
        )
        return settle(
            copartitioned.mapInArrow(resolve_requests, _CHUNK_DDL), "context-cells"
        )


def _repartition_and_sort(
    rows: DataFrame, num_groups: int, key: str, *sort_cols: str | Column
) -> DataFrame:
    """Spread the groups numbered by `key` evenly over enough partitions to use all cores, and sort each partition."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(num_groups / _GROUPS_PER_TASK), min(num_groups, num_cores), 2
    )
    return rows.repartitionById(
        num_partitions, F.col(key).cast("int")
    ).sortWithinPartitions(key, *sort_cols)


def _iter_partial_counts(batches: Batches) -> Iterator[KeyCounts]:
    """Yield key counts merged across shards, flushing whenever the buffer reaches the per-task limit."""
    buffer = []
    for shard in iter_shards(batches, _SHARD_BYTES):
        buffer.append(EncodedTexts(shard["text"]).tally())
        if sum(key_counts.entries for key_counts in buffer) >= _TASK_ENTRIES:
            buffer = [KeyCounts.total(buffer)]
            yield buffer.pop()
    if buffer:
        buffer = [KeyCounts.total(buffer)]
        yield buffer.pop()


def _total(partials: Iterable[EventCounts]) -> EventCounts:
    """Merge partial counts incrementally, buffering a few at a time."""
    buffer, num_buffered = [], 0
    for partial in partials:
        buffer.append(partial)
        num_buffered += len(partial.events)
        if num_buffered >= _MAX_BUFFERED_EVENTS:
            buffer = [EventCounts.total(buffer)]
            num_buffered = 0
    return EventCounts.total(buffer)


def _find_missing_events(required: np.ndarray, available: np.ndarray) -> np.ndarray:
    """Return the `required` events that are not in `available`.

    Both inputs must be sorted and distinct, so the stable sort only has to merge them.
    """
    combined = np.concatenate([required, available.repeat(2)])
    combined.sort(kind="stable")
    return combined.compress(singleton_mask(combined))


def _lookup_chunks(requests: list[dict], table: EventTable) -> pa.RecordBatch:
    """Return the request chunks with their events' cells as the payload, using one batched lookup."""
    events = list(map(_decode_events, requests))
    cells = np.split(
        table.look_up(np.concatenate(events)), offsets(list(map(len, events)))[1:-1]
    )
    rows = [
        row | {"payload": _byte_shuffle(row_cells)}
        for row, row_cells in zip(requests, cells)
    ]
    return pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)


def _frequency_levels(counts: EventCounts) -> np.ndarray:
    return (8 * np.log2(counts.uses)).astype(np.int64)


def _build_chunks(
    lane: int, num_slices: int, events: np.ndarray, payload: np.ndarray | None = None
) -> pa.RecordBatch:
    """Encode sorted events as one row per non-empty slice. Events with the same context go to the same slice."""
    slice_ids = (events >> 32) * num_slices >> 32
    rows = []
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(slice_ids)), len(events)]
    ):
        packed_deltas = _byte_shuffle(np.diff(events[start:end], prepend=np.uint64(0)))
        packed_payload = None if payload is None else _byte_shuffle(payload[start:end])
        rows.append(
            {
                "slice": int(slice_ids[start]),
                "lane": lane,
                "events": packed_deltas,
                "payload": packed_payload,
            }
        )
    return pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)


def _build_count_chunks(num_slices: int, counts: EventCounts) -> pa.RecordBatch:
    """Encode `counts` as chunks, using the narrowest integer type that holds the largest count."""
    return _build_chunks(
        _NO_LANE,
        num_slices,
        counts.events,
        counts.uses.astype(np.min_scalar_type(counts.uses.max(initial=0))),
    )


def _byte_shuffle(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress `values`. Grouping bytes by position compresses better than grouping by value."""
    # `tobytes` alone would walk the transposed view byte by byte, at about ten times the cost of the copy.
    return zstandard.compress(
        values.view(np.uint8).reshape(len(values), -1).T.copy().tobytes(), 1
    )


def _byte_unshuffle(packed: bytes, width: int = -1, count: int = -1) -> np.ndarray:
    """Decompress and unshuffle `packed` into `count` rows of `width` bytes. Only one dimension is required."""
    planes = np.frombuffer(zstandard.decompress(packed), np.int8).reshape(width, count)
    values = np.empty(planes.shape[::-1], np.int8)
    for column, plane in zip(values.T, planes):
        column[:] = plane
    return values


def _rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _decode_events(row: dict) -> np.ndarray:
    return np.cumsum(_byte_unshuffle(row["events"], _EVENT_BYTES).view(np.uint64))


def _counts(row: dict) -> EventCounts:
    events = _decode_events(row)
    uses = _byte_unshuffle(row["payload"], count=len(events))
    return EventCounts(events, uses.view(f"u{uses.shape[1]}").ravel().astype(np.int64))


def _decode_table(row: dict) -> EventTable:
    return EventTable(_decode_events(row), _byte_unshuffle(row["payload"], CELL_BYTES))
