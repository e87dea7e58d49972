"""Executor-side helpers for processing a partition in shards, each holding a few megabytes of complete texts."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHARD_BYTES = 4 * 1024 * 1024

# Per-row overhead added to the text size. It keeps a default-sized shard under 2**15 rows.
ROW_BYTES = 129

_SHORT_WORD_BYTES = 16
# For each short word length n, the two 64-bit masks that select the first n bytes.
_SHORT_WORD_MASKS = (
    np.tri(_SHORT_WORD_BYTES + 1, _SHORT_WORD_BYTES, -1, np.uint8) * 255
).view(np.uint64)
# An odd 64-bit multiplier for multiplicative hashing.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def make_translation_table(separators: bytes, lower: bool = True) -> bytes:
    """Build a `bytes.translate` table that maps the regex class `separators` to spaces and optionally lowercases A-Z."""
    table = re.sub(separators, b" ", bytes(range(256)))
    return table.lower() if lower else table


WHITESPACE_TABLE = make_translation_table(rb"\s")
ALPHANUMERIC_TABLE = make_translation_table(rb"[^0-9A-Za-z\x80-\xff]")


class TokenizedShard(NamedTuple):
    """A shard's dictionary-encoded words. The words of text `i` are `vocabulary[ids[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def iter_shards(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SHARD_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into shards whose `text` exceeds `target_bytes` by at most the last row."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + ROW_BYTES
        )
        yield from _split_batch(
            batch, (np.cumsum(row_sizes) - row_sizes) // target_bytes
        )


def runs(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group rows by the sorted column `key`. Batches are streamed, so a group need not fit in memory."""
    sub_batches = (
        sub_batch
        for batch in batches
        for sub_batch in _split_batch(batch, batch[key].to_numpy())
    )
    return groupby(sub_batches, lambda sub_batch: sub_batch[key][0].as_py())


def _split_batch(batch: pa.RecordBatch, labels: np.ndarray) -> Iterator[pa.RecordBatch]:
    for start, end in pairwise([*np.flatnonzero(run_start_mask(labels)), len(batch)]):
        yield batch.slice(start, end - start)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def singleton_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the values that differ from both neighbours."""
    is_start = run_start_mask(values)
    return is_start & np.roll(is_start, -1)


def offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each start and size."""
    bounds = offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def as_bytes(strings: pa.Array) -> list[bytes]:
    return strings.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array whose element `i` holds the bytes of `values[bounds[i]:bounds[i + 1]]`."""
    buffers = [
        None,
        pa.py_buffer((bounds * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def split_words(strings: pa.Array, table: bytes = WHITESPACE_TABLE) -> TokenizedShard:
    """Split texts into words on the separators in `table` (see `make_translation_table`)."""
    data = b" ".join([b"", *as_bytes(strings), b""]).translate(table)
    word_bounds = np.flatnonzero(np.diff(np.frombuffer(data, np.uint8) != ord(" ")))
    starts, ends = word_bounds[::2], word_bounds[1::2]
    word_bytes = np.frombuffer(data.translate(None, b" "), np.uint8)
    words = (
        to_binary_array(word_bytes, offsets(ends - starts))
        .view(pa.string())
        .dictionary_encode()
    )
    bounds = np.searchsorted(starts, offsets(pc.binary_length(strings).to_numpy() + 1))
    return TokenizedShard(words.dictionary, words.indices.to_numpy(), bounds)


def split_short_words(strings: pa.Array) -> TokenizedShard:
    """Split texts on whitespace. Equivalent to `split_words`, but faster when most words are at most 16 bytes."""
    data = np.frombuffer(
        b" ".join([b"", *as_bytes(strings), b" " * _SHORT_WORD_BYTES]).translate(
            WHITESPACE_TABLE
        ),
        np.uint8,
    )
    word_bounds = np.flatnonzero(np.diff(data != ord(" "), prepend=False, append=True))
    starts = word_bounds[:-1:2]
    sizes = word_bounds[1::2] - word_bounds[:-1:2]
    words_and_gaps = to_binary_array(data, word_bounds).view(pa.string())
    # A short word's key is its bytes, recoded to be non-zero, then zero-padded. A long word's is (0, dictionary index).
    windows = np.ndarray(
        len(data) - _SHORT_WORD_BYTES,
        f"V{_SHORT_WORD_BYTES}",
        data ^ ord(" "),
        strides=1,
    )
    keys = windows[starts].view(np.uint64).reshape(-1, 2)
    long_idx = np.flatnonzero(sizes > _SHORT_WORD_BYTES)
    keys &= _SHORT_WORD_MASKS.take(sizes, axis=0, mode="clip")
    keys[long_idx, 0], keys[long_idx, 1] = (
        0,
        words_and_gaps.take(2 * long_idx).dictionary_encode().indices.to_numpy(),
    )
    first_idx = _find_first_occurrences(keys)
    ids = np.arange(len(keys), dtype=np.int32)
    distinct_idx = np.flatnonzero(first_idx == ids)
    ids[distinct_idx] = np.arange(len(distinct_idx))
    bounds = np.searchsorted(starts, offsets(pc.binary_length(strings).to_numpy() + 1))
    return TokenizedShard(
        words_and_gaps.take(2 * distinct_idx), ids.take(first_idx), bounds
    )


def _find_first_occurrences(keys: np.ndarray, depth: int = 0) -> np.ndarray:
    """Return the index of the first occurrence of each integer pair. Colliding pairs are rehashed recursively."""
    bits = len(keys).bit_length()
    row_idx = np.arange(len(keys), dtype=np.int32)
    slots = keys[:, 0] * np.uint64(pow(_HASH_MULTIPLIER, depth + 2, 1 << 64))
    slots += keys[:, 1]
    slots *= np.uint64(_HASH_MULTIPLIER)
    slots >>= 64 - bits
    table = np.empty(1 << bits, np.int32)
    slots = slots.view(np.int64)
    table.put(slots[::-1], row_idx[::-1])
    first_idx = table.take(slots, mode="wrap")
    collisions = np.flatnonzero(
        (keys.take(first_idx, axis=0, mode="wrap") != keys).view(np.uint16) != 0
    )
    if len(collisions):
        first_idx[collisions] = collisions.take(
            _find_first_occurrences(keys.take(collisions, axis=0), depth + 1)
        )
    return first_idx
