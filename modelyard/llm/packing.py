"""Pack tokenised documents into training sequences using best-fit decreasing bin packing.

Documents are hash-partitioned into pools of a few megabytes, which also mixes the sources. Each pool is tokenised and
packed independently. A pool holds thousands of chunks, so packing globally would save almost no additional padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from modelyard.llm.corpus import build_result_schema, select_texts
from modelyard.llm.shards import (
    ROW_BYTES,
    make_translation_table,
    to_binary_array,
    offsets,
    concat_ranges,
    runs,
    iter_shards,
    split_words,
)

TOKEN_DTYPE = np.dtype("<u4")

_PIECE_NUMERIC_COLUMNS = ["start", "length", "doc_tokens", "sequence_id", "offset"]
_SEQUENCES_PER_POOL = 1 << 32
_MAX_CACHED_WORDS = 1_500_000
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.list_(pa.uint32())})
_CASED_ALPHABET = make_translation_table(rb"\s", lower=False)
_SPACING_PROBE = " Two  words,\tit's\n42\x0b\x0c\r(more) "


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 2048,
    pool_bytes: int = 4 << 20,
) -> DataFrame:
    """Split documents into chunks and assign them to sequences of at most `window` tokens.

    `end_id` is appended to each document, so an empty document has one token. Only documents longer than the window are
    split, into full windows and a remainder. Returns one row per chunk: `doc_id`, `start` and `length` within the
    document, the document's `doc_tokens`, `sequence_id` (unique, not consecutive), `offset` within the sequence, and
    `ids` as little-endian 32-bit integers. Length ties are broken by `doc_id`, and the result is independent of input
    partitioning. `tokenizer_file` is a `tokenizers` JSON file and is read only on the driver.
    """
    if window < 1:
        raise ValueError("the window must hold at least one token")
    spark = docs.sparkSession
    texts = select_texts(docs, "doc_id")
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    # Each Python worker keeps its copy of a broadcast value, so words cached by one task are reused by its later tasks.
    word_cache = spark.sparkContext.broadcast([])
    num_pools = (
        1
        + (texts.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 0)
        // pool_bytes
    )

    def pack_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for pool_id, pool_batches in runs(batches, "pool"):
            encoder = encoder or _Encoder(tokenizer_json.value, word_cache.value)
            next_sequence_id = pool_id * _SEQUENCES_PER_POOL
            # Only rows with duplicate id and text can skew a pool. An oversized pool is packed in multiple batches.
            for batch in _rebatch_by_size(pool_batches, 2 * pool_bytes):
                ids, bounds = encoder.encode(batch["text"])
                ids_with_eos = np.insert(ids, bounds[1:], end_id)
                chunks = _pack_batch(
                    batch["doc_id"],
                    ids_with_eos,
                    np.diff(bounds) + 1,
                    window,
                    next_sequence_id,
                )
                next_sequence_id = pc.max(chunks["sequence_id"]).as_py() + 1
                yield chunks

    schema = build_result_schema(
        texts,
        "".join(f"{name} long, " for name in _PIECE_NUMERIC_COLUMNS) + "ids binary",
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        texts.withColumn(
            "pool", F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_pools)).cast("int")
        )
        .repartitionById(num_partitions, "pool")
        .sortWithinPartitions("pool", "doc_id", "text")
        .mapInArrow(pack_pools, schema)
    )


def assemble_sequences(chunks: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Concatenate the chunks from `pack` into rows of `sequence_id`, `n_tokens` and `ids`, padded to `window` tokens.

    Sequences whose length is a power of two are not padded, since they can be batched with others of the same length.
    """
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    n_tokens = F.col("n_tokens")
    padded_bytes = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(window).cast("int")
        * TOKEN_DTYPE.itemsize
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    padding = F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes())
    return sequences.select(
        "sequence_id", n_tokens, F.rpad(ids, padded_bytes, padding).alias("ids")
    )


class OpenWindows:
    """A segment tree of partially filled windows, with leaves indexed by remaining capacity.

    Each node counts the windows in its subtree, so finding the best fit takes O(log capacity) time.
    """

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.below = [0] * (2 * self.leaves)
        self.windows: dict[int, list[int]] = {}

    def add(self, window: int, remaining: int) -> None:
        self.windows.setdefault(remaining, []).append(window)
        self._count(remaining, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for `length` and return it with its remaining capacity, or None if none fits."""
        node = self.leaves + length
        while not self.below[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.below[2 * node] else 2 * node + 1
        remaining = node - self.leaves
        self._count(remaining, -1)
        return self.windows[remaining].pop(), remaining

    def _count(self, remaining: int, delta: int) -> None:
        node = self.leaves + remaining
        while node:
            self.below[node] += delta
            node >>= 1


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's zero-based window index and its offset within that window."""
    assignments = np.zeros((2, len(lengths)), np.int64)
    open_windows = OpenWindows(capacity)
    num_windows = 0
    longest_first = np.argsort(-lengths, kind="stable")
    for chunk_idx, length in zip(
        longest_first.tolist(), lengths[longest_first].tolist()
    ):
        window, remaining = open_windows.take_tightest(length) or (
            num_windows,
            capacity,
        )
        num_windows += window == num_windows
        assignments[:, chunk_idx] = window, capacity - remaining
        if remaining > length:
            open_windows.add(window, remaining - length)
    return assignments[0], assignments[1]


def _pack_batch(
    doc_ids: pa.Array,
    ids: np.ndarray,
    doc_lengths: np.ndarray,
    window: int,
    first_sequence_id: int,
) -> pa.RecordBatch:
    chunk_counts = -(-doc_lengths // window)
    row_idx = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    starts = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * window
    lengths = np.minimum(doc_lengths[row_idx] - starts, window)
    window_idx, window_offsets = best_fit_decreasing(lengths, window)
    numeric_columns = dict(
        zip(
            _PIECE_NUMERIC_COLUMNS,
            [
                starts,
                lengths,
                doc_lengths[row_idx],
                first_sequence_id + window_idx,
                window_offsets,
            ],
        )
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_idx),
            **numeric_columns,
            "ids": to_binary_array(ids, offsets(lengths)),
        }
    )


def _rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about `target_bytes` bytes, regardless of the input batch boundaries."""
    remainder: list[pa.RecordBatch] = []
    for batch in batches:
        *full_batches, last_batch = iter_shards(
            [pa.concat_batches([*remainder, batch])], target_bytes
        )
        yield from full_batches
        remainder = [last_batch]
    yield from remainder


class _Encoder:
    """Tokenises texts, caching the token ids of each distinct word if the tokenizer discards whitespace."""

    def __init__(self, tokenizer_json: str, known: list[pa.RecordBatch]) -> None:
        # Disable tokenizer parallelism because each Spark task has a single core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = (
            self._tokenise([_SPACING_PROBE], 1).values
            == self._tokenise(_SPACING_PROBE.split(), 1).values
        )
        self.known = known

    def encode(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self.by_word:
            encoded = self._tokenise(strings.to_pylist(), 1)
            return encoded.values.to_numpy(), encoded.offsets.to_numpy().astype(
                np.int64
            )
        words = split_words(strings, _CASED_ALPHABET)
        encoded = self._look_up(words.vocabulary).take(words.ids)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[
            words.bounds
        ].astype(np.int64)

    def _look_up(self, vocabulary: pa.Array) -> pa.Array:
        if sum(map(len, self.known)) > _MAX_CACHED_WORDS:
            self.known.clear()
        cache = pa.Table.from_batches(self.known, _WORD_CACHE_SCHEMA)
        vocab_idx = pc.index_in(cache["word"], vocabulary)
        cache_hits = vocab_idx.drop_null().to_numpy()
        cache_misses = np.setdiff1d(
            np.arange(len(vocabulary)), cache_hits, assume_unique=True
        )
        new_words = vocabulary.take(cache_misses)
        new_ids = self._tokenise(new_words.to_numpy(zero_copy_only=False).tolist(), 256)
        self.known.append(pa.record_batch([new_words, new_ids], _WORD_CACHE_SCHEMA))
        encoded = pa.concat_arrays(
            [*cache["ids"].filter(vocab_idx.is_valid()).chunks, new_ids]
        )
        return encoded.take(np.argsort(np.concatenate([cache_hits, cache_misses])))

    def _tokenise(self, strings: list[str], batch_size: int) -> pa.Array:
        encode = self.tokenizer.encode_batch_fast
        ids = [
            encoding.ids
            for batch in batched(strings, batch_size)
            for encoding in encode(batch, add_special_tokens=False)
        ]
        return pa.array(ids, _WORD_CACHE_SCHEMA.field("ids").type)
