"""Compute word shingle sets and count the shingles that are unique to each document."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from modelyard.llm.corpus import DOC_KEY, total_text_bytes
from modelyard.llm.shards import (
    as_bytes,
    to_binary_array,
    offsets,
    concat_ranges,
    run_start_mask,
    runs,
    iter_shards,
    split_words,
    singleton_mask,
)

SHINGLE_BITS = 57

_BUCKET_TEXT_BYTES = 16 << 20
_MULTIPLE_OWNERS = 0xFFFF
# An odd 64-bit multiplier for polynomial hashing.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

_MEMBER_TYPE = pa.struct({**dict.fromkeys(DOC_KEY, pa.int64()), "size": pa.int64()})
# Each row holds a shard's postings for one bucket as packed arrays. One row per shard also lists the shard's documents.
_POSTING_FIELDS = {"marks": pa.binary(), "owners": pa.binary()}
_POSTING_BATCH_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "shard": pa.int64(),
        **_POSTING_FIELDS,
        "members": pa.list_(_MEMBER_TYPE),
    }
)


def compute_shingle_sets(
    strings: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted `SHINGLE_BITS`-bit hashes, and the row index of each shingle."""
    words = split_words(strings)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(words.vocabulary)), np.uint64
    )
    # Zero-pad each text to complete the single shingle of a text with fewer than `width` words.
    starts = offsets(words.counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = word_hashes[words.ids]
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= _HASH_BASE

    shingle_counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    shingles = (
        hashes[concat_ranges(starts[:-1], shingle_counts)] >> 64 - SHINGLE_BITS
    ).view(np.int64)
    for start, end in pairwise(offsets(shingle_counts).tolist()):
        shingles[start:end].sort()
    rows = np.repeat(np.arange(len(shingle_counts)), shingle_counts)
    distinct_mask = run_start_mask(shingles) | run_start_mask(rows)
    return shingles[distinct_mask], rows[distinct_mask]


def compute_shingle_stats(rows: DataFrame, width: int) -> DataFrame:
    """Compute each document's shingle set `size` and a lower bound on the number of shingles unique to it (`own`).

    `rows` must have the `DOC_KEY` and `text` columns. Each distinct shingle in a shard is shuffled to a hash bucket as
    six bytes, so even a very common shingle costs at most one posting per shard. Each bucket then emits the owners of
    shingles it received only once. Truncated hash collisions can make a unique shingle look shared, never the reverse.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = 1 + total_text_bytes(rows) // _BUCKET_TEXT_BYTES
    num_buckets = max(
        num_buckets,
        min(num_partitions, rows.sparkSession.sparkContext.defaultParallelism),
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_shards(batches):
            yield _build_posting_batch(shard, width, num_buckets)

    schema = from_arrow_schema(_POSTING_BATCH_SCHEMA)
    postings = rows.mapInArrow(emit_postings, schema).repartitionById(
        min(num_partitions, num_buckets), "bucket"
    )
    owners = (
        postings.sortWithinPartitions("bucket")
        .mapInArrow(_find_unique_shingle_owners, schema)
        .repartition("shard")
    )
    return owners.sortWithinPartitions("shard").mapInArrow(
        _count_unique_shingles, "id_hash long, text_hash long, size long, own long"
    )


def _build_posting_batch(
    shard: pa.RecordBatch, width: int, num_buckets: int
) -> pa.RecordBatch:
    shingles, rows = compute_shingle_sets(shard["text"], width)
    postings = np.sort((shingles >> SHINGLE_BITS - 47) << 16 | rows)
    fingerprints = postings >> 16
    distinct_mask = run_start_mask(fingerprints)
    owners = np.where(
        singleton_mask(fingerprints), postings & 0xFFFF, _MULTIPLE_OWNERS
    )[distinct_mask].astype(np.uint16)
    fingerprints = fingerprints[distinct_mask]
    bucket_ids = fingerprints // -(-(1 << 47) // num_buckets)

    # Derive the id from the document keys so counts cannot be misattributed if a retried task shards differently.
    shard_id = (
        xxhash.xxh3_64_intdigest(
            b"".join(shard[column].to_numpy().tobytes() for column in DOC_KEY)
        )
        >> 1
    )
    # The bucket count grows with the corpus. Skipping empty buckets keeps per-shard work independent of corpus size.
    target_buckets = np.union1d(
        bucket_ids[run_start_mask(bucket_ids)], shard_id % num_buckets
    )
    bounds = np.append(np.searchsorted(bucket_ids, target_buckets), len(bucket_ids))
    set_sizes = pa.array(np.bincount(rows, minlength=len(shard)))
    members = pa.StructArray.from_arrays(
        [*(shard[column] for column in DOC_KEY), set_sizes], fields=list(_MEMBER_TYPE)
    )
    member_lists = pa.ListArray.from_arrays(
        np.append(0, target_buckets >= shard_id % num_buckets) * len(shard), members
    )
    packed = [
        to_binary_array(fingerprints.astype(np.uint32), bounds),
        to_binary_array(owners, bounds),
    ]
    return pa.record_batch(
        [target_buckets, np.full(len(target_buckets), shard_id), *packed, member_lists],
        _POSTING_BATCH_SCHEMA,
    )


def _find_unique_shingle_owners(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for _, bucket_batches in runs(batches, "bucket"):
        postings = pa.concat_batches(list(bucket_batches))
        fingerprints = np.frombuffer(b"".join(as_bytes(postings["marks"])), np.uint32)
        owners = np.frombuffer(b"".join(as_bytes(postings["owners"])), np.uint16)
        sort_keys = fingerprints.astype(np.uint64) << 32 | np.arange(
            len(fingerprints), dtype=np.uint32
        )
        sort_keys.sort()
        is_unique = np.zeros(len(fingerprints), bool)
        is_unique[sort_keys[singleton_mask(sort_keys >> 32)].astype(np.uint32)] = True
        unique_idx = np.flatnonzero(is_unique & (owners != _MULTIPLE_OWNERS))
        bounds = np.searchsorted(
            unique_idx,
            offsets(pc.binary_length(postings["owners"]).to_numpy() // owners.itemsize),
        )
        packed = [
            pa.nulls(len(postings), pa.binary()),
            to_binary_array(owners[unique_idx], bounds),
        ]
        yield pa.record_batch(
            [postings["bucket"], postings["shard"], *packed, postings["members"]],
            _POSTING_BATCH_SCHEMA.names,
        )


def _count_unique_shingles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for _, shard_batches in runs(batches, "shard"):
        unique_counts = np.zeros(_MULTIPLE_OWNERS, np.int64)
        members = None
        for batch in shard_batches:
            unique_counts += np.bincount(
                np.frombuffer(b"".join(as_bytes(batch["owners"])), np.uint16),
                minlength=len(unique_counts),
            )
            if len(
                member_lists := batch["members"].filter(
                    pc.greater(batch["members"].value_lengths(), 0)
                )
            ):
                members = pa.RecordBatch.from_struct_array(member_lists[0].values)
        if members is not None:
            yield members.append_column("own", pa.array(unique_counts[: len(members)]))
