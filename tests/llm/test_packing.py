import os
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from modelyard.llm import jobs
from modelyard.llm.packing import (
    TOKEN_DTYPE,
    best_fit_decreasing,
    pack,
    assemble_sequences,
)
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, prose
from tests.support import assert_rows_equal, connect_duckdb, collect_tuples


def get_tokenizer_path(name: str = jobs.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compute_expected_chunks(rows, tokenizer_path: str, window: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    chunks = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            TOKEN_DTYPE,
        )
        chunks += [
            (doc_id, start, len(ids), ids[start : start + window].tobytes())
            for start in range(0, len(ids), window)
        ]
    return chunks


def assert_contiguous(chunks, window: int) -> None:
    sorted_chunks = chunks.sort_values(["sequence_id", "offset"])
    end_offsets = sorted_chunks.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets - sorted_chunks.length == sorted_chunks.offset
    ).all() and end_offsets.max() <= window


@given(
    st.integers(1, 70).flatmap(
        lambda size: st.tuples(st.just(size), st.lists(st.integers(1, size)))
    )
)
def test_segment_tree_matches_linear_search(case):
    capacity, lengths = case
    free_space = []
    for length in sorted(lengths, reverse=True):
        if candidates := [space for space in free_space if space >= length]:
            free_space[free_space.index(min(candidates))] -= length
        else:
            free_space.append(capacity - length)
    bin_ids, _ = best_fit_decreasing(np.array(lengths, int), capacity)
    assert sorted(capacity - np.bincount(bin_ids, lengths)) == sorted(free_space)


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_every_token_is_in_exactly_one_chunk(spark, name):
    rows = [
        *EDGE_CASE_ROWS,
        *((seed, prose(seed, seed)) for seed in range(60)),
        *[(77, prose("hot", 30))] * 200,
    ]
    chunks = pack(
        corpus(spark, rows),
        get_tokenizer_path(name),
        end_id=1,
        window=64,
        pool_bytes=20_000,
    ).toArrow()
    actual = zip(
        *(
            chunks[column].to_pylist()
            for column in ("doc_id", "start", "doc_tokens", "ids")
        )
    )
    assert Counter(actual) == Counter(
        compute_expected_chunks(rows, get_tokenizer_path(name), 64)
    )
    assert_contiguous(chunks.to_pandas(), 64)


def test_result_is_independent_of_partitioning(spark):
    rows = [(seed, prose(seed, seed % 7)) for seed in range(200)]
    first, second = (
        pack(corpus(spark, rows, num_partitions), get_tokenizer_path(), 1, 32, 5000)
        for num_partitions in (1, 5)
    )
    assert_rows_equal(first, collect_tuples(second))
    assert pack(corpus(spark, []), get_tokenizer_path(), 1).count() == 0


@pytest.mark.parametrize(
    "text, ids", [("a", [320, 320, 1, 320, 1, 0, 0, 0]), (None, [320, 320, 1, 1])]
)
def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark, text, ids):
    chunks = pack(
        corpus(spark, enumerate(["a a", text])), get_tokenizer_path(), 1, window=8
    )
    (row,) = assemble_sequences(chunks, pad_id=0, window=8).collect()
    assert np.frombuffer(row.ids, TOKEN_DTYPE).tolist() == ids


def test_job_packs_sequences_with_high_utilization(spark, small_dir):
    chunks = jobs.packed_pieces(spark, small_dir).toArrow().to_pandas()
    rows = (
        connect_duckdb(small_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    expected = [
        (*chunk[:3], zlib.crc32(chunk[3]))
        for chunk in compute_expected_chunks(rows, get_tokenizer_path(), 2048)
    ]
    assert sorted(
        zip(chunks.doc_id, chunks.start, chunks.doc_tokens, chunks.ids_crc32)
    ) == sorted(expected)
    assert_contiguous(chunks, 2048)
    assert chunks.length.sum() > 0.99 * 2048 * chunks.sequence_id.nunique()
