import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from modelyard.llm import jobs
from modelyard.llm.decontamination import benchmark_overlap, decontaminate
from modelyard.llm.suffix_array import NO_MATCH, SuffixArray
from modelyard.runtime.frames import create_literal_table
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, lowercase_ascii, prose
from tests.support import assert_rows_equal, connect_duckdb, collect_tuples

BENCHMARK_ITEMS = [
    (10, prose("ten", 30)),
    (9, prose("ten", 30)[:150] + " and more"),
    (9, "Short, item!"),
    (3, "again " * 20),
    (None, prose("unnamed", 14)),
    (4, None),
    (5, "?!"),
    (6, "a b a b a b b a"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_literal_table(spark, items, "item_id long, text string")


def words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text)))


def brute_force_contamination(rows, items) -> list[tuple]:
    ngram_index = {}
    for item_id, tokens in (
        (item_id, words(text)) for item_id, text in items if words(text)
    ):
        for start in range(max(len(tokens) - 12, 1)):
            ngram_index.setdefault(tokens[start : start + 13], set()).add(item_id)
    results, sizes = [], set(map(len, ngram_index))
    for doc_id, tokens in ((doc_id, words(text)) for doc_id, text in rows):
        ngrams = [
            (start, tokens[start : start + size])
            for size in sizes
            for start in range(len(tokens) - size + 1)
        ]
        matched_positions = {
            start + offset
            for start, ngram in ngrams
            if ngram in ngram_index
            for offset in range(len(ngram))
        }
        item_ids = sorted(
            {
                str(item_id)
                for _, ngram in ngrams
                for item_id in ngram_index.get(ngram, ())
                if item_id is not None
            }
        )
        results.append(
            (
                doc_id,
                len(tokens),
                len(matched_positions),
                item_ids,
                bool(matched_positions) and 20 * len(matched_positions) >= len(tokens),
            )
        )
    return results


@given(
    st.lists(st.integers(0, 2), max_size=150),
    st.lists(st.integers(NO_MATCH, 2), max_size=12),
)
def test_suffix_array_finds_every_occurrence_of_every_pattern_suffix(symbols, pattern):
    symbols, pattern = [*symbols, 2**20], [*pattern, NO_MATCH]
    index = SuffixArray.build(np.array(symbols))
    assert index.order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    actual = {
        (start, length, pos)
        for length, *columns in index.search(np.array(pattern))
        for start, low, high in zip(*columns)
        for pos in index.order[low:high]
    }
    spans = [
        (start, length)
        for start in range(len(pattern))
        for length in range(1, len(pattern) - start)
    ]
    candidates = [
        (start, length, pos) for start, length in spans for pos in range(len(symbols))
    ]
    assert actual == {
        (start, n, pos)
        for start, n, pos in candidates
        if symbols[pos : pos + n] == pattern[start : start + n]
    }


@pytest.mark.parametrize("block_bytes", [1 << 20, 600])
def test_overlap_matches_brute_force_with_single_and_multiple_blocks(
    spark, block_bytes
):
    rng = random.Random(0)
    item_words = prose("ten", 30).split()
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (size, f"{prose(size, 247)} {', '.join(item_words[3 : 3 + size]).upper()}")
            for size in (12, 13, 27)
        ),
        (1, f"{prose(1, 248)} {' '.join(item_words[:13])}"),
        (2, " ".join(item_words[:7])),
        (3, " ".join(item_words[7:]) + " short\nITEM"),
        *((100 + i, " ".join(rng.choices("ab", k=60))) for i in range(30)),
    ]
    actual = benchmark_overlap(
        corpus(spark, rows, 2), benchmark(spark), block_bytes=block_bytes
    )
    assert_rows_equal(
        actual.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        brute_force_contamination(rows, BENCHMARK_ITEMS),
    )


def test_overlap_reports_spans_and_longest_match(spark):
    item_words = prose("ten", 30).split()
    rows = [
        (1, " ".join(["x", "short", "item", "y", *item_words[8:28], "z"])),
        (2, " ".join(item_words[25:29])),
        (3, "nothing"),
    ]
    actual = benchmark_overlap(corpus(spark, rows), benchmark(spark)).select(
        "doc_id", "spans", "longest"
    )
    assert_rows_equal(
        actual,
        [
            (1, [(1, 3), (4, 24)], (20, 4, "10", 8)),
            (2, [], (4, 0, "10", 25)),
            (3, [], None),
        ],
    )


def test_decontaminate_returns_clean_rows_unchanged(spark):
    docs_df = corpus(spark, EDGE_CASE_ROWS)
    rows = collect_tuples(docs_df)
    overlaps = brute_force_contamination([row[:2] for row in rows], BENCHMARK_ITEMS)
    assert_rows_equal(
        decontaminate(docs_df, benchmark(spark)),
        [row for row, overlap in zip(rows, overlaps) if not overlap[-1]],
    )


def test_empty_tables(spark):
    assert decontaminate(
        corpus(spark, EDGE_CASE_ROWS), benchmark(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
    assert benchmark_overlap(corpus(spark, []), benchmark(spark)).count() == 0


def test_job_matches_brute_force(spark, small_dir):
    rows = (
        connect_duckdb(small_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    expected = [
        (
            *counts,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for *counts, item_ids, contaminated in brute_force_contamination(
            rows, connect_duckdb(small_dir).sql("FROM benchmark").fetchall()
        )
    ]
    actual = jobs.benchmark_contamination(spark, small_dir)
    assert_rows_equal(actual.select(actual.columns[:6]), expected)
