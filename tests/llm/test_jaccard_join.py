import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from modelyard.llm import jaccard_join, jobs
from modelyard.llm.components import connected_components
from modelyard.llm.jaccard_join import drop_near_duplicates, find_similar_groups
from modelyard.llm.shingles import _build_posting_batch
from modelyard.runtime.frames import create_literal_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    apply_word_edits,
    lowercase_ascii,
    prose,
    split_on_whitespace,
)
from tests.support import assert_rows_equal, connect_duckdb, collect_tuples


def shingles(text: str | None, width: int) -> set[str]:
    words = split_on_whitespace(lowercase_ascii(text))
    return {
        " ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_jaccard_join(rows, width: int, similarity: str) -> list[tuple]:
    shingle_sets, (numerator, denominator) = [
        shingles(text, width) for _, text in rows
    ], Fraction(similarity).as_integer_ratio()
    groups = [{i} for i in range(len(rows))]
    link_counts = Counter()
    for (left, left_set), (right, right_set) in combinations(
        enumerate(shingle_sets), 2
    ):
        if (
            0
            < numerator * max(len(left_set), len(right_set))
            <= denominator * min(len(left_set), len(right_set))
        ):
            overlap = len(left_set & right_set)
            if denominator * overlap >= numerator * (
                len(left_set) + len(right_set) - overlap
            ):
                link_counts.update([left, right])
                merged = groups[left] | groups[right]
                for member in merged:
                    groups[member] = merged
    component_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return [
        (doc_id, len(shingle_sets[i]), component_ids[i], link_counts[i])
        for i, (doc_id, _) in enumerate(rows)
    ]


def make_near_duplicate_rows() -> list[tuple]:
    """Generate near duplicates above and below the threshold, a long edit chain, exact duplicates and small-vocabulary texts."""
    rng = random.Random(0)
    originals = [prose(group, 20 + 30 * group) for group in range(5)]
    texts = [
        apply_word_edits(original, seed, rng.randrange(5))
        for original in originals
        for seed in range(40)
    ]
    texts.append(prose("chain", 120))
    for step in range(40):
        texts.append(apply_word_edits(texts[-1], step, 1))
    texts += [" ".join(rng.choices("abc", k=rng.randrange(1, 60))) for _ in range(120)]
    texts += [prose("hot", 50)] * 150 + [prose("unnamed", 40)]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def test_groups_match_brute_force(spark, tiny_broadcasts):
    actual = find_similar_groups(
        corpus(spark, make_near_duplicate_rows()), 3, 0.9, block_shingles=500
    )
    assert_rows_equal(
        actual,
        [
            row[:3]
            for row in brute_force_jaccard_join(make_near_duplicate_rows(), 3, "0.9")
        ],
    )


@pytest.mark.parametrize("width, similarity", [(5, "0.8"), (2, "0.5")])
def test_every_link_is_counted_once(spark, width, similarity):
    docs = corpus(spark, make_near_duplicate_rows())
    actual = find_similar_groups(
        docs, width, float(similarity), count_links=True, block_shingles=900
    )
    assert_rows_equal(
        actual, brute_force_jaccard_join(make_near_duplicate_rows(), width, similarity)
    )


def test_large_near_duplicate_group_needs_one_comparison_per_document(
    spark, monkeypatch
):
    original = prose("original", 200)
    rows = [
        (0, original),
        *((doc_id, f"{original} ending{doc_id}") for doc_id in range(1, 2000)),
    ]
    row_counts = {}
    original_settle = jaccard_join.settle

    def record_row_count(df, label):
        materialized_df = original_settle(df, label)
        row_counts[label] = materialized_df.count()
        return materialized_df

    monkeypatch.setattr(jaccard_join, "settle", record_row_count)
    assert_rows_equal(
        find_similar_groups(corpus(spark, rows)).groupBy("component_id").count(),
        [(0, 2000)],
    )
    assert row_counts["visits"] == 0


def test_drop_near_duplicates_keeps_first_document_per_group(spark):
    docs = corpus(
        spark,
        [
            *EDGE_CASE_ROWS,
            (2, prose("unnamed", 40) + " more"),
            (1, prose("unnamed", 40).upper()),
        ],
    )
    dropped = {
        (9004, "oNE\n"),
        (None, prose("unnamed", 40)),
        (2, prose("unnamed", 40) + " more"),
    }
    assert_rows_equal(
        drop_near_duplicates(docs),
        {row for row in collect_tuples(docs) if row[:2] not in dropped},
    )


@pytest.mark.parametrize("buckets", [1, 7, 2**31 - 1])
@pytest.mark.parametrize("text", ["", prose("posted", 50)], ids=["empty", "prose"])
def test_posting_batch_emits_each_shingle_and_document_once_for_any_bucket_count(
    text, buckets
):
    shard = pa.record_batch(
        {"id_hash": [1, 2], "text_hash": [3, 3], "text": [text, text]}
    )
    postings = _build_posting_batch(shard, 3, buckets).to_pylist()
    assert all(
        0 <= posting["bucket"] < buckets and (posting["marks"] or posting["members"])
        for posting in postings
    )
    assert sum(len(posting["marks"]) for posting in postings) == 4 * len(
        shingles(text, 3)
    )
    assert [
        member["id_hash"] for posting in postings for member in posting["members"]
    ] == [1, 2]


def test_connected_components_of_long_chains_and_stars(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (800, 800),
        (999, 500),
    ]
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 500) for node in [*range(501, 700), 999]
    ]
    assert_rows_equal(
        connected_components(create_literal_table(spark, edges, "a long, b long")),
        expected,
    )


def test_job_matches_brute_force(spark, small_dir):
    rows = (
        connect_duckdb(small_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    assert_rows_equal(
        jobs.near_duplicate_groups(spark, small_dir),
        [row[:3] for row in brute_force_jaccard_join(rows, 3, "0.9")],
    )
