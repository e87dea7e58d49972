"""Tests for feature jobs with no SQL equivalent, checked against NumPy or their error bounds."""

import struct
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.errors import IllegalArgumentException, SparkRuntimeException

from modelyard.functions.vectors import dense_vector
from modelyard.jobs import numeric_features, text_features
from modelyard.jobs.datasets import MEASURES, load_collision_vectors
from modelyard.jobs.datasets_sql import (
    COMPLETE_SEGMENTS,
    REVIEW_TOKENS,
    VALID_URL_LINES,
    WORD_COUNTS,
    trains,
)
from modelyard.operators.fitting import fit_and_apply
from tests.support import (
    assert_approx_quantile,
    query_duckdb,
    to_indexed_pandas,
    to_matrix,
)


def murmur3(data: bytes, seed: int) -> int:
    """Compute the standard 32-bit x86 MurmurHash3 of `data`."""

    def rotate_left(value, bits):
        value %= 2**32
        return (value << bits | value >> 32 - bits) % 2**32

    def scramble(block):
        return rotate_left(block * 0xCC9E2D51, 15) * 0x1B873593 % 2**32

    aligned_length = len(data) // 4 * 4
    state = seed
    for (block,) in struct.iter_unpack("<I", data[:aligned_length]):
        state = (rotate_left(state ^ scramble(block), 13) * 5 + 0xE6546B64) % 2**32
    state ^= scramble(int.from_bytes(data[aligned_length:], "little")) ^ len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % 2**32
    return state


def test_median_imputation_fills_only_missing_values(spark, data_dir):
    sql = f"SELECT *, if(isfinite(jet4_pt), jet4_pt, NULL) AS pt, {trains('collision_id')} AS trains FROM collisions"
    source = query_duckdb(data_dir, sql, "collision_id")
    actual = to_indexed_pandas(
        numeric_features.impute_median(spark, data_dir), "collision_id"
    )
    (median,) = actual.filled[source.pt.isna()].unique()
    assert actual.observed.equals(source.pt)
    assert actual.filled.equals(source.pt.fillna(median))
    assert_approx_quantile(source.pt[source.trains].dropna(), median, 0.5, 0.001)


def test_quantile_buckets_start_at_the_deciles(spark, small_dir):
    actual = numeric_features.bucketize_quantiles(spark, small_dir).toPandas()
    assert actual.sort_values("m_bb").bucket.is_monotonic_increasing
    assert actual.groupby("m_bb").bucket.nunique().max() == 1
    edges = actual.groupby("bucket").m_bb.min()
    for bucket in range(1, 10):
        assert_approx_quantile(actual.m_bb, edges[bucket], bucket / 10, 0.001)


def test_quantile_buckets_merge_duplicate_edges(spark, odd_dir):
    buckets = set(
        numeric_features.bucketize_quantiles(spark, odd_dir).toPandas().bucket
    )
    assert buckets == set(range(len(buckets))) and len(buckets) < 10


@pytest.mark.parametrize("edges", [(1, 1, 5), (5, 1)])
def test_bucket_edges_must_be_strictly_increasing(spark, odd_dir, edges):
    with pytest.raises(IllegalArgumentException, match="splits"):
        numeric_features.bucketize(spark, odd_dir, edges)


def test_index_and_slice_marks_categorical_features_and_rejects_wrong_vector_size(
    spark, odd_dir
):
    stages = numeric_features.build_index_and_slice_stages(["lepton_pt", "jet1_btag"])
    model, sliced_df = fit_and_apply(
        stages, load_collision_vectors(spark, odd_dir, MEASURES)
    )
    assert [
        attr["idx"]
        for attr in sliced_df.schema["chosen"].metadata["ml_attr"]["attrs"]["nominal"]
    ] == [1]
    with pytest.raises(SparkRuntimeException, match="Expecting a vector of size 28"):
        model.transform(
            spark.range(1).select(dense_vector(["id"]).alias("features"))
        ).collect()


def test_principal_components_match_numpy(spark, data_dir):
    samples = to_matrix(
        query_duckdb(data_dir, f"FROM {COMPLETE_SEGMENTS}", "segment_id").samples
    )
    components = np.linalg.eigh(np.cov(samples.T))[1][:, :-6:-1]
    components *= np.sign(components[np.abs(components).argmax(axis=0), range(5)])
    actual = to_indexed_pandas(
        numeric_features.project_features(spark, data_dir), "segment_id"
    )
    np.testing.assert_allclose(actual, samples @ components, atol=1e-7)


def test_projection_signatures_use_unit_vectors_and_are_deterministic_per_seed(
    spark, small_dir
):
    def compute_signatures(seed):
        return to_matrix(
            to_indexed_pandas(
                numeric_features.projection_signatures(spark, small_dir, seed),
                "segment_id",
            ).signature
        )

    samples = to_matrix(
        query_duckdb(small_dir, f"FROM {COMPLETE_SEGMENTS}", "segment_id").samples
    )
    actual = compute_signatures(1)
    directions, *_ = np.linalg.lstsq(samples, 10 * actual + 5)
    assert directions.shape == (178, 16)
    np.testing.assert_allclose(np.linalg.norm(directions, axis=0), 1, atol=0.1)
    assert not actual[~samples.any(axis=1)].any()
    assert (actual == compute_signatures(1)).all() and (
        actual != compute_signatures(2)
    ).any()


def test_selected_features_are_written_in_index_order(spark, odd_dir, tmp_path):
    selected_indices = sorted(
        numeric_features.select_features(spark, odd_dir, tmp_path)
        .toPandas()
        .feature_index
        - 1
    )
    output_rows = spark.read.parquet(f"{tmp_path}/selected").collect()
    actual = {row.line_id: list(row.selected.toArray()) for row in output_rows}
    lines = query_duckdb(odd_dir, f"FROM {VALID_URL_LINES}", "line_id")
    features = {
        line.Index: dict(zip(line.slots, line.slot_values))
        for line in lines.itertuples()
    }
    assert actual == {
        line_id: [values.get(index, 0) for index in selected_indices]
        for line_id, values in features.items()
    }


def test_hashed_counts_use_standard_murmur3(spark, odd_dir):
    assert murmur3(b"Hello, world!", 1234) == 0xFAF6CDB3
    expected = {
        review_id: sorted(
            Counter(murmur3(token.encode(), 42) % 2**18 for token in tokens).items()
        )
        for review_id, tokens in query_duckdb(
            odd_dir, f"FROM {REVIEW_TOKENS}", "review_id"
        ).tokens.items()
    }
    actual = text_features.hash_features(spark, odd_dir).collect()
    assert {
        row.review_id: list(zip(row.slots, row.slot_counts)) for row in actual
    } == expected


def test_related_words_have_higher_cosine_similarity(spark, small_dir):
    words = to_indexed_pandas(text_features.word_vectors(spark, small_dir), "word")
    unit_vectors = words.embedding.map(lambda vector: vector / np.linalg.norm(vector))
    triples = [
        ("great", "excellent", "doctor"),
        ("weeks", "months", "nausea"),
        ("nurse", "doctor", "weeks"),
    ]
    for word, related, unrelated in triples:
        assert (
            unit_vectors[word] @ unit_vectors[related]
            > unit_vectors[word] @ unit_vectors[unrelated]
        )


def test_word_vectors_cover_frequent_words_and_are_averaged_per_review(
    spark, odd_dir, tmp_path
):
    words = to_indexed_pandas(
        text_features.word_vectors(spark, odd_dir, tmp_path), "word"
    )
    tokens_by_review = query_duckdb(
        odd_dir, f"FROM {REVIEW_TOKENS}", "review_id"
    ).tokens
    token_counts = Counter(token for tokens in tokens_by_review for token in tokens)
    assert words.occurrences.to_dict() == {
        word: count for word, count in token_counts.items() if count >= 5
    }

    embeddings = words.embedding.to_dict()
    review_vectors = dict(spark.read.parquet(f"{tmp_path}/reviews").collect())
    assert review_vectors.keys() == set(tokens_by_review.index)
    for review_id, tokens in tokens_by_review.items():
        token_vectors = [
            embeddings[token] for token in tokens if token in embeddings
        ] or [np.zeros(100)]
        np.testing.assert_allclose(
            review_vectors[review_id].toArray(),
            np.mean(token_vectors, axis=0),
            atol=1e-9,
        )


def test_minhash_agreement_estimates_jaccard_similarity(spark, data_dir):
    word_sets = (
        query_duckdb(data_dir, f"FROM {WORD_COUNTS}", "abstract_id")
        .word_id.groupby("abstract_id")
        .agg(frozenset)
    )
    actual = to_indexed_pandas(
        text_features.minhash_signatures(spark, data_dir), "abstract_id"
    )
    signatures = to_matrix(actual.signature)
    assert actual.set_size.to_dict() == word_sets.map(len).to_dict()
    assert signatures.shape[1] == 64
    errors = [
        abs((signature_a == signature_b).mean() - len(a & b) / len(a | b))
        for (a, signature_a), (b, signature_b) in combinations(
            zip(word_sets, signatures), 2
        )
    ]
    assert np.quantile(errors, 0.99) <= 0.25 and np.mean(errors) < 0.04
    rerun = to_indexed_pandas(
        text_features.minhash_signatures(spark, data_dir), "abstract_id"
    )
    assert (signatures == to_matrix(rerun.signature)).all()
