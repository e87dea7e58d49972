"""Tests for clustering, topic modelling and association rules, using brute-force references or quality metrics."""

from collections import defaultdict

import numpy as np

from modelyard.jobs import unsupervised
from modelyard.jobs.datasets import MASSES
from modelyard.jobs.datasets_sql import WORD_COUNTS, all_finite
from tests.support import assert_rows_equal, query_duckdb, to_indexed_pandas, to_matrix


def masses(data_dir, columns=MASSES):
    return query_duckdb(
        data_dir, f"FROM collisions WHERE {all_finite(*columns)}", "collision_id"
    )[columns]


def total_sum_of_squares(points):
    return ((points - points.mean()) ** 2).sum().sum()


def test_kmeans_finds_eight_compact_clusters(spark, small_dir):
    points = masses(small_dir)
    actual = to_indexed_pandas(unsupervised.kmeans(spark, small_dir), "collision_id")
    assert actual.index.equals(points.index)
    centroids = points.groupby(actual.cluster).mean()
    assert list(centroids.index) == list(range(8))
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == actual.cluster).mean() >= 0.95
    assert (
        distances.min(axis=1).sum()
        <= actual.squared_distance.sum() * (1 + 1e-9)
        < 0.42 * total_sum_of_squares(points)
    )


def test_kmeans_assigns_identical_vectors_to_same_cluster(spark, odd_dir):
    actual = to_indexed_pandas(
        unsupervised.kmeans(spark, odd_dir), "collision_id"
    ).join(masses(odd_dir), how="outer")
    assert (actual.groupby(MASSES, dropna=False).nunique() == 1).all().all()


def test_bisecting_clusters_report_correct_sizes_and_centroid_distances(
    spark, data_dir
):
    points = masses(data_dir)
    actual = to_indexed_pandas(
        unsupervised.bisecting_clusters(spark, data_dir), "collision_id"
    )
    assert actual.index.equals(points.index)
    assert set(actual.cluster) == set(range(8))
    assert (
        actual.cluster_size == actual.groupby("cluster").cluster.transform("size")
    ).all()
    expected = ((points - points.groupby(actual.cluster).transform("mean")) ** 2).sum(
        axis=1
    )
    np.testing.assert_allclose(actual.squared_distance, expected, atol=1e-10)
    assert actual.squared_distance.sum() < 0.46 * total_sum_of_squares(points)


def test_mixture_fits_better_than_single_gaussian(spark, small_dir):
    points = masses(small_dir, ["m_bb", "m_wbb", "m_wwbb"])
    actual = to_indexed_pandas(
        unsupervised.gaussian_mixture(spark, small_dir), "collision_id"
    )
    baseline_log_density = -0.5 * (
        3 * np.log(2 * np.pi) + np.linalg.slogdet(points.cov(ddof=0))[1] + 3
    )
    assert actual.index.equals(points.index)
    assert set(actual.component) == {0, 1, 2}
    assert 0.3 < actual.log_density.mean() - baseline_log_density < 1.5


def test_mixture_stays_finite_with_many_duplicate_points(spark, odd_dir):
    actual = to_indexed_pandas(
        unsupervised.gaussian_mixture(spark, odd_dir), "collision_id"
    )
    assert actual.probability.between(1 / 3, 1).all()
    assert np.isfinite(actual.log_density).all()


def test_topic_mixtures_are_probability_distributions(spark, odd_dir):
    actual = to_indexed_pandas(unsupervised.topic_model(spark, odd_dir), "abstract_id")
    counts = query_duckdb(odd_dir, f"FROM {WORD_COUNTS}", "abstract_id")
    distributions = to_matrix(actual.topic_mix)
    assert actual.tokens.to_dict() == counts.uses.groupby("abstract_id").sum().to_dict()
    assert distributions.shape[1] == 10 and distributions.min() >= 0
    np.testing.assert_allclose(distributions.sum(axis=1), 1)
    assert (actual.top_topic == distributions.argmax(axis=1)).all()


def test_topics_and_words_have_high_mutual_information(spark, large_dir):
    actual = to_indexed_pandas(
        unsupervised.topic_model(spark, large_dir), "abstract_id"
    )
    counts = query_duckdb(large_dir, f"FROM {WORD_COUNTS}", "abstract_id").join(
        actual.top_topic
    )
    top_words = counts[
        counts.word_id.isin(counts.groupby("word_id").uses.sum().nlargest(100).index)
    ]
    joint = (
        top_words.pivot_table(
            "uses", "word_id", "top_topic", "sum", fill_value=0
        ).to_numpy()
        / top_words.uses.sum()
    )
    marginal_product = np.outer(joint.sum(axis=1), joint.sum(axis=0))
    assert (
        joint[joint > 0] * np.log(joint[joint > 0] / marginal_product[joint > 0])
    ).sum() > 0.4


def test_association_rule_recommendations_match_brute_force(spark, data_dir):
    baskets = (
        query_duckdb(data_dir, f"FROM {WORD_COUNTS}", "abstract_id")
        .word_id.groupby("abstract_id")
        .agg(frozenset)
    )
    inverted_index = defaultdict(set)
    for abstract_id, basket in baskets.items():
        for word in basket:
            inverted_index[frozenset([word])].add(abstract_id)
    singletons = level = {
        itemset: ids
        for itemset, ids in inverted_index.items()
        if 8 * len(ids) >= len(baskets)
    }
    frequent_itemsets = {}
    while level:
        frequent_itemsets |= level
        candidates = {
            itemset | singleton: ids & singleton_ids
            for itemset, ids in level.items()
            for singleton, singleton_ids in singletons.items()
        }
        level = {
            itemset: candidates[itemset]
            for itemset in candidates.keys() - frequent_itemsets
            if 8 * len(candidates[itemset]) >= len(baskets)
        }

    confidences = defaultdict(list)
    for itemset, ids in frequent_itemsets.items():
        for word in itemset if len(itemset) > 1 else ():
            antecedent_ids = frequent_itemsets[itemset - {word}]
            for abstract_id in (
                antecedent_ids - ids if 4 * len(ids) >= 3 * len(antecedent_ids) else ()
            ):
                confidences[abstract_id, word].append(len(ids) / len(antecedent_ids))
    assert confidences
    expected = [(*key, len(values), max(values)) for key, values in confidences.items()]
    assert_rows_equal(unsupervised.basket_rules(spark, data_dir), expected)
