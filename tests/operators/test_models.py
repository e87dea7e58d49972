"""Test modelyard's estimators against MLlib or NumPy on small datasets."""

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LinearSVC, LogisticRegression, NaiveBayes
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.linalg import Vectors

from modelyard import ExperimentError
from modelyard.functions.vectors import dense_vector
from modelyard.operators.clusters import MODEL_BYTES_SETTING, SphericalKMeans
from modelyard.operators.counting_models import MajorityClassifier, TokenNaiveBayes
from modelyard.operators.embeddings import ContextEmbedder
from modelyard.operators.factorization import RatingFactorizer
from modelyard.operators.isotonic import fit_isotonic_curve
from modelyard.operators.mixtures import fit_gaussian_mixture, with_mixture_posterior
from modelyard.operators.projection import SignedPCA
from modelyard.operators.rules import suggest_terms
from modelyard.operators.scaling import GapFiller, Standardizer
from modelyard.operators.sparse import PresenceSelector, SlotCompactor
from modelyard.operators.terms import TermCounts
from modelyard.operators.text import TermCounter
from modelyard.runtime.frames import create_literal_table
from modelyard.runtime.scratch import new_scratch_path, scratch_scope
from modelyard.runtime.session import scoped_settings
from tests.support import assert_rows_equal


def collect_vectors_by_id(rows, column):
    return np.array(
        [vector.toArray() for _, vector in sorted(rows.select("id", column).collect())]
    )


@pytest.fixture
def texts(spark):
    rng = random.Random(1)
    rows = [
        (i, i % 3, rng.choices("aaaaaaaabcdefgh"[i % 3 :], k=i % 9)) for i in range(60)
    ]
    rows += [(60, 0, ["once"]), (61, 1, ["a", "new"])]
    return create_literal_table(spark, rows, "id int, label int, tokens array<string>")


@pytest.fixture
def wide(spark):
    rng = random.Random(2)
    feature_maps = [
        {rng.randrange(20) * 7 + i % 2: 1.0, 300 + i: 2.0, 499: 0.0} for i in range(80)
    ]
    rows = [
        (i, i % 2, Vectors.sparse(500, features))
        for i, features in enumerate(feature_maps)
    ]
    return spark.createDataFrame(rows, ["id", "label", "features"]).coalesce(1)


def test_naive_bayes_matches_mllib(texts, tiny_broadcasts):
    train_df = texts.where("id < 50")
    actual_df = (
        TokenNaiveBayes(idCol="id", numClasses=3, smoothing=0.5)
        .fit(train_df)
        .transform(texts)
    )
    stages = [
        CountVectorizer(inputCol="tokens", outputCol="features"),
        NaiveBayes(smoothing=0.5),
    ]
    expected_df = Pipeline(stages=stages).fit(train_df).transform(texts)
    np.testing.assert_allclose(
        collect_vectors_by_id(actual_df, "rawPrediction"),
        collect_vectors_by_id(expected_df, "rawPrediction"),
    )
    with pytest.raises(ValueError, match="labels must be"):
        TokenNaiveBayes(idCol="id").fit(train_df)


def test_majority_classifier_breaks_ties_by_lowest_label(spark):
    train_df = create_literal_table(
        spark,
        [("a", 2), ("a", 1), ("b", 3), ("b", 3), ("b", 1), (None, 5)],
        "name string, label int",
    )
    test_df = create_literal_table(spark, zip(["a", "b", "c", None]), "name string")
    predictions_df = (
        MajorityClassifier(groupCol="name", fallback=-1)
        .fit(train_df)
        .transform(test_df)
    )
    assert_rows_equal(
        predictions_df, [("a", 1.0), ("b", 3.0), ("c", -1.0), (None, -1.0)]
    )


def test_slot_compaction_preserves_predictions(wide):
    train_df = wide.where("id < 60")
    estimator = LogisticRegression(regParam=0.1, maxIter=5)
    baseline_df = estimator.fit(train_df).transform(wide)
    compacted_df = (
        Pipeline(stages=[SlotCompactor(), estimator]).fit(train_df).transform(wide)
    )
    assert compacted_df.first().features.size <= 100
    np.testing.assert_allclose(
        collect_vectors_by_id(compacted_df, "probability"),
        collect_vectors_by_id(baseline_df, "probability"),
    )


def test_term_counter_counts_all_terms_with_few_dedicated_slots(texts):
    counts = collect_vectors_by_id(
        TermCounter(ownSlots=2, sharedSlots=3).fit(texts).transform(texts), "features"
    )
    documents = [row.tokens for row in texts.orderBy("id").collect()]
    assert counts.shape[1] == 5 and list(counts.sum(axis=1)) == list(
        map(len, documents)
    )
    assert list(counts[:, 0]) == [tokens.count("a") for tokens in documents]


def test_model_too_large_to_collect_is_rejected_before_training(spark, wide):
    with scoped_settings(spark, {MODEL_BYTES_SETTING: "7999"}), pytest.raises(
        ExperimentError, match="8000 bytes"
    ):
        SphericalKMeans(k=2).fit(wide)


def test_pca_projects_single_row_onto_orthonormal_axes(spark):
    df = spark.createDataFrame([(Vectors.dense(1, 2, 2),)], ["features"])
    assert SignedPCA(k=3).fit(df).transform(df).first().components.norm(
        2
    ) == pytest.approx(3)


@pytest.mark.parametrize(
    "label",
    ["id", "-id", "if(id = 0, 1e4, id)", "id + 80 * sin(id / 25) + hash(id) % 40"],
)
def test_isotonic_fit_is_exact_across_block_boundaries(spark, many_partitions, label):
    df = spark.range(400).selectExpr("id AS x", f"double({label}) AS y")
    prefix_sums = np.append(0, np.cumsum([row.y for row in df.collect()]))
    lengths = np.subtract.outer(np.arange(401), np.arange(401))
    means = np.subtract.outer(prefix_sums, prefix_sums) / np.where(lengths, lengths, 1)
    expected = [
        (x, 1, float(means[: x + 1, x + 1 :].min(axis=1).max())) for x in range(400)
    ]
    assert_rows_equal(fit_isotonic_curve(df, "x", "y"), expected)


def suggest_terms_for_duplicates(spark, num_words):
    baskets = [range(num_words)] * 10 + [
        range(1, num_words),
        range(2, 12),
        *([1000 + i] for i in range(68)),
    ]
    rows = [
        (basket_id, word, 1)
        for basket_id, basket in enumerate(baskets)
        for word in basket
    ]
    return suggest_terms(
        TermCounts(
            create_literal_table(spark, rows, "id int, word int, n int"),
            "id",
            "word",
            "n",
        ),
        0.125,
        0.75,
    )


def test_rules_from_duplicate_baskets_are_counted_without_enumeration(spark):
    missing_term_rows = [(11, word, 2**10 - 1, 11 / 12) for word in (1, *range(12, 40))]
    assert_rows_equal(
        suggest_terms_for_duplicates(spark, 40),
        [(10, 0, 2**39 - 1, 10 / 11), (11, 0, 2**10 - 1, 10 / 12), *missing_term_rows],
    )


def test_rule_count_overflow_raises_clear_error(spark):
    with pytest.raises(Exception, match="than a bigint can count"):
        suggest_terms_for_duplicates(spark, 70)


def test_svm_rejects_invalid_labels(wide):
    with pytest.raises(Exception, match="Labels MUST be in"):
        Pipeline(stages=[SlotCompactor(), LinearSVC()]).fit(
            wide.selectExpr("2 * label - 1 AS label", "features")
        )


def test_no_features_are_selected_for_single_class_input(wide):
    selector = PresenceSelector().fit(wide.where("label = 1"))
    assert len(selector.chosen) == selector.transform(wide).first().selected.size == 0


def test_mean_embeddings_include_non_broadcast_words(texts, tiny_broadcasts):
    model = ContextEmbedder(idCol="id", vectorSize=2).fit(texts)
    assert 0 < model.vectors.broadcast_part().count() < model.vectors.entries
    embeddings = {row.word: row.embedding for row in model.words().collect()}
    expected = [
        np.mean(
            [embeddings[t] for t in row.tokens if t in embeddings] or [[0, 0]], axis=0
        )
        for row in texts.collect()
    ]
    np.testing.assert_allclose(
        collect_vectors_by_id(model.transform(texts), "embedding"), expected, atol=1e-12
    )


def test_word_without_context_gets_unit_vector_and_rare_words_are_excluded(spark):
    df = create_literal_table(
        spark,
        [(0, ["alone"]), (1, ["alone"]), (2, ["rare"])],
        "id int, tokens array<string>",
    )
    (row,) = ContextEmbedder(idCol="id", minCount=2).fit(df).words().collect()
    assert (row.word, row.occurrences, np.linalg.norm(row.embedding)) == (
        "alone",
        2,
        pytest.approx(1),
    )
    assert not collect_vectors_by_id(
        ContextEmbedder(idCol="id").fit(df).transform(df), "embedding"
    ).any()


def test_factors_solve_normal_equations_over_all_ratings(spark):
    rng = random.Random(3)
    ratings = [
        (f"u{rng.randrange(6)}", "item", float(rng.randint(1, 10))) for _ in range(50)
    ]
    ratings.append(("u0", "other", 3.0))
    train_df = create_literal_table(
        spark, ratings, "user string, item string, rating double"
    )
    model = RatingFactorizer(rank=3, regParam=0.2, maxIter=2).fit(train_df)
    user_factors = {
        bytes(row.user).decode(): row.factors for row in model.users.table.collect()
    }
    design_matrix = np.array([user_factors[user] for user, _, _ in ratings[:50]])
    targets = [rating for *_, rating in ratings[:50]]
    item_factors = np.linalg.solve(
        design_matrix.T @ design_matrix + 0.2 * 50 * np.eye(3),
        design_matrix.T @ targets,
    )
    test_df = create_literal_table(
        spark,
        [("u1", "item"), ("u1", "new"), (None, "item")],
        "user string, item string",
    )
    expected = [
        ("u1", "item", float(item_factors @ user_factors["u1"])),
        ("u1", "new", None),
        (None, "item", None),
    ]
    assert_rows_equal(model.transform(test_df), expected)


def test_spherical_kmeans_clusters_by_direction_and_accepts_zero_vectors(spark):
    points = [(1, 0.1), (9, 0.2), (0.1, 1), (0.3, 8), (0, 0)]
    df = spark.createDataFrame(
        [(Vectors.dense(point),) for point in points], ["features"]
    ).coalesce(1)
    clusters = [
        row.prediction for row in SphericalKMeans(k=2).fit(df).transform(df).collect()
    ]
    assert clusters[0] == clusters[1] != clusters[2] == clusters[3] and clusters[4] in (
        0,
        1,
    )


def test_gaussian_mixture_fits_narrow_component_to_duplicates_and_matches_numpy_densities(
    spark,
):
    df = spark.range(300).selectExpr(
        "id", "if(id < 100, 8, randn(1)) AS x", "x + if(x = 8, 0, randn(2)) AS y"
    )
    df = df.select("*", dense_vector(["x", "y"]).alias("features"))
    components = fit_gaussian_mixture(df, 2, "id")
    narrow_component = min(components, key=lambda component: component.weight)
    assert narrow_component.weight == pytest.approx(1 / 3)
    np.testing.assert_allclose(
        narrow_component.covariance.diagonal(),
        1e-6 * df.select("x", "y").toPandas().var(ddof=0),
    )

    actual = with_mixture_posterior(df, components).toPandas()
    densities = []
    for weight, mean, covariance in components:
        centered = actual[["x", "y"]].to_numpy() - mean
        mahalanobis_sq = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        densities.append(
            weight
            * np.exp(-mahalanobis_sq / 2)
            / np.sqrt(np.linalg.det(2 * np.pi * covariance))
        )
    np.testing.assert_allclose(actual.log_density, np.log(np.sum(densities, axis=0)))
    np.testing.assert_allclose(
        actual.probability, np.max(densities, axis=0) / np.sum(densities, axis=0)
    )
    assert list(actual.component) == list(np.argmax(densities, axis=0))


def test_gaussian_mixture_is_scale_equivariant(spark):
    def fit_at_scale(scale):
        df = spark.range(0, 300, 1, 1).selectExpr(
            "id", f"{scale} * (6 * (id % 2) + randn(1)) AS x"
        )
        return fit_gaussian_mixture(
            df.select("id", dense_vector(["x"]).alias("features")),
            2,
            "id",
            max_rounds=5,
        )

    for original, scaled in zip(fit_at_scale(1), fit_at_scale(0.001), strict=True):
        np.testing.assert_allclose(
            [scaled.weight, *scaled.mean], [original.weight, *original.mean / 1000]
        )
        np.testing.assert_allclose(scaled.covariance, original.covariance / 1e6)


def test_stale_factors_are_deleted_from_scratch_storage(spark):
    with scratch_scope(spark):
        RatingFactorizer(rank=2, maxIter=2).fit(
            spark.sql("SELECT 1 AS user, 1 AS item, 3D AS rating")
        )
        assert len(list(Path(new_scratch_path(spark, "probe")).parent.iterdir())) == 2


@pytest.mark.parametrize("seen", [[], [3.0], [0.1] * 7])
def test_standardizer_returns_zero_when_stddev_is_zero_or_undefined(spark, seen):
    model = Standardizer(inputCol="x", outputCol="z").fit(
        create_literal_table(spark, zip(seen), "x double")
    )
    assert model.transform(spark.sql("SELECT 5D AS x")).first().z == 0


def test_imputer_rejects_column_without_finite_values(spark):
    with pytest.raises(ValueError, match="no finite value to learn from in x"):
        GapFiller(inputCols=["x"]).fit(
            create_literal_table(spark, [(None,), (float("inf"),)], "x double")
        )
