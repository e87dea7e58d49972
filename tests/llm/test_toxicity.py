import random

import numpy as np
import pytest

from modelyard.llm import jobs
from modelyard.llm.calibration import Calibration, Histogram, sigmoid
from modelyard.llm.toxicity import ToxicityModel
from modelyard.runtime.frames import create_literal_table
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, prose
from tests.support import query_duckdb, to_indexed_pandas, collect_tuples

# Made-up insults for synthetic test data.
INSULTS = ["grubnix", "snarfle", "dorkwab", "blighter"]


def make_toxic_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"{prose((seed, part), num_words // 3)} {rng.choice(INSULTS)}"
        for part in range(3)
    )


def examples(spark, rows):
    return create_literal_table(spark, rows, "text string, label int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(make_toxic_text(seed, 30 + 40 * seed), 1) for seed in range(40)]
    rows += [(prose(seed, 10 + 10 * seed), 0) for seed in range(160)]
    return ToxicityModel.fit(
        examples(
            spark, [*rows, (None, 0), ("", 1), ("unlabelled", None), ("odd label", 7)]
        )
    )


def test_finds_insults_anywhere_in_a_text(spark, model):
    clean_text = prose("clean", 3000)
    rows = [
        (1, make_toxic_text(99, 60)),
        (2, f"{clean_text} Grubnix, SNARFLE and dorkwab!"),
        (3, clean_text),
    ]
    scores = to_indexed_pandas(model.score(corpus(spark, rows)), "doc_id")
    assert list(scores.score >= 0.5) == [True, True, False]
    assert scores.best_saving[2] > scores.best_saving[3]


def test_edge_case_scores_are_low_and_independent_of_partitioning(spark, model):
    scores = collect_tuples(model.score(corpus(spark, EDGE_CASE_ROWS)))
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.5 for _, score, _ in scores
    )
    assert sorted(scores, key=str) == sorted(
        collect_tuples(model.score(corpus(spark, EDGE_CASE_ROWS, 1))), key=str
    )
    assert model.score(corpus(spark, [])).count() == 0


@pytest.mark.parametrize("rows", [[], [("only ordinary text", 0)]])
def test_predicts_non_toxic_without_toxic_training_examples(spark, rows):
    scores = ToxicityModel.fit(examples(spark, rows)).score(
        corpus(spark, [(1, make_toxic_text(1, 30)), (2, None)])
    )
    assert all(0 < row.score < 0.5 for row in scores.collect())


def test_sampled_model_limits_dictionary_size_and_detects_toxicity(spark):
    rows = [(make_toxic_text(seed, 60), 1) for seed in range(200)] + [
        (prose(seed, 60), 0) for seed in range(400)
    ]
    sampled_model = ToxicityModel.fit(
        examples(spark, rows), sample_bytes=30_000, dictionary_bytes=4096
    )
    assert max(map(len, sampled_model.dictionaries)) <= 4096 + 16
    assert (
        sampled_model.score(corpus(spark, [(1, make_toxic_text(999, 60))]))
        .first()
        .score
        > 0.9
    )


def test_calibration_recovers_logistic_parameters_from_histogram():
    features = np.arange(-5.0, 6)[:, None]
    calibration = Calibration.fit(
        Histogram(features, np.full(11, 1e6), 1e6 * sigmoid(0.7 * features[:, 0] - 1))
    )
    assert (calibration.slopes[0], calibration.intercept) == pytest.approx(
        (0.7, -1), abs=1e-4
    )


def test_job_is_accurate_on_held_out_documents(spark, large_dir):
    scores = to_indexed_pandas(jobs.toxicity_scores(spark, large_dir), "doc_id")
    assert len(scores) == len(
        query_duckdb(large_dir, "SELECT doc_id FROM documents", "doc_id")
    )
    held_out = scores[scores.held_out].join(
        query_duckdb(large_dir, "SELECT * FROM labels", "doc_id"), how="inner"
    )
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.85
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.01
    assert held_out.score.mean() == pytest.approx(held_out.toxic.mean(), abs=0.02)
