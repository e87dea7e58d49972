from collections import Counter

import numpy as np
import pytest

from modelyard.llm import jobs
from modelyard.llm.language_id import LanguageIdentifier
from modelyard.runtime.frames import create_literal_table
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, prose
from tests.support import assert_rows_equal, query_duckdb, to_indexed_pandas

SYLLABLES = {"aa": "ka lo mi nu", "bb": "ka lö sch ung", "cc": "mi eau que ré"}
TRAINING_ROWS = [
    (prose((lang, seed), 12, syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for seed in range(4)
]


def fitted(spark, rows) -> LanguageIdentifier:
    return LanguageIdentifier.fit(
        create_literal_table(spark, rows, "text string, lang string")
    )


def brute_force_language_id(text: str) -> tuple[str, float]:
    def extract_terms(word: str, size: int | None) -> list[str]:
        ngrams = (
            (f" {word} "[start : start + size] for start in range(len(word) + 3 - size))
            if size
            else [word]
        )
        return [ngram for ngram in ngrams if ngram != " "]

    log_scores = np.zeros(len(SYLLABLES))
    for word in text.lower().split():
        for size in (None, 4, 3, 2, 1):
            words_by_lang = [
                " ".join(text for text, label in TRAINING_ROWS if label == lang).split()
                for lang in SYLLABLES
            ]
            counts = [
                Counter(term for token in words for term in extract_terms(token, size))
                for words in words_by_lang
            ]
            floor = 0.1 / max(count.total() for count in counts)
            if known_terms := [
                term
                for term in extract_terms(word, size)
                if any(term in count for count in counts)
            ]:
                frequencies = [
                    [count[term] / count.total() or floor for count in counts]
                    for term in known_terms
                ]
                log_scores += np.log10(frequencies).mean(axis=0)
                break
    return list(SYLLABLES)[log_scores.argmax()], float(
        1 / (10 ** (log_scores - log_scores.max())).sum()
    )


def test_matches_brute_force_at_every_backoff_level(spark, tiny_broadcasts):
    texts = ["kaka", "KAMI", "kakakakakaka", "zzölözz", "zéz", "zzzz", "k"]
    texts += [prose(9, 3, syllables) for syllables in SYLLABLES.values()]
    model = fitted(spark, [*TRAINING_ROWS, (None, "aa"), ("not learned", None)])
    expected = [
        (doc_id, *brute_force_language_id(text)) for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(model.predict(corpus(spark, enumerate(texts))), expected)


def test_texts_without_letters_are_undetermined(spark):
    model = fitted(spark, TRAINING_ROWS)
    rows = [*EDGE_CASE_ROWS, (1, "12 + 34 = \u0301 \U0001f600")]
    predictions = model.predict(corpus(spark, rows)).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        1,
        9000,
        9001,
        9002,
        None,
    }


def test_untrained_model_predicts_undetermined(spark):
    model = fitted(spark, [])
    assert_rows_equal(
        model.predict(corpus(spark, [(1, "some words")])), [(1, "und", 0.0)]
    )
    assert model.predict(corpus(spark, [])).count() == 0


def test_rejects_high_cardinality_language_column(spark):
    with pytest.raises(ValueError, match="more than"):
        LanguageIdentifier.fit(
            spark.range(3000).selectExpr("'word' AS text", "id AS lang")
        )


def test_job_is_accurate_on_held_out_documents(spark, small_dir):
    predictions = to_indexed_pandas(
        jobs.predicted_languages(spark, small_dir), "doc_id"
    )
    labels = query_duckdb(
        small_dir, "SELECT doc_id, lang FROM documents", "doc_id"
    ).lang
    assert (predictions.lang_pred == labels)[predictions.held_out].mean() > 0.97
