import random
from collections import Counter

from pyspark.sql import functions as F

from modelyard.llm import jobs
from modelyard.llm.corpus import text_or_empty
from modelyard.llm.quality import RULES, QualityFilterCascade, RuleProfile, measures
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, prose, split_on_whitespace
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    query_duckdb,
    get_final_plan,
    to_indexed_pandas,
    collect_tuples,
)


def brute_force_quality_metrics(text: str | None) -> tuple:
    words, text = split_on_whitespace(text), text or ""
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    lines = [line for line in text.split("\n") if split_on_whitespace(line)]
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b ", "b\n", "#\n", " \n"]
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (size, "".join(rng.choices(fragments[: 2 + size % 6], k=size)))
            for size in range(150)
        ),
    ]
    metrics_df = corpus(spark, rows).select("doc_id", measures(text_or_empty()))
    assert_rows_equal(
        metrics_df,
        [(doc_id, brute_force_quality_metrics(text)) for doc_id, text in rows],
    )


def test_each_rule_rejects_matching_low_quality_text(spark):
    # Deliberately corrupted text.
    text_by_rule = {
        "too_few_words": prose(1, 19),
        "repeats_itself": " ".join([prose(2, 10)] * 2 + [prose(3, 40)]),
        "duplicate_lines": "".join(
            f"{prose(4, 4)}\n{prose(line, 4)}\n" for line in range(10, 20)
        ),
        "symbols": prose(5, 40).replace(" ", " | "),
        "shouting": prose(6, 40).upper(),
        "few_letters": " ".join(map(str, range(1000, 1040))),
        None: prose(7, 20),
    }
    docs = corpus(spark, enumerate(text_by_rule.values()))
    assert_rows_equal(
        docs.select(
            "doc_id", QualityFilterCascade.fit(docs).rejected_by(text_or_empty())
        ),
        enumerate(text_by_rule),
    )


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    outcome_frequencies = {
        (1, 1, 0): 0.4,
        (0, 1, 0): 0.1,
        (0, 0, 1): 0.2,
        (0, 0, 0): 0.3,
    }
    cascade = QualityFilterCascade.ordered(
        dict.fromkeys(["cheap", "overlapping", "other"]),
        outcome_frequencies,
        [1.0, 2.0, 3.0],
    )
    assert [step.name for step in cascade.steps] == ["cheap", "other", "overlapping"]
    assert [step.selectivity for step in cascade.steps] == [0.4, 0.2, 0.1]


def test_equally_selective_rules_are_ordered_by_measured_cost(spark):
    rules = {
        "slow": lambda text: RULES["repeats_itself"](text) | text.startswith("k"),
        "quick": lambda text: text.startswith("k"),
    }
    cascade = QualityFilterCascade.fit(
        corpus(spark, [(seed, prose(seed, 5000)) for seed in range(100)]), rules
    )
    assert [step.name for step in cascade.steps] == ["quick", "slow"]


def test_cascade_short_circuits_after_first_rejection(spark):
    reject_all_rule = RuleProfile("rejects_all", lambda text: F.length(text) >= 0, 1, 1)
    failing_rule = RuleProfile("fails", lambda text: F.raise_error(text).isNull(), 0, 1)
    assert (
        QualityFilterCascade([reject_all_rule, failing_rule])
        .keep(corpus(spark, EDGE_CASE_ROWS))
        .count()
        == 0
    )


def test_filter_keeps_rows_unchanged_without_python_udfs(spark):
    docs = corpus(spark, EDGE_CASE_ROWS)
    filtered_df = QualityFilterCascade.fit(docs).keep(docs)
    assert_rows_equal(
        filtered_df,
        [
            row
            for row in collect_tuples(docs)
            if len(set(split_on_whitespace(row[1]))) >= 20
        ],
    )
    assert "Python" not in get_final_plan(
        filtered_df
    ) and "Arrow" not in get_final_plan(filtered_df)
    assert QualityFilterCascade.fit(docs.limit(0)).keep(docs.limit(0)).count() == 0


def test_job_matches_brute_force_and_the_labels(spark, small_dir):
    results = to_indexed_pandas(jobs.quality_verdicts(spark, small_dir), "doc_id")
    for doc_id, text in (
        connect_duckdb(small_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    ):
        metrics = brute_force_quality_metrics(text)
        assert tuple(results.loc[doc_id])[:6] == (
            *metrics,
            metrics[0] < 20 or 100 * metrics[4] > 30 * metrics[0],
        )
    assert not results.kept[results.base_failed].any()
    labelled = results.join(
        query_duckdb(small_dir, "SELECT * FROM labels", "doc_id"), how="inner"
    )
    assert labelled.kept[labelled.quality == 0].mean() < 0.05
    assert labelled.kept[(labelled.quality == 1) & ~labelled.base_failed].mean() > 0.99
