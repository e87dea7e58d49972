import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from modelyard.llm import jobs
from modelyard.llm.line_templates import LineTemplates
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, prose, split_on_whitespace
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    get_final_plan,
    collect_tuples,
)


def fields(line: str) -> tuple:
    tokens = split_on_whitespace(
        re.sub("[0-9]+", "0", line) if any(map(str.isalpha, line)) else line
    )
    group_key = len(tokens), *(
        "<*>" if re.search("[0-9]", token) else token for token in tokens[:2]
    )
    return tuple((group_key, position, token) for position, token in enumerate(tokens))


def brute_force_line_templates(
    rows, min_documents: int = 2, spare_first: bool = False
) -> list[tuple]:
    lines = {
        (text, fields(line))
        for _, text in rows
        for line in (text or "").split("\n")
        if fields(line)
    }
    support = Counter(field for _, line in lines for field in line)
    templates = {}
    texts_by_template = defaultdict(set)
    for text, line in lines:
        line_support = sorted(map(support.get, line))[
            -math.ceil(Fraction("0.7") * len(line))
        ]
        if line_support >= min_documents:
            min_support = max(min_documents, 0.75 * line_support)
            templates[line] = tuple(
                field[2] if support[field] >= min_support else "<*>" for field in line
            )
            texts_by_template[templates[line]].add(text)
    min_doc_ids = (
        {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
        if spare_first
        else {}
    )

    def should_drop(text: str, line: str) -> bool:
        matching_texts = texts_by_template[templates.get(fields(line))]
        return len(matching_texts) >= min_documents and not (
            spare_first and text == min(matching_texts, key=min_doc_ids.get)
        )

    results = []
    for doc_id, text in rows:
        doc_lines = [] if text is None else text.split("\n")
        dropped_indices = [
            i for i, line in enumerate(doc_lines) if should_drop(text, line)
        ]
        cleaned_text = "\n".join(
            line for i, line in enumerate(doc_lines) if i not in dropped_indices
        )
        results.append(
            (
                doc_id,
                None if text is None else cleaned_text,
                len(doc_lines),
                dropped_indices,
            )
        )
    return results


def test_variable_fields_become_wildcards(spark):
    def make_page(seed: int) -> str:
        return f"Page {seed} of 120\n{prose(seed, 30)}\n\nPosted by {prose(-seed, 1)}{'x' * seed} in the general forum"

    docs = corpus(spark, [(seed, make_page(seed)) for seed in range(12)])
    model = LineTemplates.fit(docs)
    assert_rows_equal(
        model.templates,
        [("Page 0 of 0", 12, 12), ("Posted by <*> in the general forum", 12, 12)],
    )
    report = model.report(docs)
    assert_rows_equal(
        report, [(seed, prose(seed, 30) + "\n", 4, [0, 3]) for seed in range(12)]
    )
    assert "Python" not in get_final_plan(report) and "Arrow" not in get_final_plan(
        report
    )


@pytest.mark.parametrize("least", [2, 3])
def test_matches_brute_force(spark, tiny_broadcasts, least):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "a\t", "b ", "c7 ", "8 ", "9 ", "\n", "\n"]
    rows = [
        *EDGE_CASE_ROWS,
        *((seed, "".join(rng.choices(fragments, k=60))) for seed in range(300)),
    ]
    rows += [(1000 + i, prose("hot", 30)) for i in range(150)]
    docs = corpus(spark, rows)
    assert_rows_equal(
        LineTemplates.fit(docs, min_documents=least).report(docs),
        brute_force_line_templates(rows, least),
    )


def test_spare_first_preserves_first_document_and_its_duplicates(spark):
    passage = prose("shared", 60)
    texts = {
        doc_id: f"{prose(seed, 9)}\n{passage}"
        for doc_id, seed in [(None, 0), (1, 1), (2, 2), (3, 1)]
    }
    docs = corpus(spark, [*texts.items(), (4, passage), (5, None)])
    cleaned_texts = {None: prose(0, 9), 2: prose(2, 9), 4: ""}
    expected = [
        (doc_id, cleaned_texts.get(doc_id, text), *rest)
        for doc_id, text, *rest in collect_tuples(docs)
    ]
    cleaned_df = LineTemplates.fit(docs).drop_from(docs, spare_first=True)
    assert cleaned_df.columns == docs.columns
    assert_rows_equal(cleaned_df, expected)


def test_shared_passage_is_kept_only_in_first_document(spark, tmp_path):
    pair_passage = prose("pair", 60)
    copied_passage = prose("copied", 8)
    first_rows = [
        (1, f"{prose(1, 20)}\n{pair_passage}"),
        (3, f"{prose(3, 20)}\n{copied_passage}"),
    ]
    later_rows = [
        (2, f"{prose(2, 20)}\n{pair_passage}"),
        *((i, f"{prose(4, 20)}\n{copied_passage}") for i in range(4, 40)),
    ]
    corpus(spark, first_rows + later_rows).select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [(*row, 2, []) for row in first_rows] + [
        (doc_id, text.split("\n")[0], 2, [1]) for doc_id, text in later_rows
    ]
    assert_rows_equal(jobs.texts_without_boilerplate(spark, str(tmp_path)), expected)


def test_job_matches_brute_force(spark, small_dir):
    rows = (
        connect_duckdb(small_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    assert_rows_equal(
        jobs.texts_without_boilerplate(spark, small_dir),
        brute_force_line_templates(rows, spare_first=True),
    )
