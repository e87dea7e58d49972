import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from modelyard.llm.corpus import settle
from modelyard.runtime.frames import create_literal_table
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, prose

FOOTER = "All rights reserved by the authors."
BENCHMARK_ITEM = prose("item", 30)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    create_literal_table(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    create_literal_table(spark, [], "doc_id long, text string").write.parquet(
        str(data_dir / "documents.parquet")
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, corpus_dir):
    rows = [
        *((seed, f"{prose(seed, 80)}\n{FOOTER}") for seed in range(5)),
        (10, prose("junk", 80).replace(" ", "### ")),
        (11, f"{prose(3, 80)}\n{FOOTER}"),
        (12, prose(4, 80) + " with more"),
        (13, f"{prose('leak', 80)} {BENCHMARK_ITEM}"),
        *((20 + i, f"{prose('shared', 80)}" + "\n" * i) for i in range(3)),
        *EDGE_CASE_ROWS,
    ]
    docs = corpus(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    removed_ids, expected_dtypes = [], docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, settle(stage(spark, docs, corpus_dir), name)
        assert docs.dtypes == expected_dtypes
        removed_ids.append(
            {
                row.doc_id
                for row in input_df.select("doc_id")
                .exceptAll(docs.select("doc_id"))
                .collect()
            }
        )
    assert removed_ids == [
        {10, None, *range(9000, 9007), 9008, 9009},
        {21, 22},
        {11, 12, 9010},
        {13},
    ]

    remaining_rows = docs.collect()
    assert [row.doc_id for row in remaining_rows if FOOTER in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in remaining_rows)
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir)
    assert chunks.filter("start = 0").count() == len(remaining_rows)


def test_passage_shared_by_two_documents_is_kept_once(spark, corpus_dir):
    rows = [(seed, f"{prose(seed, 20)}\n{prose('shared', 60)}") for seed in (1, 2)]
    cleaned_df = corpus_pipeline.drop_recurring_lines(
        spark, corpus(spark, rows), corpus_dir
    )
    assert sorted(cleaned_df.select("doc_id", "text").collect()) == [
        rows[0],
        (2, prose(2, 20)),
    ]


def test_empty_corpus_produces_no_chunks(spark, corpus_dir):
    chunks = corpus_pipeline.run(spark, corpus_dir)
    assert chunks.count() == 0 and "sequence_id" in chunks.columns
