"""Test that operators return the same rows when shuffle output is lost mid-job, as happens on executor failure."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

from modelyard.llm import jobs
from modelyard.llm.decontamination import benchmark_overlap
from modelyard.llm.jaccard_join import drop_near_duplicates
from modelyard.llm.line_templates import LineTemplates
from modelyard.runtime.frames import create_literal_table
from tests.llm.corpora import corpus, prose
from tests.support import assert_rows_equal, collect_tuples

BENCHMARK_ITEM = prose("item", 20)
NUM_GROUPS = 20


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[list[int]]:
    """Unregister all shuffle output during every third job. On exit, the yielded list holds the retried stage IDs.

    Each job is disrupted at most once to avoid exhausting Spark's stage retry limit.
    """
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    stop_event = threading.Event()
    disrupted_jobs = set()
    retried_stages = []

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.001):
            active_jobs = set(status_tracker.getActiveJobsIds())
            if (
                any(job % 3 == 0 for job in active_jobs)
                and not active_jobs & disrupted_jobs
            ):
                map_output_tracker.removeOutputsOnHost(host)
                disrupted_jobs.update(active_jobs)

    host = spark.sparkContext._jsc.sc().env().blockManager().blockManagerId().host()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield retried_stages
        finally:
            stop_event.set()
        future.result()
    stages = (
        status_tracker.getStageInfo(stage)
        for job in disrupted_jobs
        for stage in status_tracker.getJobInfo(job).stageIds
    )
    retried_stages += [
        stage.stageId for stage in stages if stage and stage.currentAttemptId
    ]


def test_results_are_unchanged_after_shuffle_output_loss(spark):
    texts = [
        prose(i % NUM_GROUPS, 150)
        + f" {BENCHMARK_ITEM}" * (i % NUM_GROUPS == 0)
        + f" {prose(i, 1)}"
        for i in range(100)
    ]
    docs = corpus(spark, enumerate(texts)).select("doc_id", "text")
    docs_with_footer = corpus(
        spark,
        [(i, f"{prose(i, 30)}\nThis is page {i} of the archive.") for i in range(50)],
    )
    benchmark = create_literal_table(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    expected_chunks = collect_tuples(jobs.pack_with_default_tokenizer(docs))

    with losing_shuffle_output(spark) as retried_stages:
        assert_rows_equal(jobs.pack_with_default_tokenizer(docs), expected_chunks)
        assert_rows_equal(drop_near_duplicates(docs), enumerate(texts[:NUM_GROUPS]))
        contaminated_df = benchmark_overlap(docs, benchmark).filter("contaminated")
        assert_rows_equal(
            contaminated_df.select("doc_id"), zip(range(0, len(texts), NUM_GROUPS))
        )
        cleaned_df = LineTemplates.fit(docs_with_footer).drop_from(docs_with_footer)
        assert_rows_equal(
            cleaned_df.select("doc_id", "text"), [(i, prose(i, 30)) for i in range(50)]
        )
    assert retried_stages
