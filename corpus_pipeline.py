"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables. All but the last return
the same columns as `docs`. Null, empty and duplicate rows are handled by the underlying operators in `modelyard.llm`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm import jobs
from modelyard.llm.corpus import settle
from modelyard.llm.decontamination import decontaminate
from modelyard.llm.jaccard_join import drop_near_duplicates
from modelyard.llm.line_templates import LineTemplates
from modelyard.llm.quality import QualityFilterCascade


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including all null and empty documents."""
    return QualityFilterCascade.fit(docs).keep(docs)


def drop_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that match a recurring template, drop documents left blank, and recompute `n_chars`.

    Each template is kept in its first document. Otherwise every member of a near-duplicate group would lose its text.
    """
    cleaned = (
        LineTemplates.fit(docs)
        .drop_from(docs, spare_first=True)
        .filter(F.col("text").rlike(r"\S"))
    )
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 0.8 Jaccard similarity over five-word shingles, keeping the first of each group."""
    return drop_near_duplicates(docs, width=5, similarity=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    return decontaminate(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each document chunk with its token ids and position."""
    return jobs.pack_with_default_tokenizer(docs).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_recurring_lines),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = jobs.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name)
    return docs
