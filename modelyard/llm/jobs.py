"""Predefined jobs over the standard corpus tables, each stored at `<data_dir>/<name>.parquet`.

- `documents`: `doc_id`, `text`, `lang`, `source`, `n_chars`.
- `labels`: `doc_id`, `quality` and `toxic`, for a subset of the documents.
- `benchmark`: `item_id` and `text` of the test items that must be excluded from training.
- `pages`: `page_id`, `url`, `html`.

Jobs that use a holdout split exclude one `crc32(doc_id)` hash bucket from training and flag it as `held_out`.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.jobs.datasets import table_path
from modelyard.llm import quality
from modelyard.llm.corpus import DOC_KEY, key_columns, materialize_lookup, text_or_empty
from modelyard.llm.decontamination import benchmark_overlap
from modelyard.llm.jaccard_join import find_similar_groups
from modelyard.llm.language_id import LanguageIdentifier
from modelyard.llm.language_models import ContextMixingModel, UnigramModel
from modelyard.llm.line_templates import LineTemplates
from modelyard.llm.packing import pack
from modelyard.llm.secret_scan import LEARNED, PATTERNS, SecretScanner, evident_findings
from modelyard.llm.toxicity import ToxicityModel
from modelyard.llm.url_templates import ALLOW, BLOCK, TemplateTree, UrlRule
from modelyard.runtime.frames import spread

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, spread across all cores even from a single file. Results do not depend on partitioning."""
    return spread(read_table(spark, data_dir, "documents"), task_bytes=2 << 20)


def held_out(n_buckets: int, bucket: int) -> Column:
    """Return whether a document is in the holdout split. Documents with a null id are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_buckets)
        .eqNullSafe(bucket)
        .alias("held_out")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents and predict the probability that each document is toxic."""
    docs = documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").filter(~held_out(5, 0))
    label_lookup = materialize_lookup(
        labels.selectExpr("doc_id", "toxic", "1 AS uses"), ["doc_id"], "labels"
    )
    model = ToxicityModel.fit(
        label_lookup.attach(docs.select("doc_id", "text"), {"label": "toxic"})
    )
    predicted = F.expr("int(score >= 0.5) AS predicted")
    return model.score(docs).select(
        "doc_id", held_out(5, 0), "score", predicted, "best_saving"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with a count per pattern and a hash of all pattern matches."""
    docs = documents(spark, data_dir)

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    return (
        SecretScanner.fit(evident_findings(docs))
        .scan(docs)
        .select(
            "doc_id",
            *(
                F.expr(
                    f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
                )
                for kind in PATTERNS
            ),
            F.sha2(
                format_spans(F.filter("spans", lambda span: span["kind"] != LEARNED)),
                256,
            ).alias("base_sha256"),
            format_spans(F.col("spans")).alias("spans"),
        )
    )


def pack_with_default_tokenizer(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run `pack` with the default tokenizer from `tokenizer_dir`, falling back to the `TOKENIZER_DIR` env variable."""
    return pack(
        docs,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        END_ID,
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    chunks = pack_with_default_tokenizer(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the context-mixing (`score`) and unigram (`base_score`) models."""
    docs = documents(spark, data_dir)
    train_docs = docs.filter(~held_out(7, 2))
    baseline = UnigramModel.fit(train_docs)
    mixing_scores = (
        ContextMixingModel.fit(train_docs)
        .score(docs, *key_columns())
        .drop("doc_id")
        .dropDuplicates(DOC_KEY)
    )
    return (
        baseline.score(docs, *key_columns())
        .join(mixing_scores.hint("merge"), DOC_KEY)
        .select(
            "doc_id",
            held_out(7, 2),
            "n_tokens",
            "n_known",
            F.lit(baseline.tokens).cast("long").alias("train_tokens"),
            F.col("log10_probability").alias("base_score"),
            (-math.log10(2) * F.col("bits")).alias("score"),
            "bits_per_byte",
        )
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the documents with a `lang` label and predict each document's language."""
    docs = documents(spark, data_dir)
    model = LanguageIdentifier.fit(docs.filter(~held_out(3, 1)))
    return model.predict(docs).select("doc_id", held_out(3, 1), "lang_pred", "score")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, `base_failed` (too short or repetitive) and `kept` (passes all rules)."""
    docs = documents(spark, data_dir)
    passes_rules = (
        quality.QualityFilterCascade.fit(docs, quality.CONTENT_RULES)
        .rejected_by(text_or_empty())
        .isNull()
    )
    failed_sql = f"n_words < {quality.MIN_WORDS} OR 100 * n_repeat_words > {quality.MAX_REPEATED_PERCENT} * n_words"
    metrics = docs.select(
        "doc_id", "text", F.inline_outer(F.array(quality.measures(text_or_empty())))
    )
    return metrics.withColumns(
        {"base_failed": F.expr(failed_sql), "kept": ~F.expr(failed_sql) & passes_rules}
    ).drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's benchmark overlap, matching items and longest exact match."""
    return benchmark_overlap(
        documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "coalesce(longest.length, 0) AS longest_match",
        "longest.start AS longest_start",
        "longest.item_id AS longest_item",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard similarity threshold of 0.9."""
    return find_similar_groups(documents(spark, data_dir), width=3, similarity=0.9)


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents, and report which lines were removed.

    Each template is kept in its first document, so shared passages are not removed from the corpus entirely.
    """
    docs = documents(spark, data_dir)
    return LineTemplates.fit(docs).report(docs, spare_first=True)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL. A page is labelled low quality if the quality rules reject its visible text."""
    pages = read_table(spark, data_dir, "pages")
    page_texts = spread(pages).select(
        F.col("page_id").alias("doc_id"),
        "url",
        extract_visible_text(F.col("html")).alias("text"),
    )
    is_rejected = (
        quality.QualityFilterCascade.fit(page_texts)
        .rejected_by(text_or_empty())
        .isNotNull()
    )
    labelled = page_texts.select(
        "url", F.when(F.col("text").isNotNull(), is_rejected).alias("label")
    )
    return TemplateTree.fit(labelled).judge(pages, URL_RULES)


def extract_visible_text(html: Column) -> Column:
    """Strip the head, scripts, styles, navigation, footers, comments, tags and entities from an HTML page."""
    body = F.regexp_replace(
        html,
        r"(?is)<(head|script|style|nav|footer)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)",
        "",
    )
    lines = F.regexp_replace(body, r"(?i)<(?:p|br|div|li|h\d)\b[^<>]*>", "\n")
    return F.regexp_replace(lines, r"<[^<>]*>|&#?\w+;", " ")
