"""Bag-of-words operations on long-format (document, term, count) rows.

In long format, every step is an aggregation or a lookup. Only `BagVectorizer` collects a document into a single
row, and that row contains each term at most once.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.arrow import sparse_vector
from modelyard.functions.expressions import quoted
from modelyard.functions.text import compact_key
from modelyard.functions.vectors import vector_size_metadata
from modelyard.operators.categories import Categories
from modelyard.operators.lookup import SkewAwareLookup
from modelyard.params import DEFAULT_SEED, Learner, Setting, Settings, text
from modelyard.runtime.frames import require_columns
from modelyard.runtime.scratch import store


@dataclass(frozen=True)
class TermCounts:
    """A DataFrame of term counts and its three column names. Duplicate (document, term) pairs are allowed."""

    rows: DataFrame
    document: str
    term: str
    count: str

    def listed(self) -> DataFrame:
        """Select the document, term and count columns of rows with a positive count."""
        columns = require_columns(self.rows, [self.document, self.term, self.count])
        return self.rows.select(*columns).filter(F.col(self.count) > 0)

    def summed(self) -> DataFrame:
        """Sum the positive counts by document and term."""
        return (
            self.listed()
            .groupBy(self.document, self.term)
            .agg(F.sum(self.count).alias(self.count))
        )


def normalize_counts(corpus: TermCounts) -> DataFrame:
    """Divide each count by its document's L1 norm (`by_sum`), L2 norm (`by_length`) and max norm (`by_max`)."""
    counts_df = store(corpus.summed(), "counts")
    count = F.col(corpus.count).cast("double")
    norms = {
        "by_sum": F.sum(count),
        "by_length": F.sqrt(F.sum(count * count)),
        "by_max": F.max(count),
    }
    norms_df = counts_df.groupBy(corpus.document).agg(
        F.count("*").alias("terms"), *(norm.alias(name) for name, norm in norms.items())
    )
    joined_df = SkewAwareLookup.build(norms_df, [corpus.document], "terms").attach(
        counts_df, {name: name for name in norms}
    )
    return joined_df.select(
        corpus.document,
        corpus.term,
        *((count / F.col(name)).alias(name) for name in norms),
    )


def join_vocabulary(
    corpus: TermCounts, vocabulary_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Join term counts to a vocabulary with one row per term, dropping out-of-vocabulary terms.

    Returns the summed counts with the vocabulary's columns, and the vocabulary rows that occur in the corpus. Both
    also include each term's `documents` (document frequency) and `total` (count across all documents).
    """
    counts_df = store(corpus.summed(), "counts")
    stats_df = counts_df.groupBy(corpus.term).agg(
        F.count("*").alias("documents"), F.sum(corpus.count).alias("total")
    )
    # Keep out-of-vocabulary terms in the lookup so that it can detect skewed keys among them.
    terms_df = stats_df.join(
        vocabulary_df.withColumn("_known", F.lit(True)), corpus.term, "left"
    )
    lookup = SkewAwareLookup.build(terms_df, [corpus.term], "documents")
    column_map = {name: name for name in terms_df.columns if name != corpus.term}
    return lookup.attach(counts_df, column_map).filter("_known").drop(
        "_known"
    ), lookup.table.filter("_known").drop("_known")


def compute_tf_idf(
    corpus: TermCounts,
    vocabulary_df: DataFrame,
    vocabulary_size: int,
    min_documents: int = 1,
) -> DataFrame:
    """Compute TF-IDF for the most frequent terms, adding `weight` = count * ln((N + 1) / (documents + 1)).

    Drops terms in fewer than `min_documents` documents, then keeps the top `vocabulary_size` by total count, breaking
    ties by ascending term. N is the number of documents containing any vocabulary term, before this filtering.
    """
    counts_df, terms_df = join_vocabulary(corpus, vocabulary_df)
    ranked_df = terms_df.filter(F.col("documents") >= min_documents).orderBy(
        F.desc("total"), corpus.term
    )
    document_count = counts_df.select(corpus.document).distinct().count()
    idf = F.log((document_count + 1) / (F.col("documents") + 1)).alias("rarity")
    idf_lookup = SkewAwareLookup.build(
        ranked_df.limit(vocabulary_size).select(corpus.term, "documents", idf),
        [corpus.term],
        "documents",
    )
    joined_df = idf_lookup.attach(counts_df, {"rarity": "rarity"}).filter(
        "rarity IS NOT NULL"
    )
    return joined_df.withColumn("weight", F.col(corpus.count) * F.col("rarity")).drop(
        "documents", "total", "rarity"
    )


def minhash(corpus: TermCounts, length: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Compute each document's distinct term count (`set_size`) and MinHash `signature` with `length` hash functions.

    The fraction of positions at which two signatures match estimates the Jaccard similarity of their term sets.
    Minima are partially aggregated before the shuffle, so the term sets are never materialized.
    """
    counts_df = corpus.listed()
    hashes_sql = ", ".join(
        f"min(xxhash64({seed * length + i}L, {quoted(corpus.term)}))"
        for i in range(length)
    )
    # Duplicates cannot change a minimum, so only the distinct count, whose rows are small, needs a shuffle by term.
    sizes_df = counts_df.groupBy(corpus.document).agg(
        F.count_distinct(corpus.term).cast("int").alias("set_size")
    )
    signatures_df = counts_df.groupBy(corpus.document).agg(
        F.expr(f"array({hashes_sql})").alias("signature")
    )
    return sizes_df.join(signatures_df, corpus.document)


class BagVectorizer(Learner):
    """Converts long-format counts to one row per document: its ID, distinct term count (`terms`) and count vector.

    The vector has one index for each term seen during fitting. Unseen terms are ignored.
    """

    documentCol = Setting("the document's id", text)
    termCol = Setting("the term, of any type", text)
    countCol = Setting(
        "how often it stands there; rows without a positive count are ignored", text
    )
    outputCol = Setting(
        "the count vector, with the most listed term in slot 0", text, "features"
    )

    def _fit(self, dataset: DataFrame) -> TermCountVectorizerModel:
        settings = self.settings
        corpus = TermCounts(
            dataset, settings.documentCol, settings.termCol, settings.countCol
        )
        (terms,) = Categories.learn(corpus.listed(), [corpus.term], decodable=False)
        return TermCountVectorizerModel(settings, terms)


class TermCountVectorizerModel(Model):
    """Model fitted by `BagVectorizer`. `terms` maps each term to its vector index."""

    def __init__(self, settings: Settings, terms: Categories) -> None:
        super().__init__()
        self.settings = settings
        self.terms = terms

    def _transform(self, dataset: DataFrame) -> DataFrame:
        settings = self.settings
        vocab_size = self.terms.size
        corpus = TermCounts(
            dataset, settings.documentCol, settings.termCol, settings.countCol
        )
        indexed_df = self.terms.encode(
            corpus.listed(), compact_key(corpus.term), "slot"
        ).filter("slot IS NOT NULL")
        entry = F.struct(
            F.col("slot").cast("int").alias("slot"), F.col(corpus.count).alias("count")
        )
        vector = sparse_vector(
            vocab_size, F.col("entries.slot"), F.col("entries.count")
        )
        return (
            replace(corpus, rows=indexed_df, term="slot")
            .summed()
            .groupBy(corpus.document)
            .agg(
                F.count("*").alias("terms"),
                F.sort_array(F.collect_list(entry)).alias("entries"),
            )
            .select(
                corpus.document,
                "terms",
                vector.alias(
                    settings.outputCol, metadata=vector_size_metadata(vocab_size)
                ),
            )
        )
