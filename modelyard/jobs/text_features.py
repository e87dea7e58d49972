"""Feature extraction jobs for review text and the abstracts' bags of words."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, NGram, StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.vectors import vector_indices, vector_values
from modelyard.jobs.datasets import load_abstract_bags, load_review_tokens, table
from modelyard.jobs.running import resolve_output_dir
from modelyard.operators.embeddings import ContextEmbedder
from modelyard.operators.terms import minhash, normalize_counts, compute_tf_idf
from modelyard.params import DEFAULT_SEED
from modelyard.runtime import files
from modelyard.runtime.scratch import store
from modelyard.sources.tables import SparkWriter

STOP_WORDS = ["a", "and", "i", "in", "is", "it", "my", "on", "the", "to", "was", "with"]


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each review, remove stop words and build bigrams from the remaining tokens."""
    stages = [
        StopWordsRemover(
            inputCol="tokens",
            outputCol="words",
            stopWords=STOP_WORDS,
            caseSensitive=True,
        ),
        NGram(inputCol="words", outputCol="word_pairs", n=2),
    ]
    reviews = PipelineModel(stages).transform(load_review_tokens(spark, data_dir))
    return reviews.select(
        "review_id", F.size("tokens").alias("token_count"), "words", "word_pairs"
    )


def hash_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each review's term frequencies in 2^18 hash buckets, without building a vocabulary."""
    hasher = HashingTF(inputCol="tokens", outputCol="counts", numFeatures=2**18)
    hashed = hasher.transform(load_review_tokens(spark, data_dir))
    counts = vector_values("counts").cast("array<int>")
    return hashed.select(
        "review_id",
        vector_indices("counts").alias("slots"),
        counts.alias("slot_counts"),
    )


def word_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Learn embeddings for words that occur at least five times, and write each review's mean embedding."""
    writer = SparkWriter(
        format="parquet",
        location=files.join(resolve_output_dir(spark, output_dir), "reviews"),
    )
    # Cached token arrays are several times larger than the text. On disk they are encoded and read in bounded splits.
    reviews = store(load_review_tokens(spark, data_dir), "tokens")
    model = ContextEmbedder(idCol="review_id", vectorSize=100, minCount=5).fit(reviews)
    writer.write(model.transform(reviews).drop("tokens"))
    return model.words()


def normalize_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each abstract's word counts by their L1, L2 and max norms."""
    return normalize_counts(load_abstract_bags(spark, data_dir))


def bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for the abstracts over the 10,000 most frequent words."""
    vocabulary = table(spark, data_dir, "vocabulary")
    tf_idf = compute_tf_idf(
        load_abstract_bags(spark, data_dir),
        vocabulary,
        vocabulary_size=10_000,
        min_documents=2,
    )
    return tf_idf.selectExpr(
        "abstract_id", "word_id", "word", "occurrences AS term_count", "weight"
    )


def minhash_signatures(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute a 64-value MinHash signature of each abstract's words for estimating Jaccard similarity."""
    return minhash(load_abstract_bags(spark, data_dir), length=64, seed=seed)
