"""The standard datasets, stored at `<data_dir>/<name>.parquet`, and the cleaned views shared across jobs.

- `eeg_segments`: one second of EEG signal per row, with 178 samples and a class `y`.
- `collisions`: one collider event per row, with 28 measurements and a signal or background `label`.
- `drug_reviews`: patient reviews with drug, condition, text, rating and votes. Rows with the same id are duplicates.
- `review_files`: later reviews, one whole TSV file per row.
- `url_lines`: URL features in sparse text format, with 3.2 million possible features.
- `abstract_words` and `vocabulary`: bag-of-words data in long format.
- `run_logs`: event logs of previous Spark applications, one line per row.
- `scored_examples`: predictions logged by external models.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.vectors import (
    dense_vector,
    nominal_metadata,
    vector_size_metadata,
)
from modelyard.operators.columns import filter_finite
from modelyard.operators.splitters import KeyedSplitter
from modelyard.operators.terms import TermCounts
from modelyard.operators.text import WordTokenizer
from modelyard.runtime import files
from modelyard.sources.sparse_text import SparseLineParser
from modelyard.sources.tables import SparkReader

SAMPLES = [f"x{number}" for number in range(1, 179)]

MASSES = ["m_jj", "m_jjj", "m_lv", "m_jlv", "m_bb", "m_wbb", "m_wwbb"]
MEASURES = [
    *("lepton_pt", "lepton_eta", "lepton_phi", "missing_energy", "missing_phi"),
    *(
        f"jet{jet}_{measure}"
        for jet in range(1, 5)
        for measure in ("pt", "eta", "phi", "btag")
    ),
    *MASSES,
]

URL_FEATURES = 3_231_961

SCHEMAS = {
    "eeg_segments": ", ".join(
        ["segment_id string", *(f"{name} int" for name in [*SAMPLES, "y"])]
    ),
    "collisions": ", ".join(
        ["collision_id bigint", *(f"{name} double" for name in ["label", *MEASURES])]
    ),
    "drug_reviews": (
        "review_id bigint NOT NULL, drug_name string, condition_name string, review string, rating double, "
        "review_date string, useful_count int"
    ),
    "review_files": "file_id bigint, arrived_at timestamp_ntz, body string",
    "url_lines": "line_id bigint, day_no int, line string",
    "abstract_words": "abstract_id bigint, word_id bigint, occurrences int",
    "vocabulary": "word_id bigint, word string",
    "run_logs": "app_id string, line_no bigint, logged_at timestamp_ntz, line string",
    "scored_examples": (
        "model_id bigint, example_id bigint, problem string, label double, prediction double, score double, "
        "scored_at timestamp_ntz"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return files.join(data_dir, f"{name}.parquet")


def table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a full table. Set `spread` to increase parallelism before expensive per-row processing."""
    location = table_path(data_dir, name)
    return SparkReader(
        format="parquet", location=location, schema=SCHEMAS[name], spread=spread
    ).read(spark)


def holdout_splitter(key: str) -> KeyedSplitter:
    """Return the standard 80/20 train/test splitter, which assigns a key to the same split in every job."""
    return KeyedSplitter(weights=[0.8, 0.2], keys=[key], seed=42)


def side(key: str) -> Column:
    """Label each row `train` or `test` according to the standard split."""
    return (
        F.when(holdout_splitter(key).part_number() == 0, "train")
        .otherwise("test")
        .alias("side")
    )


def features(feature_cols: Sequence[str]) -> Column:
    """Assemble the given columns into a `features` vector."""
    return dense_vector(feature_cols).alias(
        "features", metadata=vector_size_metadata(len(feature_cols))
    )


def load_collision_vectors(
    spark: SparkSession, data_dir: str, feature_cols: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Load collisions whose `feature_cols` are all finite, as `collision_id`, `extra_cols` and a `features` vector."""
    finite_df = filter_finite(
        table(spark, data_dir, "collisions", spread=True), feature_cols
    )
    return finite_df.select("collision_id", *extra_cols, features(feature_cols))


def load_labelled_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load collisions for classification: those with a `label` of 0 or 1 and all measurements (`features`) finite."""
    labelled_df = load_collision_vectors(spark, data_dir, MEASURES, "label").filter(
        "label IN (0, 1)"
    )
    return labelled_df.withMetadata("label", nominal_metadata(2))


def load_segment_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load EEG segments with no missing samples, as `segment_id`, `y` and a `features` vector of the samples."""
    finite_df = filter_finite(
        table(spark, data_dir, "eeg_segments", spread=True), SAMPLES
    )
    return finite_df.select("segment_id", "y", features(SAMPLES))


def load_distinct_reviews(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load `review_id` and `columns`, deduplicated by `review_id`. Only the selected columns are shuffled."""
    return (
        table(spark, data_dir, "drug_reviews")
        .select("review_id", *columns)
        .dropDuplicates(["review_id"])
    )


def load_review_tokens(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load reviews as in `load_distinct_reviews`, with the tokenized text in `tokens`."""
    reviews = load_distinct_reviews(spark, data_dir, "review", *columns)
    return WordTokenizer(inputCol="review").transform(reviews).drop("review")


def load_url_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid URL lines into `line_id`, `day_no`, `label` (1 for malicious URLs) and sparse `features`."""
    return SparseLineParser(numFeatures=URL_FEATURES).transform(
        table(spark, data_dir, "url_lines", spread=True)
    )


def load_abstract_bags(spark: SparkSession, data_dir: str) -> TermCounts:
    return TermCounts(
        table(spark, data_dir, "abstract_words"),
        document="abstract_id",
        term="word_id",
        count="occurrences",
    )
