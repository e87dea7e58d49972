"""Word-based language identification, with backoff to progressively shorter character n-grams for unseen words."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.corpus import settle, materialize_lookup, select_texts, text_or_empty
from modelyard.llm.shards import TokenizedShard, split_words
from modelyard.llm.word_tables import count_words, sum_word_vectors, vector_sum
from modelyard.operators.lookup import SkewAwareLookup
from modelyard.runtime.frames import union_by_name

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

_MAX_WORD_LENGTH = 48


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier that stores a `vector` of per-language log10 frequencies per training word and n-gram."""

    languages: Sequence[str]
    words: DataFrame
    grams: SkewAwareLookup
    longest_gram: int

    @classmethod
    def fit(cls, docs: DataFrame, longest_gram: int = 4) -> LanguageIdentifier:
        """Train on the `text` of all rows with a non-null `lang`."""
        labelled = select_texts(docs, F.col("lang").cast("string")).filter(
            "lang IS NOT NULL"
        )
        languages = sorted(
            row.lang
            for row in labelled.select("lang")
            .distinct()
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(
                f"lang has more than {MAX_LANGUAGES} values, so it cannot be a language"
            )
        languages = languages or [UNDETERMINED]
        n_languages = len(languages)

        indexed = labelled.withColumn(
            "group", F.array_position(F.lit(languages), F.col("lang")) - 1
        )
        lang_counts = (
            F.sum(F.when(F.col("group") == i, F.col("count")).otherwise(0))
            for i in range(n_languages)
        )
        words = (
            count_words(indexed, _extract_letter_runs)
            .groupBy("word")
            .agg(F.array(*lang_counts).alias("counts"))
        )
        words = settle(words, "language-words")
        word_totals = words.agg(vector_sum("counts", n_languages)).first()[0]

        # Every shorter n-gram is a prefix of a max-length one (truncated at the word's end), so explode words only once.
        total_counts = vector_sum("counts", n_languages).alias("counts")
        longest_ngrams = (
            _explode_ngrams(words, longest_gram, whole=False)
            .groupBy("gram")
            .agg(total_counts)
        )
        prefixes = F.explode(
            F.transform(
                F.sequence(F.lit(1), F.length("gram")),
                lambda size: F.left("gram", size),
            )
        )
        ngrams = (
            longest_ngrams.select(prefixes.alias("gram"), "counts")
            .filter("gram != ' '")
            .groupBy("gram")
            .agg(total_counts)
        )
        ngrams = settle(ngrams, "language-grams")
        vector = F.lit(None).cast("array<double>")
        for size, totals in (
            ngrams.groupBy(F.length("gram")).agg(total_counts).collect()
        ):
            vector = F.when(
                F.length("gram") == size, _log_frequencies(totals)
            ).otherwise(vector)

        frequency = F.expr(
            "aggregate(counts, 0L, (total, part) -> total + part) AS uses"
        )
        ngram_lookup = materialize_lookup(
            ngrams.select("gram", frequency, vector.alias("vector")),
            ["gram"],
            "gram-scores",
        )
        word_table = words.select(
            "word", frequency, _log_frequencies(word_totals).alias("vector")
        )
        return cls(languages, word_table, ngram_lookup, longest_gram)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return each document's highest-scoring language (`lang_pred`) and its posterior probability (`score`).

        Ties are broken alphabetically. Text that is null or has no letters gets `und` with score 0, as does all text
        if the model had no training data. Returns one row per input row, including duplicates and null ids.
        """
        rows = select_texts(
            docs, "doc_id", text_or_empty().rlike(r"\p{L}").alias("has_letter")
        )
        vector_sums = sum_word_vectors(
            rows, self.words, len(self.languages), _extract_letter_runs, self._back_off
        )
        max_score = F.array_max("sums")
        language = F.element_at(
            F.lit(list(self.languages)), F.array_position("sums", max_score).cast("int")
        )
        normalizer = F.aggregate(
            "sums", F.lit(0.0), lambda acc, x: acc + F.pow(10.0, x - max_score)
        )
        predictions = vector_sums.withColumn(
            "lang_pred", F.when(F.col("has_letter"), language).otherwise(UNDETERMINED)
        )
        score = F.when(F.col("lang_pred") == UNDETERMINED, 0.0).otherwise(
            1 / normalizer
        )
        return predictions.select("doc_id", "lang_pred", score.alias("score"))

    def _back_off(self, oov_words: DataFrame) -> DataFrame:
        """Average each out-of-vocabulary word's known n-gram vectors, using the longest n-gram size with a match."""
        mean_vector = F.array(
            *(F.avg(F.col("vector")[i]) for i in range(len(self.languages)))
        )
        resolved = []
        for size in range(self.longest_gram, 0, -1):
            scored = self.grams.attach(
                _explode_ngrams(oov_words, size, whole=True), {"vector": "vector"}
            )
            means = settle(
                scored.groupBy("word").agg(
                    F.when(F.count("vector") > 0, mean_vector).alias("vector")
                ),
                "backoff",
            )
            resolved.append(means.filter("vector IS NOT NULL"))
            oov_words = means.filter("vector IS NULL").select("word")
            if oov_words.isEmpty():
                break
        return union_by_name(resolved)


def _extract_letter_runs(strings: pa.Array) -> TokenizedShard:
    """Tokenize into lowercase letter runs. Very long runs, as in scripts without spaces, become several words."""
    letters = pc.replace_substring_regex(pc.utf8_lower(strings), r"[^\pL\pM ]+", " ")
    return split_words(
        pc.replace_substring_regex(letters, f"[^ ]{{{_MAX_WORD_LENGTH}}}", r"\0 ")
    )


def _explode_ngrams(words: DataFrame, size: int, whole: bool) -> DataFrame:
    """Explode each space-padded word into one row per character n-gram (`gram`).

    If `whole` is set, only full-length n-grams are emitted, and a word too short to have one gets null.
    """
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    last_start = F.length(padded) - (size - 1 if whole else 0)
    exploded = words.withColumn(
        "start",
        F.explode_outer(F.when(last_start >= 1, F.sequence(F.lit(1), last_start))),
    )
    return exploded.select(
        *words.columns, F.substring(padded, F.col("start"), size).alias("gram")
    )


def _log_frequencies(totals: Sequence[int | None]) -> Column:
    """Convert `counts` to log10 relative frequencies. Unseen terms get a tenth of the lowest possible frequency."""
    penalty = -1 - math.log10(max(total or 1 for total in totals))
    log_freqs = (
        F.log10(F.col("counts")[i] / (total or 1)) for i, total in enumerate(totals)
    )
    return F.array(*(F.coalesce(log_freq, F.lit(penalty)) for log_freq in log_freqs))
