"""Toxicity scoring by compression distance: toxic text compresses better with a zstandard dictionary of toxic text.

A toxic document differs from a non-toxic one by only a few words, and the noise between two independently trained
dictionaries would mask that signal, so the two are trained contrastively. The non-toxic (`ordinary`) dictionary holds
the most frequent words of non-toxic text, favouring those that share a prefix with a toxic word. The toxic dictionary
holds the same background words at the same offsets, followed by the toxic marker words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelyard.llm.calibration import Calibration, Histogram
from modelyard.llm.corpus import (
    deterministic_uniform,
    build_result_schema,
    settle,
    select_texts,
)
from modelyard.llm.shards import (
    ALPHANUMERIC_TABLE,
    ROW_BYTES,
    as_bytes,
    run_start_mask,
    iter_shards,
    split_words,
)

# Minimum bytes saved per window for each evidence level. Calibration determines the weight of each level.
SAVING_THRESHOLDS = (12, 20, 27, 34)

_NUM_FOLDS = 4
_STEM_LENGTH = 3
# Thresholds for a toxic marker word: its share of toxic documents and its log-likelihood ratio against the base rate.
_MARKER_SHARE, _MARKER_SURPRISE = 0.75, 6.0
# zstandard leaves a frame uncompressed unless compression saves several bytes. This padding guarantees that saving.
_PADDING = bytes(24)
_CHECKSUM_BYTES = 32


class CompressionDictionaries(NamedTuple):
    toxic: bytes
    ordinary: bytes


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: CompressionDictionaries
    calibration: Calibration
    window_words: int

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        window_words: int = 8,
        sample_bytes: int = 16 << 20,
        dictionary_bytes: int = 512 << 10,
    ) -> ToxicityModel:
        """Fit on deduplicated rows of `text` and `label` (1 is toxic). Labels other than 0 and 1 are ignored.

        The dictionaries are trained on at most `sample_bytes` per class. Calibration uses out-of-fold scores for
        all examples. If there are no toxic examples, no text is classified as toxic.
        """
        labelled = (
            select_texts(examples, F.col("label").cast("int"))
            .filter("label IN (0, 1)")
            .distinct()
        )
        labelled = settle(
            labelled.withColumn("fold", F.pmod(F.hash("text"), F.lit(_NUM_FOLDS))),
            "toxicity-examples",
        )
        vocabulary, fold_counts = _count_document_frequencies(
            _sample_by_class(labelled, sample_bytes)
        )
        total_counts = fold_counts.sum(axis=0)
        fold_dicts = [
            _train_dictionaries(vocabulary, total_counts - held_out, dictionary_bytes)
            for held_out in fold_counts
        ]

        def score_out_of_fold(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            scorers = [
                _CompressionScorer(dictionaries, window_words)
                for dictionaries in fold_dicts
            ]
            for shard in iter_shards(batches):
                for fold, scorer in enumerate(scorers):
                    fold_rows = shard.filter(pc.equal(shard["fold"], fold))
                    evidence = pa.array(
                        scorer.measure(fold_rows["text"])[0].tolist(),
                        pa.list_(pa.int32()),
                    )
                    yield pa.record_batch(
                        {"label": fold_rows["label"], "evidence": evidence}
                    )

        scored = labelled.mapInArrow(
            score_out_of_fold, "label int, evidence array<int>"
        )
        calibration = Calibration.fit(Histogram.of(scored, len(SAVING_THRESHOLDS) + 1))
        return cls(
            _train_dictionaries(vocabulary, total_counts, dictionary_bytes),
            calibration,
            window_words,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each document's toxicity probability (`score`) and the most bytes saved by a window (`best_saving`).

        Null, empty or wordless text gets the same score as a short text with no evidence. Rows are scored
        independently, including duplicates and rows with a null id.
        """
        dictionaries = self.dictionaries
        calibration = self.calibration
        window_words = self.window_words

        def score_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            scorer = _CompressionScorer(dictionaries, window_words)
            for shard in iter_shards(batches):
                evidence, max_savings = scorer.measure(shard["text"])
                scores = calibration.probabilities(evidence)
                yield pa.record_batch(
                    {
                        "doc_id": shard["doc_id"],
                        "score": scores,
                        "best_saving": max_savings,
                    }
                )

        texts_df = select_texts(docs, "doc_id")
        return texts_df.mapInArrow(
            score_shards,
            build_result_schema(texts_df, "score double, best_saving long"),
        )


class _CompressionScorer:
    """Compares compressed window sizes under both dictionaries. Each word is a separate frame, so results are cached."""

    def __init__(
        self, dictionaries: CompressionDictionaries, window_words: int
    ) -> None:
        compress_toxic, compress_ordinary = (
            _make_compressor(content).compress for content in dictionaries
        )

        @lru_cache(maxsize=1 << 17)
        def compute_saving(word: bytes) -> int:
            frame = _frame_word(word) + _PADDING
            return len(compress_ordinary(frame)) - len(compress_toxic(frame))

        self.saving = compute_saving
        self.window_words = window_words

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the evidence features and the maximum window saving for each text.

        The features are log-scaled: the whole multiples of each threshold summed over windows, and the window count.
        """
        words = split_words(texts, ALPHANUMERIC_TABLE)
        word_savings = np.fromiter(
            map(self.saving, as_bytes(words.vocabulary)), np.int64
        )[words.ids]
        word_rows = words.rows
        window_starts = np.flatnonzero(
            (np.arange(len(word_rows)) - words.bounds[word_rows]) % self.window_words
            == 0
        )
        savings = np.add.reduceat(word_savings, window_starts)
        window_rows = word_rows[window_starts]

        hits = [
            np.bincount(window_rows, np.maximum(savings, 0) // threshold, len(texts))
            for threshold in SAVING_THRESHOLDS
        ]
        hit_buckets = [
            np.minimum(np.rint(2 * np.log2(1 + count)), 10) for count in hits
        ]
        log_length = np.minimum(np.log2(1 + words.counts / self.window_words), 12)
        max_savings = np.zeros(len(texts), np.int64)
        np.maximum.at(max_savings, window_rows, savings)
        return np.column_stack([*hit_buckets, log_length]).astype(np.int32), max_savings


def _frame_word(word: bytes, seal: int = _CHECKSUM_BYTES) -> bytes:
    """Append up to `seal` checksum bytes to a word, so a whole-word match outweighs accidental substring matches."""
    return b" " + word + sha256(word).digest()[:seal]


def _make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        search_log=5,
        window_log=20,
        hash_log=16,
        chain_log=16,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _sample_by_class(labelled: DataFrame, max_bytes: int) -> pa.Table:
    """Sample whole examples deterministically by hash, up to `max_bytes` per class."""
    row_bytes = F.octet_length("text") + ROW_BYTES
    class_bytes = dict(labelled.groupBy("label").agg(F.sum(row_bytes)).collect())
    fraction = F.when(F.col("label") == 1, max_bytes / class_bytes.get(1, 1)).otherwise(
        max_bytes / class_bytes.get(0, 1)
    )
    running_bytes = F.sum(row_bytes).over(
        Window.partitionBy("label").orderBy(deterministic_uniform("text"))
    )
    return (
        labelled.filter(deterministic_uniform("text") < fraction)
        .withColumn("taken", running_bytes)
        .filter(f"taken <= {max_bytes}")
        .toArrow()
    )


def _count_document_frequencies(sample: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """Return the sample's vocabulary and each word's document frequency by fold and label."""
    vocabularies, doc_frequencies = [], []
    for fold, label in np.ndindex(_NUM_FOLDS, 2):
        subset = sample.filter(
            (pc.field("fold") == fold) & (pc.field("label") == label)
        )
        words = split_words(subset["text"].combine_chunks(), ALPHANUMERIC_TABLE)
        doc_word_pairs = np.sort(words.rows << 32 | words.ids)
        vocabularies.append(words.vocabulary)
        doc_frequencies.append(
            np.bincount(doc_word_pairs[run_start_mask(doc_word_pairs)] & 0xFFFFFFFF)
        )
    vocabulary = pa.concat_arrays(vocabularies).unique().sort()
    counts = np.zeros((2 * _NUM_FOLDS, len(vocabulary)), np.int32)
    for row, subset_vocabulary, frequencies in zip(
        counts, vocabularies, doc_frequencies
    ):
        row[pc.index_in(subset_vocabulary, vocabulary).to_numpy()] = frequencies
    return vocabulary, counts.reshape(_NUM_FOLDS, 2, len(vocabulary))


def _train_dictionaries(
    vocabulary: pa.Array, counts: np.ndarray, dictionary_bytes: int
) -> CompressionDictionaries:
    ordinary_counts, toxic_counts = counts
    base_rate = (toxic_counts.sum() + 1) / (counts.sum() + 2)
    toxic_rate = np.clip(
        toxic_counts / np.maximum(toxic_counts + ordinary_counts, 1), 1e-9, 1 - 1e-9
    )
    llr = toxic_counts * np.log(toxic_rate / base_rate) + ordinary_counts * np.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    is_marker = (toxic_rate >= base_rate + _MARKER_SHARE * (1 - base_rate)) & (
        llr >= _MARKER_SURPRISE
    )
    # Markers with a higher log-likelihood ratio (LLR) keep more checksum bytes, so matching them saves more.
    checksum_lengths = np.where(is_marker, 2 * llr, _CHECKSUM_BYTES).astype(int)

    def pack_top_words(mask: np.ndarray, scores: np.ndarray) -> bytes:
        ranked = np.flatnonzero(mask)[
            np.argsort(-scores[mask], kind="stable")[
                : dictionary_bytes // _CHECKSUM_BYTES
            ]
        ]
        return b"".join(
            map(
                _frame_word, as_bytes(vocabulary.take(ranked)), checksum_lengths[ranked]
            )
        )[: dictionary_bytes // 2]

    stems = pc.utf8_slice_codeunits(vocabulary, 0, _STEM_LENGTH)
    has_marker_stem = pc.is_in(stems, stems.filter(is_marker)).to_numpy(
        zero_copy_only=False
    )
    background = pack_top_words(
        ~is_marker & (ordinary_counts > 0),
        np.where(has_marker_stem, 100, 1) * ordinary_counts,
    )
    markers = pack_top_words(is_marker, llr)
    # 0xFF never occurs in UTF-8, so it can replace the markers without matching any text.
    filler = b"\xff" * 8
    return CompressionDictionaries(
        filler + background + markers + filler,
        filler + background + b"\xff" * len(markers) + filler,
    )
