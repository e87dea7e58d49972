"""Score documents by their likelihood under a language model fitted to the training corpus.

Both models lowercase A-Z, split text on ASCII whitespace and append an end-of-text marker.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.context_mixing import Mixer, EvidenceCache, EncodedTexts, EventTable
from modelyard.llm.context_tables import ContextTable, count_contexts
from modelyard.llm.corpus import (
    deterministic_uniform,
    build_result_schema,
    settle,
    total_text_bytes,
    select_texts,
)
from modelyard.llm.shards import iter_shards, split_short_words
from modelyard.llm.word_tables import count_words, sum_word_vectors

_SHARD_BYTES = 1 << 20
# Bytes of input text per slice of the count table, and per scoring lane (a hash bucket of documents).
_SLICE_BYTES, _SCORING_BYTES = 8 << 20, 12 << 20


@dataclass(frozen=True)
class ContextMixingModel:
    """Bit-level predictors over several hashed contexts, mixed by gated weights that adapt online within each text."""

    table: ContextTable
    mixer: Mixer

    @classmethod
    def fit(
        cls, docs: DataFrame, tuning_share: float = 1 / 16, lane_bytes: int = 1 << 20
    ) -> ContextMixingModel:
        """Count each distinct context in the documents, with no cap on cardinality, and train the mixer.

        The mixer must learn to weight the predictors on unseen text, so it is trained on a `tuning_share` fraction of
        the texts before their counts are added. Its parameters are averaged over mixers that each train on about
        `lane_bytes` of that sample. With no training documents, every byte costs eight bits.
        """
        if not 0 <= tuning_share < 1 or lane_bytes < 1:
            raise ValueError(
                "tuning_share must be at least 0 and below 1, and lane_bytes at least 1"
            )
        rows = select_texts(docs)
        is_tuning = deterministic_uniform("text") < tuning_share
        tuning_rows = settle(rows.filter(is_tuning), "tuning-texts")
        n_slices = 1 + total_text_bytes(docs) // _SLICE_BYTES
        base_table = ContextTable.of(
            count_contexts(rows.filter(~is_tuning), n_slices), n_slices
        )
        mixer = _train_mixer(tuning_rows, base_table, lane_bytes)
        base_table.common.destroy()
        return cls(
            ContextTable.of(
                count_contexts(tuning_rows, n_slices, base_table.stored), n_slices
            ),
            mixer,
        )

    def score(self, docs: DataFrame, *passthrough_cols: str | Column) -> DataFrame:
        """Return each row's `doc_id`, `passthrough_cols`, code length in `bits` and `bits_per_byte`.

        The code length includes the end-of-text marker; null or empty text is scored as the marker alone.
        Duplicate rows are all scored.
        """
        rows = select_texts(docs, "doc_id", *passthrough_cols)
        mixer = self.mixer
        broadcast_table = self.table.common
        columns = rows.drop("text").columns
        schema = build_result_schema(rows, "bits double, bits_per_byte double")
        # Each task gets its own empty copy of the cache, shared across that task's lanes.
        cache = EvidenceCache()

        def score_shards(
            batches: Iterator[pa.RecordBatch], table: EventTable
        ) -> Iterator[pa.RecordBatch]:
            for shard in iter_shards(batches, _SHARD_BYTES):
                encoded = EncodedTexts(shard["text"])
                bits = mixer.code_lengths(encoded, table, cache)
                results = {"bits": bits, "bits_per_byte": bits / encoded.sizes}
                yield pa.record_batch({name: shard[name] for name in columns} | results)

        if self.table.is_whole:
            return rows.mapInArrow(
                lambda batches: score_shards(batches, broadcast_table.value), schema
            )
        n_lanes = max(
            1 + total_text_bytes(docs) // _SCORING_BYTES,
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        bucketed = rows.withColumn(
            "lane", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_lanes))
        )
        return settle(
            self.table.map_lanes(bucketed, n_lanes, score_shards, schema),
            "code-lengths",
        )


def _train_mixer(rows: DataFrame, contexts: ContextTable, lane_bytes: int) -> Mixer:
    """Train one mixer online per `lane_bytes` of text, in deterministic order, and average their parameters."""
    cache = EvidenceCache()

    def train_lane(
        batches: Iterator[pa.RecordBatch], table: EventTable
    ) -> Iterator[pa.RecordBatch]:
        mixer = Mixer.untrained()
        for shard in iter_shards(batches, _SHARD_BYTES):
            mixer.learn(EncodedTexts(shard["text"]), table, cache)
        params = np.concatenate([mixer.weights.ravel(), mixer.refinement])
        yield pa.record_batch({"slot": np.arange(len(params)), "value": params})

    n_lanes = 1 + total_text_bytes(rows) // lane_bytes
    bucketed = rows.distinct().withColumn(
        "lane", F.pmod(F.hash("text"), F.lit(n_lanes))
    )
    lane_params = contexts.map_lanes(
        bucketed,
        n_lanes,
        train_lane,
        "slot long, value float",
        deterministic_uniform("text"),
    )
    means = settle(lane_params, "mixers").groupBy("slot").avg("value").collect()
    untrained = Mixer.untrained()
    if not means:
        return untrained
    weights, refinement = np.split(
        np.array([mean for _, mean in sorted(means)], np.float32),
        [untrained.weights.size],
    )
    return Mixer(weights.reshape(untrained.weights.shape), refinement)


@dataclass(frozen=True)
class UnigramModel:
    """Baseline unigram model with add-one smoothing and a single bucket for out-of-vocabulary words."""

    words: DataFrame
    documents: int
    tokens: int
    distinct_tokens: int

    @classmethod
    def fit(cls, docs: DataFrame) -> UnigramModel:
        partial_counts = count_words(
            select_texts(docs, F.lit(0).alias("group")), split_short_words
        )
        # Counts are already summed per task, so repartition first to skip a redundant map-side aggregation.
        totals = (
            partial_counts.repartition("word")
            .groupBy("word")
            .agg(F.sum("count").alias("uses"))
        )
        words = settle(totals, "word-counts").withColumn(
            "vector", F.array(F.lit(1.0), F.log10(F.col("uses") + 1))
        )
        vocab_size, n_words = words.agg(F.count("*"), F.sum("uses")).first()
        n_docs = docs.count()
        return cls(words, n_docs, (n_words or 0) + n_docs, vocab_size + min(n_docs, 1))

    def score(self, docs: DataFrame, *passthrough_cols: str | Column) -> DataFrame:
        """Return each document's `passthrough_cols`, `n_tokens`, `n_known` (in vocabulary) and `log10_probability`."""
        vector_sums = sum_word_vectors(
            select_texts(docs, "doc_id", *passthrough_cols),
            self.words,
            2,
            split_short_words,
        )
        n_known = F.col("sums")[0]
        log_counts = F.col("sums")[1]
        n_tokens = F.col("n_words") + 1
        log_end_count = math.log10(self.documents + 1)
        log_normalizer = math.log10(self.tokens + self.distinct_tokens + 1)
        return vector_sums.select(
            *vector_sums.drop("n_words", "sums").columns,
            n_tokens.alias("n_tokens"),
            (n_known.cast("long") + min(self.documents, 1)).alias("n_known"),
            (log_counts + log_end_count - n_tokens * log_normalizer).alias(
                "log10_probability"
            ),
        )
