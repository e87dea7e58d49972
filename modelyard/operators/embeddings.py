"""Word embeddings from co-occurrence counts.

MLlib's `Word2Vec` holds the vectors for the entire vocabulary in every task. Skip-gram training approximates the
pointwise mutual information (PMI) of word-context pairs (Levy and Goldberg, 2014), which an aggregation can compute.
A sparse random projection then reduces each word's PMI vector while approximately preserving cosine similarity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.arrow import matrix_to_list_array, owners, group_into_lists
from modelyard.functions.expressions import quoted
from modelyard.functions.vectors import vector_size_metadata
from modelyard.operators.lookup import SkewAwareLookup
from modelyard.params import (
    DEFAULT_SEED,
    Learner,
    Setting,
    Settings,
    to_int,
    positive_integer,
    text,
)
from modelyard.runtime.frames import partition_by_key, require_absent, require_columns
from modelyard.runtime.scratch import store

# Number of hashed indices per context word. It is odd so the signed contributions cannot all cancel out.
_SLOTS_PER_NEIGHBOUR = 5
# Weight of a word as its own context. Prevents a zero vector for words with no informative context.
_SELF_WEIGHT = 1e-3


class ContextEmbedder(Learner):
    """Learns unit-norm word embeddings and averages them per row. Rows with no in-vocabulary words get zeros."""

    idCol = Setting("a column that is unique and never null", text)
    inputCol = Setting("the token lists", text, "tokens")
    outputCol = Setting("the mean vector", text, "embedding")
    vectorSize = Setting("the vectors' length", positive_integer, 100)
    minCount = Setting(
        "the fewest uses for which a word gets a vector", positive_integer, 5
    )
    windowSize = Setting(
        "how many words on each side are neighbours", positive_integer, 2
    )
    seed = Setting("decides the projection", to_int, DEFAULT_SEED)

    def _fit(self, dataset: DataFrame) -> ContextEmbedderModel:
        settings = self.settings
        require_columns(dataset, [settings.idCol, settings.inputCol])
        pairs_df = store(
            _count_cooccurrences(dataset, settings.inputCol, settings.windowSize),
            "neighbours",
        )
        marginals_df = pairs_df.groupBy("word").agg(
            F.sum("uses").alias("occurrences"),
            F.sum("meetings").alias("company"),
            F.count("*").alias("partners"),
        )
        vocab = SkewAwareLookup.build(
            marginals_df.filter(F.col("occurrences") >= settings.minCount),
            ["word"],
            "partners",
        )
        weights_df = _compute_association_weights(
            partition_by_key(pairs_df, ["word", "neighbour"]), vocab
        )
        vectors_df = _random_project(weights_df, settings.vectorSize, settings.seed)
        vectors_with_counts_df = vectors_df.join(
            vocab.table.select("word", "occurrences"), "word"
        )
        return ContextEmbedderModel(
            settings,
            SkewAwareLookup.build(vectors_with_counts_df, ["word"], "occurrences"),
        )


def _count_cooccurrences(
    rows: DataFrame, tokens_col: str, window_size: int
) -> DataFrame:
    """Count symmetric co-occurrences (`meetings`) per `word` and `neighbour`. Self-pairs hold word counts in `uses`."""
    slices_sql = ", ".join(
        f"slice(_tokens, {offset + 1}, size(_tokens))"
        for offset in range(window_size + 1)
    )
    offset_cols = [f"ahead{offset}" for offset in range(window_size + 1)]
    forward_counts_df = (
        rows.selectExpr(f"{quoted(tokens_col)} AS _tokens")
        .selectExpr(f"inline(arrays_zip({slices_sql})) AS ({', '.join(offset_cols)})")
        .selectExpr(
            "ahead0 AS earlier",
            f"posexplode(array({', '.join(offset_cols)})) AS (gap, later)",
        )
        .filter("later IS NOT NULL")
        .groupBy("earlier", "later")
        .agg(
            F.expr("count_if(gap = 0) AS alone"),
            F.expr("count_if(gap > 0) AS together"),
        )
    )
    symmetric_pairs_sql = (
        "stack(2, earlier, later, alone, together, later, earlier, 0L, together)"
    )
    return (
        forward_counts_df.selectExpr(
            f"{symmetric_pairs_sql} AS (word, neighbour, uses, meetings)"
        )
        .groupBy("word", "neighbour")
        .agg(F.sum("uses").alias("uses"), F.sum("meetings").alias("meetings"))
    )


def _compute_association_weights(
    pairs_df: DataFrame, vocab: SkewAwareLookup
) -> DataFrame:
    """Compute a positive `weight` for in-vocabulary pairs with positive PMI, and for self-pairs."""
    (total_cooccurrences,) = vocab.table.agg(F.sum("company")).first()
    pairs_df = vocab.attach(pairs_df, {"company": "company"})
    pairs_df = vocab.attach(
        pairs_df, {"neighbour_company": "company"}, on=[F.col("neighbour")]
    ).dropna()
    pmi_sql = f"ln(try_divide(meetings * {total_cooccurrences or 0}D, double(company) * neighbour_company))"
    # PMI is biased towards rare pairs, so scale it by the square root of the co-occurrence count.
    weight_sql = f"greatest({pmi_sql}, 0) * sqrt(meetings) + if(word = neighbour, {_SELF_WEIGHT}D, 0)"
    return pairs_df.selectExpr("word", "neighbour", f"{weight_sql} AS weight").filter(
        "weight > 0"
    )


def _random_project(weights_df: DataFrame, size: int, seed: int) -> DataFrame:
    """Project each word's context weights to a unit-norm `embedding` using signed feature hashing."""
    hashes_sql = ", ".join(
        f"xxhash64({seed}L, {i}, neighbour)" for i in range(_SLOTS_PER_NEIGHBOUR)
    )
    entries_df = weights_df.selectExpr(
        "word", "weight", f"explode(array({hashes_sql})) AS draw"
    ).selectExpr(
        "word", f"int(pmod(draw, {size})) AS slot", "sign(draw) * weight AS value"
    )
    vectors_df = _sum_by_slot(entries_df, "word", size)
    return vectors_df.selectExpr(
        "word", "transform(sums, value -> float(value / length)) AS embedding"
    )


def _sum_by_slot(entries_df: DataFrame, key_col: str, size: int) -> DataFrame:
    """Aggregate sparse (`slot`, `value`) entries into a dense `sums` array per key, with its L2 norm in `length`."""
    return (
        entries_df.groupBy(key_col, "slot")
        .agg(F.sum("value").alias("value"))
        .groupBy(key_col)
        .agg(
            F.expr("map_from_entries(collect_list((slot, value))) AS filled"),
            F.expr("sqrt(sum(value * value)) AS length"),
        )
        .selectExpr(
            quoted(key_col),
            f"transform(sequence(0, {size - 1}), slot -> nvl(filled[slot], 0D)) AS sums",
            "length",
        )
    )


def _sum_vectors(tokens_col: str, vectors: DataFrame, size: int) -> Column:
    """Sum each row's word vectors without a shuffle. `vectors` must be small enough to broadcast.

    Returns a struct of `_sums` (the sum, followed by the matched token count) and `_others` (the unmatched tokens).
    """
    table = vectors.select("word", "embedding").toArrow()
    matrix = pc.list_flatten(table["embedding"]).to_numpy().reshape(len(table), size)
    augmented_matrix = np.vstack([matrix.T, np.ones(len(table), matrix.dtype)])
    sc = vectors.sparkSession.sparkContext
    broadcast_vectors = sc.broadcast(
        (table["word"].combine_chunks(), np.ascontiguousarray(augmented_matrix))
    )

    @F.arrow_udf("_sums array<double>, _others array<string>")
    def sum_embeddings(token_lists: pa.Array) -> pa.Array:
        vocab, dimensions = broadcast_vectors.value
        tokens = token_lists.flatten()
        row_indices = owners(token_lists)
        word_ids = pc.index_in(tokens, vocab).fill_null(-1).to_numpy().astype(np.intp)
        is_matched = word_ids >= 0
        matched_rows = row_indices[is_matched]
        matched_ids = word_ids[is_matched]
        sums = np.column_stack(
            [
                np.bincount(matched_rows, dim[matched_ids], len(token_lists))
                for dim in dimensions
            ]
        )
        unmatched_tokens = group_into_lists(
            tokens.filter(~is_matched), row_indices[~is_matched], len(token_lists)
        )
        return pa.StructArray.from_arrays(
            [matrix_to_list_array(sums), unmatched_tokens], ["_sums", "_others"]
        )

    return sum_embeddings(tokens_col)


class ContextEmbedderModel(Model):
    """Fitted embedding model backed by a lookup table of word vectors."""

    def __init__(self, settings: Settings, vectors: SkewAwareLookup) -> None:
        super().__init__()
        self.settings = settings
        self.vectors = vectors

    def words(self) -> DataFrame:
        """Return the vocabulary with columns `word`, `occurrences` and `embedding`."""
        return self.vectors.table.selectExpr(
            "word", "occurrences", "CAST(embedding AS array<double>)"
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        settings = self.settings
        size = self.settings.vectorSize
        require_absent(dataset, [settings.outputCol])
        broadcast_sums = _sum_vectors(
            settings.inputCol, self.vectors.broadcast_part(), size
        )
        df = dataset.withColumn("_common", broadcast_sums).select("*", "_common.*")
        if not self.vectors.fits_broadcast():
            combined_sums = F.expr(
                "coalesce(zip_with(_sums, _rare, (a, b) -> a + b), _sums)"
            )
            df = df.join(self._rare_sums(df), settings.idCol, "left").withColumn(
                "_sums", combined_sums
            )
        mean = F.expr(
            f"transform(slice(_sums, 1, {size}), total -> total / greatest(_sums[{size}], 1))"
        )
        embedding = array_to_vector(mean).alias(
            settings.outputCol, metadata=vector_size_metadata(size)
        )
        return df.select(*map(quoted, dataset.columns), embedding)

    def _rare_sums(self, rows: DataFrame) -> DataFrame:
        """Sum vectors via a join for words that did not fit in the broadcast. These are a small share of all tokens."""
        id_col = self.settings.idCol
        tokens_df = self.vectors.attach(
            rows.select(id_col, F.explode_outer("_others").alias("word")),
            {"vector": "embedding"},
        )
        entries_df = tokens_df.selectExpr(
            quoted(id_col), "posexplode(array_append(vector, 1F)) AS (slot, value)"
        )
        return _sum_by_slot(entries_df, id_col, self.settings.vectorSize + 1).select(
            id_col, F.col("sums").alias("_rare")
        )
