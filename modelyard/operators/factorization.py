"""Matrix factorisation by alternating least squares (ALS) for heavily skewed user and item distributions.

MLlib's `ALS` holds all of a user's ratings in one task. Here, duplicate user-item pairs are pre-aggregated, and each
user's normal equations are sums that support map-side aggregation. The objective is the same: squared error with
regularisation weighted by the number of ratings per user or item (Zhou et al., 2008).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.arrow import matrix_to_list_array
from modelyard.functions.text import compact_key
from modelyard.operators.lookup import SkewAwareLookup
from modelyard.params import (
    DEFAULT_SEED,
    Learner,
    Setting,
    Settings,
    to_int,
    number,
    positive_integer,
    text,
)
from modelyard.runtime.caching import cached
from modelyard.runtime.frames import require_absent, require_columns
from modelyard.runtime.scratch import ScratchTable


class RatingFactorizer(Learner):
    """Learns user and item latent factors. `prediction` is their dot product, or null for unseen users or items."""

    userCol = Setting("who rates; an id of any type", text, "user")
    itemCol = Setting("what is rated; an id of any type", text, "item")
    ratingCol = Setting(
        "the finite rating; each row is one observation", text, "rating"
    )
    rank = Setting("the number of factors", positive_integer, 10)
    regParam = Setting("the penalty per rating", number, 0.1)
    maxIter = Setting("how often both sides are solved", positive_integer, 10)
    seed = Setting("decides the starting factors", to_int, DEFAULT_SEED)

    def _check(self, settings: Settings) -> None:
        if settings.regParam <= 0:
            raise ValueError("regParam must be positive")

    def _fit(self, dataset: DataFrame) -> RatingFactorizerModel:
        settings = self.settings
        user_col, item_col, rating_col = require_columns(
            dataset, [settings.userCol, settings.itemCol, settings.ratingCol]
        )
        ratings_df = dataset.select(
            compact_key(user_col), compact_key(item_col), rating_col
        ).toDF("user", "item", "rating")
        agg_df = (
            ratings_df.dropna()
            .groupBy("user", "item")
            .agg(F.expr("count(*) AS n"), F.expr("sum(rating) AS total"))
        )
        # Item factors start nearly identical, so the first step fits each user's mean rating and later steps refine it.
        noise_sql = f"xxhash64({settings.seed}L, slot, item) / 9.2e19"
        initial_factors = F.expr(
            f"transform(sequence(1, {settings.rank}), slot -> if(slot = 1, 1D, {noise_sql}))"
        )
        factors: dict[str, SkewAwareLookup] = {}
        scratch_tables: dict[str, ScratchTable] = {}
        with cached(agg_df) as pairs_df:
            with_factors_df = pairs_df.withColumn("known", initial_factors)
            for side in ("user", "item") * settings.maxIter:
                # Materialise to truncate the lineage. Each factor table has a constant size, so measure it only once.
                factor_table = ScratchTable(self._solve(with_factors_df, side))
                if side in scratch_tables:
                    scratch_tables[side].free()
                    factors[side] = replace(factors[side], table=factor_table.rows)
                else:
                    factors[side] = SkewAwareLookup.measure(
                        factor_table.rows, [side], "ratings"
                    )
                scratch_tables[side], with_factors_df = factor_table, factors[
                    side
                ].attach(pairs_df, {"known": "factors"})
        return RatingFactorizerModel(settings, factors["user"], factors["item"])

    def _solve(self, pairs_df: DataFrame, side: str) -> DataFrame:
        """Solve for the user or item `factors`, holding the other side's factors (column `known`) fixed."""
        rank = self.settings.rank
        reg_param = self.settings.regParam

        @F.arrow_udf("array<double>")
        def solve(
            gram_upper: pa.Array, rhs: pa.Array, rating_counts: pa.Array
        ) -> pa.Array:
            rows, columns = np.triu_indices(rank)
            gram = np.empty((len(rating_counts), rank, rank))
            gram[:, rows, columns] = gram[:, columns, rows] = (
                gram_upper.flatten().to_numpy().reshape(-1, len(rows))
            )
            gram += reg_param * rating_counts.to_numpy()[:, None, None] * np.eye(rank)
            return matrix_to_list_array(
                np.linalg.solve(gram, rhs.flatten().to_numpy().reshape(-1, rank, 1))[
                    :, :, 0
                ]
            )

        gram_terms = [
            f"n * known[{i}] * known[{j}]"
            for i, j in combinations_with_replacement(range(rank), 2)
        ]
        equations_df = pairs_df.groupBy(side).agg(
            _sums(gram_terms).alias("products"),
            _sums([f"total * known[{i}]" for i in range(rank)]).alias("targets"),
            F.expr("sum(n) AS ratings"),
        )
        return equations_df.select(
            side, "ratings", solve("products", "targets", "ratings").alias("factors")
        )


def _sums(terms: Sequence[str]) -> Column:
    return F.expr(f"array({', '.join(f'sum({term})' for term in terms)})")


class RatingFactorizerModel(Model):
    """Fitted ALS model backed by lookup tables of user and item factors."""

    def __init__(
        self,
        settings: Settings,
        user_factors: SkewAwareLookup,
        item_factors: SkewAwareLookup,
    ) -> None:
        super().__init__()
        self.settings = settings
        self.users = user_factors
        self.items = item_factors

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_absent(dataset, ["prediction"])
        df = self.users.attach(
            dataset, {"_user": "factors"}, on=[compact_key(self.settings.userCol)]
        )
        df = self.items.attach(
            df, {"_item": "factors"}, on=[compact_key(self.settings.itemCol)]
        )
        dot_product_sql = " + ".join(
            f"_user[{i}] * _item[{i}]" for i in range(self.settings.rank)
        )
        return df.selectExpr(
            "* EXCEPT (_user, _item)", f"{dot_product_sql} AS prediction"
        )
