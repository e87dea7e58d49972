"""Splitters that divide a DataFrame into disjoint subsets, typically training and test sets."""

from __future__ import annotations

import math
from abc import abstractmethod
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.params import (
    DEFAULT_SEED,
    Configurable,
    Setting,
    Settings,
    to_int,
    numbers,
    sql_expressions,
)
from modelyard.runtime.scratch import store

_HASH_DIGITS = 8
_DIGEST_UPPER_BOUND = "g"


class Splitter(Configurable):
    """Base class for DataFrame splitters. An experiment requires exactly two splits: training, then test."""

    @abstractmethod
    def split(self, rows: DataFrame) -> list[DataFrame]:
        """Return the splits, each with the same columns as `rows`."""


def _upper_bounds(weights: Sequence[float]) -> list[Fraction]:
    """Return the upper bound in [0, 1] of every split but the last, as fractions to avoid floating-point error."""
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise ValueError(
            f"weights must be finite, not negative and not all zero, got {list(weights)}"
        )
    exact_weights = [Fraction(str(weight)) for weight in weights]
    return [
        cumulative / sum(exact_weights) for cumulative in accumulate(exact_weights[:-1])
    ]


def _split_index(position: Column, bounds: Sequence[float | str]) -> Column:
    split_id = F.lit(len(bounds))
    for index, bound in reversed(list(enumerate(bounds))):
        split_id = F.when(position < bound, index).otherwise(split_id)
    return split_id


class RandomSplitter(Splitter):
    """Assigns each row to a split independently at random, so even duplicate rows are split by weight.

    Assignments are materialized with the rows. `DataFrame.randomSplit` resamples on every read, which drops or
    duplicates rows if the input partitioning changes. If the rows have a key, `KeyedSplitter` avoids the copy.
    """

    weights = Setting("the parts' relative sizes", numbers)
    seed = Setting(
        "makes the draws repeatable for one order and partitioning of the input",
        to_int,
        None,
    )

    def _check(self, settings: Settings) -> None:
        _upper_bounds(settings.weights)

    def split(self, rows: DataFrame) -> list[DataFrame]:
        settings = self.settings
        split_id = _split_index(
            F.col("_part"), [float(bound) for bound in _upper_bounds(settings.weights)]
        )
        assigned_df = store(
            rows.withColumn("_part", F.rand(settings.seed)).withColumn(
                "_part", split_id
            ),
            "split",
        )
        return [
            assigned_df.filter(f"_part = {index}").drop("_part")
            for index in range(len(settings.weights))
        ]


class KeyedSplitter(Splitter):
    """Assigns each row to a split by the MD5 hash of `<seed>:<key>`.

    Rows with the same key go to the same split, regardless of row order, partitioning or the other rows.
    Each split is a deterministic filter that any other engine can reproduce.
    """

    weights = Setting("the parts' relative sizes", numbers)
    keys = Setting(
        "columns or SQL expressions that make up the key, joined by colons",
        sql_expressions,
    )
    seed = Setting("another seed gives an independent split", to_int, DEFAULT_SEED)

    def _check(self, settings: Settings) -> None:
        _upper_bounds(settings.weights)
        if not settings.keys:
            raise ValueError("keys must not be empty")

    def part_number(self) -> Column:
        """Return an expression for each row's zero-based split index."""
        settings = self.settings
        keys_sql = ", ".join(f"coalesce(string({key}), '')" for key in settings.keys)
        digest = F.expr(f"md5(concat_ws(':', '{settings.seed}', {keys_sql}))")
        # The digest's leading hex digits determine the split; fixed-width hex strings sort in numeric order.
        limits = [
            math.ceil(bound * 16**_HASH_DIGITS)
            for bound in _upper_bounds(settings.weights)
        ]
        bounds = [
            (
                f"{limit:0{_HASH_DIGITS}x}"
                if limit < 16**_HASH_DIGITS
                else _DIGEST_UPPER_BOUND
            )
            for limit in limits
        ]
        return _split_index(digest, bounds)

    def split(self, rows: DataFrame) -> list[DataFrame]:
        split_id = self.part_number()
        return [
            rows.filter(split_id == index)
            for index in range(len(self.settings.weights))
        ]
