"""Label and feature encoding from an R-style formula, for categorical columns of any cardinality."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from modelyard.functions.arrow import sparse_vector
from modelyard.functions.expressions import quoted
from modelyard.functions.text import compact_key
from modelyard.functions.vectors import vector_size_metadata
from modelyard.operators.categories import Categories
from modelyard.params import Learner, Setting, Settings, text
from modelyard.runtime.frames import require_absent, require_columns

_FORMULA_PATTERN = re.compile(r"\s*\w+\s*~\s*\w+\s*(?:[+:]\s*\w+\s*)*")


class FormulaEncoder(Learner):
    """Builds `label` and `features` from a formula such as `y ~ x + kind + kind:x`.

    Features follow the order of the terms. A numeric column yields one feature. A string column is one-hot encoded
    by descending frequency; as a main effect, it drops the last category as the reference level. An interaction `a:b`
    yields one feature per combination. MLlib's `RFormula` has richer syntax but holds every category in one process.
    """

    formula = Setting(
        "target ~ terms joined by +, where a term is columns joined by :", text
    )

    def _check(self, settings: Settings) -> None:
        if not _FORMULA_PATTERN.fullmatch(settings.formula):
            raise ValueError(
                f"{settings.formula!r} is not of the form 'y ~ a + b + a:b'"
            )

    def _fit(self, dataset: DataFrame) -> FormulaModel:
        target, rhs = self.settings.formula.split("~")
        terms = [
            tuple(require_columns(dataset, map(str.strip, term.split(":"))))
            for term in rhs.split("+")
        ]
        input_cols = dict.fromkeys(name for term in terms for name in term)
        string_cols = [
            name
            for name in input_cols
            if isinstance(dataset.schema[name].dataType, StringType)
        ]
        categories = (
            dict(
                zip(
                    string_cols, Categories.learn(dataset, string_cols, decodable=False)
                )
            )
            if string_cols
            else {}
        )
        return FormulaModel(target.strip(), list(dict.fromkeys(terms)), categories)


class FormulaModel(Model):
    """Fitted formula with its terms and the categories of each string column. Unseen categories encode as zeros."""

    def __init__(
        self,
        target: str,
        terms: Sequence[Sequence[str]],
        categories: Mapping[str, Categories],
    ) -> None:
        super().__init__()
        self.target = target
        self.terms = terms
        self.categories = categories

    def _transform(self, dataset: DataFrame) -> DataFrame:
        (target,) = require_columns(dataset, [self.target])
        require_absent(dataset.drop(target), ["label", "features"])
        df = dataset
        for name, categories in self.categories.items():
            df = categories.encode(df, compact_key(name), f"_number_{name}")

        num_features, entries = 0, []
        for term in self.terms:
            size, index, value = self._block(term)
            entries.append(
                f"if({index} < {size}, named_struct('slot', int({num_features} + {index}), 'value', {value}), null)"
            )
            num_features += size
        nonzero_entries = F.expr(
            f"filter(array({', '.join(entries)}), entry -> entry.value != 0)"
        )
        features = sparse_vector(
            num_features, F.col("_entries.slot"), F.col("_entries.value")
        )
        return (
            df.withColumn("_entries", nonzero_entries)
            .select(
                *map(quoted, dataset.columns),
                features.alias("features", metadata=vector_size_metadata(num_features)),
            )
            .withColumn("label", F.col(quoted(target)).cast("double"))
        )

    def _block(self, term: Sequence[str]) -> tuple[int, str, str]:
        """Return a term's feature count and SQL expressions for the index and value of each row's active feature."""
        size, index, value = 1, "0", "1D"
        for name in term:
            if name in self.categories:
                size *= self.categories[name].size
                index = f"({index}) * {self.categories[name].size} + {quoted('_number_' + name)}"
            else:
                value += f" * coalesce(double({quoted(name)}), raise_error('null in column {name}'))"
        drop_last = len(term) == 1 and term[0] in self.categories
        return max(0, size - drop_last), index, value
