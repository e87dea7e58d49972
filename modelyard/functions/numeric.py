"""Expressions that distinguish finite numbers from null, NaN and infinite values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.functions.expressions import quoted


def _is_finite_sql(name: str) -> str:
    # Spark orders NaN above infinity, so one comparison excludes both.
    return f"abs(double({quoted(name)})) < double('Infinity')"


def is_finite(*names: str) -> Column:
    """Return true where all the named columns are finite, otherwise false or null."""
    return F.expr(" AND ".join(map(_is_finite_sql, names)) or "true")


def finite_or_null(name: str) -> Column:
    return F.expr(f"CASE WHEN {_is_finite_sql(name)} THEN {quoted(name)} END")


def missing_count(*names: str) -> Column:
    """Count how many of the named columns are null, NaN or infinite in each row."""
    return F.expr(" + ".join(f"if({_is_finite_sql(name)}, 0, 1)" for name in names))
