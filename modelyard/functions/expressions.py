"""General helpers for building expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier. The name may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap `value` in a generator so that downstream filters reuse it instead of recomputing it.

    Catalyst pushes a filter below a projection by inlining the projected expression, which re-parses every row
    for each reference. Filters on the generator's output cannot be pushed below it; filters on other columns can.
    """
    return F.explode_outer(F.array(value))


def literal_array(values: Iterable[float], element_type: str) -> Column:
    """Build a numeric array literal in a single JVM call, regardless of its length."""
    elements = ", ".join(f"'{value}'" for value in values)
    return F.expr(f"CAST(array({elements}) AS array<{element_type}>)")
