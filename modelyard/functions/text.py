"""Strict string parsing. Spark's built-in casts accept padding, suffixes and special values such as `NaN`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType

from modelyard.functions.expressions import quoted

INTEGER_PATTERN = r"[+-]?+\d++"
DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"

MONTHS = "January February March April May June July August September October November December".split()
_LONG_DATE_PATTERN = rf"(?i:{'|'.join(MONTHS)}) \d{{1,2}}, (?!0000)\d{{4}}"

DIGEST_BYTES = 32


def matches_fully(value: Column, pattern: str) -> Column:
    """Check whether the entire string matches `pattern`. Unlike `$`, this does not allow a trailing newline."""
    return value.rlike(rf"\A(?:{pattern})\z")


def parse_as(value: Column, data_type: DataType) -> Column:
    """Parse a string as `data_type`, returning null unless it is a well-formed, finite value of that type."""
    if isinstance(data_type, IntegralType):
        return F.when(matches_fully(value, INTEGER_PATTERN), value.try_cast(data_type))
    if isinstance(data_type, FractionalType):
        parsed = value.try_cast(data_type)
        return F.when(
            matches_fully(value, DECIMAL_PATTERN) & (F.abs(parsed) < float("inf")),
            parsed,
        )
    return value.try_cast(data_type)


def parse_long_date(value: Column) -> Column:
    """Parse a date such as `March 5, 2019`, ignoring case. Return null for other formats and invalid dates."""
    return F.when(
        matches_fully(value, _LONG_DATE_PATTERN), F.try_to_date(value, "MMMM d, yyyy")
    )


def compact_key(name: str) -> Column:
    """Build a join key of at most 32 bytes from a column's string value: its raw bytes if short, else its SHA-256."""
    value = f"string({quoted(name)})"
    return F.expr(
        f"if(octet_length({value}) < {DIGEST_BYTES}, binary({value}), unhex(sha2({value}, 256)))"
    )
