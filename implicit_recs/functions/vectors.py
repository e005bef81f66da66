"""Numeric helpers over columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -2147483648
INT32_MAX = 2147483647


def in_int32_range(value: Column) -> Column:
    """True when an integer column fits a signed 32-bit int (null is false)."""
    return F.coalesce(value.between(INT32_MIN, INT32_MAX), F.lit(False))


def dot(left: Column, right: Column) -> Column:
    """Dot product of two equal-length numeric arrays, as a double."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double")),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
