"""A seeded hash that Spark and plain SQL engines compute alike.

``h(a, b, ...)`` is the unsigned integer of the first 8 hex digits of the MD5
of the values' decimal text joined by ``':'``; it lies in ``[0, 2**32)``.  It
drives the holdout split and the negative sampler, so both are repeatable,
independent of partitioning, and checkable with SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _as_column(value: Column | str | int) -> Column:
    if isinstance(value, Column):
        return value.cast("string")
    return F.lit(str(value))


def seeded_hash(*parts: Column | str | int) -> Column:
    """``h(parts...)`` as a bigint in ``[0, 2**32)``.

    Python values are literals (strings and integers); Columns are rendered
    with their decimal text.
    """
    text = F.concat_ws(":", *[_as_column(p) for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def seeded_unit(*parts: Column | str | int) -> Column:
    """``h(parts...) / 2**32``, a double in ``[0, 1)``."""
    return seeded_hash(*parts) / F.lit(TWO_POW_32)
