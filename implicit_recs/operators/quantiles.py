"""Exact order statistics of a column without sorting it in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# So many values at most are sorted at once.
SORTED_AT_ONCE = 10_000


def kth_value(values: DataFrame, column: str, k: int) -> float:
    """The value with ``k`` values before it in ascending order; the column holds finite doubles.

    Approximate quantiles close in on it: each round keeps the values between two that
    enclose it, a few in a thousand.
    """
    inside = values.select(F.col(column).cast("double").alias("v"))
    while True:
        n = inside.count()
        if n <= SORTED_AT_ONCE:
            return sorted(r["v"] for r in inside.collect())[k]
        low, high = inside.approxQuantile("v", [max(0.0, k / n - 0.002), min(1.0, (k + 1) / n + 0.002)], 0.001)
        if low == high:
            return low
        below = inside.filter(F.col("v") < low).count()
        between = inside.filter(F.col("v").between(low, high))
        size = between.count()
        if not below <= k < below + size or size == n:
            # The quantiles missed it or closed in on nothing; the middle of the range always does.
            middle = inside.agg(F.min("v").alias("a"), F.max("v").alias("b")).selectExpr("a", "b", "a + (b - a) / 2 AS m").first()
            if middle["a"] == middle["b"]:
                return middle["a"]
            left = inside.filter(F.col("v") <= middle["m"])
            below = left.count()
            inside, k = (left, k) if k < below else (inside.filter(F.col("v") > middle["m"]), k - below)
        else:
            inside, k = between, k - below


def median(values: DataFrame, column: str) -> float | None:
    """The middle value, or the mean of the middle two; ``None`` without values."""
    n = values.count()
    if not n:
        return None
    upper = kth_value(values, column, n // 2)
    return upper if n % 2 else (kth_value(values, column, n // 2 - 1) + upper) / 2
