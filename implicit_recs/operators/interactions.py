"""Projections and simple aggregates over ``(user, item, rating)`` interactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def user_item_pairs(interactions: DataFrame) -> DataFrame:
    """``(user, item)`` per interaction row; a pair seen k times gives k rows."""
    return interactions.select("user", "item")


def user_history(interactions: DataFrame, user: int) -> DataFrame:
    """All interaction rows of one user, repeats included.

    The literal filter is pushed down to the scan where the source allows it.
    """
    return interactions.filter(F.col("user") == F.lit(int(user)).cast("int"))


def users_history(interactions: DataFrame, users: DataFrame) -> DataFrame:
    """Interaction rows of every user listed in ``users`` (a ``user`` column)."""
    return interactions.join(users.select("user").distinct(), "user", "left_semi")


def distinct_items(interactions: DataFrame) -> DataFrame:
    """Every item with at least one interaction."""
    return interactions.select("item").distinct()


def user_item_sets(interactions: DataFrame) -> DataFrame:
    """Per user, the ascending array of distinct items and its size.

    Pairs are deduplicated over all tasks first, so a heavy user's rows are
    spread by item and its array is built from each item once; arrays are
    bounded by the number of distinct items.
    """
    pairs = interactions.select("user", "item").distinct()
    sets = pairs.groupBy("user").agg(F.array_sort(F.collect_list("item")).alias("items"))
    return sets.select("user", "items", F.size("items").cast("bigint").alias("n_items"))


def preview_rows(interactions: DataFrame, n: int = 10, order: tuple[str, ...] = ("user", "item", "rating")) -> DataFrame:
    """The first ``n`` rows in a fixed order, numbered from 1.

    Sort-then-limit plans as a top-k (``TakeOrderedAndProject``); only the
    ``n`` kept rows are numbered.
    """
    top = interactions.orderBy(*[F.col(c).asc() for c in order]).limit(int(n))
    numbered = Window.orderBy(*[F.col(c).asc() for c in order])
    return top.select(F.row_number().over(numbered).cast("int").alias("position"), *interactions.columns)
