"""Scorers: functions that add a ``prediction`` to ``(user, item, ...)`` rows.

A scorer takes a DataFrame with ``user`` and ``item`` columns and returns it
with ``prediction`` (double) added, dropping rows it cannot score.  Trained
ALS models, plain factor tables, fixed stand-in factors and item popularity
all fit this shape, so ranking and evaluation accept any of them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from implicit_recs.functions.hashing import seeded_hash
from implicit_recs.functions.vectors import dot

Scorer = Callable[[DataFrame], DataFrame]


def stand_in_factor(side: str, key: Column, component: int) -> Column:
    """Component ``j`` of a fixed factor vector: ``(h(side, key, j) mod 33 - 16) / 16``.

    Values are multiples of 1/16 in [-1, 1], so dot products of four of them
    are exact multiples of 1/256.
    """
    return (seeded_hash(side, key, int(component)) % 33 - 16).cast("double") / F.lit(16.0)


def stand_in_vector(side: str, key: Column, rank: int = 4) -> Column:
    """The fixed factor vector of ``key`` as ``array<double>``."""
    return F.array(*[stand_in_factor(side, key, j) for j in range(rank)])


def stand_in_score(user: Column, item: Column, n_components: int = 4) -> Column:
    """Dot product of the first ``n_components`` fixed user and item factors."""
    terms = [stand_in_factor("user", user, j) * stand_in_factor("item", item, j) for j in range(n_components)]
    return reduce(lambda a, b: a + b, terms)


def stand_in_scorer(n_components: int = 4) -> Scorer:
    """Score any pair with fixed hash-derived factors, computed in place (no join)."""

    def score(pairs: DataFrame) -> DataFrame:
        return pairs.withColumn("prediction", stand_in_score(F.col("user"), F.col("item"), n_components))

    return score


def factor_scorer(user_factors: DataFrame, item_factors: DataFrame) -> Scorer:
    """Score pairs with factor tables ``(id, features)``; unknown ids drop out."""
    users = user_factors.select(F.col("id").alias("_uid"), F.col("features").alias("_uf"))
    items = item_factors.select(F.col("id").alias("_iid"), F.col("features").alias("_if"))

    def score(pairs: DataFrame) -> DataFrame:
        joined = pairs.join(users, pairs["user"] == users["_uid"]).join(items, F.col("item") == items["_iid"])
        return joined.withColumn("prediction", dot(F.col("_uf"), F.col("_if"))).drop("_uid", "_uf", "_iid", "_if")

    return score


def model_scorer(model: ALSModel) -> Scorer:
    """Score pairs with a fitted ALS model; users or items without a factor drop out."""

    def score(pairs: DataFrame) -> DataFrame:
        scored = model.setColdStartStrategy("drop").setPredictionCol("prediction").transform(pairs)
        return scored.withColumn("prediction", F.col("prediction").cast("double"))

    return score


def popularity_scorer(training: DataFrame) -> Scorer:
    """Score an item by its number of training rows, for any user.

    Items with no training row cannot be scored and drop out.  The counts
    are a partial-then-final aggregate, one row per item.
    """
    counts = training.groupBy(F.col("item").alias("_pop_item")).agg(F.count(F.lit(1)).cast("double").alias("prediction"))

    def score(pairs: DataFrame) -> DataFrame:
        return pairs.join(counts, pairs["item"] == counts["_pop_item"]).drop("_pop_item")

    return score
