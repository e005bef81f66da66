"""Ranking items for users, and labelling recommendations as seen or new."""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from implicit_recs.functions.vectors import dot
from implicit_recs.operators.longest import best_new_items
from implicit_recs.operators.scoring import Scorer


def candidate_items(items: DataFrame, user: int) -> DataFrame:
    """Pair one user with every item: ``(item, user)``.

    The user is a literal, so this is a projection, not a join.
    """
    return items.select("item", F.lit(int(user)).cast("int").alias("user"))


def _number(top: DataFrame, order: list) -> DataFrame:
    """Number at most N already-limited rows from 1, in ``order``."""
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_for_user(items: DataFrame, user: int, scorer: Scorer, n: int = 10) -> DataFrame:
    """The user's best ``n`` items by score, ties by ascending item; ``(rank, item, prediction)``.

    Scoring a literal user against the item list needs no join for in-place
    scorers, and sort-then-limit plans as a top-k that keeps ``n`` rows per task.
    """
    scored = scorer(candidate_items(items, user))
    order = [F.col("prediction").desc(), F.col("item").asc()]
    top = scored.orderBy(*order).limit(int(n))
    return _number(top, order).select("rank", "item", "prediction")


def _user_vector(model: ALSModel, user: int) -> list[float] | None:
    rows = model.userFactors.filter(F.col("id") == F.lit(int(user))).select("features").limit(1).collect()
    return list(rows[0]["features"]) if rows else None


def top_n_from_model(model: ALSModel, user: int, n: int = 10) -> DataFrame:
    """A fitted model's best ``n`` items for one user, ties by ascending item.

    Only the user's factor vector (``rank`` floats) comes to the driver; it is
    inlined as a literal so the item factors are scored in one narrow pass,
    then a top-k keeps ``n`` rows.  An unknown user gets no rows.
    """
    spark = model.itemFactors.sparkSession
    vector = _user_vector(model, user)
    if vector is None:
        return spark.createDataFrame([], "rank int, item int, prediction float")
    literal = F.array(*[F.lit(float(x)).cast("float") for x in vector])
    scored = model.itemFactors.select(
        F.col("id").alias("item"), dot(F.col("features"), literal).cast("float").alias("prediction")
    )
    order = [F.col("prediction").desc(), F.col("item").asc()]
    top = scored.orderBy(*order).limit(int(n))
    return _number(top, order).select("rank", "item", "prediction")


def _best_from_model(model: ALSModel, users: DataFrame, n: int, known: DataFrame | None = None) -> DataFrame:
    items = model.itemFactors.select(F.col("id").alias("item"), "features")
    return best_new_items(users, items, int(n), known).withColumn("prediction", F.col("prediction").cast("float"))


def recommend_for_all_users(model: ALSModel, n: int = 5) -> DataFrame:
    """Every user's top ``n`` items from the model: ``(user, rank, item, prediction)``, ties by ascending item."""
    return _best_from_model(model, model.userFactors.select(F.col("id").alias("user"), "features"), n)


def recommend_for_users(model: ALSModel, users: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` items for the users listed in ``users.user``."""
    recs = model.recommendForUserSubset(users.select("user").distinct(), int(n))
    return _explode_recommendations(recs)


def recommend_new_items(model: ALSModel, known: DataFrame, users: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` items that each user of ``users.user`` has no row for in ``known (user, item)``."""
    asked = model.userFactors.select(F.col("id").alias("user"), "features").join(users.select("user"), "user", "left_semi")
    return _best_from_model(model, asked, n, known)


def _explode_recommendations(recs: DataFrame) -> DataFrame:
    flat = recs.select("user", F.posexplode("recommendations").alias("_pos", "_rec"))
    return flat.select(
        "user",
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_rec.item").alias("item"),
        F.col("_rec.rating").alias("prediction"),
    )


def recommended_seen(ranked: DataFrame, history: DataFrame) -> DataFrame:
    """Ranked rows whose ``item`` is in ``history.item`` (filter after the limit)."""
    return ranked.join(history.select("item").distinct(), "item", "left_semi").select(*ranked.columns)


def recommended_unseen(ranked: DataFrame, history: DataFrame) -> DataFrame:
    """Ranked rows whose ``item`` is not in ``history.item``."""
    return ranked.join(history.select("item").distinct(), "item", "left_anti").select(*ranked.columns)


def label_seen(ranked: DataFrame, interactions: DataFrame, by_user: bool = True) -> DataFrame:
    """Add ``seen``: whether the row's item occurs among the user's interactions.

    With ``by_user`` the match is on ``(user, item)``; otherwise ``interactions``
    is one user's history and the match is on ``item``.  Distinct pairs are
    joined, so every ranked row stays exactly once.
    """
    keys = ["user", "item"] if by_user else ["item"]
    seen = interactions.select(*keys).distinct().withColumn("seen", F.lit(True))
    return ranked.join(seen, keys, "left").withColumn("seen", F.coalesce(F.col("seen"), F.lit(False))).select(
        *ranked.columns, "seen"
    )
