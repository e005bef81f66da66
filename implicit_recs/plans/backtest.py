"""How well past plays predict the artists that listeners discover later."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from implicit_recs.operators.aliases import canonicalize_items, dedupe_aliases
from implicit_recs.operators.als import AlsParams, train_implicit_als
from implicit_recs.operators.indexing import positions_within
from implicit_recs.operators.recommend import recommend_new_items
from implicit_recs.plans import inputs
from implicit_recs.plans.checkpoints import cut_lineage
from implicit_recs.plans.ingest import reported
from implicit_recs.sources import load_table, read_play_events

TOP = 10


def _popularity_places(trained: DataFrame) -> DataFrame:
    """``(item, place)`` from 0, most users first, ties by item.

    Items with equally many users are numbered among themselves, so the only ordered
    pass over everything holds one row for each number of users.
    """
    audience = trained.groupBy("item").agg(F.count("*").alias("n_users"))
    within = positions_within(audience, ["n_users"], "item", "_tied")
    sizes = audience.groupBy("n_users").agg(F.count("*").alias("_n"))
    before = sizes.select("n_users", F.expr("coalesce(sum(_n) OVER (ORDER BY n_users DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)").alias("_before"))
    return within.join(before, "n_users").select("item", (F.col("_before") + F.col("_tied")).alias("place"))


def popular_hits(trained: DataFrame, relevant: DataFrame, n: int = TOP) -> DataFrame:
    """Relevant pairs among each user's ``n`` most popular new items, as ``(user, item, place)``.

    An item's place in a user's own list is its place among all items less the items
    before it that the user has already played, so no list has to be written out.
    """
    places = cut_lineage(_popularity_places(trained))
    wanted = relevant.join(places, "item").select("user", "item", "place")
    both = trained.join(places, "item").join(relevant.select("user").distinct(), "user", "left_semi").select("user", "item", "place")
    in_both = positions_within(both.unionByName(wanted), ["user"], "place", "_in_both").select("user", "item", "_in_both")
    ranked = positions_within(wanted, ["user"], "place", "_in_wanted").join(in_both, ["user", "item"])
    own = F.col("place") - (F.col("_in_both") - F.col("_in_wanted"))
    return ranked.select("user", "item", own.alias("place")).filter(F.col("place") < n)


def _measures(method: str, evaluated: DataFrame, hits: DataFrame, n: int = TOP) -> DataFrame:
    """Precision, recall and NDCG averaged over ``evaluated (user, n_relevant)``; nulls where that is empty."""
    best = [sum(1 / math.log2(place + 2) for place in range(m)) for m in range(1, n + 1)]
    gains = hits.groupBy("user").agg(F.count("*").alias("hits"), F.sum(1 / F.log2(F.col("place") + 2)).alias("gain"))
    perfect = F.element_at(F.array(*map(F.lit, best)), F.least("n_relevant", F.lit(n)).cast("int"))
    n_hits, gain = F.coalesce("hits", F.lit(0)), F.coalesce("gain", F.lit(0.0))
    return evaluated.join(gains, "user", "left").agg(
        F.lit(method).alias("method"),
        F.count("*").alias("n_users"),
        F.avg(n_hits / n).alias("precision"),
        F.avg(n_hits / F.col("n_relevant")).alias("recall"),
        F.avg(gain / perfect).alias("ndcg"),
    )


def backtest_artists_job(
    spark: SparkSession,
    base_dir: str,
    split_at: str = "2026-11-01T00:00:00Z",
    params: AlsParams = AlsParams(),
    num_blocks: int | None = None,
) -> DataFrame:
    """Train on the plays before ``split_at`` and measure each listener's top ten on later discoveries.

    One row for the model and one for plain popularity.  Only artists that a listener had
    not played before the split are recommended or count as discoveries, and only
    artists known by then.  Re-delivered plays count once.
    """
    plays = reported("play_events", read_play_events(load_table(spark, base_dir, "play_events")))
    aliases = reported("alias_lines", inputs.aliases_strict(spark, base_dir))
    once = canonicalize_items(plays.dropDuplicates(["play_id"]), dedupe_aliases(aliases))
    early = F.coalesce(F.col("played_at") < F.lit(split_at).cast("timestamp"), F.lit(False))
    pairs = cut_lineage(once.groupBy("user", "item", early.alias("early")).agg(F.count("*").alias("rating")))
    trained = pairs.filter("early").select("user", "item", "rating")
    relevant = cut_lineage(
        pairs.filter("NOT early")
        .select("user", "item")
        .join(trained, ["user", "item"], "left_anti")
        .join(trained.select("item").distinct(), "item", "left_semi")
        .join(trained.select("user").distinct(), "user", "left_semi")
        .select("user", "item")
    )
    evaluated = relevant.groupBy("user").agg(F.count("*").alias("n_relevant"))
    popular = _measures("popular", evaluated, popular_hits(trained.select("user", "item"), relevant))
    if relevant.isEmpty():
        return _measures("model", evaluated, relevant.withColumn("place", F.lit(0))).unionByName(popular)
    model = train_implicit_als(trained, params, num_blocks)
    found = recommend_new_items(model, trained, evaluated, TOP).withColumn("place", F.col("rank") - 1)
    return _measures("model", evaluated, found.join(relevant, ["user", "item"])).unionByName(popular)
