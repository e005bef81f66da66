"""Items with the most similar audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from implicit_recs.plans.checkpoints import written

# So many accounts with the most items are kept as bits of a mask on every item.
HEAVY_ACCOUNTS = 8


def _heavy_masks(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The heaviest accounts ``(user, bit)``, and ``(item, mask)`` of the items that any of them has."""
    spark = pairs.sparkSession
    top = pairs.groupBy("user").agg(F.count("*").alias("n")).orderBy(F.col("n").desc(), "user").limit(HEAVY_ACCOUNTS).collect()
    heavy = spark.createDataFrame([(r["user"], k) for k, r in enumerate(top)], f"user {pairs.schema['user'].dataType.simpleString()}, bit int")
    marked = pairs.join(F.broadcast(heavy), "user")  # HEAVY_ACCOUNTS rows
    return heavy, marked.groupBy("item").agg(F.sum(F.expr("shiftleft(1, bit)")).cast("int").alias("mask"))


def _sharing_heavy(audiences: DataFrame, n: int) -> DataFrame:
    """For each item those that may be among its ``n`` most similar through heavy accounts alone.

    Such a similarity depends on how many heavy accounts two items share and on the sizes
    of their audiences.  Of all items that share a given number with a mask, the ``n + 1``
    smallest are enough, one of which may be the item itself.
    """
    marked = audiences.filter("mask > 0")
    order = ["audience", "item"]
    smallest = marked.withColumn("_place", F.row_number().over(Window.partitionBy("mask").orderBy(*order))).filter(F.col("_place") <= n + 1)
    bits = marked.select("mask").distinct().withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(HEAVY_ACCOUNTS - 1))))
    bits = bits.filter(F.expr("getbit(mask, bit) = 1"))
    masks = bits.join(bits.withColumnRenamed("mask", "other_mask"), "bit").groupBy("mask", "other_mask").agg(F.count("*").alias("shared"))
    offers = masks.join(smallest.select(F.col("mask").alias("other_mask"), "audience", F.col("item").alias("similar_item")), "other_mask")
    place = F.row_number().over(Window.partitionBy("mask", "shared").orderBy("audience", "similar_item"))
    offers = offers.withColumn("_place", place).filter(F.col("_place") <= n + 1).select("mask", "similar_item")
    return marked.select("mask", "item").join(offers, "mask").filter("item != similar_item").select("item", "similar_item")


def similar_items(interactions: DataFrame, n: int = 10) -> DataFrame:
    """``item, rank, similar_item, common_users, similarity``: the ``n`` items with the most similar audiences.

    Similarity is the share of users of either item that have both; every account counts,
    once an item.  Ties go to the smaller id.  An item that shares no user with any other
    has no rows.

    Pairs of items are counted through ordinary accounts only.  The few heaviest ones (a
    shared guest login has seen nearly everything and would link nearly all pairs) are bits
    on each item: they are added to the counted pairs, and pairs that share nobody else are
    made only where they can be among the best.
    """
    pairs = written(interactions.select("user", "item").distinct(), "user-items")
    heavy, masks = _heavy_masks(pairs)
    sizes = pairs.groupBy("item").agg(F.count("*").alias("audience"))
    audiences = written(sizes.join(masks, "item", "left").select("item", "audience", F.coalesce("mask", F.lit(0)).alias("mask")), "audiences")

    ordinary = pairs.join(F.broadcast(heavy), "user", "left_anti")
    x, y = ordinary.alias("x"), ordinary.alias("y")
    counted = (
        x.join(y, (F.col("x.user") == F.col("y.user")) & (F.col("x.item") < F.col("y.item")))
        .groupBy(F.col("x.item").alias("item"), F.col("y.item").alias("similar_item"))
        .agg(F.count("*").alias("n"))
    )
    counted = written(counted, "common-users")
    both_ways = counted.unionByName(counted.select(F.col("similar_item").alias("item"), F.col("item").alias("similar_item"), "n"))
    offered = _sharing_heavy(audiences, n).withColumn("n", F.lit(0).cast("bigint"))
    met = both_ways.unionByName(offered.join(both_ways, ["item", "similar_item"], "left_anti"))

    other = audiences.select(F.col("item").alias("similar_item"), F.col("audience").alias("_audience"), F.col("mask").alias("_mask"))
    common = F.col("n") + F.bit_count(F.col("mask").bitwiseAND(F.col("_mask")))
    scored = met.join(audiences, "item").join(other, "similar_item").withColumn("common_users", common)
    scored = scored.withColumn("similarity", F.col("common_users") / (F.col("audience") + F.col("_audience") - F.col("common_users")))
    order = Window.partitionBy("item").orderBy(F.col("similarity").desc(), "similar_item")
    ranked = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
    return ranked.select("item", "rank", "similar_item", "common_users", "similarity")
