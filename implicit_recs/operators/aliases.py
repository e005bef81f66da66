"""Alias resolution: one canonical id per alias, by a single lookup or through whole chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from implicit_recs.plans.checkpoints import cut_lineage


def dedupe_aliases(alias_rows: DataFrame) -> DataFrame:
    """One ``(alias, canonical)`` per alias, the line with the largest ``line_id`` winning.

    Chains are not followed: a canonical id that is itself an alias stays.
    ``max_by`` aggregates partially on each task before the shuffle.
    """
    return alias_rows.groupBy("alias").agg(F.max_by("canonical", "line_id").alias("canonical"))


def canonicalize_items(interactions: DataFrame, alias_map: DataFrame) -> DataFrame:
    """Replace ``item`` by its canonical id when it is an alias; one hop, no merging.

    A left join keeps every interaction row.  The optimizer broadcasts the
    alias map when its estimated size is under the broadcast threshold and
    falls back to a shuffle join otherwise; adaptive execution splits a hot
    item key across tasks.
    """
    aliases = alias_map.select(F.col("alias").alias("_alias"), F.col("canonical").alias("_canonical"))
    joined = interactions.join(aliases, F.col("item") == F.col("_alias"), "left")
    return joined.select(
        *[
            F.coalesce(F.col("_canonical"), F.col("item")).alias("item") if c == "item" else F.col(c)
            for c in interactions.columns
        ]
    )


def follow_aliases(alias_map: DataFrame) -> DataFrame:
    """``(id, target, in_cycle)`` for every alias: where its chain ends, however long it is.

    A chain ends at the first id that is no alias.  One that runs into a cycle ends at
    the smallest id on the cycle.  Every round doubles the steps that each row has
    taken, so the rounds grow with the logarithm of the longest chain.
    """
    jumps = cut_lineage(
        alias_map.select(F.col("alias").alias("id"), F.col("canonical").alias("next"), F.col("alias").alias("least"))
    )
    steps = 1
    while True:
        ahead = jumps.select(F.col("id").alias("_id"), F.col("next").alias("_next"), F.col("least").alias("_least"))
        jumped = jumps.join(ahead, F.col("next") == F.col("_id"), "left")
        # Chains that are still open need at most as many further steps as there are of them.
        n_open = jumped.filter("_id IS NOT NULL").count()
        if n_open == 0:
            break
        jumps = cut_lineage(
            jumped.select("id", F.coalesce("_next", "next").alias("next"), F.least("least", "_least").alias("least"))
        )
        steps *= 2
        if steps >= 2 * n_open:
            ahead = jumps.select(F.col("id").alias("_id"), F.col("least").alias("_least"))
            jumped = jumps.join(ahead, F.col("next") == F.col("_id"), "left")
            break
    return jumped.select("id", F.coalesce("_least", "next").alias("target"), F.col("_id").isNotNull().alias("in_cycle"))
