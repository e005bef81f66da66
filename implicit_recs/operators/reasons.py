"""Why an item is recommended: what each item of a user's history adds to its score."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from implicit_recs.functions.vectors import dot
from implicit_recs.operators.fold_in import item_pulls


def strongest_reasons(recommended: DataFrame, interactions: DataFrame, users: DataFrame, item_factors: DataFrame, alpha: float, n: int = 3) -> DataFrame:
    """The ``n`` items of each user's history that add most to each of their ``recommended (user, item, ...)`` rows.

    A user's factors solve ``A x = sum (1 + alpha*r)*y_j``, so the score ``y_i' x`` of item i is a sum
    over the history, to which item j adds ``(1 + alpha*r) * y_i' A^-1 y_j``.  ``users`` holds
    ``user, inverse`` from ``fold_in``.  Adds ``reason`` (from 1), ``because_item`` and
    ``contribution``; equal contributions go to the smaller item first.

    ``A^-1 y_i`` is worked out once for each recommended row.  Histories are summed up by item before they
    meet the few rows of their user, and all but each task's best ``n`` are dropped before the shuffle.
    """
    factors = item_factors.select(F.col("id").alias("item"), "features")
    aimed = (
        recommended.join(factors, "item")
        .join(users.select("user", "inverse"), "user")
        .withColumn("_aim", F.transform("inverse", lambda row: dot(row, F.col("features"))))
        .drop("features", "inverse")
    )
    history = item_pulls(interactions, alpha).join(factors, "item").select("user", F.col("item").alias("because_item"), "pull", "features")
    added = aimed.join(history, "user").withColumn("contribution", F.col("pull") * dot(F.col("_aim"), F.col("features")))
    best = Window.partitionBy("user", "item").orderBy(F.col("contribution").desc(), "because_item")
    ranked = added.withColumn("reason", F.row_number().over(best)).filter(F.col("reason") <= n)
    return ranked.select(*recommended.columns, "reason", "because_item", "contribution")
