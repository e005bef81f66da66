"""Training error and per-user AUC.

AUC follows the per-user rule: a positive beats a negative only with a
strictly higher score, every user with both sides weighs equally, and the
mean is over users.  Pooling pairs across users, or half-crediting ties, gives
a different number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from implicit_recs.operators.scoring import Scorer


def _pair_counts(interactions: DataFrame) -> DataFrame:
    return interactions.groupBy("user", "item").agg(F.count(F.lit(1)).alias("_k"))


def join_actual_predicted(interactions: DataFrame, scorer: Scorer) -> DataFrame:
    """Observed ratings matched with per-row predictions of the same pair.

    Each interaction row is predicted once, and the predictions are joined
    back on ``(user, item)``, so a pair with ``k`` rows gives ``k * k`` rows.
    The pair is scored once and its rows replicated ``k`` times, which yields
    the same rows without scoring every row.
    """
    scored = scorer(_pair_counts(interactions))
    joined = interactions.select("user", "item", "rating").join(scored, ["user", "item"])
    return joined.select(
        "user",
        "item",
        "rating",
        "prediction",
        F.explode(F.sequence(F.lit(1), F.col("_k"))).alias("_copy"),
    ).drop("_copy")


def prediction_error(interactions: DataFrame, scorer: Scorer, per_row: bool = False) -> DataFrame:
    """One row ``(n_rows, mse, rmse)`` between ratings and predictions.

    By default every row's pair is predicted once per row and joined back,
    so a pair with ``k`` rows weighs ``k * k`` (see ``error_of_pairs``).  ``per_row=True``
    scores each row once.  Pairs the scorer cannot score drop out; without any
    rows ``n_rows`` is 0 and the errors are null.
    """
    if not per_row:
        return error_of_pairs(pair_totals(interactions), scorer)
    scored = scorer(interactions.select("user", "item", "rating"))
    return _error(scored, F.lit(1), F.pow(F.col("rating") - F.col("prediction"), F.lit(2)))


def pair_totals(interactions: DataFrame) -> DataFrame:
    """What ``error_of_pairs`` needs of each pair's rows; store it to evaluate several scorers."""
    return interactions.groupBy("user", "item").agg(
        F.count("*").alias("_k"), F.avg("rating").alias("_mean"), F.var_pop("rating").alias("_spread")
    )


def error_of_pairs(totals: DataFrame, scorer: Scorer) -> DataFrame:
    """``(n_rows, mse, rmse)`` of the training-error join, where a pair with ``k`` rows weighs ``k * k``.

    A pair's count, mean and squared deviations are enough for its share of that
    error, so neither the ``k * k`` rows nor a join are made.
    """
    n = F.col("_k") * F.col("_k")
    squares = n * (F.col("_spread") + F.pow(F.col("_mean") - F.col("prediction"), F.lit(2)))
    return _error(scorer(totals), n, squares)


def _error(scored: DataFrame, n: Column, squares: Column) -> DataFrame:
    totals = scored.filter(F.col("prediction").isNotNull()).agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("n_rows"),
        F.sum(squares).alias("_sse"),
    )
    mse = F.col("_sse") / F.nullif(F.col("n_rows"), F.lit(0))
    return totals.select("n_rows", mse.alias("mse"), F.sqrt(mse).alias("rmse"))


def compare_pos_neg(positives: DataFrame, negatives: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per user with both sides: ``total = P * N`` and ``correct`` pairs won by the positive.

    ``positives`` and ``negatives`` are scored rows ``(user, prediction)``;
    every row counts.  Instead of comparing all pairs, rows are counted per
    ``(user, score)``; a running sum of negatives strictly below each score
    then gives the wins.  The per-user window holds one row per distinct
    score, which is bounded by the number of items.  Extra ``keys`` (such as
    a trial number) evaluate several scorings side by side in one pass.
    """
    group = [*keys, "user"]
    both = positives.select(*group, "prediction", F.lit(1).alias("_pos"), F.lit(0).alias("_neg")).unionByName(
        negatives.select(*group, "prediction", F.lit(0).alias("_pos"), F.lit(1).alias("_neg"))
    )
    return _compare_flagged(both, group)


def _compare_flagged(both: DataFrame, group: list[str]) -> DataFrame:
    """``compare_pos_neg`` over scored rows flagged ``_pos`` / ``_neg``."""
    per_score = both.groupBy(*group, "prediction").agg(
        F.sum("_pos").cast("bigint").alias("_p"), F.sum("_neg").cast("bigint").alias("_n")
    )
    below = Window.partitionBy(*group).orderBy("prediction").rowsBetween(Window.unboundedPreceding, -1)
    running = per_score.withColumn("_neg_below", F.coalesce(F.sum("_n").over(below), F.lit(0)))
    per_user = running.groupBy(*group).agg(
        F.sum(F.col("_p") * F.col("_neg_below")).cast("bigint").alias("correct"),
        F.sum("_p").alias("_P"),
        F.sum("_n").alias("_N"),
    )
    return per_user.filter((F.col("_P") > 0) & (F.col("_N") > 0)).select(
        *group, "correct", (F.col("_P") * F.col("_N")).cast("bigint").alias("total")
    )


def auc_per_user(comparisons: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``auc = correct / total`` per user."""
    return comparisons.select(*keys, "user", (F.col("correct").cast("double") / F.col("total")).alias("auc"))


def mean_auc(per_user: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row (per key): the unweighted mean of per-user AUC (null with no user) and the user count."""
    aggregates = [F.avg("auc").alias("mean_auc"), F.count(F.lit(1)).alias("n_users")]
    if keys:
        return per_user.groupBy(*keys).agg(*aggregates)
    return per_user.agg(*aggregates)


def user_auc(holdout_rows: DataFrame, negatives: DataFrame, scorer: Scorer) -> DataFrame:
    """``(user, auc)`` of a scorer on holdout positives and sampled negatives.

    Positives and negatives are flagged and scored together, so a scorer
    that joins factor tables does so once for both sides.  Pairs the scorer
    cannot score drop out on either side before comparing.
    """
    both = holdout_rows.select("user", "item", F.lit(1).alias("_pos"), F.lit(0).alias("_neg")).unionByName(
        negatives.select("user", "item", F.lit(0).alias("_pos"), F.lit(1).alias("_neg"))
    )
    scored = scorer(both).select("user", "prediction", "_pos", "_neg")
    return auc_per_user(_compare_flagged(scored, ["user"]))


def evaluate_auc(holdout_rows: DataFrame, negatives: DataFrame, scorer: Scorer) -> DataFrame:
    """Mean of ``user_auc`` over users, and their number."""
    return mean_auc(user_auc(holdout_rows, negatives, scorer))
