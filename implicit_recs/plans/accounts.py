"""Accounts behind which there is more than one person, or none."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from implicit_recs.operators.aliases import canonicalize_items, dedupe_aliases
from implicit_recs.operators.quantiles import median
from implicit_recs.plans import inputs
from implicit_recs.plans.checkpoints import fresh_path, written
from implicit_recs.plans.ingest import reported

log = logging.getLogger(__name__)

# An account is shared if its divergence lies so many robust standard deviations below the median.
DEVIATIONS = 3.0
# The median absolute deviation of normal values times this is their standard deviation.
MAD_SCALE = 1.4826


def taste_divergence(interactions: DataFrame) -> DataFrame:
    """``user, n_rows, divergence``: how far each account's choice of items is from everyone's together.

    The Kullback-Leibler divergence of the account's shares of items from the log's.  One
    person's taste is far from the whole log; an account used by everyone mirrors it.
    """
    pairs = written(interactions.groupBy("user", "item").agg(F.count("*").alias("n")), "user-items")
    items = pairs.groupBy("item").agg(F.sum("n").alias("n_item"))
    users = pairs.groupBy("user").agg(F.sum("n").alias("n_rows"))
    n_all = pairs.agg(F.sum("n")).first()[0]
    share = F.col("n") / F.col("n_rows")
    term = share * F.log(share * F.lit(n_all) / F.col("n_item"))
    joined = pairs.join(items, "item").join(users, "user")
    return joined.groupBy("user").agg(F.first("n_rows").alias("n_rows"), F.sum(term).alias("divergence"))


def flag_shared(accounts: DataFrame) -> DataFrame:
    """``accounts`` with ``shared``: whether an account's divergence is far below the others'."""
    middle = median(accounts, "divergence")
    if middle is None:
        return accounts.withColumn("shared", F.lit(False))
    spread = median(accounts.select(F.abs(F.col("divergence") - middle).alias("off")), "off")
    return accounts.withColumn("shared", F.col("divergence") < middle - DEVIATIONS * MAD_SCALE * spread)


def shared_accounts_job(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Every account of the play and view logs with its divergence, and whether it is shared.

    Both logs are written without the rows of shared accounts, to ``<output>/play`` and
    ``<output>/view``, as training data.  The logs are judged apart.
    """
    path = output or fresh_path(spark, "personal-logs")
    aliases = dedupe_aliases(reported("alias_lines", inputs.aliases_strict(spark, base_dir)))
    logs = {
        "play": canonicalize_items(reported("play_log", inputs.play_log(spark, base_dir)), aliases),
        "view": reported("view_log", inputs.view_log(spark, base_dir)),
    }
    results = []
    for name, rows in logs.items():
        judged = written(flag_shared(written(taste_divergence(rows), "accounts")), "judged-accounts")
        shared = judged.filter("shared").select("user")
        log.warning("%s log: %d shared accounts", name, shared.count())
        rows.join(shared, "user", "left_anti").select(*rows.columns).write.parquet(f"{path}/{name}")
        results.append(judged.select(F.lit(name).alias("log"), "user", "n_rows", "divergence", "shared"))
    return results[0].unionByName(results[1])
