"""Implicit-feedback ALS training and factor tables.

Training uses ``pyspark.ml.recommendation.ALS`` in implicit mode (Hu, Koren
and Volinsky, 2008): every observed row has preference 1 with confidence
``1 + alpha * r``, every other cell preference 0 with confidence 1.  Rows are
never summed first, since that changes the solution.  The seed and the block
counts are fixed so that a refit reproduces the factors.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from implicit_recs.plans.checkpoints import shared_checkpoint_dir

# The list of versions in a model folder whose model has been replaced.
VERSIONS = "versions"


@dataclass(frozen=True)
class AlsParams:
    """Hyperparameters of one implicit-feedback fit."""

    rank: int = 10
    max_iter: int = 5
    reg: float = 0.01
    alpha: float = 1.0
    seed: int = 42


def _default_blocks(df: DataFrame) -> int:
    return max(1, df.sparkSession.sparkContext.defaultParallelism)


def train_implicit_als(
    interactions: DataFrame,
    params: AlsParams = AlsParams(),
    num_blocks: int | None = None,
    checkpoint_interval: int = 10,
) -> ALSModel:
    """Fit ALS in implicit mode on ``(user, item, rating)`` rows.

    ``num_blocks`` sets both the user and item block counts (default: the
    cluster's default parallelism); fix it to reproduce factors across runs.
    When the session names a shared checkpoint folder, ALS checkpoints its
    factor lineage every ``checkpoint_interval`` iterations.
    """
    blocks = num_blocks or _default_blocks(interactions)
    shared_checkpoint_dir(interactions.sparkSession)
    als = ALS(
        userCol="user",
        itemCol="item",
        ratingCol="rating",
        implicitPrefs=True,
        rank=int(params.rank),
        maxIter=int(params.max_iter),
        regParam=float(params.reg),
        alpha=float(params.alpha),
        seed=int(params.seed),
        numUserBlocks=int(blocks),
        numItemBlocks=int(blocks),
        coldStartStrategy="drop",
        checkpointInterval=int(checkpoint_interval),
    )
    return als.fit(interactions.select("user", "item", F.col("rating").cast("float").alias("rating")))


def factor_table(model: ALSModel) -> DataFrame:
    """User and item factors as ``(side, id, features)``."""
    users = model.userFactors.select(F.lit("user").alias("side"), "id", "features")
    items = model.itemFactors.select(F.lit("item").alias("side"), "id", "features")
    return users.unionByName(items)


def export_factors(model: ALSModel) -> DataFrame:
    """One row per ``(side, id, component)`` with the factor value."""
    return factor_table(model).select(
        "side", "id", F.posexplode("features").alias("component", "value")
    ).select("side", "id", F.col("component").cast("int"), F.col("value").cast("float"))


def save_model(model: ALSModel, path: str, overwrite: bool = False) -> None:
    """Write the model to ``path``; without ``overwrite`` an existing path makes it fail.

    With ``overwrite`` the model becomes the current one there.  It is written beside any
    earlier ones and then entered in the folder's list of versions, so readers never see
    half a model and nothing is deleted; clear old versions when no job reads them.
    """
    if not overwrite:
        model.write().save(path)
        return
    version = f"models/{uuid.uuid4().hex}"
    model.write().save(f"{path}/{version}")
    entry = model.itemFactors.sparkSession.range(1).select(F.lit(version).alias("version"), F.lit(time.time_ns()).alias("saved_at"))
    entry.write.mode("append").parquet(f"{path}/{VERSIONS}")


def load_model(path: str) -> ALSModel:
    """Read the current model of a path written by ``save_model``."""
    spark = SparkSession.active()
    try:
        versions = spark.read.schema("version string, saved_at bigint").parquet(f"{path}/{VERSIONS}")
        current = versions.orderBy(F.col("saved_at").desc()).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        current = None
    return ALSModel.load(path if current is None else f"{path}/{current['version']}")
