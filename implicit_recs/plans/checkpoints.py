"""Intermediate tables in the cluster's shared folder.

The folder is the context's checkpoint folder: the one named in
``spark.checkpoint.dir`` or set with ``SparkContext.setCheckpointDir``.

What a table was shuffled for is removed from the executors' disks as soon as the table is
stored, so a job of many steps takes the disk of its largest step, not of all of them.
Only the setting for that is changed, and only while a table is being stored.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries planned and run inside leave no shuffle files behind."""
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def shared_checkpoint_dir(spark: SparkSession) -> str | None:
    """The context's checkpoint folder, or ``None`` when neither it nor the session names one."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured = spark.conf.get(CHECKPOINT_CONF, None)
        if configured:
            context.setCheckpointDir(configured)
    return context.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` so that later steps reuse it instead of recomputing it.

    With a checkpoint folder the rows are written there, so they survive lost
    executors.  Without one they are persisted; every step of this library is
    deterministic, so a lost block is recomputed to the same rows.
    """
    if shared_checkpoint_dir(df.sparkSession) is None:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    with shuffles_removed(df.sparkSession):
        # A plan of its own: the setting holds for queries that are planned under it.
        return df.select("*").checkpoint(eager=True)


def shared_scratch_dir(spark: SparkSession) -> str:
    """A folder that every executor can reach, for saved models and intermediate tables.

    This is the checkpoint folder or, where there is none, the session's warehouse.
    """
    return shared_checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared scratch folder.

    What is written there stays until its owner deletes it: results may still
    read it after the call that wrote it.
    """
    return f"{shared_scratch_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as compressed Parquet in the shared folder and read it back.

    Cheaper on disk than ``cut_lineage`` for wide rows, and later reads prune columns.
    """
    path = fresh_path(df.sparkSession, name)
    with shuffles_removed(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_by(df: DataFrame, key: str, name: str) -> DataFrame:
    """Like ``written``, with equal keys kept together, so that joins and groups by ``key`` need no shuffle.

    Spark only knows how rows are dealt for tables with a name, so the table is entered in the session's catalog.
    """
    spark = df.sparkSession
    path, parts = fresh_path(spark, name), int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = path.rsplit("/", 1)[-1].replace("-", "_")
    with shuffles_removed(spark):
        writer = df.repartition(parts, key).write.format("parquet").option("compression", "zstd").option("path", path)
        writer.bucketBy(parts, key).saveAsTable(table)
    return spark.table(table)
