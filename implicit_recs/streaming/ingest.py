"""Streams that validate raw log files as they arrive and append them to tables.

Accepted rows go to an output table and rejected rows, with their reason, to a
quarantine table.  Every micro-batch lands exactly once: plays through the commit
log of Spark's file sink, views because ids that are already there are left out.  With
its checkpoint folder a stopped stream resumes where it left off, and nothing is ever
deleted or rewritten.
"""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from implicit_recs.operators.aliases import canonicalize_items
from implicit_recs.plans.checkpoints import cut_lineage
from implicit_recs.sources.ingest import OK, STATUS
from implicit_recs.sources.logs import read_play_log, read_view_log

PLAY_LOG_SCHEMA = "user_id bigint, artist_id bigint, play_count int"
VIEW_LOG_SCHEMA = (
    "view_id bigint, user_id bigint, item_id bigint, view_count int, watch_time int, "
    "viewed_at timestamp, logged_at timestamp"
)


def read_batches(spark: SparkSession, table: str) -> DataFrame:
    """Read a table written by these streams (only committed files are read)."""
    return spark.read.parquet(table)


def stream_source(spark: SparkSession, schema: str, source: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _append(df: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    return (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _finish(queries: list[StreamingQuery], await_completion: bool) -> list[StreamingQuery]:
    if await_completion:
        for query in queries:
            query.awaitTermination()
    return queries


def run_play_ingest(
    spark: SparkSession,
    source: str,
    alias_map: DataFrame,
    output: str,
    quarantine: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    await_completion: bool = True,
) -> list[StreamingQuery]:
    """Validate and canonicalise play-log files under ``source``, appending to ``output``.

    Each row is validated as ``read_play_log`` does; valid rows get their
    canonical artist from ``alias_map`` and go to ``output``; rejected rows go to
    ``quarantine``.  The map is stored beside the checkpoint at the first start and
    used from there ever after, so a changed list does not split an artist.  The
    queries process what is available and stop; run again to pick up files
    that arrived since.  ``max_files_per_trigger`` caps the files per
    micro-batch (default: everything available).
    """
    aliases = _first_aliases(alias_map.select("alias", "canonical"), f"{checkpoint}/aliases")
    stream = stream_source(spark, PLAY_LOG_SCHEMA, source, max_files_per_trigger)
    ingested = read_play_log(stream)
    rows = _append(canonicalize_items(ingested.rows, aliases), output, f"{checkpoint}/rows")
    rejected = _append(ingested.rejected, quarantine, f"{checkpoint}/quarantine")
    return _finish([rows, rejected], await_completion)


def _stored(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The rows of a table that may not have been written yet."""
    try:
        return spark.read.schema(schema).parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _first_aliases(aliases: DataFrame, path: str) -> DataFrame:
    """The alias map stored at ``path``, after storing ``aliases`` there if it holds none."""
    schema = "alias int, canonical int"
    if _stored(aliases.sparkSession, path, schema).isEmpty():
        # A start that failed while writing has left the folder without rows.
        aliases.write.mode("append").parquet(path)
    return aliases.sparkSession.read.schema(schema).parquet(path)


def touched_days(batch: DataFrame) -> list[date | None]:
    """The UTC days of a batch's views, a short list however long the history is."""
    return [r["day"] for r in batch.select(utc_day("viewed_at").alias("day")).distinct().collect()]


def on_days(days: list[date | None]) -> Column:
    """Whether a stored row is of one of ``days``; the scan skips all other folders."""
    known = F.col("day").isin([day for day in days if day is not None])
    return known | F.col("day").isNull() if None in days else known


def add_new_views(batch: DataFrame, output: str, quarantine: str) -> list[date | None]:
    """Append the view records of ``batch`` that neither table holds yet; returns the days of the batch.

    Both tables have a folder for each UTC day of ``viewed_at``.  Copies of a record are
    equal in every column, so only the batch's own days can hold one.
    """
    session, days = batch.sparkSession, touched_days(batch)
    stored = [_stored(session, table, "view_id bigint, day date").filter(on_days(days)).select("view_id") for table in (output, quarantine)]
    fresh = batch.dropDuplicates(["view_id"]).join(stored[0].unionByName(stored[1]), "view_id", "left_anti")
    ingested = read_view_log(cut_lineage(fresh.select(*batch.columns)))
    valid = ingested.tagged.filter(F.col(STATUS) == OK).select("view_id", "user", "item", "rating", "viewed_at")
    for rows, table in ((valid, output), (ingested.rejected, quarantine)):
        rows.withColumn("day", utc_day("viewed_at")).write.mode("append").partitionBy("day").parquet(table)
    return days


def utc_day(time: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def run_view_ingest(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    await_completion: bool = True,
) -> list[StreamingQuery]:
    """Deduplicate and validate view-log files as they arrive, appending to ``output``.

    A record is its ``view_id``.  Each micro-batch keeps the ids that neither
    ``output`` nor ``quarantine`` holds, so a record is taken once however late it or
    its copies arrive, and whatever its clock says: no watermark discards anything.
    A batch that is run again after a failure adds only what is missing.  Valid
    records go to ``output`` as ``(view_id, user, item, rating, viewed_at, day)``; invalid
    ones, with their reason, to ``quarantine``.  A batch reads the ids of its own days only.
    """

    def add(batch: DataFrame, _batch_id: int) -> None:
        add_new_views(batch, output, quarantine)

    query = (
        stream_source(spark, VIEW_LOG_SCHEMA, source, max_files_per_trigger)
        .writeStream.foreachBatch(add)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return _finish([query], await_completion)
