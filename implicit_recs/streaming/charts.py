"""Daily title charts that stay right while views arrive, however late.

Views are kept by day.  Every micro-batch works out the charts of the days it touches
from all their views and appends them under its own number; a reader takes each day's
latest chart.  So a late view costs one day's chart, and nothing is rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from implicit_recs.streaming.ingest import VIEW_LOG_SCHEMA, add_new_views, on_days, stream_source

TOP = 10

STORED_VIEWS = "view_id bigint, user int, item int, rating double, viewed_at timestamp, day date"
CHARTS = "day date, rank int, item int, viewers bigint, views bigint, batch bigint"


def daily_charts(views: DataFrame, n: int = TOP) -> DataFrame:
    """The ``n`` titles with most distinct users of each day, ties by item, from ``(day, user, item, rating)``."""
    totals = views.groupBy("day", "item").agg(
        F.count_distinct("user").alias("viewers"), F.sum("rating").cast("bigint").alias("views")
    )
    best = Window.partitionBy("day").orderBy(F.desc("viewers"), "item")
    return totals.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= n).select("day", "rank", "item", "viewers", "views")


def run_title_charts(
    spark: SparkSession,
    source: str,
    views: str,
    quarantine: str,
    charts: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Take in the view-log files under ``source`` that are new, and correct the charts of their days.

    A ``view_id`` counts once.  Valid records go to ``views``, others with their reason to
    ``quarantine``, and charts to ``charts``.  Run again after a stop or for new files.
    A batch that is repeated after a failure finds its views stored already; it still
    charts all days in it, so no correction is lost.
    """

    def correct(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        days = add_new_views(batch, views, quarantine)
        charted = daily_charts(session.read.schema(STORED_VIEWS).parquet(views).filter(on_days(days)))
        charted.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(charts)

    query = (
        stream_source(spark, VIEW_LOG_SCHEMA, source, max_files_per_trigger)
        .writeStream.foreachBatch(correct)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_title_charts(spark: SparkSession, charts: str) -> DataFrame:
    """The current chart of every day: ``(day, rank, item, viewers, views)``."""
    written = spark.read.schema(CHARTS).parquet(charts)
    latest = written.groupBy("day").agg(F.max("batch").alias("batch"))
    # A batch repeated after a failure may have written the same chart twice.
    return written.join(latest, ["day", "batch"], "left_semi").drop("batch").distinct()
