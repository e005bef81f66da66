"""Analyses of the view log: pairs, histories, item sets, sequences, previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from implicit_recs.operators import interactions as ops
from implicit_recs.operators.recommend import candidate_items as pair_with_items
from implicit_recs.operators.sequences import adjacent_pairs
from implicit_recs.plans import inputs
from implicit_recs.plans.ingest import reported
from implicit_recs.plans.inputs import user_view_rows, view_interactions
from implicit_recs.sources import load_table

# The shared guest account of the video service, the default viewer.
GUEST_VIEWER = 50000000


def user_item_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(user, item)`` per valid view row."""
    return ops.user_item_pairs(view_interactions(spark, base_dir))


def user_history(spark: SparkSession, base_dir: str, user: int = GUEST_VIEWER) -> DataFrame:
    """One viewer's valid view rows; the user filter reaches the scan."""
    return user_view_rows(spark, base_dir, user)


def distinct_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every title with a valid view."""
    return ops.distinct_items(view_interactions(spark, base_dir))


def user_item_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each viewer's sorted distinct titles and their number."""
    return ops.user_item_sets(view_interactions(spark, base_dir))


def preview_rows(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` valid views ordered by user, item and rating."""
    return ops.preview_rows(view_interactions(spark, base_dir), n)


def candidate_items(spark: SparkSession, base_dir: str, user: int = GUEST_VIEWER) -> DataFrame:
    """One viewer paired with every title that has a valid view."""
    return pair_with_items(ops.distinct_items(view_interactions(spark, base_dir)), user)


def adjacent_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each view with the same viewer's previous view, by event time then id.

    Re-delivered copies share a ``view_id`` and are one record.  Late rows fall
    into place because the order is event time, not arrival.  Records are
    bucketed by event minute so a heavy viewer is spread across tasks.
    """
    raw = load_table(spark, base_dir, "view_log")
    records = raw.select(F.col("user_id").alias("user"), "view_id", F.col("item_id").alias("item"), "viewed_at")
    # Copies of a record share its id, viewer and event time, so they sit next
    # to each other in the window order and are skipped there.
    pairs = adjacent_pairs(
        records,
        group_cols=["user"],
        order_cols=["viewed_at", "view_id"],
        value_cols=["view_id", "item"],
        bucket=F.date_trunc("minute", F.col("viewed_at")),
        skip_repeats=True,
    )
    return pairs.select("user", "view_id", "item", "prev_view_id", "prev_item")


def combine_video_signals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views, watch hours and clip seconds of each viewer and title in one row, null where a log lacks the pair.

    A view counts once however often it was delivered; watch rows and clip lines all count.
    """
    tagged = inputs.view_log(spark, base_dir)
    reported("view_log", tagged)
    views = tagged.tagged.filter("_status = 'ok'").dropDuplicates(["view_id"])
    watched = reported("watch_log", inputs.watch_log(spark, base_dir)).filter(~F.isnan("rating"))
    clips = reported("clip_lines", inputs.clip_log(spark, base_dir))
    kinds = {"views": "bigint", "watch_hours": "double", "clip_seconds": "bigint"}

    def signal(rows: DataFrame, name: str) -> DataFrame:
        value = lambda c: (F.col("rating") if c == name else F.lit(None)).cast(kinds[c]).alias(c)
        return rows.select("user", "item", *map(value, kinds))

    every = signal(views, "views").unionByName(signal(watched, "watch_hours")).unionByName(signal(clips, "clip_seconds"))
    return every.groupBy("user", "item").agg(*[F.sum(c).alias(c) for c in kinds])
