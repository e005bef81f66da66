"""Sessions of records that follow each other without a long pause."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def session_starts(events: DataFrame, group: str, time: str, pause_seconds: int) -> DataFrame:
    """``events`` with ``started_at``: when the session of each record began.

    A record more than ``pause_seconds`` after the group's previous one begins a session.

    Records are put in order within a group's days, so that one restless group is spread
    over many tasks.  A day is then summed up in one row, and the days of a group tell which
    session is still open at the start of each.
    """
    day = F.to_date(time)
    gap: Column = F.expr(f"INTERVAL {int(pause_seconds)} SECONDS")
    in_day = Window.partitionBy(group, "_day").orderBy(time)
    opened = F.when(F.col(time) > F.lag(time).over(in_day) + gap, F.col(time))
    own = events.withColumn("_day", day).withColumn("_opened", opened)
    own = own.withColumn("_since", F.last("_opened", ignorenulls=True).over(in_day))

    days = own.groupBy(group, "_day").agg(F.min(time).alias("_first"), F.max(time).alias("_last"), F.max("_opened").alias("_latest"))
    by_day = Window.partitionBy(group).orderBy("_day")
    before = F.lag("_last").over(by_day)
    fresh = F.when(before.isNull() | (F.col("_first") > before + gap), F.col("_first"))
    days = days.withColumn("_fresh", fresh)
    # The session that is open when a day begins: its own first record's, or the last one begun before.
    earlier = F.last(F.coalesce("_latest", "_fresh"), ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    days = days.select(group, "_day", F.coalesce("_fresh", earlier).alias("_carried"))
    return own.join(days, [group, "_day"]).withColumn("started_at", F.coalesce("_since", "_carried")).drop("_day", "_opened", "_since", "_carried")
