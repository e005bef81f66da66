"""Single plays over time: sessions, and how many listeners artists reach."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from implicit_recs.operators.aliases import canonicalize_items, dedupe_aliases
from implicit_recs.operators.sessions import session_starts
from implicit_recs.plans import inputs
from implicit_recs.plans.checkpoints import fresh_path
from implicit_recs.plans.ingest import reported
from implicit_recs.sources import load_table, read_play_events

PAUSE_SECONDS = 30 * 60

# First and last day of each range.
DEFAULT_RANGES = (
    ("2026-09-01", "2026-09-30"),
    ("2026-10-01", "2026-10-31"),
    ("2026-11-01", "2026-11-30"),
    ("2026-09-01", "2026-11-30"),
)
# Sketches of 2**12 buckets: a standard error of 1.6 %, at most a few kilobytes each.
SKETCH_BITS = 12


def single_plays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid play once, ``(play_id, user, item, played_at)``, with its canonical artist."""
    plays = reported("play_events", read_play_events(load_table(spark, base_dir, "play_events")))
    aliases = reported("alias_lines", inputs.aliases_strict(spark, base_dir))
    return canonicalize_items(plays.dropDuplicates(["play_id"]), dedupe_aliases(aliases))


def listening_sessions(spark: SparkSession, base_dir: str, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """Each listener's plays as sessions; a play more than ``pause_seconds`` after the last one begins a new one."""
    plays = session_starts(single_plays(spark, base_dir), "user", "played_at", pause_seconds)
    # Plays are summed up for each artist of a session first, which leaves little of a long session.
    artists = plays.groupBy("user", "started_at", "item").agg(F.max("played_at").alias("ended_at"), F.count("*").alias("plays"))
    return artists.groupBy("user", "started_at").agg(
        F.max("ended_at").alias("ended_at"), F.sum("plays").alias("plays"), F.count("*").alias("artists")
    )


def daily_reach(plays: DataFrame) -> DataFrame:
    """One summary for each artist and UTC day: the number of plays and a mergeable sketch of the listeners."""
    day = F.to_date(F.to_utc_timestamp("played_at", F.current_timezone()))
    return plays.groupBy("item", day.alias("day")).agg(
        F.count("*").alias("plays"), F.hll_sketch_agg("user", F.lit(SKETCH_BITS)).alias("listeners")
    )


def reach_between(summaries: DataFrame, ranges: Sequence[tuple[str, str]]) -> DataFrame:
    """Plays and approximate distinct listeners of each artist for every range of days, from ``daily_reach`` alone.

    Both ends of a range belong to it, and ranges may overlap.  The summaries are read once.
    """
    spans = F.array(*[F.struct(F.to_date(F.lit(a)).alias("from_day"), F.to_date(F.lit(b)).alias("to_day")) for a, b in ranges])
    met = summaries.withColumn("_r", F.explode(F.filter(spans, lambda r: F.col("day").between(r["from_day"], r["to_day"]))))
    merged = met.groupBy(F.col("_r.from_day").alias("from_day"), F.col("_r.to_day").alias("to_day"), "item").agg(
        F.sum("plays").alias("plays"), F.hll_union_agg("listeners").alias("_all")
    )
    return merged.select("from_day", "to_day", "item", "plays", F.hll_sketch_estimate("_all").alias("listeners"))


def audience_reach_job(
    spark: SparkSession,
    base_dir: str,
    ranges: Sequence[tuple[str, str]] = DEFAULT_RANGES,
    output: str | None = None,
) -> DataFrame:
    """How many listeners each artist reached in every range of days, about 2 % off.

    The summaries are written to ``output``, a new folder; later questions about any days
    can be answered from there with ``reach_between``.
    """
    path = output or fresh_path(spark, "daily-reach")
    daily_reach(single_plays(spark, base_dir)).write.parquet(path)
    return reach_between(spark.read.parquet(path), ranges)
