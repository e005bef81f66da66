"""Typed inputs read from the raw tables in a folder.

The raw tables are ``play_log``, ``view_log``, ``watch_log`` (typed
exports) and ``clip_lines``, ``artist_lines``, ``alias_lines``,
``title_lines`` (text exports, one line per row with its position).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from implicit_recs.operators.aliases import canonicalize_items, dedupe_aliases
from implicit_recs.sources import (
    Ingested,
    load_table,
    read_aliases_loose,
    read_aliases_strict,
    read_artist_catalog,
    read_clip_log,
    read_play_log,
    read_title_catalog_second_field,
    read_title_catalog_two_fields,
    read_view_log,
    read_view_log_rate_variant,
    read_watch_time_log,
    scale_strength,
)

# Watch hours are multiplied by this before training and evaluation.
WATCH_SCALE = 10.0


def play_log(spark: SparkSession, base_dir: str) -> Ingested:
    return read_play_log(load_table(spark, base_dir, "play_log"))


def view_log(spark: SparkSession, base_dir: str) -> Ingested:
    return read_view_log(load_table(spark, base_dir, "view_log"))


def view_log_rate_variant(spark: SparkSession, base_dir: str) -> Ingested:
    return read_view_log_rate_variant(load_table(spark, base_dir, "view_log"))


def watch_log(spark: SparkSession, base_dir: str) -> Ingested:
    return read_watch_time_log(load_table(spark, base_dir, "watch_log"))


def clip_log(spark: SparkSession, base_dir: str) -> Ingested:
    return read_clip_log(load_table(spark, base_dir, "clip_lines"))


def artist_catalog(spark: SparkSession, base_dir: str) -> Ingested:
    return read_artist_catalog(load_table(spark, base_dir, "artist_lines"))


def title_catalog_second_field(spark: SparkSession, base_dir: str) -> Ingested:
    return read_title_catalog_second_field(load_table(spark, base_dir, "title_lines"))


def title_catalog_two_fields(spark: SparkSession, base_dir: str) -> Ingested:
    return read_title_catalog_two_fields(load_table(spark, base_dir, "title_lines"))


def aliases_strict(spark: SparkSession, base_dir: str) -> Ingested:
    return read_aliases_strict(load_table(spark, base_dir, "alias_lines"))


def aliases_loose(spark: SparkSession, base_dir: str) -> Ingested:
    return read_aliases_loose(load_table(spark, base_dir, "alias_lines"))


def view_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid view rows as ``(user, item, rating = view_count)``, repeats kept."""
    return view_log(spark, base_dir).rows


def alias_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(alias, canonical)``, the last strict alias line per alias winning."""
    return dedupe_aliases(aliases_strict(spark, base_dir).rows)


def canonical_plays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid plays with each artist id replaced by its canonical id (one hop)."""
    return canonicalize_items(play_log(spark, base_dir).rows, alias_map(spark, base_dir))


def scaled_watch_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid watch rows with hours scaled by ten and NaN hours removed."""
    scaled = scale_strength(watch_log(spark, base_dir).rows, WATCH_SCALE)
    return scaled.filter(~F.isnan(F.col("rating")))


def _of_user(raw: DataFrame, column: str, user: int) -> DataFrame:
    # Validity is decided row by row, so filtering raw rows on the raw id is
    # the same as filtering valid rows on the typed id; on the raw column the
    # filter reaches the Parquet scan and skips row groups of other users.
    return raw.filter(F.col(column) == F.lit(int(user)))


def user_view_rows(spark: SparkSession, base_dir: str, user: int) -> DataFrame:
    """Valid view rows of one viewer, read with the user filter pushed to the scan."""
    return read_view_log(_of_user(load_table(spark, base_dir, "view_log"), "user_id", user)).rows


def user_play_rows(spark: SparkSession, base_dir: str, user: int) -> DataFrame:
    """Valid plays of one listener as logged, with the user filter pushed to the scan."""
    return read_play_log(_of_user(load_table(spark, base_dir, "play_log"), "user_id", user)).rows


def user_canonical_plays(spark: SparkSession, base_dir: str, user: int) -> DataFrame:
    """One listener's valid plays with canonical artist ids."""
    return canonicalize_items(user_play_rows(spark, base_dir, user), alias_map(spark, base_dir))
