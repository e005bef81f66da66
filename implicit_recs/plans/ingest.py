"""Reader jobs: each raw table to its typed rows."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from implicit_recs.plans import inputs
from implicit_recs.plans.checkpoints import fresh_path
from implicit_recs.sources import load_table, scale_strength
from implicit_recs.sources.ingest import Ingested
from implicit_recs.sources.logs import read_play_lines, read_view_lines, read_watch_lines
from implicit_recs.sources.tables import scan_text

log = logging.getLogger(__name__)


def reported(name: str, ingested: Ingested) -> DataFrame:
    """The accepted rows, after a warning that says how many rows were rejected and why."""
    rejected = ingested.reject_counts()
    if rejected:
        log.warning("%s: rejected %d rows: %s", name, sum(rejected.values()), rejected)
    return ingested.rows


def read_play_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid music plays ``(user, item, rating)``; invalid rows are counted in a warning."""
    return reported("play_log", inputs.play_log(spark, base_dir))


def read_view_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid views ``(user, item, rating = view_count)``, all four fields required."""
    return reported("view_log", inputs.view_log(spark, base_dir))


def read_view_log_rate_variant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid views with watch time ignored."""
    return reported("view_log", inputs.view_log_rate_variant(spark, base_dir))


def read_watch_time_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Watch rows with ids truncated to ints and hours as the strength."""
    return reported("watch_log", inputs.watch_log(spark, base_dir))


def scale_watch_strength(spark: SparkSession, base_dir: str) -> DataFrame:
    """Watch rows with hours multiplied by ten."""
    return scale_strength(inputs.watch_log(spark, base_dir).rows, inputs.WATCH_SCALE)


def read_clip_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clip lines parsed to ``(user, item, rating)``."""
    return reported("clip_lines", inputs.clip_log(spark, base_dir))


def read_artist_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Artist lines parsed to ``(id, name)``."""
    return reported("artist_lines", inputs.artist_catalog(spark, base_dir))


def read_title_catalog_second_field(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title lines parsed by field position to ``(id, title)``."""
    return reported("title_lines", inputs.title_catalog_second_field(spark, base_dir))


def read_title_catalog_two_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-field title lines parsed to ``(id, title)``."""
    return reported("title_lines", inputs.title_catalog_two_fields(spark, base_dir))


def read_aliases_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strictly parsed alias lines ``(line_id, alias, canonical)``."""
    return reported("alias_lines", inputs.aliases_strict(spark, base_dir))


def read_aliases_loose(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loosely parsed alias lines ``(line_id, alias, canonical)``."""
    return reported("alias_lines", inputs.aliases_loose(spark, base_dir))


def import_lines(lines: dict[str, DataFrame], output: str) -> DataFrame:
    """Load text exports, ``{"play" | "view" | "watch": (line_id, line)}``, into typed tables under ``output``.

    Each log gets a table of its own, ``<output>/<log>``; lines that do not parse go to
    ``<output>/<log>_rejected`` with the reason.  How many were accepted and
    rejected is logged for each.  Returns all accepted rows with their ``source``.
    """
    readers = {"play": read_play_lines, "view": read_view_lines, "watch": read_watch_lines}
    parts = []
    for source, raw in lines.items():
        ingested = readers[source](raw)
        typed, rejected = f"{output}/{source}", f"{output}/{source}_rejected"
        ingested.tagged.filter("_status = 'ok'").select("line_id", *ingested.columns).write.parquet(typed)
        ingested.rejected.write.parquet(rejected)
        rows, bad = raw.sparkSession.read.parquet(typed), raw.sparkSession.read.parquet(rejected)
        n_bad = bad.count()
        log.log(logging.WARNING if n_bad else logging.INFO, "%s lines: %d accepted, %d rejected", source, rows.count(), n_bad)
        parts.append(rows.select(F.lit(source).alias("source"), "line_id", *ingested.columns))
    return reduce(DataFrame.unionByName, parts)


def import_raw_logs_job(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """The text exports of plays, views and watch time as typed interactions, in tables under ``output``."""
    lines = {source: load_table(spark, base_dir, f"{source}_lines") for source in ("play", "view", "watch")}
    return import_lines(lines, output or fresh_path(spark, "raw-logs"))


def import_text_files(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """As ``import_raw_logs_job``, from the text files ``play*``, ``view*`` and ``watch*`` in ``base_dir``."""
    lines = {source: scan_text(spark, f"{base_dir.rstrip('/')}/{source}*") for source in ("play", "view", "watch")}
    return import_lines(lines, output or fresh_path(spark, "raw-logs"))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw table, how many rows each reader accepted, skipped or rejected, and why.

    One row per ``(source, status, reason)`` with its row count; ``status`` is
    ``ok``, ``drop`` (skipped by the format's rules) or ``reject`` (a record
    the format forbids).  Each reader's counts are one partial-then-final
    aggregate over its own scan; the per-table results are unioned.
    """
    readers = {
        "play_log": inputs.play_log,
        "view_log": inputs.view_log,
        "view_log_rate_variant": inputs.view_log_rate_variant,
        "watch_log": inputs.watch_log,
        "clip_lines": inputs.clip_log,
        "artist_lines": inputs.artist_catalog,
        "title_lines_second_field": inputs.title_catalog_second_field,
        "title_lines_two_fields": inputs.title_catalog_two_fields,
        "alias_lines_strict": inputs.aliases_strict,
        "alias_lines_loose": inputs.aliases_loose,
    }
    parts = [
        read(spark, base_dir).status_counts().select(F.lit(name).alias("source"), "status", "reason", "n")
        for name, read in readers.items()
    ]
    return reduce(DataFrame.unionByName, parts)
