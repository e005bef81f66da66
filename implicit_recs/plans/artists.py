"""Upkeep of the artist catalog: one record per real artist, and new alias lines."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from implicit_recs.operators.aliases import dedupe_aliases, follow_aliases
from implicit_recs.plans import inputs
from implicit_recs.plans.checkpoints import cut_lineage, fresh_path
from implicit_recs.sources.ingest import OK, STATUS, Ingested

log = logging.getLogger(__name__)

# Shorter names are too often alike by chance.
LEAST_NAME_LENGTH = 8


def _first_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(id, name)`` with the name on each artist's first accepted catalog line."""
    accepted = inputs.artist_catalog(spark, base_dir).tagged.filter(F.col(STATUS) == OK)
    return accepted.groupBy("id").agg(F.min_by("name", "line_id").alias("name"))


def _set_aside(ingested: Ingested, path: str) -> None:
    """Write the rejected rows to ``path`` and warn about them."""
    ingested.rejected.write.parquet(path)
    counts = ingested.reject_counts()
    if counts:
        log.warning("rejected rows in %s: %s", path, counts)


def artist_master_job(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """One row per real artist: ids that lead to it, its name, distinct listeners and plays.

    Aliases are followed through whole chains; a cycle of aliases is one artist, its
    smallest id.  Written under ``output``, a new folder (default: one under the shared
    scratch folder): ``artist_ids`` maps every id to its artist, ``cycles`` lists the
    artists whose aliases run in a circle, and ``rejected_plays`` and
    ``rejected_alias_lines`` hold what could not be read.
    """
    output = output or fresh_path(spark, "artist-master")
    plays, aliases = inputs.play_log(spark, base_dir), inputs.aliases_strict(spark, base_dir)
    _set_aside(plays, f"{output}/rejected_plays")
    _set_aside(aliases, f"{output}/rejected_alias_lines")

    alias_map = dedupe_aliases(aliases.rows)
    ends = cut_lineage(follow_aliases(alias_map))
    cycles = ends.filter("in_cycle").groupBy(F.col("target").alias("artist")).agg(F.count("*").alias("n_aliases"))
    cycles.write.parquet(f"{output}/cycles")
    n_cycles = spark.read.schema(cycles.schema).parquet(f"{output}/cycles").count()
    if n_cycles:
        log.warning("%d artists have aliases that run in a circle, see %s/cycles", n_cycles, output)

    names = _first_names(spark, base_dir)
    ids = (
        names.select("id")
        .union(alias_map.select("alias"))
        .union(alias_map.select("canonical"))
        .union(plays.rows.select("item"))
        .distinct()
    )
    artist_ids = ids.join(ends, "id", "left").select("id", F.coalesce("target", "id").alias("artist"))
    artist_ids.write.parquet(f"{output}/artist_ids")
    artist_ids = spark.read.schema(artist_ids.schema).parquet(f"{output}/artist_ids")

    audience = (
        plays.rows.join(ends, plays.rows["item"] == ends["id"], "left")
        .groupBy(F.coalesce("target", "item").alias("artist"))
        .agg(F.count_distinct("user").alias("listeners"), F.sum("rating").cast("bigint").alias("plays"))
    )
    return (
        artist_ids.groupBy("artist")
        .agg(F.count("*").alias("n_ids"))
        .join(names.withColumnRenamed("id", "artist"), "artist", "left")
        .join(audience, "artist", "left")
        .select(
            "artist",
            "name",
            "n_ids",
            F.coalesce("listeners", F.lit(0)).alias("listeners"),
            F.coalesce("plays", F.lit(0)).alias("plays"),
        )
    )


def _near_names(leaders: DataFrame) -> DataFrame:
    """``(leader, other)`` for names one edit apart, where ``other`` may have more listeners.

    Two such names are equal after one character is taken out of one or both, so only
    names that share a shortened form are compared.  A form is shared by few names: each
    is the form with one character put in.
    """
    text = F.col("plain")
    shortened = F.transform(
        F.sequence(F.lit(1), F.length(text)),
        lambda i: F.xxhash64(F.concat(text.substr(F.lit(1), i - 1), text.substr(i + 1, F.length(text)))),
    )
    forms = leaders.select(
        "leader", "most", "fewest", F.explode(F.array_distinct(F.concat(F.array(F.xxhash64(text)), shortened))).alias("form")
    )
    x = forms.select("form", "leader", "fewest")
    y = forms.select("form", F.col("leader").alias("other"), "most")
    pairs = x.join(y, "form").filter("leader != other AND most > fewest").select("leader", "other").distinct()
    return (
        pairs.join(leaders.select("leader", "plain"), "leader")
        .join(leaders.select(F.col("leader").alias("other"), F.col("plain").alias("_other")), "other")
        .filter(F.levenshtein("plain", "_other", 1) == 1)
        .select("leader", "other")
    )


def suggest_aliases_job(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Artists whose name is a near-copy of a better-known artist's, as proposals for the alias list.

    Names are compared in lower case with runs of spaces as one; at most one character
    may differ.  Each artist is given the near one with the most listeners, if that has
    more than itself.  ``output``, a new folder (default: one under the shared scratch
    folder), receives the suggestions as ``bad_id<TAB>good_id`` lines.
    """
    output = output or fresh_path(spark, "alias-suggestions")
    listeners = inputs.play_log(spark, base_dir).rows.groupBy(F.col("item").alias("id")).agg(
        F.count_distinct("user").alias("listeners")
    )
    aliases = inputs.alias_map(spark, base_dir).select(F.col("alias").alias("id"))
    artists = cut_lineage(
        _first_names(spark, base_dir)
        .join(aliases, "id", "left_anti")
        .withColumn("plain", F.regexp_replace(F.lower("name"), " +", " "))
        .filter(F.length("plain") >= LEAST_NAME_LENGTH)
        .join(listeners, "id", "left")
        .withColumn("listeners", F.coalesce("listeners", F.lit(0)))
    )
    # Among artists of one name only the best known can be suggested.
    by_fame = F.struct("listeners", -F.col("id").cast("bigint"))
    leaders = cut_lineage(
        artists.groupBy("plain").agg(
            F.max_by("id", by_fame).alias("leader"), F.max("listeners").alias("most"), F.min("listeners").alias("fewest")
        )
    )
    options = (
        _near_names(leaders)
        .withColumn("distance", F.lit(1))
        .unionByName(leaders.select("leader", F.col("leader").alias("other"), F.lit(0).alias("distance")))
        .join(leaders.select(F.col("leader").alias("other"), "most"), "other")
    )
    best = options.groupBy("leader").agg(
        F.max(F.struct("most", -F.col("other").cast("bigint"), "other", "distance")).alias("best")
    )
    good = best.join(leaders.select("leader", "plain"), "leader").select(
        "plain", F.col("best.most").alias("most"), F.col("best.other").alias("good_id"), F.col("best.distance").alias("distance")
    )
    suggestions = (
        artists.join(good, "plain")
        .filter("most > listeners")
        .join(artists.select(F.col("id").alias("good_id"), F.col("name").alias("good_name")), "good_id")
        .select(F.col("id").alias("bad_id"), "good_id", F.col("name").alias("bad_name"), "good_name", "distance")
    )
    suggestions = cut_lineage(suggestions)
    suggestions.select(F.concat_ws("\t", "bad_id", "good_id").alias("line")).write.text(f"{output}/alias_lines")
    log.info("%s/alias_lines holds the suggested lines", output)
    return suggestions
