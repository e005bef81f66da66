"""Recommendation reports: a user's history and top-N, labelled seen or new, with names."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from implicit_recs.operators import als
from implicit_recs.operators.aliases import canonicalize_items
from implicit_recs.operators.aliases import dedupe_aliases as reduce_aliases
from implicit_recs.operators.interactions import distinct_items, user_history
from implicit_recs.operators.lookups import lookup_counts as count_lookups
from implicit_recs.operators.lookups import lookup_item_names, name_items
from implicit_recs.operators.recommend import (
    label_seen,
    recommend_for_users,
    recommended_seen as keep_seen,
    recommended_unseen as keep_unseen,
    top_n_for_user as rank_for_user,
    top_n_from_model,
)
from implicit_recs.operators.scoring import stand_in_scorer
from implicit_recs.plans import inputs
from implicit_recs.plans.checkpoints import fresh_path
from implicit_recs.plans.views import GUEST_VIEWER

log = logging.getLogger(__name__)

# The default listener of the music reports.
DEFAULT_LISTENER = 1000000

ARTIST_MODEL = als.AlsParams(rank=10, max_iter=5, reg=0.01, alpha=1.0)
CLIP_MODEL = als.AlsParams(rank=10, max_iter=10, reg=0.01, alpha=40.0)
TITLE_MODEL = als.AlsParams(rank=10, max_iter=5, reg=0.01, alpha=1.0)
# ALS block count; None uses the cluster's default parallelism.
MODEL_BLOCKS: int | None = None


@dataclass
class Report:
    """A report's main table plus the side tables and counts the job produced."""

    result: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    counts: dict[str, int] = field(default_factory=dict)


def _single_user(df: DataFrame, user: int) -> DataFrame:
    return df.filter(F.col("user") == F.lit(int(user)))


# ---------------------------------------------------------------- music


def dedupe_aliases(spark: SparkSession, base_dir: str) -> DataFrame:
    """One canonical artist per alias, the last strict alias line winning."""
    return inputs.alias_map(spark, base_dir)


def canonicalize_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid plays with canonical artist ids, one hop, rows unmerged."""
    return inputs.canonical_plays(spark, base_dir)


def lookup_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted artist catalog rows and distinct loose alias keys."""
    return count_lookups(inputs.artist_catalog(spark, base_dir).rows, inputs.aliases_loose(spark, base_dir).rows)


def lookup_artist_names(spark: SparkSession, base_dir: str, user: int = DEFAULT_LISTENER) -> DataFrame:
    """Catalog rows of the canonical artists one listener played."""
    items = inputs.user_canonical_plays(spark, base_dir, user).select("item")
    return lookup_item_names(inputs.artist_catalog(spark, base_dir).rows, items)


def listening_history_report(spark: SparkSession, base_dir: str, user: int = DEFAULT_LISTENER) -> Report:
    """Lookup counts, then the catalog rows of the artists a listener played, as logged.

    No alias is applied to the history.  Invalid plays and alias lines are
    counted per reason and kept as side tables.
    """
    plays = inputs.play_log(spark, base_dir)
    loose = inputs.aliases_loose(spark, base_dir)
    catalog = inputs.artist_catalog(spark, base_dir).rows
    totals = count_lookups(catalog, loose.rows).collect()[0]
    counts = {"n_artists": int(totals["n_artists"]), "n_aliases": int(totals["n_aliases"])}
    for reason, n in plays.reject_counts().items():
        counts[f"rejected_plays:{reason}"] = n
    for reason, n in loose.reject_counts().items():
        counts[f"rejected_alias_lines:{reason}"] = n
    # A warning, because a plain session shows nothing below that.
    log.warning("listening history counts: %s", counts)
    history = inputs.user_play_rows(spark, base_dir, user).select("item")
    names = lookup_item_names(catalog, history)
    return Report(names, {"rejected_plays": plays.rejected, "rejected_alias_lines": loose.rejected}, counts)


def listening_history_job(spark: SparkSession, base_dir: str, user: int = DEFAULT_LISTENER) -> DataFrame:
    """The named artists of one listener's raw play history."""
    return listening_history_report(spark, base_dir, user).result


def artist_report_fixed(spark: SparkSession, base_dir: str, user: int = DEFAULT_LISTENER) -> DataFrame:
    """A listener's top ten artists by stand-in scores, seen or new, with names."""
    plays = inputs.canonical_plays(spark, base_dir)
    top = rank_for_user(distinct_items(plays), user, stand_in_scorer(), 10)
    labelled = label_seen(top, inputs.user_canonical_plays(spark, base_dir, user), by_user=False)
    named = name_items(labelled, inputs.artist_catalog(spark, base_dir).rows, "name")
    return named.select("rank", "item", "name", "prediction", "seen")


def top_artists(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` canonical artists with the most distinct listeners, with catalog names.

    Ties go to more plays, then the lower id.  Listeners are counted from
    distinct ``(item, user)`` pairs, which spreads a heavily played artist over
    many tasks before the per-artist count; the ranking is a top-k.  An artist
    missing from the catalog keeps a null name; a repeated catalog id gives
    several rows with the same rank.
    """
    plays = inputs.canonical_plays(spark, base_dir)
    per_artist = plays.groupBy("item").agg(
        F.count_distinct("user").alias("listeners"), F.sum("rating").alias("plays")
    )
    order = [F.col("listeners").desc(), F.col("plays").desc(), F.col("item").asc()]
    top = per_artist.orderBy(*order).limit(int(n))
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    catalog = inputs.artist_catalog(spark, base_dir).rows.select(F.col("id").alias("_id"), "name")
    named = ranked.join(catalog, ranked["item"] == catalog["_id"], "left")
    return named.select("rank", "item", "name", "listeners", "plays")


def _model_top_n(model: ALSModel, user: int, n: int, history: DataFrame, catalog: DataFrame, name: str) -> DataFrame:
    top = top_n_from_model(model, user, n)
    labelled = label_seen(top, history, by_user=False)
    return name_items(labelled, catalog, name).select("rank", "item", name, "prediction", "seen")


def artist_report(
    spark: SparkSession,
    base_dir: str,
    user: int = DEFAULT_LISTENER,
    model_path: str | None = None,
    n: int = 10,
    overwrite: bool = True,
) -> Report:
    """Fit on canonical plays, save the model, and label the listener's top ``n`` artists.

    The model goes to ``model_path``, where it replaces any earlier one unless ``overwrite``
    is off, or to a fresh folder under the shared scratch folder.
    """
    plays_in = inputs.play_log(spark, base_dir)
    aliases_in = inputs.aliases_strict(spark, base_dir)
    plays = canonicalize_items(plays_in.rows, reduce_aliases(aliases_in.rows))
    model = als.train_implicit_als(plays, ARTIST_MODEL, MODEL_BLOCKS)
    path = model_path or fresh_path(spark, "artist-model")
    als.save_model(model, path, overwrite=overwrite)
    catalog = inputs.artist_catalog(spark, base_dir).rows
    history = inputs.user_canonical_plays(spark, base_dir, user)
    result = _model_top_n(model, user, n, history, catalog, "name")
    counts = {f"rejected_plays:{r}": c for r, c in plays_in.reject_counts().items()}
    counts.update({f"rejected_alias_lines:{r}": c for r, c in aliases_in.reject_counts().items()})
    log.info("artist report: model saved to %s; %s", path, counts)
    return Report(
        result,
        {
            "user_factors": model.userFactors,
            "item_factors": model.itemFactors,
            "history": lookup_item_names(catalog, history.select("item")),
            "rejected_plays": plays_in.rejected,
            "rejected_alias_lines": aliases_in.rejected,
        },
        counts,
    )


def _exported(report: Report, output: str) -> DataFrame:
    """Write the report's factor tables, history and rejected rows under ``output``; returns its result."""
    for name, table in report.tables.items():
        table.write.parquet(f"{output}/{name}")
    if any(report.counts.values()):
        log.warning("rejected rows: %s", report.counts)
    log.info("report tables written to %s", output)
    return report.result


def artist_report_job(
    spark: SparkSession,
    base_dir: str,
    user: int = DEFAULT_LISTENER,
    output: str | None = None,
    model_path: str | None = None,
    overwrite: bool = True,
) -> DataFrame:
    """A listener's top ten artists from a freshly fitted model, seen or new, with names.

    The factors, the listener's named history and rejected rows are written under
    ``output``, a new folder each time (default: one under the shared scratch folder).
    """
    report = artist_report(spark, base_dir, user, model_path, overwrite=overwrite)
    return _exported(report, output or fresh_path(spark, "artist-report"))


# ---------------------------------------------------------------- clips


def clip_report(spark: SparkSession, base_dir: str, user: int = GUEST_VIEWER, n: int = 10) -> Report:
    """Fit on clip views and label the viewer's top ``n`` titles as seen or new."""
    clips_in = inputs.clip_log(spark, base_dir)
    clips = clips_in.rows
    model = als.train_implicit_als(clips, CLIP_MODEL, MODEL_BLOCKS)
    catalog = inputs.title_catalog_two_fields(spark, base_dir).rows
    history = user_history(clips, user)
    result = _model_top_n(model, user, n, history, catalog, "title")
    counts = {f"rejected_clip_lines:{r}": c for r, c in clips_in.reject_counts().items()}
    log.info("clip report: %s", counts)
    return Report(
        result,
        {
            "user_factors": model.userFactors,
            "item_factors": model.itemFactors,
            "history": lookup_item_names(catalog, history.select("item")),
            "rejected_clip_lines": clips_in.rejected,
        },
        counts,
    )


def clip_history_titles(spark: SparkSession, base_dir: str, user: int = GUEST_VIEWER) -> DataFrame:
    """The catalog rows (two-field layout) of the titles one viewer's clip lines name.

    A repeated catalog id gives several rows; a title missing from the catalog gives none.
    """
    items = user_history(inputs.clip_log(spark, base_dir).rows, user).select("item")
    return lookup_item_names(inputs.title_catalog_two_fields(spark, base_dir).rows, items)


def clip_report_job(spark: SparkSession, base_dir: str, user: int = GUEST_VIEWER, output: str | None = None) -> DataFrame:
    """A viewer's top ten clip titles from a freshly fitted model, seen or new; tables go to ``output`` as for artists."""
    return _exported(clip_report(spark, base_dir, user), output or fresh_path(spark, "clip-report"))


# ---------------------------------------------------------------- titles


def _history_rows(history: DataFrame, catalog: DataFrame) -> DataFrame:
    items = history.select("item").distinct()
    named = name_items(items, catalog, "title")
    return named.select(
        F.lit("history").alias("list"),
        F.lit(None).cast("int").alias("rank"),
        "item",
        "title",
        F.lit(None).cast("double").alias("prediction"),
    )


def title_report_fixed(spark: SparkSession, base_dir: str, user: int = GUEST_VIEWER) -> DataFrame:
    """A viewer's watched titles and top five stand-in recommendations, with titles."""
    views = inputs.view_interactions(spark, base_dir)
    catalog = inputs.title_catalog_second_field(spark, base_dir).rows
    history = _history_rows(inputs.user_view_rows(spark, base_dir, user), catalog)
    top = rank_for_user(distinct_items(views), user, stand_in_scorer(), 5)
    recommended = name_items(top, catalog, "title").select(
        F.lit("recommended").alias("list"), "rank", "item", "title", "prediction"
    )
    return history.unionByName(recommended)


def recommend_titles(spark: SparkSession, base_dir: str, user: int = GUEST_VIEWER, n: int = 5) -> Report:
    """Fit the view model, then list the viewer's watched titles and the model's top ``n``."""
    views_in = inputs.view_log(spark, base_dir)
    views = views_in.rows
    model = als.train_implicit_als(views, TITLE_MODEL, MODEL_BLOCKS)
    catalog = inputs.title_catalog_second_field(spark, base_dir).rows
    history = _history_rows(inputs.user_view_rows(spark, base_dir, user), catalog)
    users = spark.range(1).select(F.lit(int(user)).cast("int").alias("user"))
    top = recommend_for_users(model, users, n).drop("user")
    recommended = name_items(top, catalog, "title").select(
        F.lit("recommended").alias("list"), "rank", "item", "title", F.col("prediction").cast("float")
    )
    result = history.withColumn("prediction", F.col("prediction").cast("float")).unionByName(recommended)
    counts = {f"rejected_views:{r}": c for r, c in views_in.reject_counts().items()}
    if counts:
        log.warning("title recommendations, rejected rows: %s", counts)
    return Report(result, {"rejected_views": views_in.rejected}, counts)


def recommend_titles_job(spark: SparkSession, base_dir: str, user: int = GUEST_VIEWER) -> DataFrame:
    """A viewer's watched titles and five model recommendations, with titles."""
    return recommend_titles(spark, base_dir, user).result


# ---------------------------------------------------------------- stand-in ranking


def top_n_for_user(spark: SparkSession, base_dir: str, user: int = GUEST_VIEWER, n: int = 10) -> DataFrame:
    """A viewer's best ``n`` titles by stand-in scores."""
    return rank_for_user(distinct_items(inputs.view_interactions(spark, base_dir)), user, stand_in_scorer(), n)


def recommended_seen(spark: SparkSession, base_dir: str, user: int = GUEST_VIEWER, n: int = 10) -> DataFrame:
    """The viewer's stand-in top ``n`` already watched."""
    views = inputs.view_interactions(spark, base_dir)
    top = rank_for_user(distinct_items(views), user, stand_in_scorer(), n)
    return keep_seen(top, inputs.user_view_rows(spark, base_dir, user))


def recommended_unseen(spark: SparkSession, base_dir: str, user: int = GUEST_VIEWER, n: int = 10) -> DataFrame:
    """The viewer's stand-in top ``n`` not yet watched."""
    views = inputs.view_interactions(spark, base_dir)
    top = rank_for_user(distinct_items(views), user, stand_in_scorer(), n)
    return keep_unseen(top, inputs.user_view_rows(spark, base_dir, user))
