"""Training jobs: fit, export, persist, recommend, tune and evaluate ALS models."""

from __future__ import annotations

import itertools
import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from implicit_recs.operators import als, metrics
from implicit_recs.operators.bootstrap import bootstrap_means, interval
from implicit_recs.operators.recommend import recommend_for_all_users
from implicit_recs.operators.sampling import item_universe_index, sample_negatives
from implicit_recs.operators.scoring import model_scorer
from implicit_recs.plans.checkpoints import cut_lineage, fresh_path, written
from implicit_recs.plans.evaluation import SAMPLER_SEED, HoldoutData, leaderboard, prepare_holdout
from implicit_recs.plans import inputs
from implicit_recs.plans.ingest import reported
from implicit_recs.plans.inputs import view_interactions, view_log_rate_variant

log = logging.getLogger(__name__)

# Hyperparameter presets of the standard jobs.
VIEW_MODEL = als.AlsParams(rank=10, max_iter=5, reg=0.01, alpha=1.0)
FIT_AND_SAVE_MODEL = als.AlsParams(rank=50, max_iter=10, reg=1.0, alpha=40.0)
WATCH_TIME_MODEL = als.AlsParams(rank=10, max_iter=10, reg=0.05, alpha=0.01)
TUNING_RANKS = (10, 50)
TUNING_REGS = (1.0, 0.0001)
TUNING_ALPHAS = (1.0, 40.0)
TUNING_ITERATIONS = 10

# Block count for ALS: None uses the cluster's default parallelism.  Pass a
# fixed number to reproduce factors across clusters of different sizes.
DEFAULT_BLOCKS: int | None = None


def train_implicit_als(spark: SparkSession, base_dir: str, num_blocks: int | None = DEFAULT_BLOCKS) -> DataFrame:
    """Fit the view model and return its factors as ``(side, id, features)``."""
    model = als.train_implicit_als(view_interactions(spark, base_dir), VIEW_MODEL, num_blocks)
    return als.factor_table(model)


def export_factors(spark: SparkSession, base_dir: str, num_blocks: int | None = DEFAULT_BLOCKS) -> DataFrame:
    """Fit the view model and flatten its factors to one row per component."""
    model = als.train_implicit_als(view_interactions(spark, base_dir), VIEW_MODEL, num_blocks)
    return als.export_factors(model)


def save_and_reload_model(
    spark: SparkSession, base_dir: str, path: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Fit the view model, save it to ``path``, read it back and return the reloaded factors.

    Without ``overwrite`` an existing model at ``path`` makes the save fail
    and stay as it was; with it, the model there is replaced.  With no path,
    a fresh one under the shared scratch folder is used.
    """
    model = als.train_implicit_als(view_interactions(spark, base_dir), VIEW_MODEL, DEFAULT_BLOCKS)
    target = path or fresh_path(spark, "view-model")
    als.save_model(model, target, overwrite=overwrite)
    return als.factor_table(als.load_model(target))


def recommend_products(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The view model's top ``n`` titles for every viewer."""
    model = als.train_implicit_als(view_interactions(spark, base_dir), VIEW_MODEL, DEFAULT_BLOCKS)
    return recommend_for_all_users(model, n)


def fit_and_save_job(
    spark: SparkSession, base_dir: str, path: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Train on all view rows (watch time ignored), save, and report training error.

    The error joins every row's pair prediction back to the rows, so a pair
    with ``k`` rows weighs ``k * k``.  The model goes
    to ``path`` (replacing a model there only with ``overwrite``) or to a
    fresh folder under the shared scratch folder.
    """
    rows = reported("view_log", view_log_rate_variant(spark, base_dir))
    model = als.train_implicit_als(rows, FIT_AND_SAVE_MODEL, DEFAULT_BLOCKS)
    target = path or fresh_path(spark, "fit-and-save-model")
    als.save_model(model, target, overwrite=overwrite)
    log.info("fit-and-save model written to %s", target)
    error = metrics.prediction_error(rows, model_scorer(model)).collect()[0]
    return spark.createDataFrame([tuple(error)], "n_rows bigint, mse double, rmse double")


def _evaluate_trial(data: HoldoutData, params: als.AlsParams, totals: DataFrame | None) -> tuple:
    """Mean AUC, RMSE over the pairs of ``totals`` (if given) and the number of users of one fit."""
    model = als.train_implicit_als(data.training, params, DEFAULT_BLOCKS)
    scorer = model_scorer(model)
    auc = metrics.evaluate_auc(data.holdout, data.negatives, scorer).collect()[0]
    rmse = None
    if totals is not None:
        rmse = metrics.error_of_pairs(totals, scorer).collect()[0]["rmse"]
    return auc["mean_auc"], rmse, auc["n_users"]


def _grid(ranks: Sequence[int], regs: Sequence[float], alphas: Sequence[float], max_iter: int) -> list[als.AlsParams]:
    """Trials in order, rank outermost and alpha innermost."""
    return [als.AlsParams(int(rank), max_iter, float(reg), float(alpha)) for rank, reg, alpha in itertools.product(ranks, regs, alphas)]


def grid_search(
    spark: SparkSession,
    base_dir: str,
    ranks: Sequence[int] = TUNING_RANKS,
    regs: Sequence[float] = TUNING_REGS,
    alphas: Sequence[float] = TUNING_ALPHAS,
    max_iter: int = TUNING_ITERATIONS,
) -> DataFrame:
    """Fit every rank x reg x alpha on one split; AUC, RMSE and users per trial.

    Trials are numbered with rank outermost and alpha innermost.  The split,
    the negatives and the totals of each pair are stored once and shared, so trials are comparable.
    """
    data = prepare_holdout(view_interactions(spark, base_dir))
    totals = written(metrics.pair_totals(data.rows), "pair-totals")
    out = []
    for trial, params in enumerate(_grid(ranks, regs, alphas, max_iter)):
        auc, rmse, n_users = _evaluate_trial(data, params, totals)
        out.append((trial, params.rank, params.reg, params.alpha, auc, rmse, n_users))
    return spark.createDataFrame(
        out, "trial int, rank int, reg double, alpha double, auc double, rmse double, n_users bigint"
    )


def _tuning_data(spark: SparkSession, base_dir: str) -> HoldoutData:
    """The split of the view log that tuning trials share; a warning counts the rejected rows."""
    return prepare_holdout(reported("view_log", inputs.view_log(spark, base_dir)))


def tune_view_grid_job(
    spark: SparkSession,
    base_dir: str,
    ranks: Sequence[int] = TUNING_RANKS,
    regs: Sequence[float] = TUNING_REGS,
    alphas: Sequence[float] = TUNING_ALPHAS,
) -> DataFrame:
    """The view grid (eight trials by default) ranked by mean per-user AUC, best first.

    A warning says how many view rows were rejected and why.
    """
    data = _tuning_data(spark, base_dir)
    trials = []
    for trial, params in enumerate(_grid(ranks, regs, alphas, TUNING_ITERATIONS)):
        auc, _, n_users = _evaluate_trial(data, params, None)
        trials.append((trial, params.rank, params.reg, params.alpha, auc, n_users))
    ordered = sorted(trials, key=lambda r: (r[4] is None, -(r[4] or 0.0), -r[0]))
    ranked = [(pos + 1, *t) for pos, t in enumerate(ordered)]
    return spark.createDataFrame(
        ranked, "position int, trial int, rank int, reg double, alpha double, auc double, n_users bigint"
    )


def compare_aucs(per_trial: Sequence[DataFrame]) -> list[tuple]:
    """For each trial, from its ``(user, auc)`` of the same users: the columns of ``compare_trials_job`` from ``auc`` on.

    On a tie the higher trial is the best.
    """
    tagged = [rows.select("user", "auc", F.lit(trial).alias("trial")) for trial, rows in enumerate(per_trial)]
    each = F.array_sort(F.collect_list(F.struct("trial", "auc")))
    together = written(reduce(DataFrame.unionByName, tagged).groupBy("user").agg(each["auc"].alias("values")), "trial-aucs")
    row = together.agg(F.count("*").alias("n"), *[F.avg(F.col("values")[t]).alias(f"m{t}") for t in range(len(tagged))]).first()
    if not row["n"]:
        return [(None,) * 7 + (0,)] * len(tagged)
    means = [row[f"m{t}"] for t in range(len(tagged))]
    best = max(range(len(means)), key=lambda t: (means[t], t))
    drawn = bootstrap_means(together)
    out = []
    for trial, mean in enumerate(means):
        gap = means[best] - mean
        gaps = interval(drawn[:, best] - drawn[:, trial], gap)
        out.append((mean, *interval(drawn[:, trial], mean), gap, *gaps, gaps[0] <= 0, row["n"]))
    return out


def compare_trials_job(
    spark: SparkSession,
    base_dir: str,
    ranks: Sequence[int] = TUNING_RANKS,
    regs: Sequence[float] = TUNING_REGS,
    alphas: Sequence[float] = TUNING_ALPHAS,
) -> DataFrame:
    """Whether the best trial of the view grid leads by more than chance.

    ``low`` and ``high`` bound the 95 % interval of a trial's mean AUC if as many users were
    drawn anew, ``gap_low`` and ``gap_high`` that of its distance to the best one.  A trial whose
    distance may be zero ``could_be_best``.  Split, negatives and draws are the same for all trials.
    """
    data = _tuning_data(spark, base_dir)
    trials, aucs = _grid(ranks, regs, alphas, TUNING_ITERATIONS), []
    for params in trials:
        scorer = model_scorer(als.train_implicit_als(data.training, params, DEFAULT_BLOCKS))
        aucs.append(written(metrics.user_auc(data.holdout, data.negatives, scorer), "user-aucs"))
    rows = [(t, p.rank, p.reg, p.alpha, *judged) for t, (p, judged) in enumerate(zip(trials, compare_aucs(aucs), strict=True))]
    return spark.createDataFrame(
        rows,
        "trial int, rank int, reg double, alpha double, auc double, low double, high double, "
        "gap double, gap_low double, gap_high double, could_be_best boolean, n_users bigint",
    )


def watch_time_eval_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scaled watch hours: one trial's holdout mean AUC and all-row RMSE.

    A warning says how many watch rows were rejected and why.
    """
    reported("watch_log", inputs.watch_log(spark, base_dir))
    data = prepare_holdout(inputs.scaled_watch_rows(spark, base_dir))
    params = WATCH_TIME_MODEL
    auc, rmse, n_users = _evaluate_trial(data, params, metrics.pair_totals(data.rows))
    return spark.createDataFrame(
        [(params.rank, params.reg, params.alpha, auc, rmse, n_users)],
        "rank int, reg double, alpha double, auc double, rmse double, n_users bigint",
    )


__all__ = [
    "compare_trials_job",
    "export_factors",
    "fit_and_save_job",
    "grid_search",
    "leaderboard",
    "recommend_products",
    "save_and_reload_model",
    "train_implicit_als",
    "tune_view_grid_job",
    "watch_time_eval_job",
]


def promote_model_job(
    spark: SparkSession,
    base_dir: str,
    saved_until: str = "2026-11-17T00:00:00Z",
    new_until: str = "2026-11-24T00:00:00Z",
    model_path: str | None = None,
    num_blocks: int | None = None,
) -> DataFrame:
    """Replace the saved view model by one fitted on the rows logged before ``new_until``, if that is better.

    Both are judged by mean AUC on the rows logged from ``new_until`` on, with the same negatives, and on
    pairs that both can score.  The saved model stays unless the new one has the higher AUC.
    Without a ``model_path``, the saved model is first fitted on the rows logged before
    ``saved_until`` and saved under the shared folder.  Afterwards ``als.load_model`` gives the kept
    model for that path.  Returns ``model, auc, n_users, kept`` for both.
    """
    ingested = inputs.view_log(spark, base_dir)
    reported("view_log", ingested)
    rows = written(ingested.tagged.filter("_status = 'ok'").select("user", "item", "rating", "logged_at"), "views")
    before = lambda moment: rows.filter(F.col("logged_at") < F.lit(moment).cast("timestamp"))
    if model_path is None:
        model_path = fresh_path(spark, "view-model")
        als.save_model(als.train_implicit_als(before(saved_until), VIEW_MODEL, num_blocks), model_path, overwrite=True)
    models = {"saved": als.load_model(model_path), "new": als.train_implicit_als(before(new_until), VIEW_MODEL, num_blocks)}

    test = rows.filter(F.col("logged_at") >= F.lit(new_until).cast("timestamp")).select("user", "item")
    negatives = sample_negatives(test, cut_lineage(item_universe_index(rows)), SAMPLER_SEED)
    pairs = test.withColumn("positive", F.lit(True)).unionByName(negatives.select("user", "item", F.lit(False).alias("positive")))
    for name, model in models.items():
        pairs = model_scorer(model)(pairs).withColumnRenamed("prediction", name)
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("model"), F.col(name).alias("prediction")) for name in models]))
    scored = written(pairs.select("user", "positive", each.alias("s")).select("user", "positive", "s.*"), "scored-views")
    wins = metrics.compare_pos_neg(scored.filter("positive"), scored.filter("NOT positive"), ["model"])
    found = {r["model"]: r for r in metrics.mean_auc(metrics.auc_per_user(wins, ["model"]), ["model"]).collect()}
    auc = {name: found[name]["mean_auc"] if name in found else None for name in models}
    better = auc["new"] is not None and auc["new"] > auc["saved"]
    if better:
        als.save_model(models["new"], model_path, overwrite=True)
    result = [(name, auc[name], found[name]["n_users"] if name in found else 0, (name == "new") == better) for name in models]
    return spark.createDataFrame(result, "model string, auc double, n_users bigint, kept boolean")
