"""Holdout evaluation: split, negatives, scores, error and per-user AUC.

The stand-in scorer uses fixed hash-derived factors (see
``operators.scoring.stand_in_score``), so these jobs have exact answers
and check the evaluation machinery independently of training.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from implicit_recs.operators import metrics, sampling
from implicit_recs.operators.scoring import Scorer, popularity_scorer, stand_in_factor, stand_in_scorer
from implicit_recs.plans.checkpoints import cut_lineage
from implicit_recs.plans.inputs import scaled_watch_rows, view_interactions

SPLIT_SEED = 42
SAMPLER_SEED = 42


@dataclass(frozen=True)
class HoldoutData:
    """One split of interaction rows and the negatives drawn for its holdout users."""

    rows: DataFrame  # (user, item, rating, holdout)
    universe: DataFrame  # (item, idx)
    negatives: DataFrame  # (user, attempt, item)

    @property
    def training(self) -> DataFrame:
        return self.rows.filter(~F.col("holdout")).drop("holdout")

    @property
    def holdout(self) -> DataFrame:
        return self.rows.filter(F.col("holdout")).drop("holdout")


def prepare_holdout(
    interactions: DataFrame,
    split_seed: int = SPLIT_SEED,
    sampler_seed: int | None = SAMPLER_SEED,
    first_budget: int | None = None,
) -> HoldoutData:
    """Split rows, index the item universe (all rows) and draw negatives once.

    The split rows, the item index and the negatives are written through the
    shared checkpoint folder, so every sampler round and every trial reads
    them without parsing the log or hashing its rows again.
    """
    rows = cut_lineage(sampling.holdout_split(interactions, split_seed))
    universe = cut_lineage(sampling.item_universe_index(rows))
    holdout = rows.filter(F.col("holdout")).select("user", "item")
    negatives = sampling.sample_negatives(holdout, universe, sampler_seed, first_budget)
    return HoldoutData(rows, universe, negatives)


def view_holdout(spark: SparkSession, base_dir: str) -> HoldoutData:
    return prepare_holdout(view_interactions(spark, base_dir))


def holdout_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid views with the ``holdout`` flag of the seeded 90/10 split."""
    return sampling.holdout_split(view_interactions(spark, base_dir), SPLIT_SEED)


def item_universe_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Viewed titles numbered from 0 in ascending id order."""
    return sampling.item_universe_index(view_interactions(spark, base_dir))


def sample_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded negatives for every holdout viewer."""
    return view_holdout(spark, base_dir).negatives


def score_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct viewer-title pair with its stand-in score."""
    pairs = view_interactions(spark, base_dir).select("user", "item").distinct()
    return stand_in_scorer()(pairs)


def join_actual_predicted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed views joined with stand-in predictions, a pair's k rows giving k*k."""
    return metrics.join_actual_predicted(view_interactions(spark, base_dir), stand_in_scorer())


def prediction_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """MSE and RMSE of stand-in scores over the k*k training-error join."""
    return metrics.prediction_error(view_interactions(spark, base_dir), stand_in_scorer())


def prediction_error_per_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """MSE and RMSE of stand-in scores with each view row counted once."""
    return metrics.prediction_error(view_interactions(spark, base_dir), stand_in_scorer(), per_row=True)


def _scored_sides(data: HoldoutData, scorer: Scorer) -> tuple[DataFrame, DataFrame]:
    return scorer(data.holdout.select("user", "item")), scorer(data.negatives.select("user", "item"))


def compare_pos_neg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per holdout viewer, positive-negative pairs and those the positive wins."""
    pos, neg = _scored_sides(view_holdout(spark, base_dir), stand_in_scorer())
    return metrics.compare_pos_neg(pos, neg)


def auc_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per holdout viewer, the share of pairs the positive wins."""
    return metrics.auc_per_user(compare_pos_neg(spark, base_dir))


def mean_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean per-viewer AUC of the stand-in scores."""
    return metrics.mean_auc(auc_per_user(spark, base_dir))


def popularity_scorer_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean per-viewer AUC when items are scored by their training popularity."""
    data = view_holdout(spark, base_dir)
    return metrics.evaluate_auc(data.holdout, data.negatives, popularity_scorer(data.training))


def mean_auc_random_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean per-viewer AUC of the stand-in scores with freshly drawn negatives.

    Each call draws a new sampler seed, so the negatives (and the AUC) vary
    from call to call, as unseeded uniform draws do.
    """
    data = prepare_holdout(view_interactions(spark, base_dir), sampler_seed=None)
    return metrics.evaluate_auc(data.holdout, data.negatives, stand_in_scorer())


def rank_trials(spark: SparkSession, base_dir: str, n_trials: int = 4) -> DataFrame:
    """Stand-in models using the first 1 to ``n_trials`` factor components, ranked by mean AUC.

    All trials share one split and one draw of negatives.  Each pair's
    component products are computed once; their running sums are the trial
    scores, exploded to one row per trial, so every trial is evaluated in the
    same pass over positives and negatives.
    """
    data = view_holdout(spark, base_dir)

    def scored(pairs: DataFrame) -> DataFrame:
        products = [
            stand_in_factor("user", F.col("user"), j) * stand_in_factor("item", F.col("item"), j) for j in range(n_trials)
        ]
        prefixes = [reduce(lambda a, b: a + b, products[: t + 1]) for t in range(n_trials)]
        return pairs.select("user", F.posexplode(F.array(*prefixes)).alias("trial", "prediction"))

    pos, neg = scored(data.holdout.select("user", "item")), scored(data.negatives.select("user", "item"))
    keys = ["trial"]
    per_trial = metrics.mean_auc(metrics.auc_per_user(metrics.compare_pos_neg(pos, neg, keys), keys), keys)
    aucs = {r["trial"]: r["mean_auc"] for r in per_trial.collect()}
    return leaderboard(spark, [(t, t + 1, aucs.get(t)) for t in range(n_trials)])


def leaderboard(spark: SparkSession, results: list[tuple[int, int, float | None]]) -> DataFrame:
    """Rank ``(trial, n_components, auc)`` by AUC, best first; a tie puts the later trial first."""
    ordered = sorted(results, key=lambda r: (r[2] is None, -(r[2] or 0.0), -r[0]))
    rows = [(pos + 1, t, k, auc) for pos, (t, k, auc) in enumerate(ordered)]
    return spark.createDataFrame(rows, "position int, trial int, n_components int, auc double")


def watch_time_eval_fixed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stand-in evaluation of the watch-time log: holdout mean AUC and all-row RMSE."""
    rows = scaled_watch_rows(spark, base_dir)
    data = prepare_holdout(rows)
    scorer = stand_in_scorer()
    auc = metrics.evaluate_auc(data.holdout, data.negatives, scorer).collect()[0]
    err = metrics.prediction_error(rows, scorer).collect()[0]
    return spark.createDataFrame(
        [(auc["mean_auc"], err["rmse"], auc["n_users"])], "auc double, rmse double, n_users bigint"
    )
