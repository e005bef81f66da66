"""ALS training, persistence, recommendations and model-based evaluation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from implicit_recs.functions.hashing import seeded_hash
from implicit_recs.operators import als, metrics
from implicit_recs.operators.recommend import recommend_for_all_users, top_n_from_model
from implicit_recs.operators.scoring import model_scorer
from implicit_recs.plans.checkpoints import fresh_path
from implicit_recs.plans.evaluation import prepare_holdout

PARAMS = als.AlsParams(rank=4, max_iter=10, reg=0.01, alpha=1.0, seed=42)


@pytest.fixture(scope="module")
def planted(spark):
    """Users 0-199 and items 0-99 that interact only within their group (id mod 4)."""
    grid = spark.range(200).select(
        F.col("id").cast("int").alias("user"), F.explode(F.sequence(F.lit(0), F.lit(99))).alias("item")
    )
    return grid.filter(
        (F.col("user") % 4 == F.col("item") % 4) & (seeded_hash("plant", F.col("user"), F.col("item")) % 10 < 6)
    ).select("user", "item", (1 + (F.col("user") + F.col("item")) % 5).cast("double").alias("rating")).cache()


@pytest.fixture(scope="module")
def model(planted):
    return als.train_implicit_als(planted, PARAMS, num_blocks=4)


def test_planted_fixture_size(planted):
    assert planted.count() == 2978


def test_user_vectors_solve_the_normal_equations(planted, model):
    items = {r["id"]: np.array(r["features"], dtype=np.float64) for r in model.itemFactors.collect()}
    users = {r["id"]: np.array(r["features"], dtype=np.float64) for r in model.userFactors.collect()}
    Y = np.stack(list(items.values()))
    yty = Y.T @ Y
    rows: dict[int, list] = {}
    for r in planted.collect():
        rows.setdefault(r["user"], []).append((r["item"], r["rating"]))
    worst = 0.0
    for user, obs in rows.items():
        m = len(obs)
        lhs = yty + PARAMS.reg * m * np.eye(PARAMS.rank)
        rhs = np.zeros(PARAMS.rank)
        for item, r in obs:
            y = items[item]
            lhs += PARAMS.alpha * r * np.outer(y, y)
            rhs += (1 + PARAMS.alpha * r) * y
        residual = lhs @ users[user] - rhs
        worst = max(worst, float(np.abs(residual).max() / np.abs(rhs).max()))
    assert worst < 1e-5


def test_refit_reproduces_factors(planted, model):
    again = als.train_implicit_als(planted.repartition(3), PARAMS, num_blocks=4)
    a = {r["id"]: r["features"] for r in model.itemFactors.collect()}
    b = {r["id"]: r["features"] for r in again.itemFactors.collect()}
    assert a == b


def test_planted_preferences_are_learned(spark, planted):
    data = prepare_holdout(planted)
    assert data.holdout.count() == 291
    fitted = als.train_implicit_als(data.training, PARAMS, num_blocks=4)
    row = metrics.evaluate_auc(data.holdout, data.negatives, model_scorer(fitted)).first()
    assert row["mean_auc"] > 0.8


def test_save_and_load_round_trip(spark, model):
    path = fresh_path(spark, "model-test")
    als.save_model(model, path)
    with pytest.raises(Exception):
        als.save_model(model, path)
    als.save_model(model, path, overwrite=True)
    loaded = als.load_model(path)
    original = sorted((r["side"], r["id"], tuple(r["features"])) for r in als.factor_table(model).collect())
    reloaded = sorted((r["side"], r["id"], tuple(r["features"])) for r in als.factor_table(loaded).collect())
    assert original == reloaded


def test_exported_factors_have_rank_rows(model):
    counts = als.export_factors(model).groupBy("side", "id").count().select("count").distinct().collect()
    assert [r["count"] for r in counts] == [PARAMS.rank]


def test_top_n_agrees_with_model_ranking(spark, model):
    top = top_n_from_model(model, 5, 10).collect()
    assert [r["rank"] for r in top] == list(range(1, 11))
    scores = [r["prediction"] for r in top]
    assert scores == sorted(scores, reverse=True)
    own = recommend_for_all_users(model, 10).filter(F.col("user") == 5).orderBy("rank").collect()
    assert [r["prediction"] for r in own] == pytest.approx(scores, rel=1e-5)
    assert top_n_from_model(model, 123456, 10).count() == 0
