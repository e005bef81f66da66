"""Hand-worked cases for the operators, on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from implicit_recs.operators import metrics
from implicit_recs.operators.aliases import canonicalize_items, dedupe_aliases
from implicit_recs.operators.recommend import label_seen, recommended_seen, recommended_unseen, top_n_for_user
from implicit_recs.operators.scoring import factor_scorer, stand_in_score
from implicit_recs.operators.sequences import adjacent_pairs
from implicit_recs.plans.evaluation import leaderboard
from implicit_recs.functions.hashing import seeded_hash


def test_shared_hash_known_value(spark):
    assert spark.range(1).select(seeded_hash(42, 1, 2)).first()[0] == 251622353


def test_aliases_one_hop_last_line_wins(spark):
    aliases = spark.createDataFrame([(1, 10, 99), (2, 20, 30), (3, 10, 20)], "line_id bigint, alias int, canonical int")
    mapping = dedupe_aliases(aliases)
    assert sorted(tuple(r) for r in mapping.collect()) == [(10, 20), (20, 30)]
    plays = spark.createDataFrame([(1, 10, 2.0), (1, 20, 3.0), (1, 30, 4.0), (2, 40, 1.0)], "user int, item int, rating double")
    out = sorted(tuple(r) for r in canonicalize_items(plays, mapping).collect())
    assert out == [(1, 20, 2.0), (1, 30, 3.0), (1, 30, 4.0), (2, 40, 1.0)]


def _factors(spark, rows):
    return spark.createDataFrame(rows, "id int, features array<double>")


def test_top_n_seen_and_unseen(spark):
    users = _factors(spark, [(7, [1.0, 0.5])])
    items = _factors(spark, [(1, [1.0, 1.0]), (2, [0.0, 2.0]), (3, [1.0, 0.0]), (4, [-1.0, 0.0])])
    item_ids = items.select(F.col("id").alias("item"))
    top = top_n_for_user(item_ids, 7, factor_scorer(users, items), 3)
    assert [tuple(r) for r in top.collect()] == [(1, 1, 1.5), (2, 2, 1.0), (3, 3, 1.0)]
    history = spark.createDataFrame([(1,), (4,)], "item int")
    assert [r["item"] for r in recommended_seen(top, history).collect()] == [1]
    assert sorted(r["item"] for r in recommended_unseen(top, history).collect()) == [2, 3]
    labelled = {r["item"]: r["seen"] for r in label_seen(top, history, by_user=False).collect()}
    assert labelled == {1: True, 2: False, 3: False}


def test_prediction_error_weights_repeats(spark):
    rows = spark.createDataFrame([(1, 1, 3.0), (1, 1, 1.0), (2, 1, 2.0), (9, 1, 5.0)], "user int, item int, rating double")
    scorer = factor_scorer(_factors(spark, [(1, [1.0]), (2, [0.0])]), _factors(spark, [(1, [1.0])]))
    joined = metrics.join_actual_predicted(rows, scorer)
    assert joined.count() == 5
    err = metrics.prediction_error(rows, scorer).first()
    assert err["n_rows"] == 5 and err["mse"] == pytest.approx(2.4) and err["rmse"] == pytest.approx(1.549193, abs=1e-6)
    per_row = metrics.prediction_error(rows, scorer, per_row=True).first()
    assert per_row["mse"] == pytest.approx(2.666667, abs=1e-6)


def test_auc_is_per_user_and_ties_lose(spark):
    pos = spark.createDataFrame([(1, 0.9), (1, 0.4), (2, 0.2), (3, 0.5)], "user int, prediction double")
    neg = spark.createDataFrame([(1, 0.4), (1, 0.1), (2, 0.7)], "user int, prediction double")
    cmp = {r["user"]: (r["correct"], r["total"]) for r in metrics.compare_pos_neg(pos, neg).collect()}
    assert cmp == {1: (3, 4), 2: (0, 1)}
    mean = metrics.mean_auc(metrics.auc_per_user(metrics.compare_pos_neg(pos, neg))).first()
    assert mean["mean_auc"] == pytest.approx(0.375) and mean["n_users"] == 2


def test_mean_auc_is_null_without_users(spark):
    empty = spark.createDataFrame([], "user int, prediction double")
    row = metrics.mean_auc(metrics.auc_per_user(metrics.compare_pos_neg(empty, empty))).first()
    assert row["mean_auc"] is None and row["n_users"] == 0


def test_leaderboard_later_trial_wins_ties(spark):
    board = leaderboard(spark, [(0, 1, 0.7), (1, 2, 0.9), (2, 3, 0.7), (3, 4, None)])
    assert [r["trial"] for r in board.orderBy("position").collect()] == [1, 2, 0, 3]


def test_adjacent_pairs_stay_in_groups(spark):
    df = spark.createDataFrame([(v, (v - 1) // 3) for v in range(1, 10)], "v int, g int")
    # Bucket by value pairs so that neighbours also cross bucket edges.
    pairs = adjacent_pairs(df, ["g"], ["v"], ["v"], bucket=F.floor(F.col("v") / 2))
    assert sorted((r["prev_v"], r["v"]) for r in pairs.collect()) == [(1, 2), (2, 3), (4, 5), (5, 6), (7, 8), (8, 9)]


def test_stand_in_scores_are_multiples_of_1_256(spark):
    df = spark.range(50).select(F.col("id").cast("int").alias("user"), (F.col("id") * 7).cast("int").alias("item"))
    for r in df.select(stand_in_score(F.col("user"), F.col("item")).alias("s")).collect():
        assert (r["s"] * 256) == int(r["s"] * 256)
        assert -4 <= r["s"] <= 4
