"""Top items, similar audiences and folded-in users against plain versions."""

from __future__ import annotations

import random

import numpy as np
import pytest

from implicit_recs.operators import longest
from implicit_recs.operators.als import load_model, save_model, train_implicit_als
from implicit_recs.operators.fold_in import fold_in
from implicit_recs.operators.similarity import similar_items
from implicit_recs.plans.modeling import VIEW_MODEL


@pytest.mark.parametrize("held", [1, 100, 500])
def test_best_new_items_equal_scoring_all_pairs(spark, monkeypatch, held):
    monkeypatch.setattr(longest, "HELD_ITEMS", held)
    monkeypatch.setattr(longest, "STEP_ITEMS", 16)
    rng = np.random.default_rng(3)
    users, items = rng.integers(-3, 4, (40, 3)) / 2, rng.integers(-3, 4, (500, 3)) / 2
    items[100:] /= 8
    known = {(u, k) for u in range(40) for k in rng.choice(500, rng.choice([0, 3, 80, 498]), replace=False).tolist()}
    u = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(users)], "user int, features array<double>")
    i = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(items)], "item int, features array<double>")
    pairs = spark.createDataFrame([*known, *list(known)[:9]], "user int, item int")
    scores = users @ items.T
    for hidden, frame in ((known, pairs), (set(), None)):
        want = []
        for user in range(40):
            best = sorted((k for k in range(500) if (user, k) not in hidden), key=lambda k: (-scores[user, k], k))[:5]
            want += [(user, place + 1, k, scores[user, k]) for place, k in enumerate(best)]
        assert sorted(tuple(r) for r in longest.best_new_items(u, i, 5, frame).collect()) == want


def test_long_items_settle_users_of_trained_factors():
    rng = np.random.default_rng(4)
    # Lengths fall as they do in trained factors: few items are popular.
    items = rng.normal(size=(5000, 10)) / np.arange(1, 5001)[:, None] ** 0.7
    items = items[np.argsort(-np.linalg.norm(items, axis=1))]
    held = longest.LongestItems(np.arange(1000), items[:1000], float(np.linalg.norm(items[1000])))
    rows, places, _, settled = held.best(users := rng.normal(size=(200, 10)), 5)
    assert settled.all()
    assert np.array_equal(places.reshape(200, 5), np.argsort(-(users @ items.T), axis=1)[:, :5])


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_similar_items_equal_comparing_all_pairs(spark, seed):
    rng = random.Random(seed)
    # Made-up accounts: most have a few items, some have most of them.
    rows = [(u, i) for u in range(60) for i in rng.sample(range(50), rng.choice([1, 1, 2, 3, 4]))]
    rows += [(100 + u, i) for u in range(10) for i in rng.sample(range(80), 10 + 6 * u)]
    rows += [(200, 90), *rows[:30]]
    audience = {}
    for u, i in rows:
        audience.setdefault(i, set()).add(u)
    want = []
    for a, users in audience.items():
        near = [(len(users & other) / len(users | other), b, len(users & other)) for b, other in audience.items() if a != b and users & other]
        want += [(a, place + 1, b, n, s) for place, (s, b, n) in enumerate(sorted(near, key=lambda t: (-t[0], t[1]))[:10])]
    got = similar_items(spark.createDataFrame(rows, "user int, item int")).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_folded_in_factors_solve_the_equations(spark):
    rng = np.random.default_rng(4)
    y = rng.normal(size=(30, 5))
    rows = [(int(u), int(i), float(r)) for u, i, r in zip(rng.integers(0, 20, 400), rng.integers(0, 35, 400), rng.integers(0, 6, 400))]
    factors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(y)], "id int, features array<float>")
    y = np.array([r["features"] for r in factors.orderBy("id").collect()])
    got = {r["user"]: np.array(r["features"]) for r in fold_in(spark.createDataFrame(rows, "user int, item int, rating double"), factors, 0.01, 2.0).collect()}
    assert set(got) == {u for u, i, _ in rows if i < 30}
    for user, x in got.items():
        own = [(y[i], r) for u, i, r in rows if u == user and i < 30]
        left = y.T @ y + sum(2 * r * np.outer(v, v) for v, r in own) + 0.01 * sum(r > 0 for _, r in own) * np.eye(5)
        np.testing.assert_allclose(left @ x, sum((1 + 2 * r) * v for v, r in own if r > 0) + np.zeros(5), atol=1e-8)
