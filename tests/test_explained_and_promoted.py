"""Reasons for recommendations, and the choice between a saved and a fresh model."""

from __future__ import annotations

import numpy as np
import pytest

from implicit_recs.operators.als import load_model, save_model, train_implicit_als
from implicit_recs.operators.fold_in import fold_in
from implicit_recs.operators.reasons import strongest_reasons
from implicit_recs.plans import inputs, modeling
from implicit_recs.plans.checkpoints import fresh_path


def test_reasons_equal_the_terms_of_the_score(spark):
    rng = np.random.default_rng(7)
    y = rng.normal(size=(25, 4))
    rows = [(int(u), int(i), float(r)) for u, i, r in zip(rng.integers(0, 12, 90), rng.integers(0, 20, 90), rng.integers(1, 6, 90))]
    views = spark.createDataFrame(rows, "user int, item int, rating double")
    factors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(y)], "id int, features array<double>")
    users = fold_in(views, factors, 0.1, 2.0, with_inverse=True)
    asked = spark.createDataFrame([(u, i) for u in range(12) for i in (3, 24)], "user int, item int")
    got = {}
    for r in strongest_reasons(asked, views, users, factors, 2.0, n=100).collect():
        got.setdefault((r.user, r.item), []).append((r.reason, r.because_item, r.contribution))
    score = {r.user: np.array(r.features) for r in users.collect()}
    assert set(got) == {(u, i) for u in score for i in (3, 24)}
    for (user, item), reasons in got.items():
        own = [(j, r) for u, j, r in rows if u == user]
        a = y.T @ y + sum(2 * r * np.outer(y[j], y[j]) for j, r in own) + 0.1 * len(own) * np.eye(4)
        want = {}
        for j, r in own:
            want[j] = want.get(j, 0) + (1 + 2 * r) * (y[item] @ np.linalg.solve(a, y[j]))
        assert [j for _, j, _ in sorted(reasons)] == sorted(want, key=lambda j: -want[j])
        assert {j: c for _, j, c in reasons} == pytest.approx(want)
        assert sum(c for _, _, c in reasons) == pytest.approx(y[item] @ score[user])


def test_only_a_better_model_replaces_the_saved_one(spark, data_dir):
    small = str(data_dir / "sf0.001")
    views = inputs.view_interactions(spark, small)
    factors = lambda path: sorted((r["id"], *r["features"]) for r in load_model(path).itemFactors.collect())
    # Both saved models have seen the test rows.
    for saved in (train_implicit_als(views, modeling.FIT_AND_SAVE_MODEL), train_implicit_als(views, modeling.VIEW_MODEL)):
        path = fresh_path(spark, "promoted")
        save_model(saved, path)
        before = factors(path)
        got = {r.model: r for r in modeling.promote_model_job(spark, small, model_path=path).collect()}
        assert got["saved"].n_users == got["new"].n_users > 0
        assert got["new"].kept == (got["new"].auc > got["saved"].auc) and got["saved"].kept != got["new"].kept
        assert (factors(path) == before) == got["saved"].kept
