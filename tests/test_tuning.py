"""Tuning trials: their order, their ranking, and what the intervals around them say."""

from __future__ import annotations

import numpy as np
import pytest

from implicit_recs.plans import modeling


def test_trials_are_ranked_by_auc(spark, data_dir):
    small = str(data_dir / "sf0.001")
    rows = modeling.tune_view_grid_job(spark, small, ranks=(3, 5), regs=(1.0,), alphas=(1.0, 40.0)).collect()
    assert [r.position for r in rows] == [1, 2, 3, 4]
    assert [r.auc for r in rows] == sorted((r.auc for r in rows), reverse=True)
    by_trial = sorted(rows, key=lambda r: r.trial)
    assert [(r.rank, r.reg, r.alpha) for r in by_trial] == [(3, 1.0, 1.0), (3, 1.0, 40.0), (5, 1.0, 1.0), (5, 1.0, 40.0)]
    assert len({r.n_users for r in rows}) == 1 and rows[0].n_users > 0

    compared = modeling.compare_trials_job(spark, small, ranks=(3, 5), regs=(1.0,), alphas=(1.0, 40.0)).collect()
    assert [r.auc for r in compared] == pytest.approx([r.auc for r in by_trial])
    best = compared[rows[0].trial]
    assert (best.gap, best.gap_low, best.gap_high, best.could_be_best) == (0, 0, 0, True)
    assert all(r.low <= r.auc <= r.high and r.gap >= 0 for r in compared)


def test_intervals_follow_the_spread_over_users(spark):
    rng = np.random.default_rng(5)
    base = rng.random(1500)
    # Made-up trials: the second is better for nearly all users, the third as good as the second.
    aucs = [base * 0.8, np.clip(base * 0.8 + 0.05 + rng.normal(0, 0.05, 1500), 0, 1)]
    aucs.append(np.clip(aucs[1] + rng.normal(0, 0.02, 1500) - 0.0001, 0, 1))
    frames = [spark.createDataFrame([(i, float(v)) for i, v in enumerate(a)], "user int, auc double") for a in aucs]
    got = modeling.compare_aucs(frames)
    assert got == modeling.compare_aucs(frames)
    best = int(np.argmax([a.mean() for a in aucs]))
    for a, (auc, low, high, gap, gap_low, gap_high, could_be_best, n) in zip(aucs, got):
        for values, mean, bounds in ((a, auc, (low, high)), (aucs[best] - a, gap, (gap_low, gap_high))):
            half = 1.96 * values.std() / n**0.5
            assert mean == pytest.approx(values.mean())
            assert bounds == pytest.approx((mean - half, mean + half), abs=0.15 * 2 * half + 1e-12)
        assert could_be_best == (gap_low <= 0)
    assert [row[6] for row in got] == [False, True, True]
    assert modeling.compare_aucs([f.limit(0) for f in frames]) == [(None,) * 7 + (0,)] * 3
