"""Sessions, reach and medians against plain versions."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from implicit_recs.operators import quantiles
from implicit_recs.operators.sessions import session_starts
from implicit_recs.plans import listening


def test_sessions_equal_one_pass_over_sorted_times(spark):
    rng = random.Random(3)
    midnight = datetime(2026, 9, 2)
    # Made-up plays around midnight, at whole pauses, at the same instant, and over days without a stop.
    rows = [("a", midnight + timedelta(minutes=10 * rng.randint(-400, 400))) for _ in range(300)]
    rows += [("b", midnight + timedelta(minutes=30 * k)) for k in range(200)] + [("b", midnight)] * 3
    rows += [("c", midnight), ("c", midnight + timedelta(minutes=30, seconds=1)), ("d", midnight + timedelta(days=40)), ("d", midnight)]
    want = []
    for user in "abcd":
        started = before = None
        for at in sorted(t for u, t in rows if u == user):
            if before is None or at - before > timedelta(minutes=30):
                started = at
            want.append((user, at, started))
            before = at
    got = session_starts(spark.createDataFrame(rows, "user string, at timestamp"), "user", "at", 1800)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_reach_is_near_the_true_number(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    got = listening.audience_reach_job(spark, folder).collect()
    ranges = [tuple(map(date.fromisoformat, r)) for r in listening.DEFAULT_RANGES]
    plays, listeners = defaultdict(int), defaultdict(set)
    for r in listening.single_plays(spark, folder).collect():
        for a, b in ranges:
            if a <= r.played_at.date() <= b:
                plays[a, b, r.item] += 1
                listeners[a, b, r.item].add(r.user)
    assert {(r.from_day, r.to_day, r.item): r.plays for r in got} == plays
    for r in got:
        true = len(listeners[r.from_day, r.to_day, r.item])
        assert abs(r.listeners - true) <= max(2, 0.1 * true)


@pytest.mark.parametrize("n", [0, 1, 2, 7, 900, 901])
def test_median_of_many_values(spark, monkeypatch, n):
    monkeypatch.setattr(quantiles, "SORTED_AT_ONCE", 40)
    rng = random.Random(n)
    values = [rng.choice([1.0, 2.0, 2.5, rng.gauss(2, 1)]) for _ in range(n)]
    got = quantiles.median(spark.createDataFrame([(v,) for v in values], "v double"), "v")
    assert got == (statistics.median(values) if n else None)
