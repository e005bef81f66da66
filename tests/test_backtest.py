"""The artist backtest against plain Python over the same plays."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from implicit_recs.operators.als import train_implicit_als
from implicit_recs.operators.recommend import recommend_new_items
from implicit_recs.plans import backtest, inputs

SPLIT = dt.datetime(2026, 11, 1)
PLAY_EVENTS = "play_id bigint, user_id bigint, artist_id bigint, played_at timestamp"


def _popular(plays: list, aliases: dict) -> tuple:
    once = {p["play_id"]: p for p in plays if all(-(2**31) <= p[c] < 2**31 for c in ("user_id", "artist_id"))}
    trained, later = defaultdict(set), defaultdict(set)
    for p in once.values():
        side = trained if p["played_at"] < SPLIT else later
        side[p["user_id"]].add(aliases.get(p["artist_id"], p["artist_id"]))
    fans = Counter(item for items in trained.values() for item in items)
    order = sorted(fans, key=lambda item: (-fans[item], item))
    rows = []
    for user, known in trained.items():
        relevant = (later[user] - known) & set(fans)
        if relevant:
            top = [item for item in order if item not in known][:10]
            gains = [1 / math.log2(i + 2) for i in range(10)]
            hits = [item in relevant for item in top]
            gain = sum(g for g, hit in zip(gains, hits) if hit)
            rows.append((sum(hits) / 10, sum(hits) / len(relevant), gain / sum(gains[: len(relevant)])))
    return len(rows), *(sum(column) / len(rows) for column in zip(*rows))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_popularity_row_matches_plain_python(spark, data_dir, folder):
    base = str(data_dir / folder)
    plays = spark.read.parquet(f"{base}/play_events.parquet").collect()
    aliases = {r["alias"]: r["canonical"] for r in inputs.alias_map(spark, base).collect()}
    rows = {r["method"]: r for r in backtest.backtest_artists_job(spark, base).collect()}
    assert set(rows) == {"model", "popular"}
    assert tuple(rows["popular"])[1:] == pytest.approx(_popular(plays, aliases))
    assert rows["model"]["n_users"] == rows["popular"]["n_users"]
    assert all(0 <= rows["model"][c] <= 1 for c in ("precision", "recall", "ndcg"))


def test_new_items_are_the_best_the_user_does_not_know(spark):
    # Made up for the test: user 0 knows all but three items, the others one to six.
    known = [(0, item) for item in range(37)] + [(user, (user * 7 + k) % 40) for user in range(1, 25) for k in range(1 + user % 6)]
    frame = spark.createDataFrame([(u, i, 1.0) for u, i in known + [(24, 37), (24, 38), (24, 39)]], "user int, item int, rating double")
    model = train_implicit_als(frame, num_blocks=2)
    users, items = ({r["id"]: r["features"] for r in f.collect()} for f in (model.userFactors, model.itemFactors))
    found = defaultdict(list)
    for r in recommend_new_items(model, frame, frame, 5).orderBy("user", "rank").collect():
        found[r["user"]].append((r["rank"], r["item"], r["prediction"]))
    own = defaultdict(set)
    for r in frame.collect():
        own[r["user"]].add(r["item"])
    assert len(found[0]) == 3 and set(found) == set(users)
    for user, rows in found.items():
        scores = {i: sum(a * b for a, b in zip(users[user], items[i])) for i in items if i not in own[user]}
        assert [r[0] for r in rows] == list(range(1, min(5, len(scores)) + 1))
        assert not own[user] & {r[1] for r in rows}
        assert [r[2] for r in rows] == pytest.approx(sorted(scores.values(), reverse=True)[: len(rows)], abs=1e-5)


def test_no_later_plays_give_empty_measures(spark, tmp_path):
    # One made-up play before the split.
    spark.createDataFrame([(1, 1, 1, dt.datetime(2026, 10, 1))], PLAY_EVENTS).write.parquet(str(tmp_path / "play_events.parquet"))
    spark.createDataFrame([], "line_id bigint, line string").write.parquet(str(tmp_path / "alias_lines.parquet"))
    rows = backtest.backtest_artists_job(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in rows) == [("model", 0, None, None, None), ("popular", 0, None, None, None)]
