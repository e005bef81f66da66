"""Distributed rewrites agree with brute-force versions on random small inputs."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from implicit_recs.operators import metrics
from implicit_recs.operators.sequences import adjacent_pairs

SCORED = st.lists(st.tuples(st.integers(1, 4), st.sampled_from([0.0, 0.25, 0.5, 0.75, 1.0])), max_size=25)


@settings(max_examples=10, deadline=None)
@given(pos=SCORED, neg=SCORED)
def test_compare_matches_all_pairs(spark, pos, neg):
    schema = "user int, prediction double"
    got = {
        r["user"]: (r["correct"], r["total"])
        for r in metrics.compare_pos_neg(spark.createDataFrame(pos, schema), spark.createDataFrame(neg, schema)).collect()
    }
    expected = {}
    for user in {u for u, _ in pos} & {u for u, _ in neg}:
        ps = [s for u, s in pos if u == user]
        ns = [s for u, s in neg if u == user]
        expected[user] = (sum(1 for p in ps for n in ns if p > n), len(ps) * len(ns))
    assert got == expected


def _h(*parts) -> int:
    text = ":".join(str(p) for p in parts)
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16)


def _brute_negatives(positives, n_items, seed):
    out = []
    for user in sorted({u for u, _ in positives}):
        held = {i for u, i in positives if u == user}
        accepted = 0
        for t in range(n_items):
            if accepted == len(held):
                break
            item = _h("neg", seed, user, t) % n_items
            if item not in held:
                out.append((user, t, item))
                accepted += 1
    return sorted(out)


@settings(max_examples=6, deadline=None)
@given(rows=st.lists(st.tuples(st.integers(0, 2), st.integers(0, 30)), max_size=30, unique=True))
def test_adjacent_pairs_match_sorting(spark, rows):
    df = spark.createDataFrame(rows, "g int, v int")
    got = sorted((r["g"], r["prev_v"], r["v"]) for r in adjacent_pairs(df, ["g"], ["v"], ["v"], F.floor(F.col("v") / 4)).collect())
    expected = []
    for g in {g for g, _ in rows}:
        vs = sorted(v for gg, v in rows if gg == g)
        expected += [(g, a, b) for a, b in zip(vs, vs[1:])]
    assert got == sorted(expected)
