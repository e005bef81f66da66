"""The metric-space join against a comparison of all pairs, on texts made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from implicit_recs.llm import jaccard_join
from implicit_recs.llm.blocks import WORD_PATTERN

SCHEMA = "doc_id bigint, text string, point string, shingle int"


def shingles(text):
    words = re.findall(WORD_PATTERN, "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[k : k + 3]) for k in range(max(len(words) - 2, 1))} if words else set()


def by_all_pairs(rows):
    sets = {i: shingles(text) for i, text in rows}
    component = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            least = min(component[a], component[b])
            if component[a] != least or component[b] != least:
                component[a] = component[b] = least
                changed = True
    return {i: (len(sets[i]), component[i]) for i in sets}


def edited(rng, words, n):
    words = list(words)
    for at in rng.sample(range(len(words)), n):
        words[at] = rng.choice(["new", "other", f"w{rng.random()}"])
    return words


@pytest.mark.parametrize("seed", [1, 2])
def test_components_equal_all_pairs(spark, seed):
    rng = random.Random(seed)
    prose = lambda n: rng.choices([f"v{k}" for k in range(400)], k=n)
    # Two templates just too far apart to be linked, with many edited copies each, and a chain of edits.
    one = prose(150)
    two = edited(rng, one, 4)
    texts = [" ".join(edited(rng, base, rng.choice([0, 1, 2, 3, 4, 6]))) for base in (one, two) for _ in range(70)]
    chain = prose(200)
    for _ in range(12):
        chain = edited(rng, chain, 3)
        texts.append(" ".join(chain))
    licence = " ".join(prose(30))
    texts += [f"{licence}\n{' '.join(prose(rng.randint(0, 12)))}" for _ in range(40)]
    texts += [" ".join(prose(rng.randint(1, 14))) for _ in range(60)]
    texts += [None, "", " \n", "one", "ONE", "one two", "a b c", "a b c", " ".join(prose(4000)), *texts[:5]]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], SCHEMA).repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similarity_components(docs).collect()}
    assert got == by_all_pairs(rows)


def test_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert jaccard_join.similarity_components(empty).count() == 0
    rows = [(None, "a b c d", None, None), (4, "a b c d", None, None), (4, "a b c d", None, None), (2, "A b c D", None, None), (1, None, None, None)]
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in jaccard_join.similarity_components(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(0, 2, None), (1, 0, 1), (2, 2, 2), (4, 2, 2), (4, 2, 2)]


def test_linked_sets_share_a_rare_shingle():
    rng = np.random.default_rng(3)
    frequencies = rng.integers(0, 9, jaccard_join.COUNTERS)
    for _ in range(300):
        union = rng.choice(1 << 40, int(rng.integers(9, 80)), replace=False).astype(np.uint64)
        left_out = rng.integers(0, len(union) // 10 + 1)
        side = rng.random(left_out) < 0.5
        a, b = np.delete(union, np.flatnonzero(side)), np.delete(union, np.flatnonzero(~side))
        keys = [set(jaccard_join.rare_shingles(np.sort(s), np.array([len(s)]), frequencies)[0].tolist()) for s in (a, b)]
        assert keys[0] & keys[1]


def test_profiles_never_overrate_a_distance():
    rng = np.random.default_rng(8)
    for _ in range(300):
        union = np.unique(rng.integers(0, 1 << 62, int(rng.integers(1, 900))).astype(np.uint64))
        a, b = (union[rng.random(len(union)) < share] for share in rng.choice([0.1, 0.5, 0.9, 1.0], 2))
        true = len(np.setxor1d(a, b)) / max(len(np.union1d(a, b)), 1)
        assert jaccard_join.least_distance(jaccard_join.profile(a), jaccard_join.profile(b)) <= true + 1e-12
