"""Neighbour search against a full comparison, with copies, ties and unusable vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from implicit_recs.llm import neighbours
from implicit_recs.llm.neighbours import nearest


def test_recall_and_order(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 16)).round(2)
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [None] * 16), (9080, [1.0]), (9100, [1.0] * 17)]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    found: dict[int, list] = {}
    for r in sorted(nearest(frame, F.col("vec_id") % 20 == 0, k=10).collect(), key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    stored = vectors.astype(np.float32).astype(float)
    assert sorted(found) == list(range(0, 3000, 20))
    hits = 0
    for query, answers in found.items():
        scores = stored @ stored[query]
        order = [i for i in np.lexsort((np.arange(3000), -scores.round(9))) if i != query][:10]
        assert len(answers) == 10
        np.testing.assert_allclose([s for _, s in answers], [scores[i] for i, _ in answers])
        hits += len({i for i, _ in answers} & set(order))
    assert hits >= 0.9 * 10 * len(found)


def test_no_vectors(spark):
    assert nearest(spark.createDataFrame([], "vec_id bigint, embedding array<float>"), F.lit(True)).count() == 0


def test_queries_that_look_into_every_cell_go_there_in_small_steps():
    rng = np.random.default_rng(2)
    cells = neighbours.Cells(np.arange(512), np.full((512, 8), -9.0), np.full((512, 8), 9.0))
    projection = neighbours.Projection(rng.standard_normal((17, 8)), 1.0, np.zeros(0, np.int64), np.zeros(0))
    queries = pd.DataFrame({"query": range(500), "embedding": list(rng.standard_normal((500, 16))), "reach": np.inf, "worst": -np.inf})
    steps = [len(part) for part in cells.visits(projection, queries, False)]
    assert sum(steps) == 500 * (512 - neighbours.FIRST_CELLS)
    assert max(steps) <= neighbours.VISITS_AT_ONCE
