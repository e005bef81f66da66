"""Approximate nearest neighbours through stable projections and a kd-tree.

Vectors are projected on a few random Gaussian directions.  Squared projected distances
divided by squared true distances then follow a chi-square law, so once the k-th best
true distance d is known, every nearer vector lies, with a chosen probability, within
d times a chi-square quantile in the projection.

A kd-tree over the projections cuts the vectors into cells.  Each query first verifies
the vectors of its nearest cells, which gives a first d, and then only those vectors of
other cells that the chi-square test does not yet rule out.

The largest inner product is sought.  It becomes a smallest distance by adding one
coordinate to every vector that brings all of them to the same length.

Equal vectors are searched once: of their ids, the smallest ``k + 1`` are enough for any answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from implicit_recs.plans.checkpoints import cut_lineage, written

DIRECTIONS = 8
# Standard normal quantile of the chance that a nearer vector passes the test (99 %).
CERTAINTY = 2.33
# The tree is fitted on at most this many vectors; every vector is then put into it.
SAMPLE = 20_000
CELL_ROWS, MAX_CELLS = 1_000, 1_024
FIRST_CELLS = 4
BATCH_QUERIES = 50_000
# Rows of a query and a cell made at a time; each holds the query's vector.
VISITS_AT_ONCE = 16_384


def chi_square_quantile(freedom: int, normal: float) -> float:
    """The quantile at the same probability as ``normal`` has in a normal law (Wilson and Hilferty)."""
    a = 2 / (9 * freedom)
    return freedom * (1 - a + normal * sqrt(a)) ** 3


@dataclass
class Projection:
    """Gaussian directions for vectors of up to ``longest`` in length, and the cuts of a kd-tree."""

    directions: np.ndarray
    longest: float
    dimensions: np.ndarray
    cuts: np.ndarray

    def points(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """Project stored vectors, which get the added coordinate, or queries, for which it is zero."""
        flat = vectors @ self.directions[:-1]
        if queries:
            return flat
        added = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0))
        return flat + added[:, None] * self.directions[-1]

    def cells(self, points: np.ndarray) -> np.ndarray:
        """The leaf that each point falls into."""
        node = np.zeros(len(points), np.int64)
        while len(self.cuts) and node.min(initial=len(self.cuts)) < len(self.cuts):
            right = points[np.arange(len(points)), self.dimensions[node]] > self.cuts[node]
            node = 2 * node + 1 + right
        return node - len(self.cuts)


def _fit_cuts(points: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Halve the sample along its widest direction, level by level (a complete tree in heap order)."""
    dimensions, cuts, parts = [], [], [points]
    for _ in range(levels):
        halves = []
        for part in parts:
            d = int(np.argmax(np.ptp(part, axis=0))) if len(part) else 0
            cut = float(np.median(part[:, d])) if len(part) else 0.0
            dimensions.append(d)
            cuts.append(cut)
            halves += [part[part[:, d] <= cut], part[part[:, d] > cut]]
        parts = halves
    return np.array(dimensions, np.int64), np.array(cuts)


@dataclass
class Cells:
    """The boxes around the projected vectors of all cells."""

    names: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def visits(self, projection: Projection, queries: pd.DataFrame, first: bool) -> Iterator[pd.DataFrame]:
        """The cells that each query looks into first, or those that the test leaves after that."""
        step = max(1, VISITS_AT_ONCE // len(self.names))
        for start in range(0, len(queries), step):
            part = queries.iloc[start : start + step]
            points = projection.points(np.array(part["embedding"].tolist()), queries=True)
            gaps = np.maximum(np.maximum(self.low - points[:, None], points[:, None] - self.high), 0)
            gaps = (gaps**2).sum(axis=2)
            ranks = np.argsort(np.argsort(gaps, axis=1, kind="stable"), axis=1)
            wanted = ranks < FIRST_CELLS if first else (ranks >= FIRST_CELLS) & (gaps <= part["reach"].to_numpy()[:, None])
            q, c = np.nonzero(wanted)
            yield part.iloc[q][["query", "embedding", "reach", "worst"]].assign(cell=self.names[c])


def _best(scores: np.ndarray, first_ids: np.ndarray, k: int) -> np.ndarray:
    """Indices of the ``k`` largest scores, ties to the smaller id."""
    if len(scores) > 4 * k:
        least = np.partition(scores, -k)[-k]
        near = np.flatnonzero(scores >= least)
        return near[np.lexsort((first_ids[near], -scores[near]))[:k]]
    return np.lexsort((first_ids, -scores))[:k]


def nearest(vectors: DataFrame, is_query, k: int = 20, seed: int = 2) -> DataFrame:
    """The ``k`` nearest of ``vectors (vec_id, embedding)`` to each row for which ``is_query`` holds.

    Returns ``query_id, rank, vec_id, score``: the inner product in double precision, largest
    first, ties to the smaller ``vec_id``; a row is no neighbour of its own.  Embeddings
    that are null, zero, of another length than most, or that hold null or
    non-finite components take no part, nor do rows without an id.  Rows that repeat an id are one.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = (
        vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
        .filter(F.col("vec_id").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0))
        .withColumn("key", F.xxhash64("embedding"))
    )
    # Only as many copies of a vector as an answer can hold; Spark applies such a limit before it shuffles.
    order = Window.partitionBy("key", "embedding").orderBy("vec_id")
    copies = usable.distinct().withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= k + 1)
    grouped = written(copies.groupBy("key", "embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "vectors")
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    lengths = grouped.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"), F.max(norm).alias("longest"))
    empty = vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    most = lengths.orderBy(F.desc("n"), F.desc("size")).first()
    if most is None:
        return empty
    size, n, longest = most
    grouped = grouped.filter(F.size("embedding") == size)

    levels = max(0, min(MAX_CELLS, ceil(n / CELL_ROWS)).bit_length() - 1)
    directions = np.random.default_rng(seed).standard_normal((size + 1, DIRECTIONS))
    projection = Projection(directions, longest, np.zeros(0, np.int64), np.zeros(0))
    sample = grouped.orderBy(F.xxhash64("key")).limit(SAMPLE).select("embedding").toPandas()
    projection.dimensions, projection.cuts = _fit_cuts(projection.points(np.array(sample["embedding"].tolist())), levels)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                points = projection.points(np.array(batch["embedding"].tolist()))
                yield batch.assign(cell=projection.cells(points).astype(np.int32), point=list(points))

    stored = written(
        grouped.select("ids", "embedding").mapInPandas(place, "ids array<bigint>, embedding array<double>, cell int, point array<double>"), "cells"
    )
    bounds = stored.groupBy("cell").agg(
        F.array(*[F.min(F.col("point")[d]) for d in range(DIRECTIONS)]).alias("low"),
        F.array(*[F.max(F.col("point")[d]) for d in range(DIRECTIONS)]).alias("high"),
    )
    cells = bounds.toPandas()  # at most MAX_CELLS rows
    boxes = Cells(cells["cell"].to_numpy(), np.array(cells["low"].tolist()), np.array(cells["high"].tolist()))

    rows = usable.filter(is_query & (F.size("embedding") == size)).select("vec_id", "key", "embedding").distinct()
    queries = cut_lineage(rows.groupBy("key", "embedding").agg(F.min("vec_id").alias("query")))
    # A cell meets the queries in batches, and large cells are cut into parts, so that no task holds more than one of each.
    batches = ceil(queries.count() / BATCH_QUERIES) or 1
    parts = ceil(n / (len(cells) * 4 * CELL_ROWS))
    quantile = chi_square_quantile(DIRECTIONS, CERTAINTY)

    def visits(first: bool):
        def choose(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                yield from boxes.visits(projection, frame, first)

        return choose

    def verify(_key, asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(held):
            matrix, points = np.array(held["embedding"].tolist()), np.array(held["point"].tolist())
            ids, first_ids = held["ids"].to_numpy(), np.array([i[0] for i in held["ids"]])
            for query, vector, reach, worst in zip(asked["query"], asked["embedding"], asked["reach"], asked["worst"], strict=True):
                vector = np.asarray(vector)
                apart = ((points - projection.points(vector[None], queries=True)) ** 2).sum(axis=1)
                near = np.flatnonzero(apart <= reach)
                if len(near):
                    scores = matrix[near] @ vector
                    best = _best(scores, first_ids[near], k + 1)
                    best = best[scores[best] >= worst]
                    # Copies of a vector share its score; of them all only as many as an answer holds.
                    copies = [ids[i] for i in near[best]]
                    if copies:
                        shared, every = np.repeat(scores[best], [len(c) for c in copies]), np.concatenate(copies)
                        order = np.lexsort((every, -shared))[: k + 1]
                        out.append((query, shared[order], every[order]))
        return pd.DataFrame(out, columns=["query", "scores", "ids"])

    found_type = "query bigint, scores array<double>, ids array<bigint>"
    part_of = F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(parts)).cast("int")
    spread = stored.withColumn("part", part_of).withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(batches - 1))))

    def search(asked: DataFrame, first: bool) -> DataFrame:
        row = "query bigint, embedding array<double>, reach double, worst double"
        chosen = asked.select("query", "embedding", "reach", "worst").mapInPandas(visits(first), f"{row}, cell int")
        dealt = chosen.withColumn("batch", F.pmod(F.xxhash64("query"), F.lit(batches)).cast("int")).withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
        )
        keys = ("cell", "part", "batch")
        return dealt.groupBy(*keys).cogroup(spread.groupBy(*keys)).applyInPandas(verify, found_type)

    first_found = cut_lineage(search(queries.withColumn("reach", F.lit(float("inf"))).withColumn("worst", F.lit(float("-inf"))), True))
    # The k-th best so far, as a squared distance, times the quantile: how far the test still reaches.
    worst = (
        first_found.select("query", F.explode("scores").alias("score"))
        .groupBy("query")
        .agg(F.sort_array(F.collect_list("score"), asc=False).alias("s"))
        .select("query", F.get("s", F.lit(k)).alias("worst"))
    )
    squared = F.pow(norm, F.lit(2)) + longest**2 - 2 * F.col("worst")
    reach = F.coalesce(F.greatest(squared, F.lit(0.0)) * quantile, F.lit(float("inf")))
    again = queries.join(worst, "query", "left").withColumn("reach", reach).withColumn("worst", F.coalesce("worst", F.lit(float("-inf"))))
    found = first_found.unionByName(search(again, False))

    pairs = found.select("query", F.explode(F.arrays_zip("scores", "ids")).alias("x")).select("query", F.col("x.scores").alias("score"), F.col("x.ids").alias("vec_id"))
    ranked = lambda by: F.row_number().over(Window.partitionBy(by).orderBy(F.col("score").desc(), "vec_id"))
    answers = pairs.withColumn("_n", ranked("query")).filter(F.col("_n") <= k + 1).drop("_n")
    # Every query row gets the answers of its vector, without itself.
    asked = rows.join(queries.select("key", "embedding", "query"), ["key", "embedding"]).select(F.col("vec_id").alias("query_id"), "query")
    return (
        asked.join(answers, "query")
        .filter("query_id != vec_id")
        .withColumn("rank", ranked("query_id"))
        .filter(F.col("rank") <= k)
        .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth embedding."""
    return nearest(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
