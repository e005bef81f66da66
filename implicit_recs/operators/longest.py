"""Exact best items by inner product for many users, from the longest item vectors.

A score is at most the product of both lengths, and trained factors of most items are short.
So the longest items, a bounded number that every task holds, settle nearly all users: the
search goes through them in order and ends for a user where no later item can reach the last
one wanted.  The few other users are compared with all items block by block (``topk``).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from implicit_recs.operators.topk import SLACK, matrix, top_items
from implicit_recs.plans.checkpoints import written

HELD_ITEMS = 16_384
# Items and users scored at a time.
STEP_ITEMS, STEP_USERS = 256, 2_048


@dataclass
class LongestItems:
    """The longest items in order, and the length of the longest one that is not held (None if all are)."""

    ids: np.ndarray
    vectors: np.ndarray
    others: float | None

    def best(self, users: np.ndarray, n: int, known: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, ...]:
        """Each user's best ``n`` held items without the ``known`` (rows, places), ties to the smaller id.

        Returns the rows of users in order, the places of their items and the scores, best first, and for
        every user whether no other item can belong there.
        """
        lengths = np.linalg.norm(users, axis=1) * (1 + SLACK)
        own_lengths = np.linalg.norm(self.vectors, axis=1)
        floors = np.full(len(users), -np.inf)
        rows, places, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        hidden_rows, hidden = known or (rows, places)
        order = np.argsort(hidden, kind="stable")
        hidden_rows, hidden = hidden_rows[order], hidden[order]
        for start in range(0, len(self.ids), STEP_ITEMS):
            asked = np.flatnonzero(lengths * own_lengths[start] >= floors)
            if not len(asked):
                break
            own = users[asked] @ self.vectors[start : start + STEP_ITEMS].T
            a, b = np.searchsorted(hidden, [start, start + STEP_ITEMS])
            at = np.searchsorted(asked, hidden_rows[a:b])
            met = asked[np.minimum(at, len(asked) - 1)] == hidden_rows[a:b]
            own[at[met], hidden[a:b][met] - start] = -np.inf
            least = floors[asked]
            if n < own.shape[1]:
                least = np.maximum(least, np.partition(own, -n, axis=1)[:, -n])
            q, c = np.nonzero((own >= least[:, None]) & (own > -np.inf))
            rows, places, scores = np.append(rows, asked[q]), np.append(places, c + start), np.append(scores, own[q, c])
            order = np.lexsort((self.ids[places], -scores, rows))
            rows, places, scores = rows[order], places[order], scores[order]
            rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
            last = rank == n - 1
            floors[rows[last]] = scores[last]
            rows, places, scores = (x[rank < n] for x in (rows, places, scores))
        settled = np.ones(len(users), bool) if self.others is None else lengths * self.others < floors
        return rows, places, scores, settled


def longest_items(items: DataFrame) -> LongestItems:
    """The ``HELD_ITEMS`` longest of ``items (item, features)``, on the driver."""
    features = F.col("features").cast("array<double>")
    length = F.sqrt(F.aggregate(features, F.lit(0.0), lambda s, x: s + x * x))
    rows = items.select(F.col("item").cast("bigint").alias("item"), features.alias("features"), length.alias("length"))
    found = rows.orderBy(F.desc("length"), "item").limit(HELD_ITEMS + 1).toArrow().combine_chunks()
    ids, lengths = (found.column(c).to_numpy() for c in ("item", "length"))
    vectors = matrix(found.column("features").combine_chunks()) if len(ids) else np.zeros((0, 0))
    return LongestItems(ids[:HELD_ITEMS], vectors[:HELD_ITEMS], float(lengths[-1]) if len(ids) > HELD_ITEMS else None)


def best_new_items(users: DataFrame, items: DataFrame, n: int, known: DataFrame | None = None) -> DataFrame:
    """``user, rank, item, prediction``: each user's best ``n`` items that ``known (user, item)`` does not hold.

    ``users`` has ``user, features`` and ``items`` has ``item, features``, with integer ids, each
    on one row.  Ties go to the smaller item.
    """
    spark = users.sparkSession
    held = longest_items(items)
    shared = spark.sparkContext.broadcast(held)
    asked = users.select("user", "features")
    if known is None:
        asked = asked.withColumn("known", F.array().cast("array<int>"))
    else:
        places = spark.createDataFrame(pa.table({"item": held.ids, "place": np.arange(len(held.ids), dtype=np.int32)}))
        own = known.join(F.broadcast(places), "item").groupBy("user").agg(F.collect_set("place").alias("known"))
        asked = asked.join(own, "user", "left").withColumn("known", F.coalesce("known", F.array().cast("array<int>")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        longest = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows if len(longest.ids) else 0, STEP_USERS):
                part = batch.slice(start, STEP_USERS)
                ids, hidden = part.column("user").to_numpy(zero_copy_only=False), part.column("known")
                counts = hidden.value_lengths().to_numpy(zero_copy_only=False)
                pairs = np.repeat(np.arange(len(ids)), counts), hidden.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                rows, places, scores, settled = longest.best(matrix(part.column("features")), n, pairs)
                rank = np.arange(len(rows)) - np.searchsorted(rows, rows) + 1
                good, rest = settled[rows], np.flatnonzero(~settled)
                # Users who need a search of all items are rows of rank 0.
                none = np.zeros(len(rest), np.int64)
                columns = [(ids[rows[good]], ids[rest]), (rank[good], none), (longest.ids[places[good]], none), (scores[good], none)]
                arrays = [pa.array(np.concatenate(c), t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.float64()), strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, ["user", "rank", "item", "prediction"])

    kinds = {name: rows.schema[name].dataType for name, rows in (("user", users), ("item", items))}
    typed = [F.col("user").cast(kinds["user"]).alias("user"), "rank", F.col("item").cast(kinds["item"]).alias("item"), "prediction"]
    found = written(asked.mapInArrow(search, "user bigint, rank int, item bigint, prediction double").select(*typed), "best-items")
    best, rest = found.filter("rank > 0"), found.filter("rank = 0").select("user")
    if rest.isEmpty():
        return best
    left = users.select("user", "features").join(rest, "user")
    if known is None:
        return best.unionByName(top_items(left, items, n))
    pairs = known.join(rest, "user", "left_semi").select("user", "item").distinct()
    counts = pairs.groupBy("user").agg(F.count("*").alias("_known"))
    left = left.join(counts, "user", "left").withColumn("wanted", F.coalesce("_known", F.lit(0)) + n)
    place = F.row_number().over(Window.partitionBy("user").orderBy("rank"))
    new = top_items(left, items).join(pairs, ["user", "item"], "left_anti").withColumn("rank", place).filter(F.col("rank") <= n)
    return best.unionByName(new)
