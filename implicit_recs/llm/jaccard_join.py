"""Exact similarity join of documents in the metric space of the Jaccard distance.

A document is the set of its distinct word shingles; equal sets are one point.  Two points
are linked if they are at most ``RADIUS`` apart.  Such points share one of their rarest
shingles, however rarity is measured, so points that share a rare one form a group, and
most points are in none.

Inside a group, pivots divide the points into Voronoi regions: the nearest pivot is a
point's home.  Points within the radius of a pivot are linked through it.  The others
choose a pivot of their own, and so on for a few rounds.  What is left to compare follows
from the triangle inequality:

* A partner of a point near its home pivot lies at most ``RADIUS`` further from that pivot,
  so it visits that region.  Resident and visitor can only be linked if they differ from
  the pivot in enough common shingles (``_measured`` has the bound), so the region is
  joined again on these differences, a set join of the same kind over much smaller sets.
* Points far from every pivot meet in their group, if their distances to its pivots allow it.

Points that are already connected are not compared again, as only components are asked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from implicit_recs.llm.blocks import mix, text_blocks
from implicit_recs.llm.near_duplicates import PAIR_BLOCK, components, shingle_sets
from implicit_recs.plans.checkpoints import written

SHINGLE_WORDS = 3
PERCENT = 90
RADIUS = 1 - PERCENT / 100
# Up to this distance a region is joined on differences from its pivot.
NEAR = 3 * RADIUS
# Groups with this many points away from all pivots get another pivot, for so many rounds.
CROWD, ROUNDS = 16, 4

# Shingles are counted in so many counters, sent in slices.
COUNTERS, SLICES = 1 << 20, 64
_SLACK = 1e-9

# Two million pairs of ids are 32 MB; more are joined by shuffling.
SENT_PAIRS = 2_000_000


def _counter_of(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(COUNTERS - 1)).astype(np.int64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for block in text_blocks(batches):
        counts += np.bincount(_counter_of(shingle_sets(block, SHINGLE_WORDS)[0]), minlength=COUNTERS)
    yield _slices(dict(enumerate(np.split(counts, SLICES))))


def _slices(totals: dict[int, np.ndarray]) -> pa.RecordBatch:
    values = [pa.array(list(totals), pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())]
    return pa.RecordBatch.from_arrays(values, ["slice", "counts"])


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for number, counts in zip(batch.column("slice").to_pylist(), batch.column("counts"), strict=True):
            own = np.frombuffer(counts.as_py(), np.int64)
            totals[number] = totals[number] + own if number in totals else own
    yield _slices(totals)


def shingle_frequencies(texts: DataFrame) -> np.ndarray:
    """How many of all documents' shingles fall on each of ``COUNTERS`` counters.

    Every task sends its counters in slices, which are summed in two steps; the result has
    the same eight megabytes whatever the input.
    """
    schema = "slice int, counts binary"
    parts = texts.mapInArrow(_counted, schema).repartition(SLICES, "slice", F.spark_partition_id() % 64)
    total = parts.mapInArrow(_summed, schema).repartition(SLICES, "slice").mapInArrow(_summed, schema)
    counts = {r["slice"]: np.frombuffer(r["counts"], np.int64) for r in total.collect()}
    return np.concatenate([counts.get(k, np.zeros(COUNTERS // SLICES, np.int64)) for k in range(SLICES)])


def rare_shingles(shingles: np.ndarray, counts: np.ndarray, frequencies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of each set the rarest shingles, one of which every linked set shares, and how many these are."""
    rows = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((shingles, frequencies[_counter_of(shingles)], rows))
    # Linked sets have ceil(PERCENT % of n) in common, so they cannot miss all of any n - that + 1.
    taken = counts + (-PERCENT * counts) // 100 + 1
    # Smaller sets are linked with equal ones only.
    taken[counts < PERCENT // (100 - PERCENT)] = 0
    place = np.arange(len(shingles)) - np.repeat(np.cumsum(counts) - counts, counts)
    return shingles[order][place < taken[rows]], taken


def _points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's point, a hash of its set."""
    for block in text_blocks(batches):
        shingles, counts = shingle_sets(block, SHINGLE_WORDS)
        yield pa.RecordBatch.from_arrays(
            [
                block.rows.column("doc_id"),
                pa.array(counts),
                pa.array(_set_hashes(shingles, counts).view(np.int64), mask=counts == 0),
                pa.array([profile(own).tobytes() for own in np.split(shingles, np.cumsum(counts)[:-1])], pa.binary()),
            ],
            ["doc_id", "n_shingles", "point", "profile"],
        )


def profile(shingles: np.ndarray) -> np.ndarray:
    """How many shingles of a set fall on each of 2**m places, about four on each."""
    places = 1 << max(4, (len(shingles) // 4).bit_length())
    return np.bincount(((shingles >> np.uint64(24)) & np.uint64(places - 1)).astype(np.int64), minlength=places).astype(np.uint16)


def least_distance(a: np.ndarray, b: np.ndarray) -> float:
    """A bound that the distance of two sets cannot fall below, from their profiles."""
    a, b = sorted((a.astype(np.int64), b.astype(np.int64)), key=len)
    apart = int(np.abs(a - b.reshape(-1, len(a)).sum(axis=0)).sum())
    return 2 * apart / max(int(a.sum() + b.sum()) + apart, 1)


def _maybe_near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave out pairs that are too far apart by their profiles."""
    for batch in batches:
        sides = (batch.column("profile_a").to_pylist(), batch.column("profile_b").to_pylist())
        near = [least_distance(np.frombuffer(a, np.uint16), np.frombuffer(b, np.uint16)) <= NEAR + _SLACK for a, b in zip(*sides, strict=True)]
        yield batch.select(["pivot", "doc_id"]).filter(pa.array(near, pa.bool_()))


def _set_hashes(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    sums = np.append(np.uint64(0), np.cumsum(mix(shingles)))
    ends = np.cumsum(counts)
    return mix(sums[ends] - sums[ends - counts] + counts.astype(np.uint64))


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distance of each pair, whether it is linked and, if near, the shingles that only one of the two holds.

    Let y differ from pivot p by ``a`` shingles added and ``r`` removed, and let x not be
    linked with p.  With threshold s and c = s / (1 + s), x is linked with y only if both
    differ from p in more than ``c * a + (1 - c) * r`` common shingles.  If that is at
    least t of y's n differences, one of any n - t + 1 of them is among the common ones.
    ``n_tried`` is that number.
    """
    for block in text_blocks(batches, "text_a", PAIR_BLOCK):
        other = next(text_blocks([block.rows], "text_b", block_bytes=1 << 62))
        (p, n_p), (y, n_y) = shingle_sets(block, SHINGLE_WORDS), shingle_sets(other, SHINGLE_WORDS)
        ends_p, ends_y = np.cumsum(n_p), np.cumsum(n_y)
        distances, linked, tried, differ = [], [], [], []
        for row in range(len(n_p)):
            pivot, own = p[ends_p[row] - n_p[row] : ends_p[row]], y[ends_y[row] - n_y[row] : ends_y[row]]
            only = np.setxor1d(pivot, own, assume_unique=True)
            both = (len(pivot) + len(own) - len(only)) // 2
            union = both + len(only)
            distances.append(len(only) / union if union else 1.0)
            linked.append(100 * both >= PERCENT * union)
            added, removed = len(own) - both, len(pivot) - both
            tried.append(len(only) - (PERCENT * added + 100 * removed) // (100 + PERCENT))
            differ.append(only.view(np.int64) if distances[-1] <= NEAR + _SLACK else None)
        yield pa.RecordBatch.from_arrays(
            [
                block.rows.column("a"),
                block.rows.column("b"),
                pa.array(distances, pa.float64()),
                pa.array(linked, pa.bool_()),
                pa.array(tried, pa.int64()),
                pa.array(differ, pa.list_(pa.int64())),
            ],
            ["pivot", "doc_id", "distance", "linked", "n_tried", "differ"],
        )


def _sent(pairs: DataFrame) -> DataFrame:
    """Stored pairs, to be sent to what they are joined with if they are few enough."""
    pairs = written(pairs, "pairs")
    return F.broadcast(pairs) if pairs.count() <= SENT_PAIRS else pairs


def _measured(pairs: DataFrame, texts: DataFrame, profiles: DataFrame) -> DataFrame:
    """``_distances`` of the pairs ``(pivot, doc_id)``, but for those that profiles show to be further apart than ``NEAR``."""
    both = _sent(pairs).join(profiles.toDF("pivot", "profile_a"), "pivot").join(profiles.toDF("doc_id", "profile_b"), "doc_id")
    pairs = _sent(both.select("pivot", "doc_id", "profile_a", "profile_b").mapInArrow(_maybe_near, "pivot bigint, doc_id bigint").distinct())

    def side(column: str, name: str) -> DataFrame:
        own = pairs.join(texts.toDF(column, name), column)
        # Rows that repeat an id count once.
        return own.groupBy("pivot", "doc_id").agg(F.first(name).alias(name))

    both = side("pivot", "text_a").join(side("doc_id", "text_b"), ["pivot", "doc_id"])
    both = both.select(F.col("pivot").alias("a"), F.col("doc_id").alias("b"), "text_a", "text_b")
    schema = "pivot bigint, doc_id bigint, distance double, linked boolean, n_tried bigint, differ array<bigint>"
    return written(both.mapInArrow(_distances, schema), "distances")


def _sizes_fit(x: str, y: str, distance: float) -> Column:
    """Whether sets of these sizes can be so near."""
    return F.least(x, y) >= (1 - distance - _SLACK) * F.greatest(x, y)


def _groups(texts: DataFrame, points: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """``shingle, doc_id, n_shingles`` for points that share one of their rare shingles, each under its first document."""
    counters = texts.sparkSession.sparkContext.broadcast(frequencies)

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            shingles, counts = shingle_sets(block, SHINGLE_WORDS)
            keys, taken = rare_shingles(shingles, counts, counters.value)
            own = np.repeat(_set_hashes(shingles, counts), taken)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(own.view(np.int64))], ["shingle", "point"])

    # Dealt by shingle once, for the count and for the join.
    rows = written(texts.mapInArrow(rare, "shingle bigint, point bigint"), "rare-shingles").repartition("shingle")
    shared = rows.groupBy("shingle").agg(F.min("point").alias("_a"), F.max("point").alias("_b")).filter("_a != _b").select("shingle")
    return rows.join(shared, "shingle").distinct().join(points, "point").select("shingle", "doc_id", "n_shingles")


def _voronoi(groups: DataFrame, texts: DataFrame, profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All measured distances to pivots, and each group's points with their home and distances.

    ``away`` is the distance to the home pivot, ``from_first`` that to the group's first one.
    """
    sizes = groups.groupBy("shingle").agg(F.count("*").alias("_n"))
    met = groups.join(sizes, "shingle").groupBy("doc_id").agg(F.sum("_n").alias("met"))
    placed = written(
        groups.join(met, "doc_id").select("*", F.lit(9.0).alias("away"), F.lit(None).cast("bigint").alias("home"), F.lit(None).cast("double").alias("from_first")),
        "placed",
    )
    measured: list[DataFrame] = []
    for turn in range(ROUNDS):
        # The pivot is the point that meets most others over all its groups: among edited copies the one closest to the rest.
        most = F.max(F.struct("met", -F.col("doc_id"), "doc_id", "n_shingles")).alias("_p")
        pivots = placed.filter(F.col("away") > RADIUS + _SLACK).groupBy("shingle").agg(F.count("*").alias("_open"), most)
        pivots = pivots.filter(F.col("_open") >= (CROWD if turn else 2)).select("shingle", F.col("_p.doc_id").alias("pivot"), F.col("_p.n_shingles").alias("_size"))
        seen = placed.join(pivots, "shingle", "left")
        pairs = seen.filter("pivot != doc_id").filter(_sizes_fit("n_shingles", "_size", NEAR)).select("pivot", "doc_id").distinct()
        if measured:
            pairs = pairs.join(reduce(DataFrame.unionByName, measured), ["pivot", "doc_id"], "left_anti")
        new = _measured(pairs, texts, profiles)
        if turn and new.isEmpty():
            break
        measured.append(new)
        known = reduce(DataFrame.unionByName, measured).select("pivot", "doc_id", "distance")
        distance = F.when(F.col("pivot").isNull(), 9.0).when(F.col("pivot") == F.col("doc_id"), 0.0).otherwise(F.coalesce("distance", F.lit(1.0)))
        placed = written(
            seen.join(known, ["pivot", "doc_id"], "left").withColumn("_d", distance).select(
                "shingle",
                "doc_id",
                "n_shingles",
                "met",
                F.least("away", "_d").alias("away"),
                F.when(F.col("_d") < F.col("away"), F.col("pivot")).otherwise(F.col("home")).alias("home"),
                F.coalesce("from_first", "_d").alias("from_first"),
            ),
            "placed",
        )
    return reduce(DataFrame.unionByName, measured), placed


def _pairs(x: DataFrame, y: DataFrame, on: list[str], also: Column | None = None) -> DataFrame:
    """Pairs of points that agree in ``on`` and are not connected yet; ``also`` may refer to ``x`` and ``y``."""
    x, y = x.alias("x"), y.alias("y")
    meets = reduce(Column.__and__, [F.col(f"x.{c}") == F.col(f"y.{c}") for c in on])
    meets &= (F.col("x.component_id") != F.col("y.component_id")) & _sizes_fit("x.n_shingles", "y.n_shingles", RADIUS)
    if also is not None:
        meets &= also
    ends = [F.col("x.doc_id"), F.col("y.doc_id")]
    return x.join(y, meets).select(F.least(*ends).alias("pivot"), F.greatest(*ends).alias("doc_id")).distinct()


def _region_pairs(measured: DataFrame, placed: DataFrame, component: DataFrame) -> DataFrame:
    """Residents and visitors of a region that differ from its pivot in common shingles."""
    of_pivot = component.select(F.col("doc_id").alias("pivot"), F.col("component_id").alias("_main"))
    homes = placed.select(F.col("home").alias("pivot"), "doc_id", F.lit(True).alias("_home")).distinct()
    sizes = placed.select("doc_id", "n_shingles").distinct()
    near = (
        measured.filter("differ IS NOT NULL")
        .join(component, "doc_id")
        .join(of_pivot, "pivot")
        .join(homes, ["pivot", "doc_id"], "left")
        .join(sizes, "doc_id")
        .select(
            "pivot", "doc_id", "n_shingles", "component_id", "n_tried", "differ",
            F.coalesce("_home", F.lit(False)).alias("resident"), (F.col("component_id") != F.col("_main")).alias("stray"),
        )
    )
    # A region is compared if its points, the pivot aside, are of several components.
    divided = near.groupBy("pivot").agg(F.min("component_id").alias("_a"), F.max("component_id").alias("_b")).filter("_a != _b").select("pivot")
    near = written(near.join(divided, "pivot", "left_semi"), "divided")
    each = near.select("pivot", "doc_id", "n_tried", F.explode("differ").alias("shingle")).repartition("pivot", "shingle")
    frequency = each.groupBy("pivot", "shingle").agg(F.count("*").alias("n_points")).filter("n_points > 1")
    # A difference that no other point has cannot be a common one, but it takes a place among those tried.
    rarest = Window.partitionBy("pivot", "doc_id").orderBy(F.coalesce("n_points", F.lit(1)), "shingle")
    tried = (
        each.join(frequency, ["pivot", "shingle"], "left")
        .withColumn("_place", F.row_number().over(rarest))
        .filter("_place <= n_tried AND n_points > 1")
        .select("pivot", "doc_id", "shingle")
    )
    about = near.drop("differ", "n_tried")
    tried = written(tried.join(about, ["pivot", "doc_id"]), "tried")
    strays, on = near.filter("stray").withColumn("shingle", F.explode("differ")).drop("differ", "n_tried"), ["pivot", "shingle"]
    return _pairs(strays.filter("resident"), tried, on).unionByName(_pairs(strays.filter("NOT resident"), tried.filter("resident"), on))


def _far_pairs(placed: DataFrame, component: DataFrame) -> DataFrame:
    """Points of a group that are far from all its pivots."""
    far = placed.filter(F.col("away") > NEAR - RADIUS - _SLACK).join(component, "doc_id")
    # Distances beyond NEAR are not always measured; cut off there, they still differ by no more than the points do.
    window = F.abs(F.least("x.from_first", F.lit(NEAR)) - F.least("y.from_first", F.lit(NEAR))) <= RADIUS + _SLACK
    return _pairs(far, far, ["shingle"], window & (F.col("x.doc_id") < F.col("y.doc_id")))


def similarity_components(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Documents are linked when their sets of three-word shingles overlap by at least 90 % of
    their union; ``component_id`` is the smallest ``doc_id`` that links lead to.  Fewer words
    than three are one shingle; texts that are null or have no words are linked with
    nothing.  Rows without a ``doc_id`` have no component; rows that repeat one are taken
    for the same document.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    signed = written(texts.mapInArrow(_points, "doc_id bigint, n_shingles bigint, point bigint, profile binary"), "points")
    filled = signed.filter("point IS NOT NULL AND doc_id IS NOT NULL")
    points = written(filled.groupBy("point").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles")), "first-documents")

    profiles = signed.select("doc_id", "profile")
    groups = written(_groups(texts, points, shingle_frequencies(texts)), "groups")
    measured, placed = _voronoi(groups, texts, profiles)
    links = measured.filter("linked").select(F.col("pivot").alias("a"), F.col("doc_id").alias("b"))
    found = components(links)

    component = written(
        groups.select("doc_id").distinct().join(found, "doc_id", "left").select("doc_id", F.coalesce("component_id", "doc_id").alias("component_id")), "found"
    )
    open_pairs = _region_pairs(measured, placed, component).union(_far_pairs(placed, component)).distinct()
    more = _measured(open_pairs.join(measured, ["pivot", "doc_id"], "left_anti"), texts, profiles).filter("linked")
    if not more.isEmpty():
        found = components(links.unionByName(more.select(F.col("pivot").alias("a"), F.col("doc_id").alias("b"))))

    own = points.withColumnRenamed("doc_id", "_first").join(found.withColumnRenamed("doc_id", "_first"), "_first", "left")
    own = own.select("point", F.coalesce("component_id", "_first").alias("component_id"))
    return signed.join(own, "point", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the group of similar documents that it belongs to."""
    return similarity_components(spark.read.parquet(f"{sf_dir}/documents.parquet"))
