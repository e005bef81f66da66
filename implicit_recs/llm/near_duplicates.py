"""Near-duplicate documents by min-max hashing, confirmed on full shingle sets.

A document is the set of its distinct shingles (four words unless asked otherwise).  Equal
sets are put together first, so a page copied many times is compared once.  For the others, each hash
function gives two signature values, its minimum and its maximum over the set, which
halves the hashing for a signature of the same length.  Values are banded: two sets that
share a band become candidates, which finds a pair at the threshold with all but about
one chance in ten million.  Every link is then decided on the sets themselves.

Candidates that share a band are first compared with one of them only, its pivot, and
documents linked that way are one component.  A document that is not similar to the
pivot can still be linked with another candidate, but only if the two differ from the
pivot in the same shingles (``_differences`` has the bound).  So only candidates that
share such a difference are compared, rare differences first, and differences found in one
component only are left out: a large group of near copies takes about as many comparisons
as it has members, and no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from implicit_recs.llm.blocks import Block, Fingerprints, lower_ascii, mix, text_blocks, word_spans
from implicit_recs.plans.checkpoints import cut_lineage, written

SHINGLE_WORDS = 4
BANDS, BAND_VALUES = 40, 5
PERCENT = 80
# Shingles take many times the memory of their text.
PAIR_BLOCK = 1 << 20


def shingle_sets(block: Block, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, one after another, and how many each has.

    A text with fewer words is a single shingle; one without words has none.
    """
    data = lower_ascii(block.data)
    starts, ends, first = word_spans(data, block.offsets)
    hashes = Fingerprints(data).of(starts, ends)
    grams = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
    for k in range(words):
        grams = mix(grams + hashes[k : k + len(grams)])
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= words:
            own = np.sort(grams[a : b - words + 1])
            sets.append(own[np.append(True, own[1:] != own[:-1])])
        elif b > a:
            short = np.uint64(b - a)
            for h in hashes[a:b]:
                short = mix(np.array([short]) + h)[0]
            sets.append(np.array([short], np.uint64))
        else:
            sets.append(np.zeros(0, np.uint64))
    counts = np.array([len(s) for s in sets], np.int64)
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), counts


def band_keys(shingles: np.ndarray, counts: np.ndarray, bands: int = BANDS, values: int = BAND_VALUES) -> np.ndarray:
    """Signature bands of non-empty sets: a row of ``bands`` keys for each."""
    starts = np.cumsum(counts) - counts
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    factors = np.random.default_rng(10).integers(0, 1 << 31, -(-bands * values // 2), np.uint32) * np.uint32(2) + np.uint32(1)
    signature = np.empty((2 * len(factors), len(counts)), np.uint64)
    for i, factor in enumerate(factors):
        permuted = short * factor
        signature[2 * i] = np.minimum.reduceat(permuted, starts)
        signature[2 * i + 1] = np.maximum.reduceat(permuted, starts)
    keys = np.repeat(np.arange(1, bands + 1, dtype=np.uint64)[:, None], len(counts), axis=1)
    for k in range(values):
        keys = mix(keys + signature[k : bands * values : values] * np.uint64(0x9E3779B97F4A7C15))
    return keys.T


def _signatures(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        shingles, counts = shingle_sets(block, words)
        full = np.flatnonzero(counts)
        keys = np.zeros((len(counts), 2), np.uint64)
        bands = np.full(len(counts), None, object)
        if len(full):
            starts = (np.cumsum(counts) - counts)[full]
            keys[full, 0] = np.add.reduceat(mix(shingles), starts)
            keys[full, 1] = np.add.reduceat(mix(shingles ^ np.uint64(0x5555555555555555)), starts)
            found = band_keys(shingles, counts[full]).view(np.int64)
            for row, own in zip(full, found, strict=True):
                bands[row] = own
        keys = keys.view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [block.rows.column("doc_id"), pa.array(counts), pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_key", "set_check", "bands"],
        )


def _compare(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full sets are similar enough."""
    for block in text_blocks(batches, "text_a", PAIR_BLOCK):
        other = next(text_blocks([block.rows], "text_b", block_bytes=1 << 62))
        (a, n_a), (b, n_b) = shingle_sets(block, words), shingle_sets(other, words)
        row_a, row_b = np.repeat(np.arange(len(n_a)), n_a), np.repeat(np.arange(len(n_b)), n_b)
        # A shingle that both sets of a row hold occurs twice among the row's hashes.
        rows, hashes = np.concatenate([row_a, row_b]), np.concatenate([a, b])
        order = np.lexsort((hashes, rows))
        rows, hashes = rows[order], hashes[order]
        both = np.bincount(rows[1:][(hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])], minlength=len(n_a))
        similar = 100 * both >= PERCENT * (n_a + n_b - both)
        yield block.rows.select(["a", "b"]).filter(pa.array(similar))


def _differences(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """The shingles that only one of a document and its pivot holds, and how many of them count.

    Let y differ from pivot p by ``a`` shingles added and ``r`` removed, and let x not be
    similar to p.  With threshold s and c = s / (1 + s), x is linked with y only if both
    differ from p in more than ``c * a + (1 - c) * r`` common shingles.  If that is at
    least t of y's n differences, one of any n - t + 1 of them is among the common ones.
    ``n_tried`` is that number.
    """
    for block in text_blocks(batches, "text_a", PAIR_BLOCK):
        other = next(text_blocks([block.rows], "text_b", block_bytes=1 << 62))
        (p, n_p), (y, n_y) = shingle_sets(block, words), shingle_sets(other, words)
        ends_p, ends_y = np.cumsum(n_p), np.cumsum(n_y)
        differ, tried = [], []
        for row in range(len(n_p)):
            pivot, own = p[ends_p[row] - n_p[row] : ends_p[row]], y[ends_y[row] - n_y[row] : ends_y[row]]
            added = np.setdiff1d(own, pivot, assume_unique=True)
            removed = np.setdiff1d(pivot, own, assume_unique=True)
            n, common = len(added) + len(removed), (PERCENT * len(added) + 100 * len(removed)) // (100 + PERCENT) + 1
            differ.append(np.concatenate([added, removed]).view(np.int64))
            tried.append(n - common + 1)
        yield pa.RecordBatch.from_arrays(
            [block.rows.column("a"), block.rows.column("b"), pa.array(tried, pa.int64()), pa.array(differ, pa.list_(pa.int64()))],
            ["pivot", "doc_id", "n_tried", "differ"],
        )


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    left, right = texts.toDF("a", "text_a"), texts.toDF("b", "text_b")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")


def linked(pairs: DataFrame, texts: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """The pairs ``(a, b)`` that are near duplicates, from ``texts (doc_id, text)``."""
    return _with_texts(pairs, texts).mapInArrow(partial(_compare, words=words), "a bigint, b bigint")


def components(links: DataFrame) -> DataFrame:
    """``doc_id, component_id`` for every document in ``links (a, b)``: the smallest one it is connected to.

    Alternates two steps that keep the components as they are: every document passes its
    smallest neighbour on to its larger neighbours, then to its smaller ones.  The links
    turn into stars around the smallest members, in a number of rounds that grows with
    the logarithm of the longest path.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u > v").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = cut_lineage(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).collect()[0]
        if state == before:
            break
        before = state
    return edges.select(F.col("u").alias("doc_id"), F.col("v").alias("component_id")).unionByName(
        edges.select(F.col("v").alias("doc_id"), F.col("v").alias("component_id")).distinct()
    )


def _sizes_fit(x: str, y: str) -> Column:
    """Whether sets of these sizes can be similar enough."""
    return 100 * F.least(x, y) >= PERCENT * F.greatest(x, y)


def _pair(x: str, y: str) -> list[Column]:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def _band_stars(members: DataFrame) -> DataFrame:
    """``pivot, doc_id, n_shingles`` for documents that share a band, from ``members (doc_id, n_shingles, band)``.

    The pivot of a band is the member that meets most others over all its bands: in a
    group of edited copies the one closest to the rest.
    """
    shared = members.groupBy("band").agg(F.count("*").alias("n_members")).filter("n_members > 1")
    banded = written(members.join(shared, "band"), "bands")
    met = banded.groupBy("doc_id").agg(F.sum("n_members").alias("met"))
    nearest = F.max(F.struct("met", -F.col("doc_id"), "doc_id"))
    pivots = banded.join(met, "doc_id").groupBy("band").agg(nearest.getField("doc_id").alias("pivot"))
    return banded.join(pivots, "band").filter("doc_id != pivot").select("pivot", "doc_id", "n_shingles").distinct()


def _open_pairs(stars: DataFrame, found: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """Pairs ``(a, b)`` around a common pivot that are in different components but may still be linked."""
    own = found.select("doc_id", "component_id")
    of_pivot = found.select(F.col("doc_id").alias("pivot"), F.col("component_id").alias("_main"))
    placed = stars.join(own, "doc_id", "left").join(of_pivot, "pivot", "left").select(
        "pivot",
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id") != F.coalesce("_main", "pivot")).alias("stray"),
    )
    divided = placed.groupBy("pivot").agg(F.min("component_id").alias("_least"), F.max("component_id").alias("_most"))
    placed = cut_lineage(placed.join(divided.filter("_least < _most").select("pivot"), "pivot", "left_semi"))

    pairs = placed.select(F.col("pivot").alias("a"), F.col("doc_id").alias("b"))
    differences = written(
        _with_texts(pairs, texts).mapInArrow(partial(_differences, words=words), "pivot bigint, doc_id bigint, n_tried bigint, differ array<bigint>"),
        "differences",
    )
    each = differences.join(placed.select("pivot", "doc_id", "component_id"), ["pivot", "doc_id"]).select(
        "pivot", "doc_id", "n_tried", "component_id", F.explode("differ").alias("shingle")
    )
    frequency = (
        each.groupBy("pivot", "shingle")
        .agg(F.count("*").alias("n_documents"), F.min("component_id").alias("_least"), F.max("component_id").alias("_most"))
        .filter("_least < _most")
        .drop("_least", "_most")
    )
    # A difference that no document of another component has leads to no new pair, but it takes a place among those tried.
    rarest = Window.partitionBy("pivot", "doc_id").orderBy(F.coalesce("n_documents", F.lit(1)), "shingle")
    tried = (
        each.join(frequency, ["pivot", "shingle"], "left")
        .withColumn("_place", F.row_number().over(rarest))
        .filter("_place <= n_tried AND n_documents > 1")
        .select("pivot", "doc_id", "shingle")
        .join(placed, ["pivot", "doc_id"])
    )
    each = each.drop("component_id")
    strays = each.select("pivot", "doc_id", "shingle").join(placed.filter("stray"), ["pivot", "doc_id"])
    x, y = strays.alias("x"), tried.alias("y")
    return (
        x.join(y, (F.col("x.pivot") == F.col("y.pivot")) & (F.col("x.shingle") == F.col("y.shingle")))
        .filter("x.component_id != y.component_id AND (NOT y.stray OR x.doc_id < y.doc_id)")
        .filter(_sizes_fit("x.n_shingles", "y.n_shingles"))
        .select(*_pair("x.doc_id", "y.doc_id"))
        .distinct()
    )


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document, from shingles of ``words`` words.

    Documents are linked when their shingle sets overlap by at least 80 % of their
    union; ``component_id`` is the smallest ``doc_id`` that links lead to, and only that
    document is ``kept``.  Texts that are null or have no words are linked with nothing.
    Rows without a ``doc_id`` have no component and are kept; rows that repeat one are
    taken for the same document.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    signed = written(texts.mapInArrow(partial(_signatures, words=words), "doc_id bigint, n_shingles bigint, set_key bigint, set_check bigint, bands array<bigint>"), "signatures")
    same = ["n_shingles", "set_key", "set_check"]
    filled = signed.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = cut_lineage(filled.groupBy(*same).agg(F.min("doc_id").alias("first")))

    first = classes.select(F.col("first").alias("doc_id"))
    members = filled.select("doc_id", "n_shingles", F.explode("bands").alias("band")).join(first, "doc_id", "left_semi")
    stars = cut_lineage(_band_stars(members))
    in_stars = stars.select("doc_id").union(stars.select("pivot")).distinct()
    candidates = written(texts.join(in_stars, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "candidates")

    sizes = classes.select(F.col("first").alias("pivot"), F.col("n_shingles").alias("n_pivot"))
    pairs = stars.join(sizes, "pivot").filter(_sizes_fit("n_shingles", "n_pivot")).select(*_pair("pivot", "doc_id")).distinct()
    links = cut_lineage(linked(pairs, candidates, words))
    found = components(links)

    rest = _open_pairs(stars, found, candidates, words).join(pairs, ["a", "b"], "left_anti")
    more = cut_lineage(linked(rest, candidates, words))
    if more.limit(1).count():
        found = components(links.unionByName(more))

    component = classes.join(found.withColumnRenamed("doc_id", "first"), "first", "left").select(
        *same, F.coalesce("component_id", "first").alias("component_id")
    )
    own = F.coalesce("component_id", "doc_id")
    return signed.drop("bands").join(component, same, "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), F.coalesce(F.col("doc_id") == own, F.lit(True)).alias("kept")
    )


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the group of near copies it belongs to, and whether it is the one to keep."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def without_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest ``doc_id``; columns unchanged."""
    dropped = near_duplicates(docs, words).filter("NOT kept").select(F.col("doc_id").alias("_dropped"))
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")
