"""Removing bytes that a 100-byte string covers which also starts earlier.

Sorting a suffix for every byte of a corpus would multiply its size, so only suffixes
that matter are sorted:

1. Every 100-byte window names one anchor, the 32-byte string in it with the smallest
   hash.  Equal windows name equal anchors, so a window can only repeat where its
   anchor does, and anchors that occur once drop out.
2. An anchor's context is the stretch that the windows naming it cover.  Where a whole
   context is the same as an earlier one, all its windows are repeats, and fingerprints are
   enough to tell.  That settles copies of documents without moving their text.
3. Anchors left with several different contexts need sorting.  Their suffixes are dealt
   over buckets by their leading bytes, with
   splitters taken from a sample of the corpus.  Suffixes of equal anchors share a bucket,
   so no match lies across a boundary; where many share the same leading bytes, the
   anchor's hash splits them further.
4. Each bucket sorts its windows so that equal ones are neighbours, in order of where
   they start; all but the first of each are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from implicit_recs.llm.blocks import Fingerprints, mix, text_blocks
from implicit_recs.llm.chunks import merged
from implicit_recs.llm.repeats import ordered, versioned

WINDOW = 100
ANCHOR = 32
BUCKETS_PER_PARTITION = 8
# Working out the anchors takes about 55 bytes for each byte of a block.
ANCHOR_BLOCK = 1 << 20


class Anchors:
    """The anchors of a block, each with the run of windows ``first..last`` that name it."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, window: int = WINDOW, anchor: int = ANCHOR):
        self.prints = Fingerprints(data)
        grams = self.prints.rolling(anchor)
        n_windows = len(data) - window + 1
        if n_windows <= 0:
            self.at = self.first = self.last = self.row = np.zeros(0, np.int64)
            self.grams = np.zeros(0, np.uint64)
            return
        # Smallest (hash, position) over the anchors that fit into each window.
        least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
        reach, wanted = 1, window - anchor + 1
        while reach * 2 <= wanted:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if reach < wanted:
            least = np.minimum(least[: reach - wanted], least[wanted - reach :])
        named = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)[:n_windows]
        # Windows that reach into the next text name none.
        own = np.ones(n_windows + 1, bool)
        for end in offsets[1:-1]:
            own[max(end - window + 1, 0) : end] = False
        own = own[:n_windows]
        changes = np.ones(n_windows, bool)
        changes[1:] = (named[1:] != named[:-1]) | (own[1:] != own[:-1])
        first = np.flatnonzero(changes)
        last = np.append(first[1:], n_windows) - 1
        valid = own[first]
        self.first, self.last = first[valid], last[valid]
        self.at = named[self.first]
        self.grams = grams[self.at]
        self.row = np.searchsorted(offsets, self.first, side="right") - 1


CONTEXTS = "key bigint, context bigint, doc_id bigint, version int, start bigint, length int, kind tinyint"
# What a block can tell of a context: nothing yet; that its anchor has others in the block;
# that it is one of those others; that it equals an earlier one.
OPEN, VARIED, FURTHER, COPY = range(4)


def _context_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All contexts with their anchors, settled as far as a block can tell.

    Only one row for each anchor and block still has to meet those of other blocks; the
    rest are dealt out evenly.
    """
    for block in text_blocks(batches, block_bytes=ANCHOR_BLOCK):
        anchors = Anchors(block.data, block.offsets)
        if not len(anchors.at):
            continue
        row, keys = anchors.row, anchors.grams.copy()
        doc_ids, versions = block.column("doc_id")[row].astype(np.int64), block.column("version")[row].astype(np.int32)
        start, end = anchors.first - block.offsets[row], anchors.last + WINDOW
        contexts = anchors.prints.of(anchors.first, end)
        order, follows = ordered(contexts, doc_ids, versions, start)
        kinds = np.full(len(keys), OPEN, np.int8)
        kinds[order[follows]] = COPY
        distinct = order[~follows]
        distinct = distinct[np.argsort(keys[distinct], kind="stable")]
        again = keys[distinct][1:] == keys[distinct][:-1]
        kinds[distinct[:-1][again]] = VARIED
        kinds[distinct[1:][again]] = FURTHER
        settled = kinds >= FURTHER
        keys[settled] = mix(contexts[settled] + mix(doc_ids[settled].astype(np.uint64) + start[settled].astype(np.uint64)))
        rows = np.sort(order)
        columns = {
            "key": keys.view(np.int64),
            "context": contexts.view(np.int64),
            "doc_id": doc_ids,
            "version": versions,
            "start": start,
            "length": (end - anchors.first).astype(np.int32),
            "kind": kinds,
        }
        yield pa.RecordBatch.from_arrays([pa.array(x[rows]) for x in columns.values()], list(columns))


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contexts that equal an earlier one (``copy``), and those whose windows have to be sorted."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held).combine_chunks()
    kinds = table.column("kind").to_numpy()
    unsettled = np.flatnonzero(kinds <= VARIED)
    _, anchor = np.unique(table.column("key").to_numpy()[unsettled], return_inverse=True)
    order, follows = ordered(*(table.column(c).to_numpy()[unsettled] for c in ("context", "doc_id", "version", "start")))
    distinct = order[~follows]
    several = (np.bincount(anchor[distinct], minlength=1) > 1) | (np.bincount(anchor, kinds[unsettled] == VARIED, minlength=1) > 0)
    copy, sort = kinds == COPY, kinds == FURTHER
    copy[unsettled[order[follows]]] = True
    sort[unsettled[distinct[several[anchor[distinct]]]]] = True
    table = table.select(["doc_id", "version", "start", "length"]).append_column("copy", pa.array(copy))
    yield from table.filter(pa.array(copy | sort)).combine_chunks().to_batches(max_chunksize=100_000)


def _leading(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as a number in the same order."""
    return np.ascontiguousarray(data[at[:, None] + np.arange(8)]).view(">u8").ravel().astype(np.uint64)


def _splitters(docs: DataFrame, buckets: int) -> np.ndarray:
    """Leading bytes that cut the suffixes of a sample of the corpus into even parts."""

    def leads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            at = np.arange(0, max(len(block.data) - 8, 0), 997)
            yield pa.RecordBatch.from_arrays([pa.array((_leading(block.data, at) >> np.uint64(1)).astype(np.int64))], ["lead"])

    shares = [i / buckets for i in range(1, buckets)]
    sample = docs.select("text").sample(0.02, 1).mapInArrow(leads, "lead bigint")
    found = sample.agg(F.percentile_approx("lead", shares, 10 * buckets)).collect()[0][0] or []
    return np.asarray(found, np.int64).astype(np.uint64) << np.uint64(1)


RUNS = "doc_id bigint, version int, start bigint, length int"
SUFFIXES = "bucket int, doc_id bigint, version int, start bigint, length int, lead int, context binary"


def _suffix_rows(splitters: np.ndarray):
    """The bytes of each context that has to be sorted."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks((b.filter(b.column("starts").is_valid()) for b in batches), block_bytes=ANCHOR_BLOCK):
            anchors = Anchors(block.data, block.offsets)
            starts = block.rows.column("starts")
            marked = starts.flatten().to_numpy() + np.repeat(block.offsets[:-1], np.diff(starts.offsets))
            chosen = np.flatnonzero(np.isin(anchors.first, marked))
            if not len(chosen):
                continue
            first, row = anchors.first[chosen], anchors.row[chosen]
            # An equal context earlier in the block: all its windows are repeats.
            whole = anchors.prints.of(first, anchors.last[chosen] + WINDOW)
            order, known = ordered(whole, block.column("doc_id")[row], block.column("version")[row], first - block.offsets[row])
            chosen = chosen[order]
            at, first, end, row = anchors.at[chosen], anchors.first[chosen], anchors.last[chosen] + WINDOW, anchors.row[chosen]
            doc_ids, versions, start = block.column("doc_id")[row], block.column("version")[row], first - block.offsets[row]
            lead = _leading(block.data, at)
            low, high = np.searchsorted(splitters, lead, "left"), np.searchsorted(splitters, lead, "right")
            bucket = low + (anchors.grams[chosen] % (high - low + 1).astype(np.uint64)).astype(np.int64)
            bucket[known] = np.arange(known.sum()) % (len(splitters) + 1)
            context = [None if k else block.data[a:b].tobytes() for k, a, b in zip(known.tolist(), first.tolist(), end.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket.astype(np.int32)), pa.array(doc_ids), pa.array(versions), pa.array(start), pa.array((end - first).astype(np.int32)), pa.array((at - first).astype(np.int32)), pa.array(context, pa.binary())],
                ["bucket", "doc_id", "version", "start", "length", "lead", "context"],
            )

    return rows


def _by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one bucket at a time, from rows in order of their bucket."""
    held, current = [], None
    for batch in batches:
        buckets = batch.column("bucket").to_numpy()
        edges = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1])).tolist() if len(buckets) else []
        for a, b in zip(edges, [*edges[1:], len(buckets)]):
            if held and buckets[a] != current:
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
            current = buckets[a]
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _repeated_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes that repeated windows cover, bucket by bucket."""
    for table in _by_bucket(batches):
        yield from _runs_of_bucket(table)


def _runs_of_bucket(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Sort the windows of a bucket and give the bytes that repeated ones cover."""
    found = [table.filter(table.column("context").is_null())]
    table = table.filter(table.column("context").is_valid())
    if table.num_rows:
        batch = table.combine_chunks().to_batches()[0]
        block = next(text_blocks([batch], "context", block_bytes=1 << 62))
        doc_ids, versions, start, length = (block.column(c) for c in ("doc_id", "version", "start", "length"))
        prints = Fingerprints(block.data)
        # Of equal contexts only the earliest can hold a window that starts there first.
        whole = prints.of(block.offsets[:-1], block.offsets[1:])
        order, follows = ordered(whole, doc_ids, versions, start)
        found.append(table.take(pa.array(order[follows])))
        single = order[~follows]
        single = single[np.lexsort((start[single], versions[single], doc_ids[single]))]
        counts = length[single] - WINDOW + 1
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        windows = np.repeat(block.offsets[single], counts) + within
        keys = prints.of(windows, windows + WINDOW)
        order = np.argsort(keys, kind="stable")  # earlier windows stay first
        repeats = np.zeros(len(keys), bool)
        repeats[order[1:]] = keys[order][1:] == keys[order][:-1]
        # Runs of repeated windows of one context.
        begins, goes_on = repeats.copy(), repeats.copy()
        begins[1:] &= ~(repeats[:-1] & (within[1:] > 0))
        goes_on[:-1] &= ~(repeats[1:] & (within[1:] > 0))
        a, b = np.flatnonzero(begins), np.flatnonzero(goes_on)
        context = np.repeat(single, counts)[a]
        found.append(
            pa.table({"doc_id": doc_ids[context], "version": versions[context], "start": start[context] + within[a], "length": pa.array(b - a + WINDOW, pa.int32())})
        )
    for part in found:
        yield from part.select(["doc_id", "version", "start", "length"]).combine_chunks().to_batches(max_chunksize=100_000)


def without_repeated_strings(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, removed`` for every row of ``docs``.

    A byte goes when a 100-byte string covers it that also starts earlier: in a smaller
    ``doc_id``, or further up in the same text.  Strings are judged on the texts as given.
    ``removed`` holds the (start, end) byte runs.  A null text is an empty one.  Rows
    without a ``doc_id`` lose nothing.  Rows with the same ``doc_id`` and text are one document
    and lose the same bytes; with different texts they are different documents.
    """
    texts = versioned(docs)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    splitters = _splitters(docs, partitions * BUCKETS_PER_PARTITION)
    contexts = texts.filter("doc_id is not null").mapInArrow(_context_rows, CONTEXTS).repartition("key")
    # Both uses read the same shuffled contexts.
    settled = contexts.mapInArrow(_settle, f"{RUNS}, copy boolean")
    unsorted = settled.filter("not copy").groupBy("doc_id", "version").agg(F.collect_list("start").alias("starts"))
    # Both joins deal the texts in the same way, so Spark shuffles them once.
    suffixes = texts.join(unsorted, ["doc_id", "version"], "left").mapInArrow(_suffix_rows(splitters), SUFFIXES)
    runs = suffixes.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_repeated_runs, RUNS)
    spans = runs.unionByName(settled.filter("copy").drop("copy")).groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "length")).alias("runs"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            rows = []
            for i, spans in enumerate(block.rows.column("runs").to_pylist()):
                text = block.data[block.offsets[i] : block.offsets[i + 1]]
                removed = merged([(s["start"], s["start"] + s["length"]) for s in spans or ()])
                kept, at = hashlib.sha256(), 0
                for a, b in removed:
                    kept.update(text[at:a])
                    at = b
                kept.update(text[at:])
                rows.append((len(text), sum(b - a for a, b in removed), len(removed), kept.hexdigest(), [{"start": a, "end": b} for a, b in removed]))
            n_bytes, n_removed, n_spans, digests, removed = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), *(pa.array(x, pa.int64()) for x in (n_bytes, n_removed, n_spans)), pa.array(digests), pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed"],
            )

    return texts.join(spans, ["doc_id", "version"], "left").mapInArrow(
        remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, removed array<struct<start: bigint, end: bigint>>"
    )


def string_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What removing repeated 100-byte strings takes from every document, and a digest of what it leaves."""
    cleaned = without_repeated_strings(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
