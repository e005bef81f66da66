"""Removing repeated passages by content-defined chunks.

A gear hash rolls over the bytes of each text and says where chunks end, so the cuts
depend on the surrounding words only and fall into step again after an insertion.
Chunks with the same digest are the same text; all but the earliest are repeats.  A
passage begins and ends inside chunks, so each repeat is then extended byte by byte, as far as
the text around it equals that around the earlier one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from implicit_recs.llm.blocks import Fingerprints, text_blocks
from implicit_recs.llm.repeats import OCCURRENCES, occurrences, ordered, versioned
from implicit_recs.plans.checkpoints import written

MIN_CHUNK = 32
# A repeated stretch shorter than this stays: common phrases are not copied passages.
MIN_REPEAT = 96
# Chunks end after white space, one time in 2**WORD_BITS; in text without any, between characters.
WORD_BITS, CHARACTER_BITS = 2, 8

_GEAR = np.random.default_rng(8).integers(0, 1 << 32, 256, np.uint32)


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where chunks end; every text's end is one.

    Cuts less than ``MIN_CHUNK`` after the last are passed over.  As the hash covers
    the last 32 bytes, no cut depends on another text.
    """
    gear = _GEAR[data]
    for step in (1, 2, 4, 8, 16):
        rolled = gear.copy()
        rolled[step:] += gear[:-step] << np.uint32(step)
        gear = rolled
    white = (data == 32) | ((data - np.uint8(9)) < 5)
    cut = white & (gear >> np.uint32(32 - WORD_BITS) == 0) | (gear >> np.uint32(32 - CHARACTER_BITS) == 0)
    cut[:-1] &= (data[1:] & 0xC0) != 0x80
    edges = np.unique(offsets)
    places = np.union1d(np.flatnonzero(cut) + 1, edges)
    after = np.minimum(np.searchsorted(places, places + MIN_CHUNK), len(places) - 1)
    text_end = np.searchsorted(places, edges[np.minimum(np.searchsorted(edges, places, side="right"), len(edges) - 1)])
    following = np.minimum(after, text_end).tolist()
    chosen, i = [], 0
    while i < len(places) - 1:
        i = following[i]
        chosen.append(i)
    return places[chosen]


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many bytes two arrays have in common from their start."""
    n = min(len(a), len(b))
    differ = a[:n] != b[:n]
    at = int(differ.argmax()) if n else 0
    return at if n and differ[at] else n


def extended(text: np.ndarray, start: int, end: int, earlier: np.ndarray, at: int) -> tuple[int, int]:
    """The repeat ``text[start:end]`` of ``earlier`` from ``at``, extended to both sides by whole characters."""
    first = start - _common(text[:start][::-1], earlier[:at][::-1])
    last = end + _common(text[end:], earlier[at + end - start :])
    while first < start and text[first] & 0xC0 == 0x80:
        first += 1
    while end < last < len(text) and text[last] & 0xC0 == 0x80:
        last -= 1
    return first, last


def _sources(order: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """For each row that follows one of the same key, the first of that key."""
    return order[np.maximum.accumulate(np.where(follows, 0, np.arange(len(order))))][follows]


def _chunk_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All chunks; those that repeat one of the same block are extended already."""
    for block in text_blocks(batches):
        if not len(block.data):
            continue
        ends = chunk_ends(block.data, block.offsets)
        starts = np.concatenate([[0], ends[:-1]])
        row = block.row_of(starts)
        digests = Fingerprints(block.data).of(starts, ends)
        doc_ids, versions, at, sizes = block.column("doc_id")[row], block.column("version")[row], starts - block.offsets[row], ends - starts
        rows = occurrences(digests, doc_ids, versions, at, sizes)
        order, follows = ordered(digests, doc_ids, versions, at)
        repeats, sources = order[follows], _sources(order, follows)
        by_place = np.argsort(repeats)
        covered, known = 0, set(repeats.tolist())
        for i, source in zip(repeats[by_place].tolist(), sources[by_place].tolist(), strict=True):
            text_start, text_end = block.offsets[row[i]], block.offsets[row[i] + 1]
            first = max(covered, text_start)
            # A passage that went on beyond the next chunk would have that chunk in common too.
            last = ends[i + 1] if ends[i] < text_end and i + 1 not in known else ends[i]
            covered = ends[i]
            if first < starts[i] or last > ends[i]:
                earlier = block.data[block.offsets[row[source]] : block.offsets[row[source] + 1]]
                a, b = extended(block.data[first:last], starts[i] - first, ends[i] - first, earlier, at[source])
                at[i], sizes[i] = first + a - text_start, b - a
        kept = np.sort(order)
        columns = dict(zip(rows.schema.names, rows.columns, strict=True)) | {"at": pa.array(at[kept]), "size": pa.array(sizes[kept].astype(np.int32))}
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


FOUND = "doc_id bigint, version int, at bigint, size int, from_doc bigint, from_version int, from_at bigint"


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repeated chunks, and for those of another block where the earliest one is."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held).combine_chunks()
    order, follows = ordered(*(table.column(c).to_numpy() for c in ("key", "doc_id", "version", "at")))
    place = ["doc_id", "version", "at"]
    repeats = table.take(pa.array(order[follows])).select([*place, "size"])
    sources = table.take(pa.array(_sources(order, follows))).select(place)
    for name, source in zip(("from_doc", "from_version", "from_at"), sources.columns, strict=True):
        repeats = repeats.append_column(name, source)
    known = table.filter(table.column("known")).select([*place, "size"])
    for name, kind in (("from_doc", pa.int64()), ("from_version", pa.int32()), ("from_at", pa.int64())):
        known = known.append_column(name, pa.nulls(len(known), kind))
    for part in (repeats, known):
        yield from part.combine_chunks().to_batches(max_chunksize=100_000)


ASKED = "from_doc bigint, from_version int, from_at bigint, doc_id bigint, version int, first bigint, start int, end int, piece binary"


def _ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text around repeats, up to the next ones, to be compared with the earlier text."""
    names = [c.split()[0] for c in ASKED.split(", ")]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
    for block in text_blocks(batches):
        if not len(block.data):
            continue
        ends, asked = chunk_ends(block.data, block.offsets), []
        doc_ids, versions = block.column("doc_id").tolist(), block.column("version").tolist()
        for i, spans in enumerate(block.rows.column("spans").to_pylist()):
            offset, text_end = int(block.offsets[i]), int(block.offsets[i + 1])
            runs = merged([(s["at"], s["at"] + s["size"]) for s in spans])
            before = {b[0]: a[1] for a, b in zip([(0, 0), *runs], runs)}
            run_ends = {b for _, b in runs}
            for s in spans:
                start, end = s["at"], s["at"] + s["size"]
                if s["from_doc"] is None or start not in before and end not in run_ends:
                    continue
                first, last = before.get(start, start), end
                if end in run_ends and offset + end < text_end:
                    last = int(ends[np.searchsorted(ends, offset + end, side="right")]) - offset
                piece = block.data[offset + first : offset + last].tobytes()
                asked.append((s["from_doc"], s["from_version"], s["from_at"], doc_ids[i], versions[i], first, start - first, end - first, piece))
        if asked:
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*asked, strict=True), kinds, strict=True)], names)


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extend the repeats of each earlier text."""
    for block in text_blocks(batches):
        out = []
        for i, asked in enumerate(block.rows.column("asked").to_pylist()):
            earlier = block.data[block.offsets[i] : block.offsets[i + 1]]
            for x in asked:
                a, b = extended(np.frombuffer(x["piece"], np.uint8), x["start"], x["end"], earlier, x["from_at"])
                out.append((x["doc_id"], x["version"], x["first"] + a, b - a))
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*out, strict=True), kinds, strict=True)], ["doc_id", "version", "at", "size"])


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted, disjoint runs that cover the same positions as the ``(start, end)`` spans."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(end, runs[-1][1]))
        else:
            runs.append((start, end))
    return runs


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``version`` and ``spans`` of all passages around chunks that occur earlier, by document and position."""
    texts = versioned(docs).filter("doc_id is not null")
    found = written(texts.mapInArrow(_chunk_rows, OCCURRENCES).repartition("key").mapInArrow(_settle, FOUND), "repeats")
    place = ["doc_id", "version"]
    spans = found.groupBy(*place).agg(F.collect_list(F.struct("at", "size", "from_doc", "from_version", "from_at")).alias("spans"), F.max("from_doc").alias("_from"))
    asked = texts.join(spans.filter("_from is not null").drop("_from"), place).mapInArrow(_ask, ASKED)
    by_source = asked.groupBy("from_doc", "from_version").agg(F.collect_list(F.struct("from_at", *place, "first", "start", "end", "piece")).alias("asked"))
    more = texts.join(by_source.withColumnsRenamed({"from_doc": "doc_id", "from_version": "version"}), place).mapInArrow(
        _answer, "doc_id bigint, version int, at bigint, size int"
    )
    return found.select(*place, "at", "size").unionByName(more).groupBy(*place).agg(F.collect_list(F.struct("at", "size")).alias("spans"))


def without_repeats(docs: DataFrame, min_repeat: int = MIN_REPEAT, removed_col: str | None = "removed") -> DataFrame:
    """``docs`` with passages removed that an earlier document, or the same one further up, holds.

    The passage that stays is the one in the smallest ``doc_id``.  Only stretches of
    ``min_repeat`` bytes or more go.  Adds ``removed_col``, in place of any column of that name: the
    (start, end) byte runs taken out of the text as it was.  Without a name, columns stay as they are.  Null texts stay null, rows without a ``doc_id`` are left as
    they are.  Rows with the same ``doc_id`` and text are one document and keep or lose the
    same passages; with different texts they are different documents.
    ``n_chars``, if there is one, is counted anew.
    """
    carried = [c for c in docs.columns if c not in ("text", removed_col)]
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in carried]).alias("_row"), "text", F.col("doc_id").alias("_id"), F.hash("text").alias("_version"))
    joined = row.join(repeated_passages(docs).withColumnsRenamed({"doc_id": "_id", "version": "_version"}), ["_id", "_version"], "left").select("_row", "text", "spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            texts, removed = block.rows.column("text").to_pylist(), []
            for i, spans in enumerate(block.rows.column("spans").to_pylist()):
                runs = [r for r in merged([(s["at"], s["at"] + s["size"]) for s in spans or ()]) if r[1] - r[0] >= min_repeat]
                removed.append([{"start": a, "end": b} for a, b in runs])
                if runs and texts[i] is not None:
                    text, at, kept = block.data[block.offsets[i] : block.offsets[i + 1]].tobytes(), 0, []
                    for a, b in runs:
                        kept.append(text[at:a])
                        at = b
                    texts[i] = b"".join([*kept, text[at:]]).decode("utf-8", "replace")
            spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("_row"), pa.array(texts, pa.string()), pa.array(removed, spans_type)], ["_row", "text", "removed"]
            )

    schema = joined.select("_row", "text", F.expr("cast(null as array<struct<start: bigint, end: bigint>>)").alias("removed")).schema
    cleaned = joined.mapInArrow(remove, schema)
    columns = {"text": F.col("text"), "n_chars": F.char_length("text").cast("bigint")}
    kept = [columns.get(c, F.col(f"_row.`{c}`")).alias(c) for c in docs.columns if c != removed_col]
    return cleaned.select(*kept, *([F.col("removed").alias(removed_col)] if removed_col else []))


def passage_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the bytes that repeat an earlier passage, and the text that is left."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    length = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r["end"] - r["start"])
    return without_repeats(docs).select("doc_id", length.alias("n_removed"), F.size("removed").alias("n_spans"), "removed", "text")
