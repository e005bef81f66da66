"""Mixing sources to target weights by drawing fixed-length blocks of words.

Each source is one long stream of words, cut into blocks of about the same length.
Output shards draw how many blocks they take from each source (a multinomial draw);
counted through over all shards, these are the source's slots 0, 1, 2, ...  A
pseudorandom permutation of the source's blocks, a new one for every pass, says which
block a slot holds, and the words of the documents are found by joining on that index.

Draws depend on the seed and the shard's number only, so reruns give the same mix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from implicit_recs.llm.blocks import WORD_PATTERN, mix, text_blocks, word_spans
from implicit_recs.plans.checkpoints import cut_lineage, written

BLOCK_WORDS = 1024
SHARD_SLOTS = 4096
# Documents of a source are numbered within this many groups, so that no task orders a whole source.
STREAM_GROUPS = 1024


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Per source: its number ``sid``, ``source_size`` and ``target``.

    Sources in code-point order, null last, take ``weights`` in turn.  Targets share
    ``share`` of all words by weight; none exceeds ``most`` times its source, and what
    is above goes to the others by weight.  ``sizes`` holds ``(source, size)``.

    With sources ordered by how soon they reach their limit, the first k are full and
    the others get the same amount per weight.  That amount is largest for the right k:
    one more full source leaves less to the others, one fewer gives it more than it holds.
    The windows see one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = totals.withColumn("sid", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod("sid", F.lit(len(weights))))
    limited = numbered.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "sid")
    before, onwards = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(onwards)
    levels = limited.withColumn("level", level)
    return levels.select(
        "source",
        "sid",
        "source_size",
        F.least("limit", F.max("level").over(everything) * F.col("weight")).alias("target"),
    )


def _permuted(index: np.ndarray, n: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of 0..n-1, chosen by ``key``, puts ``index``.

    A four-round Feistel network permutes the next power of four; values that fall
    outside are sent through again until they are inside.
    """
    half = np.maximum(1, np.ceil(np.log2(np.maximum(n, 2)) / 2)).astype(np.uint64)
    low = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> half[todo], out[todo] & low[todo]
        for step in range(4):
            left, right = right, left ^ (mix(right * np.uint64(4) + np.uint64(step) + key[todo]) & low[todo])
        out[todo] = (left << half[todo]) | right
        todo = todo[out[todo] >= n[todo].astype(np.uint64)]
    return out.astype(np.int64)


def _drawn_slots(sources: DataFrame, seed: int) -> DataFrame:
    """One row per slot: ``sid``, ``slot`` and the output ``shard`` that drew it.

    Each shard draws its counts from the same shares.  A source that was drawn more
    often than it has slots loses the last ones; what is left undrawn fills one more shard.
    """
    spark = sources.sparkSession
    total = sources.agg(F.sum("n_slots")).collect()[0][0] or 0
    shards = int(total) // SHARD_SLOTS

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                slots = np.asarray(row.slots, np.float64)
                counts = np.random.default_rng([seed, row.shard]).multinomial(SHARD_SLOTS, slots / slots.sum())
                yield pd.DataFrame({"sid": np.asarray(row.sids, np.int32), "shard": row.shard, "n": counts})

    shares = sources.agg(F.sort_array(F.collect_list(F.struct("sid", "n_slots"))).alias("s"))
    asked = shares.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "s.sid", "s.n_slots")
    asked = asked.toDF("shard", "sids", "slots") if shards else spark.createDataFrame([], "shard int, sids array<int>, slots array<bigint>")
    drawn = asked.repartition("shard").mapInPandas(draw, "sid int, shard int, n bigint")
    rest = sources.select("sid", F.lit(shards).alias("shard"), F.col("n_slots").alias("n"))
    so_far = Window.partitionBy("sid").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        drawn.unionByName(rest)
        .withColumn("first", F.coalesce(F.sum("n").over(so_far), F.lit(0)))
        .join(sources.select("sid", "n_slots"), "sid")
        .withColumn("last", F.least(F.col("first") + F.col("n"), F.col("n_slots")) - 1)
        .filter("first <= last")
    )
    return ranges.select("sid", "shard", F.explode(F.sequence("first", "last")).alias("slot"))


def _document() -> Column:
    """What tells documents apart: rows that are equal in it were delivered more than once."""
    return F.struct(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("source", "text").alias("version")).alias("document")


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 7,
    block_words: int = BLOCK_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Choose the words that the mix takes from ``docs`` (``doc_id``, ``source``, ``text``).

    Returns two tables.  The first has a row per document: ``document, doc_id, size,
    source_size, target, taken, n_rows``.  The second has the chosen pieces: ``document,
    pass_no, shard, first_word, n_words``; within a pass no word is taken twice.
    Texts without words, or null, take no part and have ``taken`` 0.  Rows with the same
    ``doc_id``, source and text are one document, which counts once; ``n_rows`` says how many
    there are.  Rows that share only their ``doc_id``, or have none, are documents of their own.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")
    # Texts are read once; all that follows works on their sizes.
    each = docs.select(_document(), "source", size.alias("size"))
    sized = written(each.groupBy("document", "source", "size").agg(F.count("*").alias("n_rows")), "source-sizes")
    targets = source_targets(sized.select("source", "size"), weights, share, most)
    n_blocks = F.ceil(F.col("source_size") / block_words)
    wanted = F.round("target").cast("bigint")
    partial = wanted - F.col("source_size") * F.floor(wanted / F.col("source_size"))
    sources = targets.withColumns(
        {
            "n_blocks": n_blocks,
            "part": F.coalesce(partial, F.lit(0)),
        }
    ).withColumn(
        "n_slots",
        F.coalesce(F.floor(wanted / F.col("source_size")) * F.col("n_blocks"), F.lit(0))
        + F.coalesce(F.ceil(F.col("part") * F.col("n_blocks") / F.col("source_size")), F.lit(0)),
    )
    sources = cut_lineage(sources)
    known = sized.join(sources, sized["source"].eqNullSafe(sources["source"])).drop("source")

    # Where each document starts in its source's stream.
    grouped = known.withColumn("group", F.pmod(F.xxhash64("document"), F.lit(STREAM_GROUPS)))
    earlier = lambda w: F.coalesce(F.sum("size").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    groups = grouped.groupBy("sid", "group").agg(F.sum("size").alias("size"))
    group_starts = groups.select("sid", "group", earlier(Window.partitionBy("sid").orderBy("group")).alias("group_start"))
    placed = (
        grouped.filter("size > 0")
        .withColumn("within", earlier(Window.partitionBy("sid", "group").orderBy("document")))
        .join(group_starts, ["sid", "group"])
        .withColumn("start", F.col("group_start") + F.col("within"))
    )
    # Block b holds the words from b * size / n to (b + 1) * size / n of the stream.
    edge = lambda b: F.expr(f"({b}) * source_size div n_blocks")
    touched = F.sequence(F.expr("greatest(start * n_blocks div source_size - 1, 0)"), F.expr("least((start + size) * n_blocks div source_size, n_blocks - 1)"))
    pieces = (
        placed.select("sid", "document", "start", "size", "source_size", "n_blocks", F.explode(touched).alias("block"))
        .withColumns({"from": F.greatest("start", edge("block")), "to": F.least(F.col("start") + F.col("size"), edge("block + 1"))})
        .filter("from < to")
        .withColumn("block_start", edge("block"))
        .select("sid", "block", "document", "start", "from", "to", "block_start")
    )

    @F.pandas_udf("bigint")
    def block_of(index: pd.Series, n: pd.Series, sid: pd.Series, pass_no: pd.Series) -> pd.Series:
        key = mix((sid.to_numpy(np.uint64) << np.uint64(32)) + pass_no.to_numpy(np.uint64) + np.uint64(seed << 16))
        return pd.Series(_permuted(index.to_numpy(), n.to_numpy(), key))

    # The last slot of a source is cut where its target is reached.
    slots = (
        _drawn_slots(sources.select("sid", "n_slots"), seed)
        .join(sources.select("sid", "n_blocks", "n_slots", "source_size", "part"), "sid")
        .withColumns({"pass_no": F.expr("cast(slot div n_blocks as int)"), "index": F.expr("slot % n_blocks")})
        .withColumn("block", block_of("index", "n_blocks", "sid", "pass_no"))
        .withColumn("words", F.when(F.expr("part > 0 AND slot = n_slots - 1"), F.expr("part - index * source_size div n_blocks")))
        .select("sid", "block", "pass_no", "shard", "words")
    )
    picks = (
        pieces.join(slots, ["sid", "block"])
        .withColumn("to", F.least("to", F.coalesce(F.col("block_start") + F.col("words"), F.col("to"))))
        .filter("from < to")
        .select("document", "pass_no", "shard", (F.col("from") - F.col("start")).alias("first_word"), (F.col("to") - F.col("from")).alias("n_words"))
    )
    taken = picks.groupBy("document").agg(F.sum("n_words").alias("taken"))
    per_document = known.join(taken, "document", "left").select(
        "document", "document.doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"), "n_rows"
    )
    return per_document, picks


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself, as rows of ``docs``: for each pass one row per document taken, with the words taken.

    A document taken twice gives two rows, however many rows of ``docs`` it has.  Texts keep their own white space; where
    words between two pieces are left out, a line break stands for them.  ``n_chars``,
    if there is one, is counted anew.
    """
    per_document, picks = mix_sources(docs.select("doc_id", "source", "text"), **options)
    spans = picks.groupBy("document", "pass_no").agg(F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias("_spans"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("_row")
    rows = docs.select(row, "text", _document())
    if not per_document.filter("n_rows > 1").isEmpty():
        rows = rows.dropDuplicates(["document"])
    joined = rows.join(spans, "document")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            starts, ends, first = word_spans(block.data, block.offsets)
            texts = []
            for row, spans in enumerate(block.rows.column("_spans").to_pylist()):
                words, base, runs = first[row + 1] - first[row], first[row], []
                for span in spans:
                    a, b = span["first_word"], min(span["first_word"] + span["n_words"], words)
                    if runs and runs[-1][1] == a:
                        runs[-1][1] = b
                    elif a < b:
                        runs.append([a, b])
                whole = runs == [[0, words]]
                parts = [block.data[starts[base + a] : ends[base + b - 1]].tobytes() for a, b in runs]
                texts.append(block.data[block.offsets[row] : block.offsets[row + 1]].tobytes() if whole else b"\n".join(parts))
            yield pa.RecordBatch.from_arrays([block.rows.column("_row"), pa.array(texts, pa.binary()).cast(pa.string())], ["_row", "text"])

    schema = joined.select("_row", "text").schema
    mixed = joined.select("_row", "text", "_spans").mapInArrow(cut, schema)
    columns = {"text": F.col("text"), "n_chars": F.char_length("text").cast("bigint")}
    return mixed.select(*[columns.get(c, F.col(f"_row.`{c}`")).alias(c) for c in docs.columns])


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes from every document."""
    per_document, _ = mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return per_document.drop("document", "n_rows")
