"""Language-model scores from a probabilistic suffix tree over words.

The tree predicts the next word of a text from the words before it, as many as help.  A
context is kept where it occurs often enough and predicts its own next words, each left
out in turn, better than its suffix does.  The longest kept context gives a word's
probability, smoothed with that of its suffix, down to the root: discounted counts of
single words.  Words that are new count as one symbol, at the rate at which training words
occurred once.  A plain unigram score over the same symbols stands beside it for comparison.

Texts are read once, into blocks that hold each distinct word once and the texts as
references to them.  Counts are then summed and looked up by distinct word and block
instead of by word, so frequent words weigh no more than rare ones.  Contexts are counted the
same way, one length after the other; each length only takes up contexts that the
shorter one found to be frequent.  The tree is never in one place.  Blocks stay where they are
stored; only words, contexts and the answers to them are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from implicit_recs.llm.blocks import Fingerprints, lower_ascii, mix, text_blocks, word_spans
from implicit_recs.plans.checkpoints import written, written_by

# Contexts are kept if they occur at least so often.
MIN_COUNT = 4
# Contexts are up to four words long.  Those of each length are counted in so many turns, to hold less on disk at a time.
TURNS = (2, 2, 1, 1)
# Contexts are dealt over more buckets when there are more tokens than this for each.
BUCKET_TOKENS = 10_000_000
CODED_BYTES = 2 << 20
# Added to every count in the unigram score; taken from every count in the model's.
ADDED, DISCOUNT = 0.1, 0.75

CODED = (
    "block bigint, doc_ids array<bigint>, held_out array<boolean>, n_tokens array<bigint>, codes binary, "
    "words array<bigint>, counts array<bigint>"
)


def _packed(values: np.ndarray) -> bytes:
    """Compressed bytes of an array: what is shuffled is mostly small numbers."""
    return values.nbytes.to_bytes(8, "little") + pa.compress(np.ascontiguousarray(values), "zstd", asbytes=True)


def _unpacked(held: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(memoryview(held)[8:], int.from_bytes(held[:8], "little"), "zstd"), kind)


def _sorted_order(keys: np.ndarray, strings: np.ndarray) -> np.ndarray:
    """An order by key in which equal strings stand together; it depends on the values only."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    # Halves of hashes that collide are rare, so a second key is seldom needed.
    return np.lexsort((strings, keys)) if (strings[order[1:]] != strings[order[:-1]])[same].any() else order


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts as references to their distinct words, with each word's count in training texts."""
    next_block = TaskContext.get().partitionId() << 32
    for block in text_blocks(batches, block_bytes=CODED_BYTES):
        data = lower_ascii(block.data)
        starts, ends, first = word_spans(data, block.offsets)
        keys, inverse, uses = np.unique(Fingerprints(data).of(starts, ends), return_inverse=True, return_counts=True)
        # Frequent words come first: small codes compress well.
        order = np.argsort(-uses, kind="stable")
        keys, inverse = keys[order], np.argsort(order)[inverse]
        n_tokens = np.diff(first) + 1
        owner = np.repeat(np.arange(len(block)), np.diff(first))
        codes = np.full(n_tokens.sum(), len(keys), np.uint16 if len(keys) < 1 << 16 else np.uint32)
        codes[np.arange(len(inverse)) + owner] = inverse
        held_out = block.column("held_out").astype(bool)
        counts = np.bincount(codes[np.repeat(~held_out, n_tokens)], minlength=len(keys) + 1)
        listed = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        row = {
            "block": pa.array([next_block]),
            "doc_ids": listed(block.rows.column("doc_id")),
            "held_out": listed(block.rows.column("held_out")),
            "n_tokens": listed(pa.array(n_tokens)),
            "codes": pa.array([_packed(codes)]),
            "words": listed(pa.array(np.append(keys, np.uint64(0)).view(np.int64))),
            "counts": listed(pa.array(counts)),
        }
        next_block += 1
        yield pa.RecordBatch.from_arrays(list(row.values()), list(row))


def _listed(batch: pa.RecordBatch, name: str, row: int) -> np.ndarray:
    """A list column's values in one row; none for a null."""
    value = batch.column(name)[row]
    return value.values.to_numpy(zero_copy_only=False) if value.is_valid else np.zeros(0, np.int64)


def _codes(batch: pa.RecordBatch, row: int, n: int) -> np.ndarray:
    """The ``n`` token codes of a block, in two or four bytes each."""
    held = _unpacked(batch.column("codes")[row].as_py(), np.uint8)
    return held.view(np.uint16 if len(held) == 2 * n else np.uint32)


def _split_words(buckets: int):
    """Deal a block's distinct words over buckets by hash, packed into a row for each bucket."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                words, counts = _listed(batch, "words", row), _listed(batch, "counts", row).astype(np.int32)
                bucket = words.view(np.uint64) % np.uint64(buckets)
                order = np.argsort(bucket, kind="stable")
                names, starts = np.unique(bucket[order], return_index=True)
                parts = np.split(order.astype(np.int32), starts[1:])
                packed = [[x[part].tobytes() for part in parts] for x in (words, counts)]
                block = pa.array(np.full(len(parts), batch.column("block")[row].as_py(), np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names.astype(np.int32)), block, pa.array(packed[0]), pa.array([p.tobytes() for p in parts]), pa.array(packed[1])],
                    ["bucket", "block", "words", "at", "counts"],
                )

    return split


def _sum_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the counts of each word over all blocks and give every block the sums of its own words.

    The first row also says how many tokens, distinct words and words that occur once the task has met.
    """
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held)
    words = [np.frombuffer(w, np.int64) for w in table.column("words").to_pylist()]
    counts = np.concatenate([np.frombuffer(n, np.int32) for n in table.column("counts").to_pylist()])
    keys, inverse = np.unique(np.concatenate(words), return_inverse=True)
    sums = np.bincount(inverse, counts, len(keys)).astype(np.int64)
    ends = np.cumsum([len(w) for w in words])
    own = [part.tobytes() for part in np.split(sums[inverse], ends[:-1])]
    totals = np.zeros((3, len(own)), np.int64)
    totals[:, 0] = sums.sum(), (sums > 0).sum(), (sums == 1).sum()
    columns = [table.column("block").combine_chunks(), table.column("at").combine_chunks(), pa.array(own), *map(pa.array, totals)]
    yield from pa.table(columns, ["block", "at", "counts", "tokens", "n_words", "once"]).to_batches(max_chunksize=1000)


@dataclass
class Root:
    """The tree's root: how likely words are without context, from the totals over all training texts."""

    tokens: int
    distinct: int
    once: int

    def shares(self, seen: np.ndarray) -> np.ndarray:
        """Probabilities of words that training texts hold ``seen`` times; new words are one symbol."""
        if not self.tokens:
            return np.full(len(seen), 0.5)
        freed = DISCOUNT * self.distinct / self.tokens
        new = min(max(self.once, 1) / self.tokens, 0.9 * freed)
        return np.where(seen > 0, (seen - DISCOUNT) / self.tokens + (freed - new) / self.distinct, new)


class Walk:
    """The tokens of a block on their way down the tree, all at once, one more word of context at each step."""

    def __init__(self, batch: pa.RecordBatch, row: int, root: Root):
        self.n_tokens = _listed(batch, "n_tokens", row)
        codes = _codes(batch, row, self.n_tokens.sum())
        words = _listed(batch, "words", row).view(np.uint64)
        seen = np.zeros(len(words))
        known, known_counts = (b"".join(batch.column(name)[row].as_py() or ()) for name in ("known", "known_counts"))
        seen[np.frombuffer(known, np.int32)] = np.frombuffer(known_counts, np.int64)
        self.seen = seen[codes]
        self.trained = np.repeat(~_listed(batch, "held_out", row).astype(bool), self.n_tokens)
        self.shares = root.shares(seen)[codes]
        self.words = mix(words + np.uint64(1))[codes]
        # Every text ends with a token of its own, which is also what precedes the next one.
        self.inside = np.ones(len(codes), bool)
        self.inside[np.cumsum(self.n_tokens) - self.n_tokens] = False
        self._lengthen(self.words, self.seen)

    def _lengthen(self, strings: np.ndarray, counts: np.ndarray) -> None:
        """Let the string that ends before each token be its context, if it is frequent."""
        self.open = np.flatnonzero(np.roll(counts, 1) >= MIN_COUNT)
        self.contexts = np.roll(strings, 1)[self.open]

    def arrange(self, turn: int = 0, turns: int = 1) -> None:
        """Sort the tokens with a frequent context by context and word, only those whose context has its ``turn``."""
        half, contexts = np.uint64(32), self.contexts
        if turns > 1:
            due = ((contexts >> half) * np.uint64(turns)) >> half == turn
            self.open, contexts = self.open[due], contexts[due]
        strings = mix(contexts + self.words[self.open] * np.uint64(0x9E3779B97F4A7C15))
        # Where halves of hashes collide, a string may come up twice; it then gets the same answer twice.
        self.order = _sorted_order((contexts >> half << half) | (strings >> half), strings)
        self.strings, self.contexts = strings[self.order], contexts[self.order]
        changes = lambda x: np.append(True, x[1:] != x[:-1])[: len(x)]
        new_context = changes(self.contexts)
        new_string = changes(self.strings) | new_context
        self.first_string, self.first_context = np.flatnonzero(new_string), np.flatnonzero(new_context)
        self.string_of, self.context_of = np.cumsum(new_string) - 1, np.cumsum(new_context) - 1

    def step(self, counts: np.ndarray, totals: np.ndarray, kinds: np.ndarray) -> None:
        """Predict from the current contexts, given the counts of each string, and of what follows each kept context."""
        self.arrange()
        at = self.open[self.order]
        count, total, kind = counts[self.string_of], totals[self.context_of], kinds[self.context_of]
        self.shares[at] = np.where(total > 0, (count + kind * self.shares[at]) / np.maximum(total + kind, 1), self.shares[at])
        strings, found = np.zeros(len(self.words), np.uint64), np.zeros(len(self.words))
        strings[at], found[at] = self.strings, count
        found[np.roll(~self.inside, -1)] = 0  # no longer context reaches into the text before
        self._lengthen(strings, found)

    def follow(self, found: list[dict] | None) -> Walk:
        """Take all steps for which counts were ``found``."""
        for _, parts in groupby(found or (), key=lambda part: part["depth"]):
            answers = [_unpacked(part["answers"], np.int32) for part in parts]
            # An answer is the number of contexts, their totals and kinds, and the counts of strings.
            totals, kinds, counts = zip(*(np.split(a[1:], [a[0], 2 * a[0]]) for a in answers), strict=True)
            self.step(*(np.concatenate(x) for x in (counts, totals, kinds)))
        return self


ASKED = "bucket int, block bigint, contexts binary, sizes binary, strings binary, counts binary, surprise binary"
FOUND = "block bigint, bucket int, answers binary"


def _ask(root: Root, buckets: int, turn: int, turns: int):
    """The distinct contexts of each block with the words that follow them, packed into a row for each bucket of this turn."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                walk = Walk(batch, row, root).follow(batch.column("found")[row].as_py())
                walk.arrange(turn, turns)
                if not len(walk.open):
                    continue
                contexts, at = walk.contexts[walk.first_context], walk.open[walk.order]
                sizes = np.bincount(walk.context_of[walk.first_string]).astype(np.int32)
                counts = np.bincount(walk.string_of, walk.trained[at]).astype(np.int32)
                # How unlikely the suffix makes each word, in thousandths of a natural logarithm.
                surprise = np.minimum(-1000 * np.log(walk.shares[at[walk.first_string]]), 65535).astype(np.uint16)
                # Buckets are ranges of contexts, so the answers come back in the same order.
                bucket = ((contexts >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
                names, starts = np.unique(bucket, return_index=True)
                string_starts = (np.cumsum(sizes) - sizes)[starts]
                packed = lambda values, cuts: pa.array([_packed(part) for part in np.split(values, cuts[1:])], pa.binary())
                columns = {
                    "bucket": pa.array(names.astype(np.int32)),
                    "block": pa.array(np.full(len(names), batch.column("block")[row].as_py(), np.int64)),
                    "contexts": packed(contexts, starts),
                    "sizes": packed(sizes, starts),
                    "strings": packed(walk.strings[walk.first_string], string_starts),
                    "counts": packed(counts, string_starts),
                    "surprise": packed(surprise, string_starts),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return ask


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the counts of each bucket over all blocks, decide which contexts to keep, and answer every block."""
    for bucket, rows in groupby((r for b in batches for r in b.to_pylist()), key=lambda r: r["bucket"]):
        rows = list(rows)
        held = lambda name, kind: [_unpacked(r[name], kind) for r in rows]
        asked, strings = held("contexts", np.uint64), held("strings", np.uint64)
        contexts = np.repeat(np.concatenate(asked), np.concatenate(held("sizes", np.int32)))
        together = np.concatenate(strings)
        order = np.argsort(together)
        first = np.append(True, together[order[1:]] != together[order[:-1]])
        at, inverse = order[first], np.empty(len(order), np.int64)
        inverse[order] = np.cumsum(first) - 1
        counts = np.bincount(inverse, np.concatenate(held("counts", np.int32)))
        lower = -np.concatenate(held("surprise", np.uint16))[at].astype(np.float64) / 1000
        keys, owner = np.unique(contexts[at], return_inverse=True)
        totals, kinds = np.bincount(owner, counts), np.bincount(owner, counts > 0)
        # What the context would say of each occurrence if it had not been counted.
        others = kinds[owner] - (counts == 1)
        left_out = (np.maximum(counts - 1, 0) + others * np.exp(lower)) / np.maximum(totals[owner] - 1 + others, 1)
        gain = np.bincount(owner, counts * (np.log(np.maximum(left_out, 1e-300)) - lower))
        kept = (gain > 0) & (totals >= MIN_COUNT)
        totals, kinds = (np.where(kept, x, 0).astype(np.int32) for x in (totals, kinds))
        # Other counts are not asked for: they neither predict nor make a longer context frequent.
        counts = np.where(kept[owner] | (counts >= MIN_COUNT), counts, 0)
        sums = np.split(counts.astype(np.int32)[inverse], np.cumsum([len(s) for s in strings])[:-1])
        for row, own, own_sums in zip(rows, asked, sums, strict=True):
            place = np.searchsorted(keys, own)
            answers = np.concatenate([np.array([len(own)], np.int32), totals[place], kinds[place], own_sums])
            columns = [pa.array([row["block"]]), pa.array([bucket], pa.int32()), pa.array([_packed(answers)])]
            yield pa.RecordBatch.from_arrays(columns, ["block", "bucket", "answers"])


def score_texts(docs: DataFrame) -> DataFrame:
    """Score ``docs (doc_id, text, held_out)`` with models learnt from the rows that are not held out.

    Tokens are lower-case words and one end per text; a null text is an empty one, with
    its end only.  Returns ``doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score, score``, one row for each of ``docs``.
    """
    coded = written_by(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", "held_out").mapInArrow(_encode, CODED), "block", "coded-texts")
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    split = coded.select("block", "words", "counts").mapInArrow(_split_words(buckets), "bucket int, block bigint, words binary, at binary, counts binary")
    summed = split.repartition("bucket").mapInArrow(_sum_words, "block bigint, at binary, counts binary, tokens bigint, n_words bigint, once bigint")
    summed = written_by(summed, "block", "word-counts")
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    root = Root(*summed.agg(total("tokens"), total("n_words"), total("once")).collect()[0])
    pairs = F.sort_array(F.collect_list(F.struct("at", "counts")))
    looked_up = summed.groupBy("block").agg(pairs.alias("f")).select("block", F.col("f.at").alias("known"), F.col("f.counts").alias("known_counts"))

    ready = coded.drop("counts").join(looked_up, "block", "left")
    buckets = max(buckets, root.tokens // BUCKET_TOKENS)

    def with_found(levels: list[DataFrame]) -> DataFrame:
        """The blocks with the answers to their contexts so far, shortest contexts first."""
        if not levels:
            return ready.withColumn("found", F.lit(None).cast("array<struct<depth: int>>"))
        found = F.sort_array(F.collect_list(F.struct("depth", "turn", "bucket", "answers"))).alias("found")
        return ready.join(reduce(DataFrame.unionByName, levels).groupBy("block").agg(found), "block", "left")

    levels: list[DataFrame] = []
    for depth, turns in enumerate(TURNS):
        asked = with_found(levels)
        for turn in range(turns):
            contexts = asked.mapInArrow(_ask(root, buckets, turn, turns), ASKED).repartition("bucket").sortWithinPartitions("bucket")
            answers = written(contexts.mapInArrow(_grow, FOUND), "contexts")
            levels.append(answers.withColumns({"depth": F.lit(depth), "turn": F.lit(turn)}))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                walk = Walk(batch, row, root).follow(batch.column("found")[row].as_py())
                first = np.cumsum(walk.n_tokens) - walk.n_tokens
                base = np.log10((walk.seen + ADDED) / (root.tokens + ADDED * (root.distinct + 1)))
                columns = {
                    "doc_id": batch.column("doc_ids")[row].values,
                    "held_out": batch.column("held_out")[row].values,
                    "n_tokens": pa.array(walk.n_tokens),
                    "n_known": pa.array(np.add.reduceat((walk.seen > 0).astype(np.int64), first)),
                    "train_tokens": pa.array(np.full(len(first), root.tokens, np.int64)),
                    "base_score": pa.array(np.add.reduceat(base, first)),
                    "score": pa.array(np.add.reduceat(np.log10(walk.shares), first)),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return with_found(levels).mapInArrow(
        score, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    )


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is, by word counts and by the suffix tree, learnt from nine tenths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    return score_texts(docs.select("doc_id", "text", held_out.alias("held_out")))
