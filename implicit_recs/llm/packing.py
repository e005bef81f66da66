"""Packing documents into training sequences of several permitted lengths.

A sequence opens for the longest piece that is left.  Every permitted length is tried for
it: the piece that fits the rest of the room best is added until none fits, and the length
that then costs least per token is the one that opens.  Each sequence shrinks to the shortest
permitted length that holds its contents.

Documents are dealt over tasks by ``doc_id`` and packed in bounded portions, so a task
never holds more than one portion, and the share of padding does not depend on the
size of the corpus.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from implicit_recs.llm.blocks import Block, text_blocks, word_spans
from implicit_recs.llm.tokens import INNER_WHITE, TokenCounter, shared_counter, tokenizer_file

LENGTHS = (512, 1024, 2048, 4096)
# Fixed cost of a sequence, in tokens: what makes many short ones dearer than a long one.
SEQUENCE_COST = 16
PORTION_BYTES = 32 << 20
# Finding a text's tokens takes many times the memory of the text.
CUT_BLOCK = 1 << 20

PACKED = pa.schema(
    [
        ("sequence_id", pa.int64()),
        ("length", pa.int32()),
        ("n_tokens", pa.int32()),
        ("pieces", pa.list_(pa.struct([("doc_id", pa.int64()), ("first_token", pa.int64()), ("n_tokens", pa.int32()), ("text", pa.string())]))),
    ]
)


def _filling(distinct: list[int], waiting: dict[int, list[int]], capacity: int) -> list[tuple[int, int]]:
    """(size, how many) of the pieces that fill ``capacity``, the one that leaves least room first."""
    chosen, top = [], len(distinct)
    while top := bisect_right(distinct, capacity, 0, top):
        size = distinct[top - 1]
        n = min(len(waiting[size]), capacity // size)
        chosen.append((size, n))
        capacity -= n * size
        top -= 1
    return chosen


def best_fit(sizes: list[int], lengths: tuple[int, ...] = LENGTHS, sequence_cost: int = SEQUENCE_COST) -> list[tuple[int, list[int]]]:
    """Pack ``sizes`` (each from 1 to the longest length): (length, indices of its pieces) per sequence."""
    lengths = sorted(set(lengths))
    waiting: dict[int, list[int]] = defaultdict(list)
    for i in reversed(range(len(sizes))):
        waiting[sizes[i]].append(i)
    distinct = sorted(waiting)
    sequences = []
    while distinct:
        options = []
        for capacity in lengths[bisect_left(lengths, distinct[-1]) :]:
            filling = _filling(distinct, waiting, capacity)
            filled = sum(size * n for size, n in filling)
            length = lengths[bisect_left(lengths, filled)]
            options.append(((length + sequence_cost) / filled, length, filling))
        _, length, filling = min(options)
        sequences.append((length, [waiting[size].pop() for size, n in filling for _ in range(n)]))
        for size, _ in filling:
            if not waiting[size]:
                del distinct[bisect_left(distinct, size)]
    return sequences


def _cut_by_words(block: Block, longest: int) -> Iterator[tuple[int, int, int, str]]:
    """(row, first word, number of words, text) of pieces of at most ``longest`` words."""
    starts, ends, first = word_spans(block.data, block.offsets)
    for row in range(len(block)):
        words = int(first[row + 1] - first[row])
        for a in range(0, words, longest):
            b = min(a + longest, words)
            yield row, a, b - a, block.data[starts[first[row] + a] : ends[first[row] + b - 1]].tobytes().decode("utf-8", "replace")


def _cut_by_tokens(block: Block, longest: int, counter: TokenCounter) -> Iterator[tuple[int, int, int, str]]:
    """(row, first token, number of tokens, text) of pieces of at most ``longest`` tokens.

    A text is cut where a piece of the tokenizer's own begins behind a character that is not white space:
    there both sides have the same tokens alone as together.  What has no such place within
    ``longest`` tokens is cut between characters and counted anew.
    """
    texts = block.texts()
    starts, tokens = counter.pieces(texts)
    if not len(starts):
        return
    joined = "".join(texts)
    total = np.concatenate([[0], np.cumsum(tokens)])
    starts = np.append(starts, len(joined))
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    clean = np.append(True, counter.classes[codes[starts[1:] - 1]] != INNER_WHITE)
    text_starts = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    edges = np.searchsorted(starts, text_starts)
    clean[edges] = True
    cuts = np.flatnonzero(clean)
    before_cut = total[cuts]
    for row, (at, end) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)):
        n_before = 0
        while at < end:
            to = min(int(cuts[np.searchsorted(before_cut, total[at] + longest, side="right") - 1]), end)
            if to > at:
                parts = [(int(total[to] - total[at]), joined[starts[at] : starts[to]])]
            else:
                to = int(cuts[np.searchsorted(cuts, at, side="right")])
                # A character has at most four bytes, and a token at least one.
                step = max(1, longest // 4)
                own = [joined[i : min(i + step, starts[to])] for i in range(starts[at], starts[to], step)]
                parts = [(int(counter.pieces([text])[1].sum()), text) for text in own]
            for n, text in parts:
                yield row, n_before, n, text
                n_before += n
            at = to


def _pieces(batches: Iterator[pa.RecordBatch], longest: int, counter: TokenCounter | None) -> Iterator[list[tuple[int, int, int, str]]]:
    """(doc_id, first token, number of tokens, text) of the pieces of one block after the other."""
    for block in text_blocks(batches, block_bytes=CUT_BLOCK):
        doc_ids = block.rows.column("doc_id").to_pylist()
        cut = _cut_by_tokens(block, longest, counter) if counter else _cut_by_words(block, longest)
        yield [(doc_ids[row], first, n, text) for row, first, n, text in cut]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    lengths: tuple[int, ...] = LENGTHS,
    sequence_cost: int = SEQUENCE_COST,
    portion_bytes: int = PORTION_BYTES,
) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into sequences of the permitted ``lengths``.

    Lengths are in tokens of the tokenizer file at ``tokenizer_path``, without added ones; where
    there is none, words are the tokens.  Returns ``sequence_id, length, n_tokens, pieces``;
    a piece is ``doc_id, first_token, n_tokens, text``.  Texts longer than the longest length
    (4 tokens or more) are cut into pieces that together hold every token.  Texts without a
    token, or null, are in no sequence.  Repeated rows are packed as often as they occur.
    """
    longest = max(lengths)
    shared: Callable[[], TokenCounter] | None = tokenizer_path and shared_counter(docs.sparkSession, tokenizer_path)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = shared and shared()
        next_id = (TaskContext.get().partitionId() << 36) if TaskContext.get() else 0
        pieces: list[tuple] = []
        held = 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal next_id, held
            rows = []
            for length, members in best_fit([p[2] for p in pieces], lengths, sequence_cost):
                own = [dict(zip(("doc_id", "first_token", "n_tokens", "text"), pieces[i], strict=True)) for i in members]
                rows.append({"sequence_id": next_id, "length": length, "n_tokens": sum(p["n_tokens"] for p in own), "pieces": own})
                next_id += 1
            pieces.clear()
            held = 0
            for first in range(0, len(rows), 1000):
                yield pa.RecordBatch.from_pylist(rows[first : first + 1000], schema=PACKED)

        for found in _pieces(batches, longest, counter):
            pieces += found
            held += sum(len(piece[3]) for piece in found)
            if held >= portion_bytes:
                yield from flush()
        if pieces:
            yield from flush()

    dealt = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").repartition("doc_id")
    return dealt.sortWithinPartitions("doc_id", F.xxhash64("text")).mapInArrow(
        pack, "sequence_id bigint, length int, n_tokens int, pieces array<struct<doc_id: bigint, first_token: bigint, n_tokens: int, text: string>>"
    )


def packed_sequences(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The corpus as training sequences: their permitted length, how full they are, and the document pieces in them."""
    packed = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_file(tokenizer_dir))
    return packed.select(
        "sequence_id",
        "length",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.first_token").alias("first_tokens"),
        F.col("pieces.n_tokens").alias("piece_tokens"),
    )
