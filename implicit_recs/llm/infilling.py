"""Fill-in-the-middle training texts by rotating blocks of bytes in place.

A text is cut at two line ends into prefix, middle and suffix.  Its bytes go into one
``bytearray`` with a sentinel before each part, in the order of the text.  Exchanging two
neighbouring blocks there is a rotation, done by three reversals: of each block and then
of both together.  The same rotation with the blocks' new lengths undoes it, so the exact
text comes back from an output by finding the sentinels, rotating and dropping them.

Cuts and forms follow from a hash of ``doc_id``, so reruns give the same texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

PLAIN, PSM, SPM = "plain", "psm", "spm"


@dataclass(frozen=True)
class Infilling:
    """How texts are transformed: sentinels, seed, and percentages of texts cut and of those put suffix first."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    seed: int = 7
    rate: int = 100
    spm_rate: int = 50

    @property
    def sentinels(self) -> tuple[bytes, bytes, bytes]:
        return self.prefix.encode(), self.suffix.encode(), self.middle.encode()


def rotate(data: bytearray, start: int, pivot: int, end: int) -> None:
    """Exchange the blocks ``[start, pivot)`` and ``[pivot, end)`` in place."""
    for a, b in ((start, pivot), (pivot, end), (start, end)):
        data[a:b] = data[a:b][::-1]


def line_end(text: bytes, lines: int) -> int:
    """Where the first ``lines`` lines end; a line takes its line feed with it."""
    at = 0
    for _ in range(lines):
        at = text.find(b"\n", at) + 1
        if not at:
            return len(text)
    return at


def characters(text: bytes) -> int:
    """Code points of UTF-8 bytes."""
    return len(text.decode("utf-8", "replace"))


def transform(text: bytes, doc_id: int | None, how: Infilling) -> tuple[int, str, int | None, int | None, bytes]:
    """Lines, form, code points of prefix and middle, and the output of one text."""
    n = text.count(b"\n") + (bool(text) and not text.endswith(b"\n"))
    digest = hashlib.sha256(f"{how.seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    h1, h2, h3, h4 = (int.from_bytes(digest[k : k + 4], "big") for k in range(0, 16, 4))
    before, after, fill = how.sentinels
    if not text or h3 % 100 >= how.rate or any(mark in text for mark in how.sentinels):
        return n, PLAIN, None, None, text
    first, second = sorted((h1 % (n + 1), h2 % (n + 1)))
    cut = line_end(text, first)
    end = cut + line_end(text[cut:], second - first)

    data = bytearray(text)
    data[end:end] = after
    data[cut:cut] = fill
    data[0:0] = before
    middle = cut + len(before)
    suffix = end + len(before) + len(fill)
    suffix_first = h4 % 100 < how.spm_rate
    rotate(data, 0 if suffix_first else middle, suffix, len(data))
    return n, SPM if suffix_first else PSM, characters(text[:cut]), characters(text[cut:end]), bytes(data)


def original(output: bytes, form: str, how: Infilling) -> bytes:
    """The text that ``transform`` turned into ``output``."""
    if form == PLAIN:
        return output
    before, after, fill = how.sentinels
    data = bytearray(output)
    # Rotating back moves the suffix, which starts at its sentinel, behind the other blocks.
    if form == SPM:
        rotate(data, 0, data.index(before), len(data))
    else:
        rotate(data, data.index(after), data.index(fill), len(data))
    for mark in (after, fill, before):
        at = data.index(mark)
        del data[at : at + len(mark)]
    return bytes(data)


def _strings(values: list[bytes]) -> pa.Array:
    # The bytes of a text, valid UTF-8 or not, are passed on as they are.
    return pa.array(values, pa.binary()).view(pa.string())


def fill_in_middle(docs: DataFrame, how: Infilling = Infilling()) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``docs``.

    ``n`` counts the lines.  ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix,
    prefix, middle) or ``plain``: the text as it was, because it is empty, holds a sentinel
    already or is among those not to be cut.  A null text is an empty one.  Rows that repeat
    a ``doc_id`` are cut by the same numbers; rows without one share theirs.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            texts = batch.column("text")
            rows = [transform(texts[i].as_py() or b"", doc_id, how) for i, doc_id in enumerate(ids)]
            n, form, prefix, middle, output = zip(*rows, strict=True) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), _strings(output)],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(cut, "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def restored(outputs: DataFrame, how: Infilling = Infilling()) -> DataFrame:
    """``outputs`` of ``fill_in_middle`` with the exact text in a last column, ``restored``."""

    def undo(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("output").cast(pa.binary())
            back = [original(texts[i].as_py(), form, how) for i, form in enumerate(batch.column("form").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, _strings(back)], [*batch.schema.names, "restored"])

    return outputs.mapInArrow(undo, StructType([*outputs.schema, StructField("restored", StringType())]))


def infilling_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's form and cuts, with digests of its output and of the text restored from that."""
    both = restored(fill_in_middle(spark.read.parquet(f"{sf_dir}/documents.parquet")))
    return both.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(F.col("restored").cast("binary"), 256).alias("restored_sha256"),
    )
