"""Texts as blocks of UTF-8 bytes, for operators that scan them with numpy.

Spark deals the rows out; inside a task an Arrow column already holds the texts
of many rows as one byte buffer with offsets, so that whole blocks are scanned
at once.  Blocks are cut to a few megabytes whatever the batch size, which bounds
the memory of a task; a longer single text is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20

# A word is a maximal run of bytes other than space and 0x09 to 0x0D.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass
class Block:
    """Rows of an Arrow batch with their texts as bytes; a null text is an empty one."""

    rows: pa.RecordBatch
    data: np.ndarray
    """uint8, the texts one after another"""
    offsets: np.ndarray
    """int64, where each text starts in ``data``, and its end"""

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def column(self, name: str) -> np.ndarray:
        """A numeric column without nulls."""
        return self.rows.column(name).to_numpy(zero_copy_only=False)

    def texts(self) -> list[str]:
        """The texts as strings."""
        return [self.data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(self.offsets[:-1], self.offsets[1:], strict=True)]

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """The row that holds each position of ``data``."""
        return np.searchsorted(self.offsets, positions, side="right") - 1


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text", block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut Arrow batches into blocks of about ``block_bytes`` of text, a row at least."""
    for batch in batches:
        data, offsets = _bytes_of(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            part = slice(first, last)
            yield Block(
                batch.slice(first, last - first),
                data[offsets[first] : offsets[last]],
                offsets[part.start : part.stop + 1] - offsets[first],
            )
            first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return np.where((data - np.uint8(65)) < 26, data | np.uint8(32), data)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each text's first word (and the total)."""
    inside = ~((data == 32) | ((data - np.uint8(9)) < 5))
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


_MIX1, _MIX2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX1
    x = (x ^ (x >> np.uint64(27))) * _MIX2
    return x ^ (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        _powers[base] = known
    return known[:n]


@lru_cache(maxsize=1)
def _code_values() -> np.ndarray:
    return mix(np.arange(1, 0x110001, dtype=np.uint64))


class Fingerprints:
    """64-bit fingerprints of any spans of an array of bytes or code points, from one running sum."""

    def __init__(self, data: np.ndarray):
        values = _BYTE_VALUES[data] if data.dtype == np.uint8 else _code_values()[data]
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values * _powers_of(_BASE, len(data)), out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Fingerprint of each span ``[start, end)``; equal spans have equal ones."""
        return mix((self._sums[ends] - self._sums[starts]) * _powers_of(_INVERSE, len(self._sums))[starts])

    def rolling(self, size: int) -> np.ndarray:
        """Fingerprint of the span of ``size`` at every position where it fits."""
        n = max(len(self._sums) - size, 0)
        return mix((self._sums[size:] - self._sums[:n]) * _powers_of(_INVERSE, n))
