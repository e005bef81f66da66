"""Token counts by a finite-state transducer compiled from a tokenizer file.

A byte-level BPE tokenizer first splits a text into pieces, then splits each piece
into tokens on its own.  Both steps are compiled:

* The split is a deterministic transducer over character classes whose transitions
  say where a piece begins.  A chunk of text is summed up as a map from every state it
  may be entered in to the state it is left in; these maps compose associatively, so a
  parallel prefix scan over the chunks gives each one's true entry state.
* The transition that ends a piece emits the piece's token count.  As there are
  endless pieces, this part of the transducer grows as pieces are met: each distinct one
  is looked up in the tokenizer once per worker.

Character classes are read off the tokenizer itself, not from Python's Unicode tables.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from implicit_recs.llm.blocks import Block, Fingerprints, text_blocks

TOKENIZER_FILE = "byte_bpe_50k.json"
MAX_TOKENS = 1024

# Symbols: what a character is to the splitter.  White space is INNER where more white
# space or the text's end follows, else it is LAST; an apostrophe that may open a
# contraction says how many letters that takes.
LETTER, NUMBER, OTHER, INNER_SPACE, LAST_SPACE, INNER_WHITE, LAST_WHITE, SHORT, LONG, NEW_TEXT = range(10)
# States: the kind of piece that is open.
START, IN_LETTERS, IN_NUMBERS, IN_OTHER, AFTER_SPACE, IN_WHITE, ONE_MORE, TWO_MORE = range(8)
N_SYMBOLS, N_STATES = 10, 8


def _transitions() -> tuple[np.ndarray, np.ndarray]:
    """``next[state, symbol]`` and ``begins[state, symbol]``: whether the character begins a piece."""
    goes = np.zeros((N_STATES, N_SYMBOLS), np.uint8)
    begins = np.ones((N_STATES, N_SYMBOLS), bool)
    alone = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHER, INNER_SPACE: IN_WHITE, INNER_WHITE: IN_WHITE}
    alone |= {LAST_SPACE: AFTER_SPACE, LAST_WHITE: START, SHORT: ONE_MORE, LONG: TWO_MORE, NEW_TEXT: START}
    for state in range(N_STATES):
        for symbol, after in alone.items():
            goes[state, symbol] = after
    # An open run takes in more of its kind, and a single space whatever follows it.
    for symbol, run in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHER), (SHORT, IN_OTHER), (LONG, IN_OTHER)):
        for state in (run, AFTER_SPACE):
            goes[state, symbol], begins[state, symbol] = run, False
    begins[IN_WHITE, [INNER_SPACE, INNER_WHITE]] = False
    # Inside a contraction the next letters belong to it.
    goes[TWO_MORE, LETTER], begins[TWO_MORE, LETTER] = ONE_MORE, False
    goes[ONE_MORE, LETTER], begins[ONE_MORE, LETTER] = START, False
    return goes, begins


GOES, BEGINS = _transitions()


def _entry_states(symbols: np.ndarray) -> np.ndarray:
    """The state each row of ``symbols`` (chunks of one text stream) is entered in."""
    maps = np.tile(np.arange(N_STATES, dtype=np.uint8), (len(symbols), 1))
    table = GOES.ravel()
    for column in symbols.T:
        maps = table[maps.astype(np.intp) * N_SYMBOLS + column[:, None]]
    # Prefix scan: after each step a map spans twice as many chunks.
    step = 1
    while step < len(maps):
        maps[step:] = np.take_along_axis(maps[step:], maps[:-step].astype(np.intp), axis=1)
        step *= 2
    return np.concatenate([[START], maps[:-1, START]]).astype(np.uint8)


def piece_starts(symbols: np.ndarray, chunk: int = 256) -> np.ndarray:
    """True where a piece begins; ``symbols`` starts with ``NEW_TEXT``."""
    rows = -(-len(symbols) // chunk)
    padded = np.full(rows * chunk, NEW_TEXT, np.uint8)
    padded[: len(symbols)] = symbols
    grid = np.ascontiguousarray(padded.reshape(rows, chunk).T)
    state = _entry_states(grid.T)
    starts = np.empty(grid.shape, bool)
    goes, begins = GOES.ravel(), BEGINS.ravel()
    for i, column in enumerate(grid):
        at = state.astype(np.intp) * N_SYMBOLS + column
        starts[i], state = begins[at], goes[at]
    return starts.T.ravel()[: len(symbols)] & (symbols != NEW_TEXT)


def character_classes(tokenizer) -> np.ndarray:
    """LETTER, NUMBER, OTHER or INNER_WHITE for every code point, as the tokenizer splits them.

    A character is of the kind of those it makes one piece with.  Planes without assigned
    characters are probed by their first one.
    """
    classes = np.full(0x110000, OTHER, np.uint8)
    points = [*range(0xD800), *range(0xE000, 0x34000), 0xE0001, 0xE0100, 0xF0000, 0x100000]
    for known, kind in (("a", LETTER), ("1", NUMBER), ("!", OTHER)):
        left = []
        for first in range(0, len(points), 20_000):
            part = points[first : first + 20_000]
            # " a" + character: one piece of three characters where they belong together.
            spans = tokenizer.pre_tokenizer.pre_tokenize_str("".join(f" {known}{chr(p)}" for p in part))
            pieces = {start: end for _, (start, end) in spans}
            for i, point in enumerate(part):
                if pieces.get(3 * i, 0) >= 3 * i + 3:
                    classes[point] = kind
                else:
                    left.append(point)
        points = left
    classes[points] = INNER_WHITE
    for first in (0xE0001, 0xE0100, 0xF0000, 0x100000):
        classes[first : first + 0x10000] = classes[first]
    return classes


class TokenCounter:
    """Counts tokens as ``Tokenizer.encode(text, add_special_tokens=False)`` would."""

    def __init__(self, tokenizer_json: str, classes: np.ndarray | None = None):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.classes = character_classes(self._tokenizer) if classes is None else classes
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._added = re.compile(f"({'|'.join(re.escape(s) for s in sorted(self._special, key=len, reverse=True))})")
        self._forget()

    def _symbols(self, codes: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all characters with NEW_TEXT before each text, and where the characters are."""
        last = np.zeros(len(codes), bool)
        last[text_starts[1:] - 1] = True
        last[-1] = True
        kinds = self.classes[codes]
        white = kinds == INNER_WHITE
        follows = np.append(~white[1:], False) & ~last
        symbols = kinds.copy()
        symbols[white & (codes == 32)] = INNER_SPACE
        symbols[white & follows] += LAST_WHITE - INNER_WHITE
        marks = np.flatnonzero(codes == ord("'"))
        ahead = np.append(codes, [0, 0])
        one, two = ahead[marks + 1], ahead[marks + 2]
        single = np.isin(one, [ord(c) for c in "stmd"])
        double = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | ((one == ord("l")) & (two == ord("l")))
        inside = ~last[marks]
        next_inside = ~np.append(last, True)[marks + 1]
        symbols[marks[single & inside]] = SHORT
        symbols[marks[double & inside & next_inside]] = LONG
        lengths = np.diff(text_starts, append=len(codes))
        places = np.arange(len(codes)) + np.repeat(np.arange(1, len(text_starts) + 1), lengths)
        out = np.full(len(codes) + len(text_starts), NEW_TEXT, np.uint8)
        out[places] = symbols
        return out, places

    def pieces(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Where each piece of the joined ``texts`` begins, in characters, and how many tokens it has.

        The string of an added token is a piece of one token; what is between such strings stands alone.
        """
        parts, added = [], []
        for text in texts:
            own = self._added.split(text) if any(s in text for s in self._special) else [text]
            for i, part in enumerate(own):
                if part:
                    parts.append(part)
                    added.append(i % 2 == 1)
        if not parts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        joined = "".join(parts)
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        part_starts = np.concatenate([[0], np.cumsum([len(p) for p in parts])])[:-1]
        symbols, places = self._symbols(codes, part_starts)
        starts = np.flatnonzero(piece_starts(symbols)[places])
        ends = np.append(starts[1:], len(codes))
        keys, at, inverse = np.unique(Fingerprints(codes).of(starts, ends), return_index=True, return_inverse=True)
        tokens = self._emitted(keys, at, joined, starts, ends)[inverse]
        if any(added):
            part = np.searchsorted(part_starts, starts, side="right") - 1
            whole = np.asarray(added)[part]
            tokens[whole] = 1
            kept = ~whole | (starts == part_starts[part])
            starts, tokens = starts[kept], tokens[kept]
        return starts, tokens

    def count(self, block: Block) -> np.ndarray:
        """Tokens of each text of the block."""
        texts = block.texts()
        starts, tokens = self.pieces(texts)
        owner = np.searchsorted(np.cumsum([len(t) for t in texts]), starts, side="right")
        return np.bincount(owner, tokens, len(texts)).astype(np.int64)

    def _forget(self) -> None:
        self._keys, self._counts = np.full(1, (1 << 64) - 1, np.uint64), np.zeros(1, np.int64)

    def _emitted(self, keys: np.ndarray, at: np.ndarray, joined: str, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """What the end of each piece emits; ``keys`` are sorted, ``at`` is where each occurs."""
        if len(self._keys) > 1_000_000:  # rare pieces of earlier blocks; they can be compiled again
            self._forget()
        places = np.searchsorted(self._keys[:-1], keys)
        new = np.flatnonzero(self._keys[places] != keys)
        emitted = self._counts[places]
        if len(new):
            first, last = starts[at[new]].tolist(), ends[at[new]].tolist()
            pieces = [joined[a:b] for a, b in zip(first, last, strict=True)]
            encodings = self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
            emitted[new] = [len(e) for e in encodings]
            self._keys = np.insert(self._keys, places[new], keys[new])
            self._counts = np.insert(self._counts, places[new], emitted[new])
        return emitted


@lru_cache(maxsize=2)
def _worker_counter(tokenizer_json: str, classes: bytes) -> TokenCounter:
    return TokenCounter(tokenizer_json, np.frombuffer(classes, np.uint8))


def shared_counter(spark: SparkSession, tokenizer_path: str) -> Callable[[], TokenCounter]:
    """A function that gives tasks the counter of a tokenizer file.

    The file has to be on the machine that plans the query only.  Its contents (a few
    megabytes, whatever the corpus) are sent to the tasks.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        source = file.read()
    model = spark.sparkContext.broadcast((source, TokenCounter(source).classes.tobytes()))

    def counter() -> TokenCounter:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        return _worker_counter(*model.value)

    return counter


def count_tokens(docs: DataFrame, tokenizer_path: str, text_col: str = "text", max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row; a null text is an empty one, with no tokens.

    ``tokenizer_path`` is a byte-level BPE file.
    """
    shared = shared_counter(docs.sparkSession, tokenizer_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = shared()
        for block in text_blocks(batches):
            tokens = counter.count(block)
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), pa.array(np.diff(block.offsets)), pa.array(tokens), pa.array(tokens > max_tokens)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    rows = docs.selectExpr("cast(doc_id as bigint) doc_id", f"`{text_col}` as text")
    return rows.mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean")


def tokenizer_file(folder: str | None = None) -> str:
    """The path of the tokenizer in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document; the tokenizer's folder defaults to ``TOKENIZER_DIR``."""
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_file(tokenizer_dir))
