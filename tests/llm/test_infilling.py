"""Fill-in-the-middle texts: a plain version by string slices, and the exact way back."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from implicit_recs.llm.infilling import Infilling, fill_in_middle, restored, rotate

SCHEMA = "doc_id bigint, text string, output string, form int"
# Made-up texts, odd ones among them.
TEXTS = [None, "", "\n", "one line", "a\nb\nc\nd", "é\n\n日本\r\nx", "holds <M> already\nx", "\n\n\n", "tail\n" * 5000, "x" * 100_000, "<P", "𝄞 \n" * 9]


def by_slices(doc_id, text):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digits = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, _, h4 = (int(digits[k : k + 8], 16) for k in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    a, b = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h4 % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_equal_slices_and_restore_the_text(spark):
    rows = [(k * len(TEXTS) + i, text, "clash", 1) for k in range(12) for i, text in enumerate(TEXTS)]
    rows += [(3, "a repeated id\nwith another text", None, None), (None, "no\nid", None, None), (None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = restored(fill_in_middle(docs)).collect()
    key = lambda row: tuple((v is None, str(v)) for v in row)
    want = [(i, *by_slices(i, text or ""), text or "") for i, text, _, _ in rows]
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_rates_and_an_empty_table(spark):
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.lit("a\nb\nc\n").alias("text"))
    forms = lambda **how: {r.form for r in fill_in_middle(docs, Infilling(**how)).select("form").collect()}
    assert forms(rate=0) == {"plain"}
    assert forms(spm_rate=0) == {"psm"}
    assert forms(rate=50, spm_rate=100) == {"plain", "spm"}
    assert restored(fill_in_middle(docs.limit(0))).collect() == []


def test_rotation_exchanges_blocks_of_any_size():
    for pivot in range(2, 9):
        data = bytearray(b"ab" + bytes(range(6)) + b"cd")
        rotate(data, 2, pivot, 8)
        assert data == b"ab" + bytes(range(pivot - 2, 6)) + bytes(range(pivot - 2)) + b"cd"
