"""The whole corpus pipeline on made-up documents with odd rows."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, ledger string, removed int, document string, _row int"


def made_up_rows():
    rng = random.Random(12)
    vocabulary = ["".join(rng.choices("abcdefghé", k=rng.randint(2, 8))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    texts = [None, "", "two words", *(prose(rng.randint(40, 300)) for _ in range(40))]
    texts += [texts[5], texts[6] + " end", prose(9000), f"{prose(50)} {texts[7]} {prose(400)}"]
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or ""), "own", i, "kept", 1) for i, t in enumerate(texts)]
    return [*rows, rows[10], rows[10], (None, prose(60), None, "s1", 1, "own", None, None, None)]


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, str(tmp_path))
        assert result.schema.names == docs.schema.names
        docs = spark.createDataFrame(result.collect(), SCHEMA)
        assert {(r.ledger, r.removed) for r in docs.collect()} <= {("own", r[0]) for r in rows}
        ids.append([r.doc_id for r in docs.collect()])
    good, single, cut, mixed = ids
    assert not {0, 1, 2} & set(good) and set(range(3, 47)) <= set(good)
    assert set(good) - set(single) == {43, 44}
    assert sorted(map(str, cut)) == sorted(map(str, single))
    assert mixed.count(10) <= 2
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert packed and all(r.n_tokens <= r.length for r in packed)


def test_no_documents_give_no_sequences(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
