"""Text operators against brute-force versions, on small texts with odd rows made up for the test."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from implicit_recs.llm import chunks, language_model, mixing, near_duplicates, packing, quality, suffixes, tokens, toxicity
from implicit_recs.llm.blocks import WORD_PATTERN

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, words string, spans int"
WORD = re.compile(WORD_PATTERN)


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def made_up_texts():
    """Prose from a small vocabulary with copies, near copies, a shared passage and odd rows."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéßo", k=rng.randint(1, 8))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage = prose(70)
    texts = [None, "", " \n\t", "one", "One two three", "a\x0bb", "x" * 5000, "same same same same same same " * 40]
    texts += [f"{prose(rng.randint(5, 200))}\n{passage}\n{prose(rng.randint(5, 200))}" for _ in range(6)]
    for _ in range(8):
        words = prose(150).split(" ")
        for _ in range(4):
            changed = list(words)
            for at in rng.sample(range(150), rng.randint(0, 4)):
                changed[at] = "new"
            texts.append(" ".join(changed))
    texts += [prose(3000), texts[-1], texts[-1].upper()]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The last two columns bear names that operators use inside.
    rows = [(i, t, None, f"s{i % 4}" if i % 5 else None, None, "kept", 1) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measurements(docs, nothing, texts):
    got = {r.doc_id: r.ledger for r in quality.rule_ledger(docs).collect()}
    for i, text in texts:
        words = WORD.findall(text or "")
        grams = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        seen = collections.Counter(grams)
        repeated = {k + j for k, g in enumerate(grams) if seen[g] > 1 for j in range(5)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert bool(got[i].failed & 1) == (len(words) < 10)
    assert quality.accepted(docs).columns == docs.columns
    assert quality.accepted(nothing).count() == 0


def test_ablation_counts_what_a_rule_alone_rejects(docs):
    ledger = quality.rule_ledger(docs)
    failed = [r.ledger.failed for r in ledger.collect()]
    for row in quality.ablation(ledger, "v1").collect():
        bit, mask = quality.mask_of([row.rule]), quality.mask_of(quality.POLICIES["v1"])
        assert row.failed == sum(bool(f & bit) for f in failed)
        assert row.failed_alone == sum(f & mask == bit for f in failed)


def test_repeated_strings_are_removed_exactly(docs, nothing, texts):
    seen, want = set(), {}
    for i, text in texts:
        data = (text or "").encode()
        covered = [False] * len(data)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                covered[k : k + 100] = [True] * 100
            seen.add(data[k : k + 100])
        kept = bytes(b for b, c in zip(data, covered, strict=True) if not c)
        n_spans = sum(c and not before for before, c in zip([False, *covered], covered))
        want[i] = (len(data), sum(covered), n_spans, hashlib.sha256(kept).hexdigest())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in suffixes.without_repeated_strings(docs).collect()}
    assert got == want
    assert suffixes.without_repeated_strings(nothing).count() == 0


def test_shared_passages_stay_in_one_document(docs, nothing, texts):
    cleaned = chunks.without_repeats(docs)
    assert cleaned.columns == [*docs.columns, "removed"]
    got = {r.doc_id: r for r in cleaned.collect()}
    passage = texts[8][1].split("\n")[1]
    assert passage in got[8].text
    for i in range(9, 14):
        left = set(WORD.findall(got[i].text))
        assert passage[100:-100] not in got[i].text and left
        before, after = texts[i][1].encode(), got[i].text.encode()
        assert len(before) - len(after) == sum(r.end - r.start for r in got[i].removed)
    assert got[0].text is None and got[3].text == "one"
    assert chunks.without_repeats(nothing).count() == 0


def test_short_passages_go_to_their_last_byte(spark):
    """Made-up prose; each pair of texts shares a passage of 51 words."""
    rng = random.Random(9)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghé", k=rng.randint(3, 8))) for _ in range(n))
    rows, passages = [], {}
    for i in range(0, 100, 2):
        passages[i + 1] = passage = prose(51)
        rows += [(j, f"{prose(rng.randint(20, 90))} {passage} {prose(rng.randint(20, 90))}") for j in (i, i + 1)]
    texts = dict(rows)
    for partitions in (1, 5):
        got = {r.doc_id: r for r in chunks.without_repeats(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(partitions)).collect()}
        assert all(got[i].text == texts[i] for i in range(0, 100, 2))
        whole = 0
        for i, passage in passages.items():
            start = len(texts[i][: texts[i].index(passage)].encode())
            whole += any(x.start <= start and x.end >= start + len(passage.encode()) for x in got[i].removed)
        assert whole >= 48  # a passage without a chunk of its own is not found


def test_rows_delivered_twice_keep_their_text(spark):
    """Made-up texts: a row that comes twice, a copy of it, and another text under the same doc_id."""
    rng = random.Random(7)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    first, other = prose(120), prose(60)
    rows = [(1, first), (1, first), (1, other), (2, first)]
    for partitions in (1, 4):
        frame = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(partitions)
        cleaned = sorted((r.doc_id, r.text) for r in chunks.without_repeats(frame).collect())
        assert cleaned == sorted([*rows[:3], (2, "")])
        removed = sorted((r.doc_id, r.n_bytes, r.n_removed) for r in suffixes.without_repeated_strings(frame).collect())
        assert removed == sorted([*((i, len(t), 0) for i, t in rows[:3]), (2, len(first), len(first))])


def test_near_copies_match_pairwise_comparison(docs, nothing, texts):
    sets = {}
    for i, text in texts:
        words = WORD.findall(lower(text or ""))
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(len(words) - 3, 1))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_duplicates.without_near_duplicates(nothing).count() == 0


def test_unigram_scores_and_held_out_likelihood(docs, nothing, texts):
    split = docs.withColumn("held_out", F.col("doc_id") % 3 == 0)
    got = {r.doc_id: r for r in language_model.score_texts(split).collect()}
    words = {i: [*WORD.findall(lower(t or "")), None] for i, t in texts}
    counts = collections.Counter(w for i, own in words.items() if i % 3 for w in own)
    total = sum(counts.values())
    for i, own in words.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert got[i].base_score == pytest.approx(base) and got[i].train_tokens == total
        assert (got[i].n_tokens, got[i].n_known) == (len(own), sum(counts[w] > 0 for w in own))
        assert got[i].score < 0
    assert language_model.score_texts(nothing.withColumn("held_out", F.lit(False))).count() == 0


def test_word_order_counts(spark):
    """Made-up texts in which two words say what the third is; held out are some as they are and with their words shuffled."""
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(12)]

    def text():
        at = [rng.randrange(12), rng.randrange(12)]
        while len(at) < 80:
            at.append((at[-1] + 5 * at[-2] + rng.randrange(2)) % 12)
        return [vocabulary[i] for i in at]

    rows = [(i, " ".join(text()), False) for i in range(300)]
    for i in range(300, 340, 2):
        words = text()
        rows += [(i, " ".join(words), True), (i + 1, " ".join(rng.sample(words, len(words))), True)]
    got = {r.doc_id: r for r in language_model.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string, held_out boolean").repartition(3)).collect()}
    for i in range(300, 340, 2):
        # Two even choices for each word cost 0.3; twelve would cost 1.1.
        assert got[i].score / got[i].n_tokens > -0.45
        assert got[i + 1].score / got[i + 1].n_tokens < -0.9


def test_scoring_leaves_texts_where_they_are_stored(docs, spark, capsys, monkeypatch):
    split = docs.withColumn("held_out", F.col("doc_id") % 3 == 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        scored = language_model.score_texts(split)
        scored.explain()
        expected = sorted(scored.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Only the answers to contexts are dealt anew.
    assert capsys.readouterr().out.count("Exchange") == 1
    monkeypatch.setattr(language_model, "TURNS", (3, 1, 2, 1))
    assert sorted(language_model.score_texts(split).collect()) == expected


@pytest.fixture(scope="module")
def tokenizer_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    return tokens.tokenizer_file()


def test_token_counts_equal_the_tokenizer(docs, spark, tokenizer_path):
    tokenizer = pytest.importorskip("tokenizers")
    rng = random.Random(1)
    parts = ["'", "'s", "'re", "'ll", "'l", "t", "r", "e", "É", "1", "²", " ", "  ", "\n", "\t", "\x85", "!", "<|endoftext|>", "漢", "😀"]
    odd = [(k, "".join(rng.choices(parts, k=rng.randint(0, 12)))) for k in range(3000)]
    rows = docs.select("doc_id", "text").collect() + odd
    encode = tokenizer.Tokenizer.from_file(tokenizer_path).encode
    frame = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "doc_id bigint, text string")
    got = {r.doc_id: r.n_tokens for r in tokens.count_tokens(frame, tokenizer_path).collect()}
    assert got == {i: len(encode(t or "", add_special_tokens=False)) for i, (_, t) in enumerate(rows)}


def test_mix_reaches_its_targets(docs, nothing, texts):
    per_document, picks = mixing.mix_sources(docs, block_words=16)
    rows = per_document.join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(rows) == len(texts)
    by_source = collections.defaultdict(list)
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        by_source[r.source].append(r)
    sizes = {s: sum(r.size for r in own) for s, own in by_source.items()}
    for source, own in by_source.items():
        assert own[0].source_size == sizes[source] and own[0].target <= 2 * sizes[source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.05)
    assert sum(own[0].target for own in by_source.values()) == pytest.approx(1.5 * sum(sizes.values()))
    mixed = mixing.mixed_documents(docs, block_words=16)
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r.text)) for r in mixed.collect()) == picks.agg(F.sum("n_words")).collect()[0][0]
    assert mixing.mixed_documents(nothing).count() == 0


def test_rows_delivered_twice_are_mixed_once(spark):
    """Made-up rows: one that comes three times, another text under the same doc_id, and rows without one."""
    text = lambda name, n: " ".join(f"{name}{k}" for k in range(n))
    rows = [(1, "a", text("x", 40))] * 3 + [(1, "a", text("y", 30)), (None, "b", text("z", 50)), (None, "b", text("w", 20)), (2, "a", text("v", 90))]
    frame = spark.createDataFrame(rows, "doc_id bigint, source string, text string").repartition(3)
    got = mixing.mix_sources(frame, block_words=8)[0].collect()
    assert sorted((r.size, r.n_rows) for r in got) == [(20, 1), (30, 1), (40, 3), (50, 1), (90, 1)]
    assert all(r.taken <= 2 * r.size for r in got) and {r.source_size for r in got} == {160, 70}
    mixed = [WORD.findall(r.text) for r in mixing.mixed_documents(frame, block_words=8).collect()]
    assert all(len(set(words)) == len(words) and len({w[0] for w in words}) == 1 for words in mixed)
    for name, r in (("x", 40), ("y", 30), ("z", 50), ("w", 20), ("v", 90)):
        assert sum(len(words) for words in mixed if words[0][0] == name) == next(g.taken for g in got if g.size == r)


def test_packing_holds_every_word_once(docs, nothing, texts):
    packed = packing.pack_documents(docs, lengths=(64, 256, 512), portion_bytes=5000).collect()
    found = collections.defaultdict(list)
    for row in packed:
        assert row.n_tokens <= row.length and all(row.n_tokens > c for c in (64, 256, 512) if c < row.length)
        for piece in row.pieces:
            found[piece.doc_id] += [(piece.first_token + k, w) for k, w in enumerate(WORD.findall(piece.text))]
    for i, text in texts:
        assert [w for _, w in sorted(found[i])] == WORD.findall(text or "")
    assert packing.pack_documents(nothing).count() == 0


def test_packing_in_tokens_restores_every_text(spark, docs, tokenizer_path):
    tokenizer = pytest.importorskip("tokenizers")
    encode = tokenizer.Tokenizer.from_file(tokenizer_path).encode
    rng = random.Random(8)
    parts = ["a", "I'll", " ", "  ", "\n\n", "\t", "!!", "é漢😀", "<|endoftext|>", "word", " word"]
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    rows += [(1000 + k, "".join(rng.choices(parts, k=rng.randint(0, 300)))) for k in range(200)]
    rows += [(2000, "漢" * 400), (2001, "a" + " \n" * 300 + "b"), (2002, "!?" * 500)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    found = collections.defaultdict(list)
    for row in packing.pack_documents(frame, tokenizer_path, lengths=(32, 64)).collect():
        assert sum(p.n_tokens for p in row.pieces) == row.n_tokens <= row.length
        for piece in row.pieces:
            assert len(encode(piece.text, add_special_tokens=False)) == piece.n_tokens
            found[piece.doc_id].append((piece.first_token, piece.text))
    assert {i: "".join(t for _, t in sorted(found[i])) for i, _ in rows} == {i: t or "" for i, t in rows}


def test_packing_weighs_lengths_against_each_other():
    assert {length for length, _ in packing.best_fit([1400] * 90, (1536, 4096))} == {1536}
    assert {length for length, _ in packing.best_fit([1300] * 90, (1536, 4096))} == {4096}


def least_cost(sizes, lengths, cost):
    """The least total cost over all ways to put ``sizes`` into sequences."""
    if not sizes:
        return 0
    best = math.inf
    for others in range(1 << (len(sizes) - 1)):
        own = [sizes[0], *(s for k, s in enumerate(sizes[1:]) if others >> k & 1)]
        if sum(own) <= max(lengths):
            rest = [s for k, s in enumerate(sizes[1:]) if not others >> k & 1]
            best = min(best, min(c for c in lengths if c >= sum(own)) + cost + least_cost(rest, lengths, cost))
    return best


def test_packing_is_close_to_the_least_cost():
    rng = random.Random(4)
    packed = least = 0
    for _ in range(100):
        sizes = [rng.randint(1, 100) for _ in range(rng.randint(1, 7))]
        sequences = packing.best_fit(sizes, (30, 60, 100), 2)
        assert sorted(i for _, own in sequences for i in own) == list(range(len(sizes)))
        packed += sum(length + 2 for length, _ in sequences)
        least += least_cost(sizes, (30, 60, 100), 2)
    assert packed <= 1.05 * least


def test_toxicity_on_unseen_texts(spark, nothing):
    """Made-up insults mark the toxic texts; half of the texts are not learnt from."""
    rng = random.Random(2)
    plain = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(200)]
    rows = [(i, " ".join(rng.choices(plain, k=60) + ["grumblo", "snarkit"][: i % 2 * 2]), i % 2) for i in range(800)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit_toxicity(frame.filter("doc_id < 400"))
    scored = toxicity.score_toxicity(frame.filter("doc_id >= 400"), model).collect()
    assert sum(r.predicted == r.doc_id % 2 for r in scored) >= 0.95 * len(scored)
    empty = toxicity.fit_toxicity(nothing.selectExpr("doc_id", "text", "1 as toxic"))
    assert {r.score for r in toxicity.score_toxicity(frame.limit(3), empty).collect()} == {0.5}


def test_toxicity_hears_the_order_of_words(spark):
    """Made-up texts of both classes hold the same words; only two of them change places."""
    rng = random.Random(4)
    plain = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(1000)]
    phrases = ("lost get", "get lost")
    rows = [(i, " ".join([*rng.choices(plain, k=30), phrases[i % 2], *rng.choices(plain, k=30)]), i % 2) for i in range(1000)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit_toxicity(frame.filter("doc_id < 600"))
    scored = toxicity.score_toxicity(frame.filter("doc_id >= 600"), model).collect()
    assert sum(r.predicted == r.doc_id % 2 for r in scored) >= 0.95 * len(scored)


def test_toxicity_models_are_distributions():
    counts = np.array([[3.0, 0], [1, 2], [0, 5], [4, 4]])
    lower = np.array([[0.4, 0.1], [0.3, 0.2], [0.2, 0.3], [0.1, 0.4]])
    assert toxicity._smoothed(counts, lower).sum(axis=0) == pytest.approx([1, 1])
    unseen = toxicity._smoothed(counts * [1, 0], lower)
    assert unseen[:, 1] == pytest.approx(lower[:, 1])


def test_toxicity_keeps_the_share_of_toxic_texts(spark):
    """Made-up labels that the words say nothing about: a score can only be the share of toxic texts."""
    rng = random.Random(3)
    plain = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(50)]
    rows = [(i, " ".join(rng.choices(plain, k=40)), int(i % 10 == 0)) for i in range(4000)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit_toxicity(frame.filter("doc_id < 3000"), max_documents=300)
    scored = toxicity.score_toxicity(frame.filter("doc_id >= 3000"), model)
    assert scored.agg(F.avg("score")).collect()[0][0] == pytest.approx(0.1, abs=0.05)


def test_packing_cuts_texts_in_small_blocks(tokenizer_path):
    pytest.importorskip("tokenizers")
    with open(tokenizer_path, encoding="utf-8") as file:
        counter = tokens.TokenCounter(file.read())
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(400)), "text": [f"{i} one more line of text " * 400 for i in range(400)]})
    list(packing._pieces([batch.slice(0, 1)], 4096, counter))
    tracemalloc.start()
    found = sum(sum(piece[2] for piece in block) for block in packing._pieces([batch], 4096, counter))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == counter.pieces(batch.column("text").to_pylist())[1].sum()
    assert peak < 150 << 20
