"""Toxicity scores from two class-conditional Kneser-Ney word models.

One model is learnt from toxic texts, one from ordinary ones.  Each predicts a word from
the one before it.  A pair's count is discounted, and the mass freed that way goes to all
pairs that either class knows, by the word's own share in the class.  A word's freed mass
goes to its stem (its first bytes), whose counts come from all words that share it; how
words divide a stem, and stems the rest, is counted over both classes.  Rare and unseen
expressions therefore say something only as far as their relatives do.

A text's evidence is the difference of its two log-likelihoods per word, together with
the part that its most telling words have in it, so that a few insults in a long text
still count.  A logistic curve fitted on texts the models have not seen turns it into a
probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from implicit_recs.llm.blocks import Block, Fingerprints, lower_ascii, mix, text_blocks, word_spans
from implicit_recs.plans.checkpoints import written

# The classifier learns from at most this many labelled documents of each class.
MAX_DOCUMENTS = 8_000
STEM_BYTES = 5
DISCOUNT = 0.75
# Words in fewer training documents are known by their stem only, pairs by their second word.
MIN_DOCUMENTS = 3
TELLING = 2.0
THRESHOLD = 0.3


def _words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and of their stems, in lower case without closing punctuation; first word of each text."""
    data = lower_ascii(block.data)
    starts, ends, first = word_spans(data, block.offsets)
    for _ in range(3):
        ends = ends - (np.isin(data[ends - 1], np.frombuffer(b".,;:!?", np.uint8)) & (ends - starts > 1))
    prints = Fingerprints(data)
    return prints.of(starts, ends), prints.of(starts, np.minimum(ends, starts + STEM_BYTES)), first


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        words, stems, first = _words(block)
        toxic = block.column("toxic")
        for i in range(len(block)):
            own, at = np.unique(words[first[i] : first[i + 1]], return_index=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(own.view(np.int64)), pa.array(stems[first[i] : first[i + 1]][at].view(np.int64)), pa.array(np.full(len(own), toxic[i], np.int32))],
                ["word", "stem", "toxic"],
            )


def _preceding(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The word before each word; zero at the start of a text."""
    before = np.roll(words, 1)
    before[first[:-1][np.diff(first) > 0]] = 0
    return before


def _pairs(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of words together with the one before."""
    return mix(mix(before + np.uint64(1)) + words)


def _distinct_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        words, _, first = _words(block)
        before, text = _preceding(words, first), np.repeat(np.arange(len(block)), np.diff(first))
        _, at = np.unique(_pairs(before, words) + mix(text.astype(np.uint64)), return_index=True)
        columns = (before[at].view(np.int64), words[at].view(np.int64), block.column("toxic")[text[at]].astype(np.int32))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["before", "word", "toxic"])


def _smoothed(counts: np.ndarray, lower: np.ndarray, totals: np.ndarray | None = None, kinds: np.ndarray | None = None) -> np.ndarray:
    """Discounted shares of each class (column), interpolated with ``lower``.

    ``totals`` and ``kinds`` say how often each row's context occurs in each class, and with
    how many different words; without them all rows have the same context.  If each class's ``lower``
    sums to one, so do its shares.
    """
    if totals is None:
        totals, kinds = counts.sum(axis=0, keepdims=True), (counts > 0).sum(axis=0, keepdims=True)
    shares = (np.maximum(counts - DISCOUNT, 0) + DISCOUNT * kinds * lower) / np.maximum(totals, 1)
    return np.where(totals > 0, shares, lower)


@dataclass
class ToxicityModel:
    """Log-likelihood ratios of known pairs, words and stems, sorted by hash, and the logistic curve."""

    pairs: np.ndarray
    pair_ratios: np.ndarray
    words: np.ndarray
    word_ratios: np.ndarray
    stems: np.ndarray
    stem_ratios: np.ndarray
    curve: np.ndarray

    def evidence(self, block: Block) -> np.ndarray:
        """A row of features for each text: one, its ratio per word, and what its telling words add."""
        words, stems, first = _words(block)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        ratios = self.word_ratios[at]
        unknown = np.flatnonzero(self.words[at] != words)
        at = np.minimum(np.searchsorted(self.stems, stems[unknown]), len(self.stems) - 1)
        ratios[unknown] = np.where(self.stems[at] == stems[unknown], self.stem_ratios[at], 0)
        pairs = _pairs(_preceding(words, first), words)
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        ratios = np.where(self.pairs[at] == pairs, self.pair_ratios[at], ratios)
        sums = lambda x: np.diff(np.concatenate([[0.0], np.cumsum(x)])[first])
        n = np.maximum(np.diff(first), 1)
        telling = sums(np.where(ratios > TELLING, ratios, 0))
        return np.column_stack([np.ones(len(n)), sums(ratios) / n, np.log1p(telling), np.sqrt(telling / n)])

    def score(self, block: Block) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.evidence(block) @ self.curve, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression with a slight pull towards zero, by Newton's method."""
    weights = np.zeros(x.shape[1])
    pull = np.diag([1e-3] + [1e-1] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull, x.T @ (y - p) - pull @ weights)
        weights = weights + np.clip(step, -5, 5)
    return weights


def _common_pairs(sample: DataFrame) -> DataFrame:
    """Pairs of words in ``MIN_DOCUMENTS`` texts or more, with how often and how variedly their first word is followed."""
    classes = ("ordinary", "toxic")
    counts = (
        sample.mapInArrow(_distinct_pairs, "before bigint, word bigint, toxic int")
        .groupBy("before", "word")
        .agg(F.sum(1 - F.col("toxic")).alias("ordinary"), F.sum("toxic").alias("toxic"))
    )
    contexts = counts.groupBy("before").agg(
        *[F.sum(c).alias(f"{c}_total") for c in classes], *[F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in classes]
    )
    return counts.filter(F.col("ordinary") + F.col("toxic") >= MIN_DOCUMENTS).join(contexts, "before")


def fit_toxicity(labelled: DataFrame, max_documents: int = MAX_DOCUMENTS) -> ToxicityModel:
    """Learn from ``labelled (doc_id, text, toxic)``, at most ``max_documents`` of each class, chosen by hash.

    A quarter of them is kept from the word counts to fit the curve on.  The sample may hold
    another share of toxic texts than ``labelled``, so the curve is moved to the share there:
    a score is the chance among texts like the labelled ones, however many there are.  What
    is gathered here is bounded by the sample, not by the corpus.  Without labels every score is 0.5.
    """
    known = labelled.filter("toxic IN (0, 1)").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    order = F.xxhash64("doc_id", F.lit(3))
    # The ids are chosen alone, at most twice ``max_documents``; only their texts are read after that.
    part = lambda toxic: known.filter(F.col("toxic") == toxic).select("doc_id").orderBy(order, "doc_id").limit(max_documents)
    chosen = F.broadcast(part(1).union(part(0)))
    sample = written(known.join(chosen, "doc_id", "left_semi").withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit(4)), F.lit(4))), "toxicity-sample")

    counts = (
        sample.filter("fold != 0")
        .mapInArrow(_distinct_words, "word bigint, stem bigint, toxic int")
        .groupBy("word", "stem")
        .agg(F.sum(1 - F.col("toxic")).alias("ordinary"), F.sum("toxic").alias("toxic"))
    )
    by_stem = counts.groupBy("stem").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"), F.count("*").alias("n_words"))
    stems = by_stem.toPandas()
    common = counts.filter(F.col("ordinary") + F.col("toxic") >= MIN_DOCUMENTS).toPandas()
    if stems.empty:
        none = np.zeros(1)
        return ToxicityModel(*[none.astype(np.uint64), none] * 3, np.zeros(4))

    shared = (stems["n_words"] / stems["n_words"].sum()).to_numpy()[:, None]
    stem_shares = _smoothed(stems[["ordinary", "toxic"]].to_numpy(np.float64), shared)
    stems["ratio"] = np.log(stem_shares[:, 1] / stem_shares[:, 0])
    at = stems.reset_index().set_index("stem")["index"].reindex(common["stem"]).to_numpy()
    lower = stem_shares[at] / stems["n_words"].to_numpy()[at][:, None]
    word_shares = _smoothed(common[["ordinary", "toxic"]].to_numpy(np.float64), lower)
    common["ratio"] = np.log(word_shares[:, 1] / word_shares[:, 0])

    pairs = _common_pairs(sample.filter("fold != 0")).toPandas()
    at = common.reset_index().set_index("word")["index"].reindex(pairs["word"]).to_numpy(np.int64)
    per_class = lambda name: pairs[[f"ordinary{name}", f"toxic{name}"]].to_numpy(np.float64)
    counts, totals, kinds = (per_class(name) for name in ("", "_total", "_kinds"))
    # In how many classes a pair occurs, tilted to the words that each class prefers.
    # With the class's words alone, a pair met three times by chance would look like strong evidence.
    both = (counts > 0).sum(axis=1, keepdims=True) / kinds.sum(axis=1, keepdims=True)
    usual = (totals * word_shares[at]).sum(axis=1, keepdims=True) / totals.sum(axis=1, keepdims=True)
    pair_shares = _smoothed(counts, both * word_shares[at] / usual, totals, kinds)
    pairs["ratio"] = np.log(pair_shares[:, 1] / pair_shares[:, 0])
    pairs["pair"] = _pairs(*(pairs[c].to_numpy(np.int64).view(np.uint64) for c in ("before", "word"))).view(np.int64)

    def table(frame, key: str) -> tuple[np.ndarray, np.ndarray]:
        keys = frame[key].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(keys)
        return (keys[order], frame["ratio"].to_numpy()[order]) if len(keys) else (np.zeros(1, np.uint64), np.zeros(1))

    model = ToxicityModel(*table(pairs, "pair"), *table(common, "word"), *table(stems, "stem"), np.zeros(4))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            rows = [pa.array(list(model.evidence(block)), pa.list_(pa.float64())), block.rows.column("toxic")]
            yield pa.RecordBatch.from_arrays(rows, ["x", "toxic"])

    held = sample.filter("fold = 0").mapInArrow(features, "x array<double>, toxic int").toPandas()
    if len(held):
        model.curve = _logistic(np.array(held["x"].tolist()), held["toxic"].to_numpy(np.float64))
        labels = dict(known.groupBy("toxic").count().collect())
        if len(labels) == 2:
            drawn = {toxic: min(n, max_documents) for toxic, n in labels.items()}
            model.curve[0] += np.log(labels[1] / labels[0]) - np.log(drawn[1] / drawn[0])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs``; null and empty texts get the score of no evidence."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            scores = shared.value.score(block)
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))], ["doc_id", "score", "predicted"]
            )

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(score, "doc_id bigint, score double, predicted int")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of three quarters of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic").filter(~held_out)
    model = fit_toxicity(docs.join(labels, "doc_id"))
    return score_toxicity(docs, model).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")
