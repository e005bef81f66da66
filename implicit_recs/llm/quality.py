"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document and stored as one bit, beside the
measurements it was decided on.  A policy is a named set of rules: applying one,
comparing two or asking what a single rule costs are bitwise operations on the
ledger, without reading a text again.  Only built-in column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from implicit_recs.llm.blocks import WORD_PATTERN

WINDOW = 5

# Rule -> condition that a document fails; the position in this list is the rule's
# bit.  New rules go to the end, so that stored ledgers keep their meaning.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_lines >= 4 AND 2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}

# Policies are never edited, only followed by a new version.
POLICIES: dict[str, tuple[str, ...]] = {
    "v1": ("few_words", "repeated_words"),
    "v2": ("few_words", "repeated_words", "symbols", "repeated_lines", "word_length"),
}
CURRENT_POLICY = "v2"


def mask_of(rules: tuple[str, ...] | list[str]) -> int:
    """The bits of the named rules."""
    bits = {name: 1 << i for i, name in enumerate(RULES)}
    return sum(bits[name] for name in set(rules))


def _repeated_words(order: Column) -> Column:
    """Words covered by windows that occur more than once; ``order`` holds (hash, position) sorted."""
    twin = lambda x, j: F.coalesce(F.get(order, j)["gram"] == x["gram"], F.lit(False))
    starts = F.array_sort(
        F.transform(F.filter(order, lambda x, j: twin(x, j - 1) | twin(x, j + 1)), lambda x: x["at"])
    )
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("n")),
        lambda acc, at: F.struct(
            (at + WINDOW).alias("end"),
            (acc["n"] + at + WINDOW - F.greatest(acc["end"], at)).alias("n"),
        ),
        lambda acc: acc["n"],
    )
    return F.coalesce(covered, F.lit(0).cast("bigint"))


def rule_ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``ledger``: measurements of the text and ``failed``, the bits of the rules it fails.

    A null text is an empty one: it has no words and fails ``few_words``.  All other
    columns are carried; a column that is already called ``ledger`` is replaced.
    """
    carried = [c for c in docs.columns if c != "ledger"]
    row = F.struct(*[F.col(f"`{c}`") for c in carried]).alias("row")
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    split = docs.select(
        row,
        text.alias("text"),
        F.regexp_extract_all(text, F.lit(f"({WORD_PATTERN})"), F.lit(1)).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias("lines"),
    )
    words = F.col("words")
    windows = F.slice(words, F.lit(1), F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))
    hashed = split.withColumn(
        "grams",
        F.transform(windows, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, WINDOW)])),
    )
    # Most texts repeat no window; only the others are sorted.
    sorted_grams = F.array_sort(F.transform("grams", lambda g, i: F.struct(g.alias("gram"), i.alias("at"))))
    ordered = hashed.withColumn(
        "order", F.when(F.size(F.array_distinct("grams")) < F.size("grams"), sorted_grams)
    )
    measured = ordered.select(
        "row",
        F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        _repeated_words(F.col("order")).alias("n_repeat_words"),
    )
    failed = sum(
        (F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, condition in enumerate(RULES.values())),
        F.lit(0),
    ).cast("bigint")
    measures = [c for c in measured.columns if c != "row"]
    return measured.select("row.*", F.struct(*measures, failed.alias("failed")).alias("ledger"))


def passes(failed: Column, policy: str = CURRENT_POLICY) -> Column:
    """True when none of the policy's rules failed."""
    return failed.bitwiseAND(F.lit(mask_of(POLICIES[policy]))) == 0


def ablation(ledger: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that it alone rejects.

    The ledger is first counted by its bits, so what follows has a row per combination of failures.
    """
    bits = ledger.groupBy(F.col("ledger.failed").bitwiseAND(F.lit(mask_of(POLICIES[policy]))).alias("bits")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask_of([r])).alias("bit")) for r in POLICIES[policy]]))
    return (
        bits.select("bits", "count", rules.alias("r"))
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("failed_alone"),
        )
        .orderBy("rule")
    )


def accepted(docs: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """The documents that pass a policy, with their columns unchanged.

    Rows are dropped by a generator: Spark would push a filter below the ledger and
    repeat all of its measurements in the condition.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
    return rule_ledger(docs.select(row, "text")).select(F.inline(F.when(passes(F.col("ledger.failed"), policy), F.array("document"))))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its measurements, its failure bits and the verdicts of the base and current policy."""
    ledger = rule_ledger(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    failed = F.col("ledger.failed")
    return ledger.select(
        "doc_id",
        *[f"ledger.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        (~passes(failed, "v1")).alias("base_failed"),
        passes(failed).alias("kept"),
        failed.alias("failed_rules"),
    )
