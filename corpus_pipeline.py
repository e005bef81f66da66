"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns documents with
the same columns; the last one returns sequences.  ``run`` writes every stage's result
to the shared folder, so a stage never repeats the work of an earlier one.  The tokenizer that
sequence lengths are counted with is in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from implicit_recs.llm.chunks import without_repeats
from implicit_recs.llm.mixing import mixed_documents
from implicit_recs.llm.near_duplicates import without_near_duplicates
from implicit_recs.llm.packing import pack_documents
from implicit_recs.llm.quality import accepted
from implicit_recs.llm.tokens import tokenizer_file
from implicit_recs.plans.checkpoints import written


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that fail a quality rule of the current policy."""
    return accepted(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(docs, words=5)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages out that an earlier document holds."""
    return without_repeats(docs, removed_col=None)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and cut documents so that sources reach their target weights."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_copy),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
