"""Loading inputs: Parquet tables and raw text exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as lines, keeping each line's position in its file.

    Returns ``line`` and ``line_id``, a struct of (file path, split start,
    position within the split) that sorts lines in file order, so readers
    that let the last line win (aliases) work on text files directly.  Spark
    packs file splits into tasks by size, so the partition order alone is not
    the file order; the struct is, whatever the partitioning.
    """
    return spark.read.text(path).select(
        F.col("value").alias("line"),
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("position"),
        ).alias("line_id"),
    )
