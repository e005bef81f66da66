"""Pairs of consecutive records within a group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def adjacent_pairs(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    bucket: Column,
    prefix: str = "prev_",
    skip_repeats: bool = False,
) -> DataFrame:
    """Pair each record with the one just before it in its group.

    Records are ordered by ``order_cols`` within ``group_cols``; pairs never
    cross groups, and a group's first record gives no row.  The output has
    the input columns plus ``prefix + v`` for each value column.

    ``bucket`` must never decrease along the order (for example the hour of an
    event time).  Neighbours are found inside each ``(group, bucket)``; the
    first record of a bucket takes the last record of the group's previous
    non-empty bucket.  A heavy group is thereby spread over many tasks, and
    each window partition holds one bucket, not the whole group.

    With ``skip_repeats``, rows equal on every order column are copies of one
    record: only the first is kept, inside the same window pass, so no
    separate deduplication shuffle is needed.
    """
    group = list(group_cols)
    values = list(value_cols)
    keyed = df.withColumn("_bucket", bucket)
    record = F.struct(*[F.col(v) for v in values])
    position = F.struct(*[F.col(c) for c in order_cols])

    inside = Window.partitionBy(*group, "_bucket").orderBy(*order_cols)
    records = keyed
    if skip_repeats:
        repeat = F.coalesce(F.lag(position).over(inside) == position, F.lit(False))
        records = keyed.withColumn("_repeat", repeat).filter(~F.col("_repeat")).drop("_repeat")
    with_prev = records.withColumn("_prev_in", F.lag(record).over(inside)).withColumn(
        "_is_last", F.lead(F.lit(1)).over(inside).isNull()
    )

    # The last record of each bucket comes from the same sorted window pass.
    last_of_bucket = with_prev.filter(F.col("_is_last")).select(*group, "_bucket", record.alias("_last"))
    by_bucket = Window.partitionBy(*group).orderBy("_bucket")
    carried = last_of_bucket.select(*group, "_bucket", F.lag("_last").over(by_bucket).alias("_prev_bucket"))

    # Null-safe keys: a null group is still a group, and both sides keep the
    # same plan, so the shuffle feeding them is reused.
    keys = [*group, "_bucket"]
    right = carried.select(*[F.col(k).alias(f"_r{i}") for i, k in enumerate(keys)], "_prev_bucket")
    condition = [with_prev[k].eqNullSafe(right[f"_r{i}"]) for i, k in enumerate(keys)]
    joined = with_prev.join(right, condition, "left")
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_bucket"))
    return (
        joined.withColumn("_prev", prev)
        .filter(F.col("_prev").isNotNull())
        .select(*df.columns, *[F.col(f"_prev.{v}").alias(f"{prefix}{v}") for v in values])
    )
