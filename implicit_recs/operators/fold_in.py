"""New user factors for a fitted model, between two fits.

With the item factors held fixed, a user's factors are the solution of one small linear
system, the same that implicit-feedback ALS solves for users in each iteration.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def item_gram(item_factors: DataFrame) -> np.ndarray:
    """Sum of ``y y'`` over all items: one small matrix a task, added up on the driver."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: np.ndarray | float = 0.0
        for batch in batches:
            own = _vectors(batch.column("features"))
            total = total + own.T @ own
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()])], ["gram"])

    parts = item_factors.select("features").mapInArrow(add_up, "gram array<double>").collect()
    total = np.sum([r["gram"] for r in parts], axis=0) if parts else np.zeros(0)
    rank = int(round(total.size**0.5))
    return total.reshape(rank, rank)


def item_pulls(interactions: DataFrame, alpha: float) -> DataFrame:
    """``user, item, weight, pull, n``: what a user's rows on an item add to the two sides of their equations."""
    liked = F.col("rating") > 0
    return interactions.groupBy("user", "item").agg(
        F.sum(F.abs("rating")).alias("weight"),
        F.sum(F.when(liked, 1 + alpha * F.col("rating")).otherwise(0.0)).alias("pull"),
        F.count_if(liked).alias("n"),
    )


def fold_in(interactions: DataFrame, item_factors: DataFrame, reg: float, alpha: float, with_inverse: bool = False) -> DataFrame:
    """``user, features`` for every user of ``interactions`` with a row on an item that has factors.

    Solves ``(Y'Y + sum alpha*r*y*y' + reg*m*I) x = sum (1 + alpha*r)*y`` over a user's ``m``
    rows, where repeated rows on an item count each.  As in training, a rating that is not positive is
    no preference: it adds ``alpha*|r|*y*y'`` only.

    Rows are summed up for each user and item first, so the heaviest user is as many rows
    as there are items; systems are built and solved for many users at a time.
    ``with_inverse`` adds ``inverse``, the rows of the inverse of each user's matrix.
    """
    joined = item_pulls(interactions, alpha).join(item_factors.select(F.col("id").alias("item"), "features"), "item")
    gram = item_gram(item_factors)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = len(gram)
        open_user, open_sums = None, np.zeros((1, rank * rank + rank + 1))
        for batch in batches:
            if not batch.num_rows:
                continue
            users = batch.column("user").to_numpy(zero_copy_only=False)
            y = _vectors(batch.column("features"))
            weight, pull, n = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.float64) for c in ("weight", "pull", "n"))
            starts = np.flatnonzero(np.append(True, users[1:] != users[:-1]))
            sums = np.empty((len(starts), open_sums.shape[1]))
            # One column of the products at a time keeps the memory in proportion to the batch.
            for i in range(rank):
                sums[:, i * rank : (i + 1) * rank] = np.add.reduceat(y * (alpha * weight * y[:, i])[:, None], starts)
            sums[:, rank * rank : -1] = np.add.reduceat(y * pull[:, None], starts)
            sums[:, -1] = np.add.reduceat(n, starts)
            owners = users[starts]
            if open_user is not None:
                if owners[0] == open_user:
                    sums[0] += open_sums[0]
                else:
                    owners, sums = np.append(open_user, owners), np.concatenate([open_sums, sums])
            # The last user may go on in the next batch.
            open_user, open_sums = owners[-1], sums[-1:]
            yield solved(owners[:-1], sums[:-1])
        if open_user is not None:
            yield solved(np.array([open_user]), open_sums)

    def solved(users: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        rank = len(gram)
        left = sums[:, : rank * rank].reshape(-1, rank, rank) + gram + reg * sums[:, -1][:, None, None] * np.eye(rank)
        right = sums[:, rank * rank : -1]
        x = np.linalg.solve(left, right[:, :, None])[:, :, 0] if len(users) else right
        columns = {"user": pa.array(users, pa.int64()), "features": pa.array(list(x), pa.list_(pa.float64()))}
        if with_inverse:
            columns["inverse"] = pa.array(np.linalg.inv(left).tolist(), pa.list_(pa.list_(pa.float64())))
        return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    rows = joined.select("user", "weight", "pull", "n", "features").repartition("user").sortWithinPartitions("user")
    kind = interactions.schema["user"].dataType
    schema = "user bigint, features array<double>" + (", inverse array<array<double>>" if with_inverse else "")
    return rows.mapInArrow(solve, schema).withColumn("user", F.col("user").cast(kind))
