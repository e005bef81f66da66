"""Finding keys that occur more than once, over any number of tasks.

A key that many documents share (a licence line, a copied page) must not send all its
rows to one task.  So each task first settles its own block: of a key's rows there only
the earliest still has to be compared with other blocks; the others are known to be
repeats and are dealt out evenly.  A task after the shuffle then gets at most one row
per key and block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from implicit_recs.llm.blocks import mix

# ``version`` is a hash of the text, so that rows with one doc_id and different texts are told apart.
OCCURRENCES = "key bigint, doc_id bigint, version int, at bigint, size int, known boolean"


def versioned(docs: DataFrame) -> DataFrame:
    """``doc_id, version, text`` of every row."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.hash("text").alias("version"), "text")


def ordered(keys: np.ndarray, *place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by key, then by place; and which rows follow one of the same key.

    Rows with the same key and place come from a row that was delivered more than once.
    Only one of them is in the order, as a text is no repeat of itself.
    """
    order = np.lexsort((*place[::-1], keys))
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([x[order][1:] != x[order][:-1] for x in (keys, *place)])
    order = order[new]
    follows = np.zeros(len(order), bool)
    follows[1:] = keys[order][1:] == keys[order][:-1]
    return order, follows


def occurrences(keys: np.ndarray, doc_ids: np.ndarray, versions: np.ndarray, at: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
    """The rows of a block, settled as far as the block can tell."""
    keys = keys.copy()
    order, follows = ordered(keys, doc_ids, versions, at)
    known = np.zeros(len(keys), bool)
    known[order[follows]] = True
    keys[known] = mix(keys[known] + mix(doc_ids[known].astype(np.uint64) + at[known].astype(np.uint64)))
    rows = np.sort(order)
    columns = {
        "key": keys.view(np.int64),
        "doc_id": doc_ids.astype(np.int64),
        "version": versions.astype(np.int32),
        "at": at.astype(np.int64),
        "size": sizes.astype(np.int32),
        "known": known,
    }
    return pa.RecordBatch.from_arrays([pa.array(x[rows]) for x in columns.values()], list(columns))
