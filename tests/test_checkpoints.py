"""Stored tables leave nothing else on the executors' disks."""

from __future__ import annotations

import os
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from implicit_recs.plans.checkpoints import SHUFFLE_CLEANUP_CONF, cut_lineage, written


@pytest.mark.parametrize("store", [cut_lineage, lambda df: written(df, "rows")])
def test_shuffle_files_go_when_a_table_is_stored(spark, store):
    root = Path(os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", "/tmp"))
    shuffled = lambda: set(root.glob("**/blockmgr-*/*/shuffle_*.data"))
    rows = spark.range(10_000).repartition(5, F.col("id"))
    before = shuffled()
    rows.write.format("noop").mode("overwrite").save()
    plain = shuffled()
    assert plain - before
    assert store(rows).count() == 10_000
    until = time.time() + 20
    while (left := {p for p in shuffled() - plain if p.stat().st_size > 1000}) and time.time() < until:
        time.sleep(0.2)
    assert not left
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF, None) is None
