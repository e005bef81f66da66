"""Streams over files that a test lands: late copies, changed alias lists, and what a batch reads."""

from __future__ import annotations

from datetime import datetime

from implicit_recs.streaming import run_play_ingest, run_view_ingest
from implicit_recs.streaming.ingest import PLAY_LOG_SCHEMA, VIEW_LOG_SCHEMA, on_days


def test_late_copies_add_nothing_and_batches_read_their_own_days(spark, tmp_path, capsys):
    landing, out, bad, state = (str(tmp_path / name) for name in ("landing", "views", "rejected", "state"))
    at = lambda day: datetime(2026, 9, day, 12)
    first = [(1, 5, 7, 1, 60, at(1), at(1)), (2, 5, 8, None, 60, at(1), at(1)), (3, 5, 7, 2, 60, at(2), at(2))]
    later = [(1, 5, 7, 1, 60, at(1), at(1)), (2, 5, 8, None, 60, at(1), at(1)), (4, 6, 7, 2, 60, at(1), at(9)), (5, 6, 7, 1, 1, None, at(9))]
    for rows in (first, later, later):
        spark.createDataFrame(rows, VIEW_LOG_SCHEMA).write.mode("append").parquet(landing)
        run_view_ingest(spark, landing, out, bad, state)
    assert sorted(r.view_id for r in spark.read.parquet(out).collect()) == [1, 3, 4, 5]
    assert [r.view_id for r in spark.read.parquet(bad).collect()] == [2]
    stored = spark.read.schema("view_id bigint, day date").parquet(out).filter(on_days([at(1).date()]))
    assert len(stored.inputFiles()) > 1 and {r.view_id for r in stored.collect()} == {1, 4}
    stored.explain()
    filters = capsys.readouterr().out.split("PartitionFilters: [")[1].split("]")[0]
    assert "day" in filters


def test_the_first_alias_list_stays(spark, tmp_path):
    landing, out, bad, state = (str(tmp_path / name) for name in ("landing", "plays", "rejected", "state"))
    for canonical in (10, 20):
        spark.createDataFrame([(1, 9, 3)], PLAY_LOG_SCHEMA).write.mode("append").parquet(landing)
        run_play_ingest(spark, landing, spark.createDataFrame([(9, canonical)], "alias int, canonical int"), out, bad, state)
    assert [r["item"] for r in spark.read.parquet(out).collect()] == [10, 10]
