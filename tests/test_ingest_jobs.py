"""Jobs that load logs: rejected rows are reported, late records are kept, text exports are typed."""

from __future__ import annotations

import datetime as dt
import logging

import pytest

from implicit_recs.plans import ingest, reports
from implicit_recs.streaming import VIEW_LOG_SCHEMA, read_batches, read_title_charts, run_title_charts, run_view_ingest


@pytest.mark.parametrize(
    "job",
    ["read_play_log", "read_view_log", "read_watch_time_log", "read_clip_log", "read_aliases_strict"],
)
def test_readers_report_rejected_rows(spark, data_dir, caplog, job):
    with caplog.at_level(logging.WARNING):
        getattr(ingest, job)(spark, str(data_dir / "sf0.01"))
    assert any("rejected" in m for m in caplog.messages)


def test_views_are_never_lost_for_their_time(spark, tmp_path):
    """Made-up records: 11 days late, a clock three months ahead, one on time, a late copy, one without a count."""
    day = lambda n: dt.datetime(2026, 9, 1) + dt.timedelta(days=n)
    view = lambda i, viewed, logged, count=1: (i, 10 + i, 20, count, 5, day(viewed), day(logged))
    arrivals = [[view(1, 20, 20), view(3, 110, 20)], [view(2, 10, 21), view(4, 21, 21), view(5, 21, 21, None)], [view(1, 20, 20), view(2, 10, 21), view(5, 21, 21, None)]]
    out, bad = str(tmp_path / "views"), str(tmp_path / "bad")
    for n, rows in enumerate(arrivals):
        spark.createDataFrame(rows, VIEW_LOG_SCHEMA).write.parquet(str(tmp_path / "landing" / f"{n}"))
        run_view_ingest(spark, str(tmp_path / "landing" / "*"), out, bad, str(tmp_path / "checkpoint"))
    assert sorted(r.view_id for r in read_batches(spark, out).collect()) == [1, 2, 3, 4]
    assert [r.view_id for r in read_batches(spark, bad).collect()] == [5]


def test_text_files_become_typed_tables(spark, tmp_path):
    files = tmp_path / "raw"
    files.mkdir()
    (files / "play.txt").write_text("1 2 3 \n1  2 3\n1 2 3.0\n+4 5 -6\n")
    (files / "view.txt").write_text("1\t2\t3\t4\n1\t2\t3\n")
    (files / "watch.txt").write_text("5.0000012E7\t7.9\t NaN \n1\t2\t1,5\nNaN\t1\t1\n3e9\t1\t1\n")
    rows = ingest.import_text_files(spark, str(files), str(tmp_path / "out")).collect()
    got = sorted((r.source, r.user, r.item, str(r.rating)) for r in rows)
    assert got == [("play", 1, 2, "3.0"), ("play", 4, 5, "-6.0"), ("view", 1, 2, "3.0"), ("watch", 50000012, 7, "nan")]
    rejected = spark.read.parquet(str(tmp_path / "out" / "watch_rejected"))
    assert sorted(r.reason for r in rejected.collect()) == ["id not a 32-bit number", "id not a 32-bit number", "not a number"]


def test_clip_report_writes_its_tables(spark, data_dir, tmp_path):
    result = reports.clip_report_job(spark, str(data_dir / "sf0.001"), output=str(tmp_path / "report"))
    assert 0 < result.count() <= 10
    assert spark.read.parquet(str(tmp_path / "report" / "user_factors")).count() > 0
    assert spark.read.parquet(str(tmp_path / "report" / "history")).columns


def test_late_views_correct_past_charts(spark, tmp_path):
    """Made-up records: title 7 leads a day until late views of title 8 arrive; copies and a view without a count do not matter."""
    at = lambda day, hour: dt.datetime(2026, 9, day, hour)
    view = lambda i, user, item, day, count=1: (i, user, item, count, 5, at(day, 12), at(day, 13))
    arrivals = [
        [view(9, 1, 7, 1, None)],
        [view(1, 1, 7, 1), view(2, 2, 7, 1, 3), view(3, 1, 8, 1), view(1, 1, 7, 1)],
        [view(4, 1, 9, 2), view(2, 2, 7, 1, 3)],
        [view(5, 2, 8, 1), view(6, 3, 8, 1, 4)],
    ]
    folders = [str(tmp_path / name) for name in ("views", "bad", "charts", "checkpoint")]
    for n, rows in enumerate(arrivals):
        spark.createDataFrame(rows, VIEW_LOG_SCHEMA).write.parquet(str(tmp_path / "landing" / f"{n}"))
        run_title_charts(spark, str(tmp_path / "landing" / "*"), *folders)
    day = lambda n: dt.date(2026, 9, n)
    assert sorted(tuple(r) for r in read_title_charts(spark, folders[2]).collect()) == [
        (day(1), 1, 8, 3, 6), (day(1), 2, 7, 2, 4), (day(2), 1, 9, 1, 1)
    ]
    assert [r.view_id for r in read_batches(spark, folders[1]).collect()] == [9]
