"""Physical plans stay in the JVM, prune columns, and pair no rows wholesale."""

from __future__ import annotations

import contextlib
import io

import pytest

from implicit_recs.operators.aliases import dedupe_aliases
from implicit_recs.plans import evaluation, ingest, reports, views
from implicit_recs.sources import read_aliases_strict, read_clip_log, scan_text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIRING_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


JOBS = [
    ingest.read_view_log,
    ingest.read_clip_log,
    reports.canonicalize_artists,
    views.user_item_sets,
    views.adjacent_views,
    evaluation.holdout_split,
    evaluation.prediction_error,
    evaluation.mean_auc,
    reports.top_n_for_user,
    reports.artist_report_fixed,
    reports.title_report_fixed,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_has_no_python_and_no_pairing(spark, data_dir, job):
    plan = _plan(job(spark, str(data_dir / "sf0.001")))
    for node in PYTHON_NODES + PAIRING_NODES:
        assert node not in plan, node


def test_view_reader_reads_only_needed_columns(spark, data_dir):
    plan = _plan(ingest.read_view_log(spark, str(data_dir / "sf0.001")))
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read_schema and all("viewed_at" not in line and "view_id" not in line for line in read_schema)


def test_user_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(views.user_history(spark, str(data_dir / "sf0.001")))
    assert "PushedFilters" in plan and "EqualTo(user_id,50000000)" in plan


def test_text_files_keep_file_order(spark, tmp_path):
    # Made-up alias file: alias 10 appears twice; the later line must win.
    path = tmp_path / "aliases.txt"
    path.write_text("10\t99\n20\t30\n\t7\n10\t20\n")
    mapping = dedupe_aliases(read_aliases_strict(scan_text(spark, str(path))).rows)
    assert sorted(tuple(r) for r in mapping.collect()) == [(10, 20), (20, 30)]


def test_observed_counts_come_with_the_rows(spark):
    lines = spark.createDataFrame([(0, "1,2,3"), (1, "1,2"), (2, "a,b,c")], "line_id bigint, line string")
    rows, observation = read_clip_log(lines).observed_rows("clip-test")
    assert rows.count() == 1
    counts = observation.get
    assert counts["rows_read"] == 3 and counts["rows_rejected"] == 1 and counts["rows_dropped"] == 1
