"""End-to-end jobs that train models, checked by their invariants on the smallest tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from implicit_recs.operators.als import load_model
from implicit_recs.plans import evaluation, ingest, inputs, modeling, reports
from implicit_recs.plans.checkpoints import fresh_path


@pytest.fixture(scope="module")
def small(data_dir) -> str:
    return str(data_dir / "sf0.001")


def test_artist_report_ranks_and_labels(spark, small):
    report = reports.artist_report(spark, small)
    rows = report.result.collect()
    ranks = sorted({r["rank"] for r in rows})
    assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) <= 10
    by_rank = {r["rank"]: r["prediction"] for r in rows}
    scores = [by_rank[k] for k in ranks]
    assert scores == sorted(scores, reverse=True)
    history = {r["item"] for r in inputs.user_canonical_plays(spark, small, reports.DEFAULT_LISTENER).collect()}
    assert all(r["seen"] == (r["item"] in history) for r in rows)
    assert {"user_factors", "item_factors", "history", "rejected_plays"} <= set(report.tables)


def test_recommend_titles_history_is_exact(spark, small):
    result = reports.recommend_titles_job(spark, small)
    history = sorted(
        (r["item"], r["title"]) for r in result.filter(F.col("list") == "history").collect()
    )
    expected = reports.title_report_fixed(spark, small).filter(F.col("list") == "history")
    assert history == sorted((r["item"], r["title"]) for r in expected.collect())
    recommended = result.filter(F.col("list") == "recommended").select("rank").distinct().count()
    assert recommended <= 5


def test_one_point_grid(spark, small):
    row = modeling.grid_search(spark, small, ranks=(4,), regs=(0.01,), alphas=(1.0,), max_iter=3).first()
    assert row["trial"] == 0 and 0.0 <= row["auc"] <= 1.0 and row["rmse"] > 0 and row["n_users"] > 0


def test_random_negatives_give_an_auc(spark, small):
    row = evaluation.mean_auc_random_negatives(spark, small).first()
    assert 0.0 <= row["mean_auc"] <= 1.0 and row["n_users"] > 0


def test_save_refuses_an_existing_model_without_overwrite(spark, small):
    path = fresh_path(spark, "job-model")
    first = modeling.save_and_reload_model(spark, small, path=path).count()
    with pytest.raises(Exception):
        modeling.save_and_reload_model(spark, small, path=path)
    again = modeling.save_and_reload_model(spark, small, path=path, overwrite=True).count()
    assert first == again > 0


def test_quality_report_accounts_for_every_row(spark, small):
    report = {(r["source"], r["status"], r["reason"]): r["n"] for r in ingest.quality_report(spark, small).collect()}
    raw = {
        "view_log": spark.read.parquet(f"{small}/view_log.parquet").count(),
        "clip_lines": spark.read.parquet(f"{small}/clip_lines.parquet").count(),
    }
    for source, rows in raw.items():
        assert sum(n for (s, _, _), n in report.items() if s == source) == rows
    assert report[("view_log", "ok", None)] == ingest.read_view_log(spark, small).count()
    assert report[("clip_lines", "ok", None)] == ingest.read_clip_log(spark, small).count()


def test_fit_and_save_reports_the_saved_models_error(spark, small, tmp_path):
    path = str(tmp_path / "model")
    (row,) = modeling.fit_and_save_job(spark, small, path).collect()
    views = inputs.view_log_rate_variant(spark, small).rows
    model = load_model(path)
    users, items = ({r["id"]: r["features"] for r in f.collect()} for f in (model.userFactors, model.itemFactors))
    per_pair = {}
    for r in views.collect():
        per_pair.setdefault((r["user"], r["item"]), []).append(r["rating"])
    squares = []
    for (user, item), ratings in per_pair.items():
        score = sum(a * b for a, b in zip(users[user], items[item]))
        squares += [(r - score) ** 2 for r in ratings] * len(ratings)
    assert row["n_rows"] == len(squares)
    assert row["mse"] == pytest.approx(sum(squares) / len(squares), rel=1e-4)
    assert row["rmse"] == pytest.approx(row["mse"] ** 0.5)


def test_watch_time_evaluation_counts_every_holdout_user(spark, small):
    (row,) = modeling.watch_time_eval_job(spark, small).collect()
    data = evaluation.prepare_holdout(inputs.scaled_watch_rows(spark, small))
    assert (row["rank"], row["reg"], row["alpha"]) == (10, 0.05, 0.01)
    assert 0 < row["n_users"] <= data.holdout.select("user").distinct().count()
    assert 0 <= row["auc"] <= 1 and row["rmse"] > 0


def test_artist_report_replaces_the_saved_model(spark, small, tmp_path):
    path = str(tmp_path / "artists")
    reports.artist_report_job(spark, small, model_path=path)
    first = load_model(path)
    reports.artist_report_job(spark, small, user=1000002, model_path=path)
    assert load_model(path).uid != first.uid
    assert load_model(path).itemFactors.count() == first.itemFactors.count() > 0


def test_reports_say_what_they_counted_and_rejected(spark, small, caplog):
    reports.recommend_titles_job(spark, small)
    reports.listening_history_job(spark, small)
    shown = [r.getMessage() for r in caplog.records if r.levelname == "WARNING"]
    assert any("rejected_views:missing field" in message for message in shown)
    assert any("n_artists" in message and "n_aliases" in message for message in shown)
