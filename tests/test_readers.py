"""Line-by-line parsing rules of the readers, on small made-up lines."""

from __future__ import annotations

import pytest

from implicit_recs.sources import (
    read_aliases_loose,
    read_aliases_strict,
    read_catalog_first_tab,
    read_catalog_second_field,
    read_catalog_two_fields,
    read_clip_log,
    read_play_log,
    read_view_log,
    read_view_log_rate_variant,
    read_watch_time_log,
)

CATALOG_LINES = [
    "1\tAlpha",
    "2\t Beta ",
    "3\tA\tB",
    "4\t",
    "5\tE\t",
    "6\t\tF",
    "+9\tI",
    "7",
    "",
    "x\tG",
    " 8\tH",
    "\t5",
    "2147483648\tJ",
    "\t",
]


def _lines(spark, lines):
    return spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_id bigint, line string")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_catalog_second_field(spark):
    ingested = read_catalog_second_field(_lines(spark, CATALOG_LINES))
    assert _rows(ingested.rows) == [(1, "Alpha"), (2, "Beta"), (3, "A"), (5, "E"), (6, ""), (9, "I")]
    assert [r["line"] for r in ingested.rejected.collect()] == ["\t"]


def test_catalog_two_fields(spark):
    ingested = read_catalog_two_fields(_lines(spark, CATALOG_LINES))
    assert _rows(ingested.rows) == [(1, "Alpha"), (2, "Beta"), (5, "E"), (9, "I")]
    assert ingested.rejected.count() == 0


def test_catalog_first_tab(spark):
    ingested = read_catalog_first_tab(_lines(spark, CATALOG_LINES))
    assert _rows(ingested.rows) == [(1, "Alpha"), (2, "Beta"), (3, "A\tB"), (4, ""), (5, "E"), (6, "F"), (9, "I")]
    assert ingested.rejected.count() == 0


def test_catalog_trim_keeps_other_unicode_spaces(spark):
    lines = ["1\t name  ", "2\t\tTab"]
    rows = _rows(read_catalog_first_tab(_lines(spark, lines)).rows)
    assert rows == [(1, " name "), (2, "Tab")]


def test_aliases_strict_and_loose(spark):
    lines = ["1\t2", "\t5", "", "1\t2\t3", "1\t", "x\t2", "\t"]
    strict = read_aliases_strict(_lines(spark, lines))
    assert [(r["alias"], r["canonical"]) for r in strict.rows.collect()] == [(1, 2)]
    assert sorted(r["line"] for r in strict.rejected.collect()) == sorted(["", "1\t2\t3", "1\t", "x\t2", "\t"])
    loose = read_aliases_loose(_lines(spark, lines))
    assert sorted((r["alias"], r["canonical"]) for r in loose.rows.collect()) == [(1, 2), (1, 2)]
    assert sorted(r["line"] for r in loose.rejected.collect()) == sorted(["1\t", "x\t2", "\t"])


def test_clip_lines(spark):
    lines = ["1,2,3,", "user,content,time", ",2,3", "1,,3", "1,2,3.5", " 1,2,3", "1,2,", "1,2,3,4", "", "4,5,6"]
    ingested = read_clip_log(_lines(spark, lines))
    assert _rows(ingested.rows) == [(1, 2, 3.0), (4, 5, 6.0)]
    assert sorted(r["line"] for r in ingested.rejected.collect()) == sorted(["1,2,", "1,2,3,4", ""])


def test_strict_rows_fail_like_a_throwing_parser(spark):
    ingested = read_clip_log(_lines(spark, ["1,2,3", "1,2"]))
    with pytest.raises(Exception, match="rejected record"):
        ingested.strict_rows().collect()


def test_play_log_validation(spark):
    # Made-up plays: a null count and an id beyond 32 bits are rejected.
    raw = spark.createDataFrame(
        [(1, 10, 3), (1, 10, 3), (2, None, 1), (3, 2147483648, 1), (4, 11, None), (5, 12, 0)],
        "user_id bigint, artist_id bigint, play_count int",
    )
    ingested = read_play_log(raw)
    assert _rows(ingested.rows) == [(1, 10, 3.0), (1, 10, 3.0), (5, 12, 0.0)]
    assert ingested.reject_counts() == {"missing field": 2, "id out of int range": 1}


def test_view_log_needs_watch_time_but_variant_does_not(spark):
    raw = spark.createDataFrame(
        [(1, 5, 7, 2, 30), (2, 5, 8, 1, None), (3, 5, 9, None, 10)],
        "view_id bigint, user_id bigint, item_id bigint, view_count int, watch_time int",
    )
    assert _rows(read_view_log(raw).rows) == [(5, 7, 2.0)]
    assert _rows(read_view_log_rate_variant(raw).rows) == [(5, 7, 2.0), (5, 8, 1.0)]


def test_watch_log_truncates_ids(spark):
    raw = spark.createDataFrame(
        [(1.9, 10.0, 0.25), (-3.7, 5.0, -1.0), (float("nan"), 1.0, 1.0), (1.0, 2147483648.0, 1.0), (2.0, 3.0, float("nan"))],
        "user_key double, item_key double, watch_hours double",
    )
    rows = read_watch_time_log(raw).rows.collect()
    assert [(r["user"], r["item"]) for r in rows] == [(1, 10), (-3, 5), (2, 3)]
    assert rows[0]["rating"] == 0.25
