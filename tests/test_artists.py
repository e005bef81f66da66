"""Artist upkeep against plain Python over the same rows."""

from __future__ import annotations

from implicit_recs.operators.aliases import follow_aliases
from implicit_recs.plans import artists, inputs


def test_chains_end_at_the_last_id_or_the_smallest_of_a_cycle(spark):
    # Made up for the test: a chain of 20, a cycle of five with a tail, an alias of itself.
    steps = {i: i + 1 for i in range(1, 21)}
    steps |= {105: 103, 103: 104, 104: 102, 102: 106, 106: 105, 90: 91, 91: 104}
    steps |= {200: 200}
    found = follow_aliases(spark.createDataFrame(list(steps.items()), "alias int, canonical int")).collect()
    expected = {i: (21, False) for i in range(1, 21)}
    expected |= {i: (102, True) for i in (102, 103, 104, 105, 106, 90, 91)}
    expected |= {200: (200, True)}
    assert {r["id"]: (r["target"], r["in_cycle"]) for r in found} == expected
    assert follow_aliases(spark.createDataFrame([], "alias int, canonical int")).count() == 0


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def _lines(spark, path: str, lines: list[str]) -> None:
    rows = list(enumerate(lines))
    spark.createDataFrame(rows, "line_id bigint, line string").write.parquet(path)


def test_suggestions_match_comparing_all_names(spark, tmp_path):
    # Artists, aliases and plays are made up for the test.
    names = {
        1: "Silver  Harbour", 2: "silver harbour", 3: "Silver Harbor", 4: "Silver Harbours", 5: "Silver Harxxur",
        6: "Short", 7: "Shorts", 8: "Café Orchestra", 9: "Cafe Orchestra", 10: "ilver harbour", 11: "Silver Harbour",
        12: "x" * 3000, 13: "x" * 3001, 14: "",
    }
    base = str(tmp_path)
    _lines(spark, f"{base}/artist_lines.parquet", [f"{i}\t{n}" for i, n in names.items()] + ["3\tAnother name", "bad"])
    _lines(spark, f"{base}/alias_lines.parquet", ["11\t1"])
    fans = {1: 2, 2: 5, 3: 7, 4: 1, 5: 9, 7: 4, 8: 3, 9: 3, 11: 50, 13: 1}
    plays = [(u, a, 1) for a, n in fans.items() for u in range(n)] * 2
    spark.createDataFrame(plays, "user_id bigint, artist_id bigint, play_count int").write.parquet(f"{base}/play_log.parquet")

    plain = {i: " ".join(n.lower().split()) for i, n in names.items() if i != 11}
    plain = {i: n for i, n in plain.items() if len(n) >= 8}
    expected = {}
    for i, n in plain.items():
        near = [j for j, m in plain.items() if (n == m or _one_edit(n, m)) and fans.get(j, 0) > fans.get(i, 0)]
        if near:
            good = min(near, key=lambda j: (-fans.get(j, 0), j))
            expected[i] = (good, names[i], names[good], int(n != plain[good]))
    out = f"{base}/suggestions"
    found = artists.suggest_aliases_job(spark, base, out).collect()
    assert {r["bad_id"]: tuple(r)[1:] for r in found} == expected and len(found) == len(expected) > 4
    lines = {r["value"] for r in spark.read.text(f"{out}/alias_lines").collect()}
    assert lines == {f"{i}\t{e[0]}" for i, e in expected.items()}


def test_artist_master_writes_the_map_of_every_id(spark, data_dir, tmp_path):
    base, out = str(data_dir / "sf0.001"), str(tmp_path / "master")
    master = artists.artist_master_job(spark, base, out).collect()
    mapped = spark.read.parquet(f"{out}/artist_ids")
    assert sum(r["n_ids"] for r in master) == mapped.count() == mapped.select("id").distinct().count()
    total = inputs.play_log(spark, base).rows.groupBy().sum("rating").collect()[0][0]
    assert sum(r["plays"] for r in master) == total
    for name, log in (("plays", inputs.play_log(spark, base)), ("alias_lines", inputs.aliases_strict(spark, base))):
        written = spark.read.parquet(f"{out}/rejected_{name}").count()
        assert written == sum(log.reject_counts().values())
    assert written > 0
