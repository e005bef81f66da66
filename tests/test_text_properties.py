"""The JVM-style text expressions agree with a plain model of ``String.split``/``trim``/``parseInt``."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from implicit_recs.functions.text import jvm_split, jvm_trim, parse_int32


def java_split(line: str, delimiter: str) -> list[str]:
    if line == "":
        return [""]
    parts = line.split(delimiter)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def java_trim(text: str) -> str:
    start, end = 0, len(text)
    while start < end and ord(text[start]) <= 0x20:
        start += 1
    while end > start and ord(text[end - 1]) <= 0x20:
        end -= 1
    return text[start:end]


def java_parse_int(text: str) -> int | None:
    body = text[1:] if text[:1] in "+-" else text
    if not body or not all("0" <= c <= "9" for c in body):
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


LINES = st.lists(st.text(alphabet="a1+-,\t .9 ", max_size=12), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(lines=LINES)
def test_split_trim_parse_match_the_jvm_model(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    out = df.select(
        "line",
        jvm_split(F.col("line"), ",").alias("commas"),
        jvm_split(F.col("line"), "\t").alias("tabs"),
        jvm_trim(F.col("line")).alias("trimmed"),
        parse_int32(F.col("line")).alias("number"),
    ).collect()
    for row in out:
        line = row["line"]
        assert row["commas"] == java_split(line, ",")
        assert row["tabs"] == java_split(line, "\t")
        assert row["trimmed"] == java_trim(line)
        assert row["number"] == java_parse_int(line)
