"""Comparing result rows across engines: multisets, with a float tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    return value


def normalise(rows: Iterable[Sequence]) -> list[tuple]:
    """Rows as sorted tuples with floats rounded to six decimals."""
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=2e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Fail unless both row collections are equal as multisets (floats within 1e-6)."""
    left, right = normalise(actual), normalise(expected)
    assert len(left) == len(right), f"{len(left)} rows, expected {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        assert _close(a, b), f"row {i}: {a} != {b}"


def duckdb_rows(sql: str, table_dir: str, tables: Sequence[str]) -> list[tuple]:
    """Run ``sql`` in DuckDB over the Parquet tables of ``table_dir`` registered as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()
