"""Alias lists ``bad_id<TAB>good_id`` mapping misspelt item ids to canonical ones.

``line_id`` (the line's position in the file) is carried through, because
when an alias repeats, the last line in file order wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from implicit_recs.functions.text import with_fields, parse_int32
from implicit_recs.sources.ingest import DROP, REJECT, Ingested, tag

ALIAS_COLUMNS = ("line_id", "alias", "canonical")


def read_aliases_strict(lines: DataFrame) -> Ingested:
    """Exactly two integer fields per line.

    A line with an empty first field is skipped.  Any other line that is not
    two good integers (blank lines and three-field lines included) is rejected.
    """
    split = with_fields(lines, "\t")
    fields = F.col("_fields")
    alias = parse_int32(F.get(fields, 0))
    canonical = parse_int32(F.get(fields, 1))
    return tag(
        split,
        {"line_id": F.col("line_id"), "alias": alias, "canonical": canonical},
        [
            (F.col("line").isNull(), REJECT, "null line"),
            (F.size(fields) != 2, REJECT, "not two fields"),
            (F.get(fields, 0) == "", DROP, "empty alias"),
            (alias.isNull() | canonical.isNull(), REJECT, "not an integer"),
        ],
        source_columns=tuple(lines.columns),
    )


def read_aliases_loose(lines: DataFrame) -> Ingested:
    """Two leading integer fields; extra fields are ignored.

    Lines with an empty first field, blank lines included, are skipped.  A
    line with no fields, a missing target or a bad integer is rejected.
    """
    split = with_fields(lines, "\t")
    fields = F.col("_fields")
    alias = parse_int32(F.get(fields, 0))
    canonical = parse_int32(F.get(fields, 1))
    return tag(
        split,
        {"line_id": F.col("line_id"), "alias": alias, "canonical": canonical},
        [
            (F.col("line").isNull(), REJECT, "null line"),
            (F.size(fields) == 0, REJECT, "no fields"),
            (F.get(fields, 0) == "", DROP, "empty alias"),
            (F.size(fields) < 2, REJECT, "missing target"),
            (alias.isNull() | canonical.isNull(), REJECT, "not an integer"),
        ],
        source_columns=tuple(lines.columns),
    )
