"""Item catalogs exported as ``id<TAB>name`` text lines.

Three layouts exist, and each has its own rule for extra fields; all trim
names of characters up to U+0020 and keep every accepted line, so an id on
several lines gives several rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from implicit_recs.functions.text import with_fields, jvm_trim, parse_int32
from implicit_recs.sources.ingest import DROP, REJECT, Ingested, tag


def read_catalog_first_tab(lines: DataFrame, name_column: str = "name") -> Ingested:
    """Id before the first tab, name everything after it (further tabs kept).

    Lines without a tab or with a bad id are skipped; nothing is rejected.
    """
    split = lines.select("*", F.explode(F.array(F.split(F.col("line"), "\t", 2))).alias("_fields"))
    parts = F.col("_fields")
    item = parse_int32(F.get(parts, 0))
    return tag(
        split,
        {"id": item, name_column: jvm_trim(F.get(parts, 1))},
        [
            (F.col("line").isNull(), DROP, "null line"),
            (F.size(parts) < 2, DROP, "no tab"),
            (item.isNull(), DROP, "bad id"),
        ],
        source_columns=tuple(lines.columns),
    )


def read_catalog_second_field(lines: DataFrame, name_column: str = "name") -> Ingested:
    """Field one is the id, field two the name; later fields are ignored.

    A one-field line is skipped; a line of tabs only has no fields and is
    rejected.
    """
    split = with_fields(lines, "\t")
    fields = F.col("_fields")
    item = parse_int32(F.get(fields, 0))
    return tag(
        split,
        {"id": item, name_column: jvm_trim(F.get(fields, 1))},
        [
            (F.col("line").isNull(), REJECT, "null line"),
            (F.size(fields) == 0, REJECT, "no fields"),
            (F.size(fields) == 1, DROP, "one field"),
            (item.isNull(), DROP, "bad id"),
        ],
        source_columns=tuple(lines.columns),
    )


def read_catalog_two_fields(lines: DataFrame, name_column: str = "name") -> Ingested:
    """Only lines of exactly two fields are kept; nothing is rejected."""
    split = with_fields(lines, "\t")
    fields = F.col("_fields")
    item = parse_int32(F.get(fields, 0))
    return tag(
        split,
        {"id": item, name_column: jvm_trim(F.get(fields, 1))},
        [
            (F.col("line").isNull(), DROP, "null line"),
            (F.size(fields) != 2, DROP, "not two fields"),
            (item.isNull(), DROP, "bad id"),
        ],
        source_columns=tuple(lines.columns),
    )


def read_artist_catalog(lines: DataFrame) -> Ingested:
    """The artist catalog: ``(id, name)`` with the first-tab layout."""
    return read_catalog_first_tab(lines, "name")


def read_title_catalog_second_field(lines: DataFrame) -> Ingested:
    """The title catalog read by field position: ``(id, title)``."""
    return read_catalog_second_field(lines, "title")


def read_title_catalog_two_fields(lines: DataFrame) -> Ingested:
    """The title catalog keeping two-field lines only: ``(id, title)``."""
    return read_catalog_two_fields(lines, "title")
