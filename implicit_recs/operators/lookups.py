"""Catalog lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_item_names(catalog: DataFrame, items: DataFrame) -> DataFrame:
    """Catalog rows whose ``id`` appears in ``items.item``.

    A semi join: a repeated catalog id gives all its rows, a missing id none.
    """
    keys = items.select(F.col("item").alias("_item"))
    return catalog.join(keys, catalog["id"] == keys["_item"], "left_semi")


def name_items(ranked: DataFrame, catalog: DataFrame, name_column: str) -> DataFrame:
    """Attach catalog names to item rows, keeping their other columns.

    An inner join, so rank and score survive; an id on several catalog lines
    gives several rows and an id missing from the catalog drops out.
    """
    names = catalog.select(F.col("id").alias("_id"), F.col(name_column))
    return ranked.join(names, ranked["item"] == names["_id"], "inner").drop("_id")


def lookup_counts(catalog: DataFrame, alias_rows: DataFrame) -> DataFrame:
    """One row: catalog rows, and distinct alias keys among accepted alias lines.

    Both inputs are tagged and unioned, so one aggregation answers both counts
    without joining the two results.
    """
    tagged = catalog.select(F.lit(True).alias("_is_catalog"), F.lit(None).cast("int").alias("_alias")).unionByName(
        alias_rows.select(F.lit(False).alias("_is_catalog"), F.col("alias").alias("_alias"))
    )
    return tagged.agg(
        F.count(F.when(F.col("_is_catalog"), 1)).alias("n_artists"),
        F.count_distinct(F.col("_alias")).alias("n_aliases"),
    )
