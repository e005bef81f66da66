"""Readers that turn raw exports into typed tables, and model persistence."""

from implicit_recs.sources.aliases import read_aliases_loose, read_aliases_strict
from implicit_recs.sources.catalogs import (
    read_artist_catalog,
    read_catalog_first_tab,
    read_catalog_second_field,
    read_catalog_two_fields,
    read_title_catalog_second_field,
    read_title_catalog_two_fields,
)
from implicit_recs.sources.ingest import Ingested
from implicit_recs.sources.logs import (
    read_clip_log,
    read_play_events,
    read_play_log,
    read_view_log,
    read_view_log_rate_variant,
    read_watch_time_log,
    scale_strength,
)
from implicit_recs.sources.tables import load_table, scan_text

__all__ = [
    "Ingested",
    "load_table",
    "read_aliases_loose",
    "read_aliases_strict",
    "read_artist_catalog",
    "read_catalog_first_tab",
    "read_catalog_second_field",
    "read_catalog_two_fields",
    "read_clip_log",
    "read_play_events",
    "read_play_log",
    "read_title_catalog_second_field",
    "read_title_catalog_two_fields",
    "read_view_log",
    "read_view_log_rate_variant",
    "read_watch_time_log",
    "scale_strength",
    "scan_text",
]
