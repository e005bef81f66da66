"""Incremental ingest with Structured Streaming.

Both streams append accepted and rejected rows through Spark's file sink,
whose commit log and per-query checkpoints make every input row land
exactly once however often the stream is stopped and restarted; nothing
already written is deleted or rewritten.
"""

from implicit_recs.streaming.charts import read_title_charts, run_title_charts
from implicit_recs.streaming.ingest import (
    PLAY_LOG_SCHEMA,
    VIEW_LOG_SCHEMA,
    read_batches,
    run_play_ingest,
    run_view_ingest,
)

__all__ = [
    "PLAY_LOG_SCHEMA",
    "VIEW_LOG_SCHEMA",
    "read_batches",
    "read_title_charts",
    "run_play_ingest",
    "run_title_charts",
    "run_view_ingest",
]
