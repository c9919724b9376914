"""Structured Streaming versions of the ingest, the line dedupe and the aggregates.

Every stream keeps its progress in a checkpoint folder, so a stopped query
restarted with the same checkpoint resumes where it stopped: file sources
remember which files they have read, sinks are idempotent per micro-batch,
and state is restored: seen lines and open days from the state store, running
aggregates from their current result.
"""

from stationlab.streaming.aggregates import (
    latest_rows,
    month_summary_from_counts,
    start_daily_station_stats,
    start_low_visibility_counts,
    start_month_summary,
)
from stationlab.streaming.ingest import start_archive_ingest, start_line_dedupe

__all__ = [
    "latest_rows",
    "month_summary_from_counts",
    "start_archive_ingest",
    "start_daily_station_stats",
    "start_line_dedupe",
    "start_low_visibility_counts",
    "start_month_summary",
]
