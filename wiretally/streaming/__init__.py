"""Structured Streaming jobs that keep tables up to date as log rows arrive.

Every job takes its input streams and a dedicated `output_dir`, which holds both its tables and its
checkpoints, and returns a `LiveTable`. When restarted with the same `output_dir`, a job resumes
where it left off without losing or duplicating rows.
"""

from wiretally.streaming.sinks import LiveTable
from wiretally.streaming.sources import (
    rejected_files,
    stream_log_files,
    stream_table,
    watch_log_folders,
)

__all__ = [
    "LiveTable",
    "rejected_files",
    "stream_log_files",
    "stream_table",
    "watch_log_folders",
]
