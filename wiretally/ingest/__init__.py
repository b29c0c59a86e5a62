"""Import raw log files into one table per log type, loading each file version exactly once."""

from wiretally.ingest.importer import (
    ImportRun,
    compact_store,
    import_logs,
    run_configured_import,
)
from wiretally.ingest.options import ImportConfig, ImportOptions
from wiretally.ingest.runs import RunInProgress, run_history
from wiretally.sources.folders import NoLogFolders

__all__ = [
    "ImportConfig",
    "ImportOptions",
    "ImportRun",
    "NoLogFolders",
    "RunInProgress",
    "compact_store",
    "import_logs",
    "run_configured_import",
    "run_history",
]
