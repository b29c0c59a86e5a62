"""Storage for job output: Parquet tables with atomic commits."""

from wiretally.storage.batches import apply_once, last_applied
from wiretally.storage.store import CommitConflict, Store, open_output, rebalanced

__all__ = [
    "CommitConflict",
    "Store",
    "apply_once",
    "last_applied",
    "open_output",
    "rebalanced",
]
