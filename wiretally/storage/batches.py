"""Apply numbered batches to a store exactly once, even if they are redelivered."""

from __future__ import annotations

from collections.abc import Callable

from wiretally.storage.store import Store

_APPLIED_BATCHES = "applied_batches"


def apply_once(
    store: Store, batch_id: int, write_batch: Callable[[Store], None]
) -> bool:
    """Run `write_batch` and commit its writes with the batch ID; return False if already applied.

    Batches may arrive in any order. Their IDs are stored as ranges, so a stream needs only one.
    """
    applied_ranges = store.notes.get(_APPLIED_BATCHES, [])
    if any(first <= batch_id <= last for first, last in applied_ranges):
        return False
    write_batch(store)
    merged_ranges: list[list[int]] = []
    for first, last in sorted([*applied_ranges, [batch_id, batch_id]]):
        if merged_ranges and merged_ranges[-1][1] + 1 == first:
            merged_ranges[-1][1] = last
        else:
            merged_ranges.append([first, last])
    store.notes[_APPLIED_BATCHES] = merged_ranges
    store.commit()
    return True


def last_applied(store: Store) -> int:
    """Return the highest batch ID applied so far, or 0 if there is none."""
    return max((last for _, last in store.notes.get(_APPLIED_BATCHES, [])), default=0)
