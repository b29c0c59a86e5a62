from __future__ import annotations

import pytest


@pytest.fixture(autouse=True)
def small_slices(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the slice size so operators receive multiple slices per batch, even on small tables."""
    monkeypatch.setattr("wiretally.llm.tasks.SLICE_BYTES", 20_000)
