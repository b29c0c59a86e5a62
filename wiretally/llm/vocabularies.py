"""Locate and read tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

MAX_VOCABULARY_BYTES = 64 << 20


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file, raising an error if it is too large to broadcast.

    The file only needs to exist on the submitting machine. Relative paths are resolved against the
    `TOKENIZER_DIR` environment variable, if set.
    """
    file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
    if file.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{file} is too large for a tokenizer: over {MAX_VOCABULARY_BYTES} bytes"
        )
    return file.read_bytes()
