"""Import options and the JSON configuration for scheduled runs."""

from __future__ import annotations

import json
from dataclasses import dataclass, field, fields
from typing import Any


@dataclass(frozen=True)
class ImportOptions:
    """Options that control an import run.

    days: scan only this many of the most recent date folders; None or 0 means all.
    add_new_columns: evolve the table schema when a file has new columns. By default the first file
        of a log type defines the schema, and later files with rows and extra columns are rejected.
    replace_changed_files: replace a changed file's previously imported rows. By default the new
        rows are appended and the existing rows are kept.
    quoted_cells: allow a field starting with a double quote to contain tabs and newlines, as in CSV.
    trust_size_and_time: skip hashing files whose size and modification time match the ledger.
        This avoids rereading old files, but misses changes that preserve both.
    dates_per_commit: the number of dates per commit, which limits the work an interrupted run loses.
    """

    days: int | None = None
    add_new_columns: bool = False
    replace_changed_files: bool = False
    quoted_cells: bool = False
    trust_size_and_time: bool = False
    dates_per_commit: int = 31

    def __post_init__(self) -> None:
        if self.days is not None and self.days < 0:
            raise ValueError("days must not be negative")
        if self.dates_per_commit < 1:
            raise ValueError("dates_per_commit must be at least 1")


# Maps configuration keys to `ImportOptions` field names.
OPTION_KEYS = {
    "days_back" if f.name == "days" else f.name: f.name for f in fields(ImportOptions)
}


@dataclass(frozen=True)
class ImportConfig:
    """Configuration for a scheduled import."""

    logs_directory: str
    database_path: str
    options: ImportOptions = field(default_factory=ImportOptions)
    log_file: str | None = None
    log_level: str = "INFO"

    @classmethod
    def from_settings(cls, settings: dict[str, Any]) -> ImportConfig:
        """Build a config from flat settings: the fields above, `days_back` and the other options.

        `cron_interval_hours` only documents the intended schedule and is ignored.
        """
        config_kwargs = {
            key: value
            for key, value in settings.items()
            if key != "cron_interval_hours"
        }
        option_kwargs = {
            name: config_kwargs.pop(key)
            for key, name in OPTION_KEYS.items()
            if key in config_kwargs
        }
        try:
            return cls(**config_kwargs, options=ImportOptions(**option_kwargs))
        except TypeError as error:
            raise ValueError(f"bad import configuration: {error}") from error

    @classmethod
    def from_json(cls, text: str, **overrides: Any) -> ImportConfig:
        return cls.from_settings({**json.loads(text), **overrides})
