"""Pure-Python reference implementation of the log import, operating on in-memory files."""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

Files = Mapping[str, bytes | None]


def parse_path_date(path: str) -> date | None:
    match = re.match(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})/", path)
    try:
        return match and date(*map(int, match.groups()))
    except ValueError:
        return None


def get_latest_folders(files: Files, days: int | None = None) -> list[str]:
    dated_folders = {
        (parse_path_date(path), path.split("/")[0])
        for path in files
        if parse_path_date(path)
    }
    return [name for _, name in sorted(dated_folders, reverse=True)][: days or None]


def list_log_files(files: Files) -> list[LogFile]:
    """Return the log files in import order: newest date first, then by path."""
    paths = [
        p
        for p in files
        if parse_path_date(p) and re.fullmatch(r"[^/]+/[^/]*\.log(\.gz)?", p)
    ]
    paths.sort(key=lambda path: (-parse_path_date(path).toordinal(), path))
    return [LogFile(path, files[path]) for path in paths]


def list_valid_files(files: Files) -> list[LogFile]:
    return [file for file in list_log_files(files) if not file.problem]


class LogFile:
    def __init__(self, path: str, content: bytes | None) -> None:
        self.path, self.date = path, parse_path_date(path)
        self.folder, filename = path.split("/")
        self.log_type = _ascii_lower(filename.split(".")[0]).replace("-", "_")
        self.hash = hashlib.md5(content or b"").hexdigest()
        self.text = _text(content, path.endswith(".gz"))

        lines = [line.decode() for line in (self.text or "").encode().splitlines()]
        is_header = [line.startswith("#fields") for line in lines]
        self.header_at = is_header.index(True) if any(is_header) else len(lines)
        header, *self.body = lines[self.header_at :] or [""]
        self.columns = _ascii_lower(header).replace(".", "_").split("\t")[1:]

    @property
    def problem(self) -> str | None:
        if self.text is None:
            return "unreadable"
        if not self.columns:
            return "no_header"
        return (
            "clashing_columns" if len(set(self.columns)) < len(self.columns) else None
        )

    @property
    def rows(self) -> list[dict[str, str]]:
        defaults = dict.fromkeys(self.columns, "")
        data_lines = (line for line in self.body if line[:1] not in ("", "#"))
        return [
            defaults | dict(zip(self.columns, line.split("\t"))) for line in data_lines
        ]


@dataclass
class ReferenceStore:
    """In-memory store: `stored` holds all loads visible to readers, `ledger` the latest load per path."""

    add_new_columns: bool = False
    replace_changed_files: bool = False
    columns: dict[str, list[str]] = field(default_factory=dict)
    stored: list[LogFile] = field(default_factory=list)
    ledger: dict[str, tuple[int, LogFile]] = field(default_factory=dict)
    loads: Counter = field(default_factory=Counter)
    runs: int = 0

    def run(
        self, files: Files, folders: list[str] | None = None
    ) -> list[tuple[LogFile, str, int]]:
        """Run one import and return each file with its status and imported row count."""
        self.runs += 1
        selected_files = [
            file
            for file in list_log_files(files)
            if folders is None or file.folder in folders
        ]
        results = [(file, self._take(file)) for file in selected_files]
        return [
            (f, status, len(f.rows) if status == "imported" else 0)
            for f, status in results
        ]

    def table(self, log_type: str, columns: list[str] | None = None) -> list[tuple]:
        """Return the source path and column values of each stored row of `log_type`."""
        return [
            (file.path, *map(row.get, columns or self.columns[log_type]))
            for file in self.stored
            if file.log_type == log_type
            for row in file.rows
        ]

    def rows_stored(self, path: str | None = None) -> int:
        return sum(len(file.rows) for file in self.stored if path in (None, file.path))

    def _take(self, file: LogFile) -> str:
        if file.problem:
            return file.problem
        if file.path in self.ledger and self.ledger[file.path][1].hash == file.hash:
            return "unchanged"
        known_columns = self.columns.setdefault(file.log_type, list(file.columns))
        new_columns = [column for column in file.columns if column not in known_columns]
        if self.add_new_columns:
            known_columns += new_columns
        elif new_columns and file.rows:
            return "unknown_columns"
        if self.replace_changed_files:
            self.stored = [
                existing for existing in self.stored if existing.path != file.path
            ]
        self.stored.append(file)
        self.ledger[file.path] = (self.runs, file)
        self.loads[file.path] += 1
        return "imported"


def _text(content: bytes | None, is_gzipped: bool) -> str | None:
    if content is None or (is_gzipped and not content):
        return None
    try:
        return (gzip.decompress(content) if is_gzipped else content).decode()
    except (OSError, EOFError, zlib.error, UnicodeDecodeError):
        return None


def _ascii_lower(text: str) -> str:
    return text.encode().lower().decode()
