"""Python-side raw file reading that runs inside Spark tasks and decodes bytes to text.

Spark's built-in file readers are unsuitable for raw sensor logs. They fail on the colons in rotated
file names, skip empty files, and either fail the job on a truncated gzip file or silently return
partial data. This module opens, hashes and decompresses one file at a time, in bounded memory, and
leaves all decisions to the DataFrame code that calls it.
"""

from __future__ import annotations

import csv
import gzip
import hashlib
import io
import json
import os
import re
import string
import sys
import zlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from itertools import islice
from typing import Any, BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Serialize this module with the task closure so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HEADER_PREFIX = "#fields"
COMMENT_PREFIX = "#"

BLOCK_SIZE = 1 << 20
_BATCH_SIZE = 8 << 20
_BATCH_ROWS = 10_000
_RECORDS_PER_BLOCK = 1000
_COLUMN_NAME_TRANSLATION = str.maketrans(
    f"{string.ascii_uppercase}.", f"{string.ascii_lowercase}_"
)
_DATA_LINE_START = re.compile(rf"\n[^\n{COMMENT_PREFIX}]")
_FILE_READ_ERRORS = (OSError, EOFError, zlib.error, UnicodeDecodeError)

FileInfo = dict[str, Any]


class FileChanged(RuntimeError):
    """Raised when a file was rewritten or removed between inspection and reading its rows."""


class FileOpener:
    """Opens files by `path` relative to `base`, or from their `content` if `base` is None."""

    def __init__(self, base: str | None) -> None:
        self.base = base

    @cached_property
    def located(self) -> tuple[fs.FileSystem, str]:
        local_path = re.sub(r"\Afile:(//)?", "", self.base)
        if "://" not in local_path:
            return fs.LocalFileSystem(), os.path.abspath(local_path)
        return fs.FileSystem.from_uri(re.sub(r"\As3a://", "s3://", self.base))

    def entries(self, folder: str = "") -> list[fs.FileInfo]:
        filesystem, base = self.located
        path = f"{base}/{folder}"
        if isinstance(filesystem, fs.LocalFileSystem) and os.path.isdir(path):
            # Arrow's own listing would silently skip broken symlinks.
            return filesystem.get_file_info([entry.path for entry in os.scandir(path)])
        return filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))

    def tree(self, folder: str) -> Iterator[tuple[str, fs.FileInfo]]:
        """Yield (relative path, entry) pairs for a top-level folder, recursively.

        If `folder` is "", list only the direct children of the base.
        """
        filesystem, base = self.located
        selector = fs.FileSelector(f"{base}/{folder}", recursive=folder != "")
        for entry in filesystem.get_file_info(selector):
            yield entry.path.removeprefix(base).lstrip("/"), entry

    def is_folder(self) -> bool:
        filesystem, base = self.located
        return filesystem.get_file_info(base).type == fs.FileType.Directory

    def open(self, file: FileInfo) -> BinaryIO:
        if self.base is not None:
            filesystem, base = self.located
            return filesystem.open_input_stream(
                f"{base}/{file['path']}", compression=None
            )
        if file["content"] is None:
            raise OSError("the archive holds no content for this file")
        return io.BytesIO(file["content"])


class _HashingReader(io.RawIOBase):
    """Stream wrapper that hashes and counts the bytes read, up to `limit` bytes."""

    def __init__(
        self, stream: BinaryIO, algorithm: str, limit: int = sys.maxsize
    ) -> None:
        self._stream, self._limit = stream, limit
        self.hash = hashlib.new(algorithm, usedforsecurity=False)
        self.size = 0

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = self._stream.read(min(len(buffer), self._limit - self.size))
        self.hash.update(data)
        self.size += len(data)
        buffer[: len(data)] = data
        return len(data)


class _LogTextReader:
    """Single-pass text reader that normalizes line endings to LF."""

    def __init__(
        self, stream: BinaryIO, file: FileInfo, hash_text: bool = False
    ) -> None:
        self.stored = _HashingReader(stream, "md5", file.get("bytes_read", sys.maxsize))
        self.plain = io.BufferedReader(self.stored, 1 << 16)
        if file["path"].endswith(".gz"):
            if not self.plain.peek(1):
                raise EOFError("no gzip member")
            self.plain = gzip.GzipFile(fileobj=self.plain)
        if hash_text:
            self.plain = _HashingReader(self.plain, "sha256")
        self._text = io.TextIOWrapper(self.plain, encoding="utf-8")
        self.columns, self.lines_before_header = [], 0
        for line in self._text:
            if line.startswith(HEADER_PREFIX):
                self.columns = normalize_column_name(line.removesuffix("\n")).split(
                    "\t"
                )[1:]
                break
            self.lines_before_header += 1

    def blocks(self) -> Iterator[str]:
        """Yield the text after the header in blocks of whole lines, each without its final LF."""
        while block := self._text.read(BLOCK_SIZE):
            complete_block = (
                block if block.endswith("\n") else block + self._text.readline()
            )
            yield complete_block.removesuffix("\n")

    def quoted_records(self) -> Iterator[list[str]]:
        """Yield the data rows, allowing quoted fields to contain tabs and newlines."""
        csv.field_size_limit(2**31 - 1)
        for fields in csv.reader(self._text, delimiter="\t"):
            if fields and not fields[0].startswith(COMMENT_PREFIX):
                yield fields


def normalize_column_name(name: str) -> str:
    return name.translate(_COLUMN_NAME_TRANSLATION)


def get_header_problem(columns: Sequence[str]) -> str | None:
    if len(set(columns)) < len(columns):
        return "clashing_columns"
    return None if columns else "no_header"


def list_folder(access: FileOpener, row: FileInfo) -> Iterator[FileInfo]:
    """List the files in the row's `folder`, non-recursively."""
    for entry in access.entries(row["folder"]):
        if entry.type != fs.FileType.Directory:
            yield _build_file_info(f"{row['folder']}/{entry.base_name}", entry)


def list_tree(access: FileOpener, row: FileInfo) -> Iterator[FileInfo]:
    """List the files under the row's `folder`, recursively."""
    for path, entry in access.tree(row["folder"]):
        if entry.is_file:
            yield _build_file_info(path, entry)


def _build_file_info(path: str, entry: fs.FileInfo) -> FileInfo:
    mtime_micros = None if entry.mtime_ns is None else entry.mtime_ns // 1000
    return {"path": path, "modified_at": mtime_micros, "size_bytes": entry.size}


def read_content(access: FileOpener, file: FileInfo) -> Iterator[FileInfo]:
    """Yield the file's raw bytes, or an empty result if it cannot be read."""
    try:
        with access.open(file) as stream:
            yield {"content": stream.read()}
    except OSError:
        yield {}


def inspect(
    access: FileOpener, file: FileInfo, quoted: bool, hash_text: bool
) -> Iterator[FileInfo]:
    """Scan a whole file and yield its hash, columns, data row count and any `problem`.

    If the file's hash still matches `expected_hash`, skip parsing and yield only the hash.
    """
    try:
        if file.get("expected_hash"):
            with access.open(file) as stream:
                hashing_reader = _HashingReader(stream, "md5")
                while hashing_reader.read(BLOCK_SIZE):
                    pass
            if hashing_reader.hash.hexdigest() == file["expected_hash"]:
                yield {"file_hash": file["expected_hash"]}
                return
        with access.open(file) as stream:
            reader = _LogTextReader(stream, file, hash_text)
            if quoted:
                row_count = sum(1 for _ in reader.quoted_records())
            else:
                row_count = sum(
                    len(_DATA_LINE_START.findall("\n" + b)) for b in reader.blocks()
                )
    except _FILE_READ_ERRORS as error:
        yield {"problem": "unreadable", "error": f"{type(error).__name__}: {error}"}
        return
    yield {
        "problem": get_header_problem(reader.columns),
        "file_hash": reader.stored.hash.hexdigest(),
        "text_hash": reader.plain.hash.hexdigest() if hash_text else None,
        "bytes_read": reader.stored.size,
        "columns": reader.columns,
        "lines_before_header": reader.lines_before_header,
        "data_rows": row_count,
    }


def inspect_and_report(
    access: FileOpener, file: FileInfo, reports: FileOpener
) -> Iterator[FileInfo]:
    """Run `inspect` and write a single-line JSON report if the file has a problem.

    The report name is derived from the file's path, so task retries don't create duplicates.
    """
    for result in inspect(access, file, quoted=False, hash_text=False):
        if result["problem"]:
            filesystem, report_dir = reports.located
            filesystem.create_dir(report_dir)
            path_hash = hashlib.sha256(file["path"].encode()).hexdigest()
            report = {
                key: (file | result).get(key) for key in ("path", "problem", "error")
            }
            with filesystem.open_output_stream(
                f"{report_dir}/{path_hash}.json"
            ) as stream:
                stream.write(json.dumps(report).encode())
        yield result


def recheck(access: FileOpener, file: FileInfo) -> Iterator[FileInfo]:
    """Check whether the inspected bytes have since been modified or removed."""
    try:
        with _open_inspected_file(access, file) as reader:
            while reader.stored.read(BLOCK_SIZE):
                pass
    except FileChanged:
        yield {"has_changed": True}
    else:
        yield {"has_changed": False}


def read_blocks(access: FileOpener, file: FileInfo) -> Iterator[FileInfo]:
    """Yield the text after the header in blocks of whole lines, each with its first line number.

    A file with nothing after its header yields one empty result.
    """
    with _open_inspected_file(access, file) as reader:
        line_no = start_line_no = reader.lines_before_header + 2
        for block in reader.blocks():
            yield {"first_line_no": line_no, "text": block}
            line_no += block.count("\n") + 1
        if line_no == start_line_no:
            yield {}


def read_quoted_records(access: FileOpener, file: FileInfo) -> Iterator[FileInfo]:
    """Yield the parsed data rows in blocks, each with its first row number."""
    with _open_inspected_file(access, file) as reader:
        records, row_no = reader.quoted_records(), 1
        while block := list(islice(records, _RECORDS_PER_BLOCK)):
            size = sum(map(len, map("\t".join, block)))
            yield {"first_row_no": row_no, "records": block, "nested_size": size}
            row_no += len(block)


@contextmanager
def _open_inspected_file(
    access: FileOpener, file: FileInfo
) -> Iterator[_LogTextReader]:
    """Read exactly the bytes that were inspected, even if the file has grown since."""
    try:
        with access.open(file) as stream:
            reader = _LogTextReader(stream, file)
            yield reader
    except _FILE_READ_ERRORS as error:
        raise FileChanged(file["path"]) from error
    if reader.stored.hash.hexdigest() != file["file_hash"]:
        raise FileChanged(file["path"])


def map_files(
    batches: Iterator[pa.RecordBatch],
    action: Callable[[FileOpener, FileInfo], Iterator[FileInfo]],
    base: str | None,
    inputs: Sequence[str],
    kept: Sequence[str],
    added: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Apply `action` to each file and yield the results in small Arrow batches.

    Each output row has the file's `kept` columns followed by the result's `added` columns.
    """
    access = FileOpener(base)

    def build_batch(
        batch: pa.RecordBatch, indices: list[int], results: list[FileInfo]
    ) -> pa.RecordBatch:
        left = batch.select(kept).take(indices)
        right = pa.RecordBatch.from_pylist(results, schema=added)
        return pa.RecordBatch.from_arrays(
            left.columns + right.columns, [*kept, *added.names]
        )

    for batch in batches:
        source_indices, results, size = [], [], 0
        for index, file in enumerate(batch.select(inputs).to_pylist()):
            for result in action(access, file):
                source_indices.append(index)
                results.append(result)
                size += sum(
                    len(v) for v in result.values() if isinstance(v, (str, bytes))
                )
                size += result.get("nested_size", 0)
                if size >= _BATCH_SIZE or len(results) >= _BATCH_ROWS:
                    yield build_batch(batch, source_indices, results)
                    source_indices, results, size = [], [], 0
        if results:
            yield build_batch(batch, source_indices, results)
