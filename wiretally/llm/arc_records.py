"""Reader for versions 1 and 2 of the ARC format used by early web crawls.

A file is a sequence of records, each consisting of a header line, a content block of the declared
length and a line feed. The first record holds file metadata, including the format version of the
subsequent headers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

_HEADER_START = (
    rb"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{8,17}) (?P<content_type>.{1,255})"
)
_HEADER_END = rb" (?P<length>\d{1,18}) ?\r?\n"
_VERSION_2_FIELDS = (
    rb" (?:\d+|-) (?P<checksum>\S+) (?P<location>\S+) \d+ (?P<file_name>\S+)"
)

# Header pattern by format version. Old crawlers left spaces in URLs and content types.
HEADER_PATTERNS = {
    1: re.compile(_HEADER_START + _HEADER_END),
    2: re.compile(_HEADER_START + _VERSION_2_FIELDS + _HEADER_END),
}

_VERSION = re.compile(rb"([12]) ")
_READ_CHUNK_BYTES = 1 << 20


class InvalidArchiveError(ValueError):
    """Raised when a file does not start with a valid header for its format."""


@dataclass(frozen=True)
class ArcRecord:
    """An ARC record. `offset` is in decompressed bytes, and `is_cut` marks truncation at EOF."""

    offset: int
    url: str
    ip: str
    date: datetime | None
    content_type: str
    block: bytes
    is_cut: bool

    @property
    def describes_file(self) -> bool:
        return self.url.startswith("filedesc:")


class ArcReader:
    """Streaming reader for the records of a decompressed ARC file.

    Lines that fail to parse as a header, e.g. after an incorrect record length, are skipped and
    counted in `skipped_bytes`.
    """

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self.version: int | None = None
        self.skipped_bytes = 0

    def __iter__(self) -> Iterator[ArcRecord]:
        offset = 0
        while line := self._stream.readline(_READ_CHUNK_BYTES):
            start, offset = offset, offset + len(line)
            if not line.strip():
                continue
            if not (header := self._header(line)):
                self.skipped_bytes += len(line)
                continue
            block = read_up_to(self._stream, int(header["length"]))
            offset += len(block)
            url, ip, content_type = map(
                _text, header.group("url", "ip", "content_type")
            )
            is_truncated = len(block) < int(header["length"])
            record = ArcRecord(
                start,
                url,
                ip,
                _parse_date(header["date"]),
                content_type,
                block,
                is_truncated,
            )
            if record.describes_file:
                if not (version_match := _VERSION.match(block)):
                    raise InvalidArchiveError(
                        "the version block names neither version 1 nor 2"
                    )
                self.version = int(version_match[1])
            yield record

    def _header(self, line: bytes) -> re.Match | None:
        if line.startswith(b"filedesc:"):
            return HEADER_PATTERNS[2].fullmatch(line) or HEADER_PATTERNS[1].fullmatch(
                line
            )
        if self.version is None:
            raise InvalidArchiveError("the file does not begin with a version block")
        return HEADER_PATTERNS[self.version].fullmatch(line)


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so file size bounds memory even if `length` is huge."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _text(field: bytes) -> str:
    try:
        return field.decode()
    except UnicodeDecodeError:
        return field.decode("latin-1")


def _parse_date(digits: bytes) -> datetime | None:
    """Parse a UTC YYYYMMDDhhmmss timestamp, or return None if it is invalid.

    Some crawlers wrote fewer or more digits, so the input is zero-padded or truncated to 14.
    """
    padded = digits.ljust(14, b"0")
    try:
        return datetime(
            int(padded[:4]), *(int(padded[i : i + 2]) for i in range(4, 14, 2))
        )
    except ValueError:
        return None
