"""Parse and serialise WARC 1.1 records, and build them from ARC records."""

from __future__ import annotations

import hashlib
import re
import uuid
from base64 import b32decode, b32encode
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO
from urllib.parse import quote

from wiretally.llm.arc_records import ArcReader, InvalidArchiveError, read_up_to

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http;msgtype=response"

_BLANK_LINE_PATTERN = re.compile(rb"\n\r?\n")
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_MAX_LINE_BYTES = 4 << 20


@dataclass(frozen=True)
class WarcRecord:
    fields: Mapping[str, str]
    block: bytes

    def split(self) -> tuple[bytes, bytes]:
        """Split the block into HTTP headers (empty for non-HTTP records) and the raw payload."""
        if not self.fields.get("Content-Type", "").startswith("application/http"):
            return b"", self.block
        blank_line = _BLANK_LINE_PATTERN.search(self.block)
        end = blank_line.end() if blank_line else len(self.block)
        return self.block[:end], self.block[end:]

    def with_payload_digest(self) -> WarcRecord:
        digest = {"WARC-Payload-Digest": labelled_digest(self.split()[1])}
        return WarcRecord({**self.fields, **digest}, self.block)

    def as_revisit(self, record_id: str, url: str, date: str) -> WarcRecord:
        """Return a revisit record that omits the payload and references the original record."""
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": record_id,
            "WARC-Refers-To-Target-URI": url,
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
        }
        return WarcRecord({**self.fields, **revisit_fields}, self.split()[0])

    def serialised(self) -> bytes:
        block_fields = {
            "WARC-Block-Digest": labelled_digest(self.block),
            "Content-Length": len(self.block),
        }
        lines = "".join(
            f"{k}: {value}\r\n" for k, value in {**self.fields, **block_fields}.items()
        )
        return b"".join([f"WARC/1.1\r\n{lines}\r\n".encode(), self.block, b"\r\n\r\n"])


def sha1(content: bytes) -> bytes:
    return hashlib.sha1(content, usedforsecurity=False).digest()


def labelled_digest(content: bytes) -> str:
    return f"sha1:{b32encode(sha1(content)).decode()}"


def parse_sha1_digest(value: str) -> str | None:
    """Parse a Base32 or hex SHA-1 digest header into hex, or return None if unrecognised."""
    if match := re.fullmatch(
        r"sha-?1:(?:([a-z2-7]{32})|([0-9a-f]{40}))", value.lower()
    ):
        return match[2] or b32decode(match[1].upper()).hex()
    return None


def convert_arc_records(
    reader: ArcReader, path: str, warc_name: str
) -> Iterator[tuple[int, WarcRecord]]:
    """Yield the offset and equivalent WARC record for each record of the ARC file at `path`.

    Record IDs are derived from the path, offset, URL and date, so conversion is deterministic. A
    version block becomes a `warcinfo` record, HTTP and DNS responses become `response` records, and
    anything else becomes a `resource`. An invalid date falls back to the previous record's date.
    """
    date, warcinfo_ref = datetime(1970, 1, 1), {}
    for record in reader:
        date = record.date or date
        record_id = uuid.uuid5(
            uuid.NAMESPACE_URL, f"{path} {record.offset} {record.url} {date}"
        )
        fields = {
            "WARC-Record-ID": f"<{record_id.urn}>",
            "WARC-Date": f"{date.isoformat()}Z",
        }
        if record.describes_file:
            warcinfo_ref = {"WARC-Warcinfo-ID": fields["WARC-Record-ID"]}
            yield record.offset, _build_warcinfo(fields, warc_name, path, record.block)
            continue

        is_http = record.block.startswith(b"HTTP/")
        record_type = (
            "response" if is_http or record.url.startswith("dns:") else "resource"
        )
        mime_type = (
            record.content_type
            if "/" in record.content_type
            else "application/octet-stream"
        )
        fields = {
            "WARC-Type": record_type,
            **fields,
            **warcinfo_ref,
            "WARC-Target-URI": _escape_uri(record.url),
        }
        fields["Content-Type"] = (
            HTTP_RESPONSE if is_http else " ".join(mime_type.split())
        )
        if record.ip not in ("-", "0.0.0.0"):
            fields["WARC-IP-Address"] = record.ip
        if record.is_cut:
            fields["WARC-Truncated"] = "unspecified"
        yield record.offset, WarcRecord(fields, record.block)


def _build_warcinfo(
    fields: Mapping[str, str], name: str, path: str, version_block: bytes
) -> WarcRecord:
    info_fields = {
        "WARC-Filename": _escape_uri(name),
        "Content-Type": "application/warc-fields",
    }
    lines = [
        b"format: WARC File Format 1.1",
        f"converted-from: {_escape_uri(path)}".encode(),
    ]
    lines += [
        b"arc-version-block: " + line
        for line in version_block.splitlines()
        if line.strip()
    ]
    return WarcRecord(
        {"WARC-Type": "warcinfo", **fields, **info_fields}, b"\r\n".join([*lines, b""])
    )


def _escape_uri(text: str) -> str:
    return _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), text)


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield WARC records from a decompressed stream, normalising header names to title case."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise InvalidArchiveError("a record does not begin with its WARC version")
        fields: dict[str, str] = {}
        while line := stream.readline(_MAX_LINE_BYTES).rstrip():
            if line[:1] in b" \t" and fields:
                fields[next(reversed(fields))] += " " + line.strip().decode(
                    errors="replace"
                )
            else:
                name, _, value = line.decode(errors="replace").partition(":")
                fields[name.title()] = value.lstrip(" \t")
        if not re.fullmatch("[0-9]{1,18}", fields.get("Content-Length", "")):
            raise InvalidArchiveError("a record does not state its length")
        block = read_up_to(stream, int(fields["Content-Length"]))
        if len(block) < int(fields["Content-Length"]):
            raise EOFError("the file ends inside a record")
        yield WarcRecord(fields, block)
