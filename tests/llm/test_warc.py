"""All archives here, the damaged ones too, are made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib

import pytest

from tests.support.compare import assert_rows_equal, collect_dicts
from wiretally.llm.arc_records import ArcReader
from wiretally.llm.warc import (
    convert_to_warc,
    list_archives,
    read_warc,
    resolve_revisits,
)
from wiretally.llm.warc_records import convert_arc_records
from wiretally.session import create_small_df

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nServer: old\r\n\r\n"
EDGE_CASE_PAYLOAD = (
    b"\xff\0\r\n\r\nhttp://inner.test/ 1.1.1.1 19990101000000 text/html 3\nWARC/1.1\r\n"
)
LARGE_PAYLOAD = EDGE_CASE_PAYLOAD * 40_000


def build_record(
    version: int,
    url: str,
    block: bytes,
    date="19990102030405",
    content_type="text/html",
) -> bytes:
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {content_type}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def build_arc_records(version: int, *records: tuple) -> list[bytes]:
    file_header = (
        "filedesc://old.arc",
        f"{version} 0 Example\nURL IP-address and so on\n".encode(),
    )
    return [build_record(version, *record) for record in (file_header, *records)]


@pytest.mark.parametrize("version", [1, 2])
def test_maps_arc_headers_to_warc_fields(version):
    arc_records = build_arc_records(
        version,
        (
            "http://a.test/a b",
            HTTP_HEADERS + EDGE_CASE_PAYLOAD,
            "19990102030405",
            "text/html; charset=x",
        ),
        ("dns:a.test", b"192.0.2.1", "200001020304", "text/dns"),
        ("ftp://a.test/", b"", "20009999000000", "no-type"),
    )

    def convert(path: str) -> list:
        return list(
            convert_arc_records(
                ArcReader(io.BytesIO(b"".join(arc_records))), path, "new.warc"
            )
        )

    offsets, warc_records = zip(*convert("old.arc"))
    assert list(offsets) == [sum(map(len, arc_records[:i])) for i in range(4)]
    http_content_type = "application/http;msgtype=response"
    field_names = ("WARC-Type", "WARC-Target-URI", "WARC-Date", "Content-Type")
    assert [tuple(map(record.fields.get, field_names)) for record in warc_records] == [
        ("warcinfo", None, "1999-01-02T03:04:05Z", "application/warc-fields"),
        ("response", "http://a.test/a%20b", "1999-01-02T03:04:05Z", http_content_type),
        ("response", "dns:a.test", "2000-01-02T03:04:00Z", "text/dns"),
        (
            "resource",
            "ftp://a.test/",
            "2000-01-02T03:04:00Z",
            "application/octet-stream",
        ),
    ]
    assert convert("old.arc") == convert("old.arc")
    assert (
        len(
            {
                r.fields["WARC-Record-ID"]
                for _, r in convert("old.arc") + convert("b.arc")
            }
        )
        == 8
    )

    record_bytes = warc_records[1].with_payload_digest().serialised()
    for digest_name, content in (
        (b"Payload", EDGE_CASE_PAYLOAD),
        (b"Block", HTTP_HEADERS + EDGE_CASE_PAYLOAD),
    ):
        digest = base64.b32encode(hashlib.sha1(content).digest())
        assert (
            b"\r\nWARC-%s-Digest: sha1:%s\r\n" % (digest_name, digest) in record_bytes
        )
    assert re.match(
        rb"WARC/1.1\r\n.*\r\nWARC-Record-ID: <urn:uuid:[-0-9a-f]{36}>\r\n", record_bytes
    )
    assert record_bytes.endswith(
        b"Length: %d\r\n\r\n%s\r\n\r\n"
        % (len(HTTP_HEADERS + EDGE_CASE_PAYLOAD), HTTP_HEADERS + EDGE_CASE_PAYLOAD)
    )


def test_converts_directory_and_reads_it_back(spark, tmp_path):
    arc_dir = tmp_path / "old"
    warc_dir = tmp_path / "new"
    (arc_dir / "1999").mkdir(parents=True)
    small_record = ("http://small.test/", HTTP_HEADERS + b"x" * 999)
    members = build_arc_records(
        2,
        ("http://first.test/", HTTP_HEADERS + LARGE_PAYLOAD, "19980101000000"),
        small_record,
    )
    files = {
        "a.arc": b"".join(
            build_arc_records(
                1,
                *[("http://again.test/", HTTP_HEADERS + LARGE_PAYLOAD)] * 2,
                small_record,
            )
        ),
        "1999/b.arc.gz": b"".join(map(gzip.compress, members)),
        "torn.arc": b"stray line\n".join(
            build_arc_records(
                1, small_record, ("http://cut.test/", HTTP_HEADERS + b"abcd")
            )
        )[:-3],
        "foreign.arc": b"no archive\n",
        "empty.arc": b"",
        "notes.txt": b"ignored",
    }
    for name, content in files.items():
        (arc_dir / name).write_bytes(content)
    edge_case_paths_df = create_small_df(spark, [(None,), ("a.arc",)], "path string")
    archives_df = (
        list_archives(spark, str(arc_dir), "arc")
        .union(edge_case_paths_df)
        .selectExpr("*", "1 AS offset")
    )

    report_df = convert_to_warc(archives_df, str(arc_dir), str(warc_dir))
    assert_rows_equal(
        report_df.selectExpr(*report_df.columns[1:-1], "problem IS NULL AS is_sound"),
        [
            ("a.warc", 1, 3, 2, 0, True),
            ("1999/b.warc.gz", 2, 2, 0, 0, True),
            ("torn.warc", 1, 2, 0, 22, False),
            ("foreign.warc", None, 0, 0, 0, False),
            ("empty.warc", None, 0, 0, 0, True),
        ],
    )
    first_member = zlib.decompressobj(31).decompress(
        (warc_dir / "1999/b.warc.gz").read_bytes()
    )
    assert first_member.count(b"WARC-Type") == 1

    records_df = read_warc(
        list_archives(spark, str(warc_dir), "warc"), str(warc_dir), with_payload=True
    )
    actual = []
    for row in collect_dicts(
        resolve_revisits(records_df.filter("record_type <> 'warcinfo'"), "payload")
    ):
        payload = (row["original"] or row)["payload"]
        assert row["payload_digest"] == hashlib.sha1(payload).hexdigest()
        assert (row["payload_bytes"], row["http_head"]) == (
            len(payload),
            HTTP_HEADERS.decode(),
        )
        actual.append((row["url"], row["record_type"], payload, row["problem"]))
    assert sorted(actual) == [
        *[("http://again.test/", "revisit", LARGE_PAYLOAD, None)] * 2,
        ("http://cut.test/", "response", b"ab", None),
        ("http://first.test/", "response", LARGE_PAYLOAD, None),
        *[("http://small.test/", "response", b"x" * 999, None)] * 3,
    ]
    with pytest.raises(FileExistsError):
        convert_to_warc(archives_df, str(arc_dir), str(warc_dir))

    (warc_dir / "bad.warc").write_bytes(
        (warc_dir / "torn.warc").read_bytes().replace(b"xxx", b"xyx")[:-9]
    )
    corrupt_df = read_warc(
        create_small_df(spark, [("bad.warc",)], "path string"), str(warc_dir)
    )
    problems_df = corrupt_df.selectExpr(
        "record_type", "problem IS NOT NULL AS is_damaged"
    )
    assert_rows_equal(
        problems_df, [("warcinfo", False), ("response", True), (None, True)]
    )


def test_empty_file_list_returns_no_records(spark, tmp_path):
    empty_df = create_small_df(spark, [], "path string")
    directory = str(tmp_path)
    report_df = convert_to_warc(empty_df, directory, directory)
    assert resolve_revisits(read_warc(report_df, directory)).collect() == []
