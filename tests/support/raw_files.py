"""Raw log files for tests. All files, including the corrupt ones, are synthetic."""

from __future__ import annotations

import gzip
import os
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

FileVersion = dict[str, Any]

CONN_FIELDS = "ts uid id.orig_h orig_bytes"


def build_log_file(fields: str, *lines: str, newline: str = "\n") -> bytes:
    """Build the contents of a log file, converting spaces in `fields` and `lines` to tabs."""
    file_lines = ["#separator", f"#fields {fields}", "#types", *lines, "#close", ""]
    return newline.join(file_lines).replace(" ", "\t").encode()


def packed(content: bytes) -> bytes:
    return gzip.compress(content, mtime=0)


def write_files(output_dir: Path, files: Mapping[str, bytes | None]) -> str:
    """Write `files` under `output_dir`, creating a dangling symlink where the content is None."""
    for name, content in files.items():
        path = output_dir / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.unlink(missing_ok=True)
        if content is None:
            os.symlink(output_dir / "nowhere", path)
        else:
            path.write_bytes(content)
    return str(output_dir)


def get_snapshot_at(
    versions: Iterable[FileVersion], as_of: datetime = datetime.max
) -> dict[str, bytes | None]:
    """Return the content of each path's latest version at or before `as_of`."""
    sorted_versions = sorted(versions, key=lambda version: version["modified_at"])
    return {
        v["path"]: v["content"] for v in sorted_versions if v["modified_at"] <= as_of
    }


def build_edge_case_archive() -> list[FileVersion]:
    """Build `log_archive` rows with file versions covering every kind of defect."""
    early = datetime(2025, 3, 5)
    middle = datetime(2025, 3, 10)
    late = datetime(2025, 3, 15)
    one_row = build_log_file(CONN_FIELDS, "1741000000.5 C1 10.0.0.1 100")
    two_rows = build_log_file(
        CONN_FIELDS, "1741000000.5 C1 10.0.0.1 100", "1741000030 C2 - -"
    )
    versions_by_path = {
        "2025-03-02/conn.grows.log": [(early, one_row), (late, two_rows)],
        "2025-03-02/conn.flips.log": [
            (early, one_row),
            (middle, two_rows),
            (late, one_row),
        ],
        "2025-03-02/conn.touched.log": [
            (early, two_rows),
            (middle + timedelta(seconds=0.25), two_rows),
        ],
        "2025-03-02/conn.breaks.log.gz": [
            (early, packed(one_row)),
            (middle, packed(two_rows)[:-9]),
        ],
        "2025-03-02/conn.heals.log": [
            (early, None),
            (early + timedelta(1e-5), None),
            (late, two_rows),
        ],
        "2025-03-02/conn.empties.log": [
            (early, two_rows),
            (middle, build_log_file(CONN_FIELDS)),
        ],
        "2025-03-02/conn.unseen.log": [
            (early, one_row),
            (middle, two_rows),
            (middle + timedelta(1), one_row),
        ],
        "2025-03-14/conn.newest.log": [
            (late, build_log_file(f"{CONN_FIELDS} vlan", "1741900000 C9 h 1 7"))
        ],
    }
    versions_by_path |= {
        path: [(early, content)]
        for path, content in _build_edge_case_files(one_row).items()
    }
    return [
        {
            "path": path,
            "modified_at": modified_at,
            "size_bytes": len(content or b"?"),
            "content": content,
        }
        for path, versions in versions_by_path.items()
        for modified_at, content in versions
    ]


def _build_edge_case_files(valid_log: bytes) -> dict[str, bytes | None]:
    ragged_lines = [
        "1741200000 C3",
        "1741200001 C4 h 5 surplus",
        "",
        " ",
        "   ",
        "junk C5  ",
    ]
    quoted_lines = ['C1 "/a b" x', 'C2 "/c', "#inside", "", '""d""e"f y']
    quoted_lines += ['"#c" z', 'C3 /g"h', 'C4 "/open']
    return {
        "2025-03-06/conn.00:00:00-01:00:00.log.gz": packed(
            build_log_file(CONN_FIELDS, *ragged_lines)
        ),
        "2025-03-06/conn.00:00:00-01:00:00.log": build_log_file(
            CONN_FIELDS, *ragged_lines
        ),
        "2025-03-06/conn.crlf.log": build_log_file(
            CONN_FIELDS, *ragged_lines, newline="\r\n"
        ),
        "2025-03-06/conn.cr.log": build_log_file(
            CONN_FIELDS, *ragged_lines, newline="\r"
        ),
        "2025-03-06/conn.members.log.gz": packed(valid_log[:50])
        + packed(valid_log[50:]),
        "2025-03-06/CONN.reordered.log": build_log_file(
            "UID ts", "C6 1741200002", "#fields a", "C7 0"
        ),
        "2025-03-06/conn.preamble.log": b"stray\tline\n\n"
        + valid_log.removesuffix(b"\n#close\n"),
        "2025-03-06/conn.wider.log": build_log_file(
            f"{CONN_FIELDS} extra", "1741200003 C8 h 1 x"
        ),
        "2025-03-06/conn.wider-empty.log": build_log_file(f"{CONN_FIELDS} unused"),
        "2025-03-06/conn.bare-header.log": b"#fields\tts",
        "2025-03-06/conn.one-blank.log": b"#fieldsx\tts\n\n",
        "2025-03-06/conn.odd breaks %20.log": build_log_file(
            CONN_FIELDS, "1 a\x0bb\x0c\x1c\x85 \x00 h 1"
        ),
        "2025-03-06/conn.clash.log": build_log_file("id.a ID_A", "1 2"),
        "2025-03-06/conn.no-columns.log": b"#fields\n1\n#fields\tts\n2\n",
        "2025-03-06/conn.json.log": b'{"ts": 1}\n',
        "2025-03-06/conn.empty.log": b"",
        "2025-03-06/conn.empty.log.gz": b"",
        "2025-03-06/conn.not-packed.log.gz": valid_log,
        "2025-03-06/conn.trailing.log.gz": packed(valid_log) + b"garbage",
        "2025-03-06/conn.latin1.log": valid_log + b"caf\xe9\n",
        "2025-03-06/conn.locked.log": None,
        "2025-03-06/capture-loss.log": build_log_file(
            "ts gaps", "1741200000 3", "1741200000 3"
        ),
        "2025-03-06/empty-type.log": build_log_file("a b"),
        "2025-03-06/_hidden.log": build_log_file("_day É é `q` a,b ", "1 2 3 4 5 6"),
        "2025-03-06/.log": build_log_file("a", "1"),
        "2025-03-06/http.quotes.log": build_log_file(
            "uid uri user_agent", *quoted_lines, newline="\r\n"
        ),
        "2025-3-6/conn.unpadded.log": valid_log,
        "2025-3-6/http.a.log": build_log_file("uid id.resp_p status_code", "C1 80 200"),
        "2025-03-06/notes.txt": valid_log,
        "2025-03-06/conn.LOG": valid_log,
        "2025-03-06/extract/conn.log": valid_log,
        "2025-03-13/folder.log/conn.log": valid_log,
        "2025-02-30/conn.log": valid_log,
        "2025-03-06x/conn.log": valid_log,
        "current/conn.log": valid_log,
        "conn.log": valid_log,
        **{
            f"2025-02-{day}/dns.log": build_log_file("ts query", f"1 n{day}")
            for day in range(10, 14)
        },
    }
