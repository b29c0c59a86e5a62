"""Rows come back from damaged files, all of which are made up for the tests."""

from __future__ import annotations

import gzip
from datetime import datetime

from tests.support.compare import assert_rows_equal
from tests.support.made_up import create_log_df
from tests.support.raw_files import build_log_file, packed
from wiretally.plans.salvage import UNRECOVERED_TABLE, salvage_unreadable_files
from wiretally.sources.damaged import salvage
from wiretally.storage import Store

TEXT = b"stray\n#fields\tts\tUID\r\n1\ta\tsurplus\r#note\n\n2\n3\tlast"
JSON_LINES = [
    b' {"ts": 1.50, "UID": "x", "uid": "\\u00e9", "id.orig_h": [1,  true], "more": null} ',
    b'{"ts": NaN}',
    b'{"ts": 1} {}',
    b"[1]",
    b"{ }",
]


def test_salvages_recoverable_rows_for_each_corruption_type(spark, tmp_path):
    files = {
        "a.sound.log": TEXT,
        "a.plain.log.gz": TEXT,
        "a.torn.log.gz": packed(TEXT[:9]) + gzip.compress(TEXT[9:], 0)[:-10],
        "a.packed.log": packed(
            build_log_file("ts", "caf", "4").replace(b"caf", b"caf\xe9")
        ),
        "b.json.log": b"\n".join(JSON_LINES),
        "c.garbage.log.gz": packed(TEXT) + b"x",
        "c.clash.log.gz": build_log_file("a A", "1 2"),
        "c.empty.log": b"",
        "c.locked.log": None,
    }
    versions = [
        {"path": f"2025-03-01/{name}", "content": content}
        for name, content in files.items()
    ]
    archive_df = create_log_df(
        spark, "log_archive", versions, modified_at=datetime(2025, 3, 2)
    )
    recovered_df = salvage_unreadable_files(
        spark, {"log_archive": archive_df.coalesce(1)}, str(tmp_path)
    )
    assert_rows_equal(
        recovered_df.selectExpr(
            "split(path, '[.]')[1]", "row_no", "format", "ts", "uid", "id_orig_h"
        ),
        [
            ("plain", 1, "tsv", "1", "a", None),
            ("plain", 2, "tsv", "2", "", None),
            ("plain", 3, "tsv", "3", "last", None),
            ("torn", 1, "tsv", "1", "a", None),
            ("torn", 2, "tsv", "2", "", None),
            ("packed", 1, "tsv", "4", None, None),
            ("json", 1, "json", "1.50", "é", "[1,  true]"),
            ("json", 2, "json", None, None, None),
        ],
    )
    store = Store(spark, str(tmp_path))
    assert store.read("a_log").count() == 6 and "more" in store.read("b_log").columns
    expected_reasons = [("damaged_gzip",), ("clashing_columns",), ("no_rows",)]
    assert_rows_equal(store.read(UNRECOVERED_TABLE).select("reason"), expected_reasons)


def test_large_file_is_split_into_numbered_blocks():
    content = packed(build_log_file("ts", *map(str, range(30_500))))[:-8]
    blocks = list(salvage(None, {"content": content}))
    assert [block["first_row_no"] for block in blocks] == list(range(1, 30_500, 1000))
    assert blocks[-1]["rows"][-1] == [("ts", "30499")]
