"""Test the raw log file audits against plain Python reference implementations."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from tests.support.compare import assert_rows_equal, read_table_rows
from tests.support.raw_files import (
    build_edge_case_archive,
    get_snapshot_at,
    write_files,
)
from tests.support.slow_import import LogFile, list_valid_files
from wiretally.plans import archive
from wiretally.sources.archive import latest_versions, pack_log_folder
from wiretally.sources.tables import read_table
from wiretally.storage import Store

# Matches a quoted cell with optional trailing text, or an unquoted cell, plus its terminator.
_CELL = re.compile(r'(?:"((?:[^"]|"")*)"?)?([^\t\n]*)(\t|\n|\Z)')


@pytest.fixture
def files(tables) -> list[LogFile]:
    return list_valid_files(get_snapshot_at(read_table_rows(tables, "log_archive")))


def test_detects_duplicate_files_regardless_of_name_and_compression(
    spark, tables, files
):
    versions = sorted(
        read_table_rows(tables, "log_archive"), key=lambda v: v["modified_at"]
    )
    modified_at = {version["path"]: version["modified_at"] for version in versions}
    files_by_content = defaultdict(list)
    for file in sorted(files, key=lambda file: (modified_at[file.path], file.path)):
        files_by_content[file.text].append(file)
    expected = [
        (duplicate.path, original.path, len(duplicates) + 1, len(duplicate.rows))
        for original, *duplicates in files_by_content.values()
        for duplicate in duplicates
        if duplicate.rows
    ]
    assert expected
    assert_rows_equal(archive.duplicate_log_files(spark, tables), expected)


def test_pack_log_folder_archives_each_file_version_once(spark, tmp_path):
    initial = {
        path: content
        for path, content in get_snapshot_at(build_edge_case_archive()).items()
        if content is not None
    }
    changed = {"2025-03-02/conn.grows.log": b"more", "new/deep/file": b""}
    for files in (initial, changed, {}):
        logs_dir = write_files(tmp_path / "logs", files)
        assert pack_log_folder(spark, logs_dir, str(tmp_path)) == len(files)

    archive_df = read_table(spark, str(tmp_path), "log_archive")
    assert_rows_equal(
        archive_df.select("path", "content"), [*initial.items(), *changed.items()]
    )
    assert_rows_equal(
        latest_versions(archive_df).select("path", "content"),
        (initial | changed).items(),
    )


def test_header_drift_compares_against_most_common_layout(spark, tables, files):
    files_by_layout = defaultdict(list)
    for file in files:
        files_by_layout[file.log_type, ",".join(file.columns)].append(file)
    expected = []
    for (log_type, layout), layout_files in files_by_layout.items():
        candidate_keys = (key for key in files_by_layout if key[0] == log_type)
        baseline_key = min(
            candidate_keys, key=lambda key: (-len(files_by_layout[key]), key)
        )
        columns = set(layout_files[0].columns)
        baseline_columns = set(files_by_layout[baseline_key][0].columns)
        dates = [file.date for file in layout_files]
        drift = (
            layout == baseline_key[1],
            sorted(columns - baseline_columns),
            sorted(baseline_columns - columns),
        )
        expected.append(
            (log_type, layout, len(layout_files), min(dates), max(dates), *drift)
        )
    assert_rows_equal(archive.header_drift(spark, tables), expected)


def test_ragged_line_audit_counts_all_lines_and_stores_ragged_lines(
    spark, tables, files, tmp_path
):
    expected_totals, expected_ragged = [], []
    for file in files:
        line_types = [_classify_line(line, len(file.columns)) for line in file.body]
        counts = map(
            Counter(line_types).__getitem__,
            ["blank", "comment", "short", "long", "exact"],
        )
        expected_totals.append((file.path, file.header_at, *counts))
        numbered_lines = enumerate(zip(line_types, file.body), start=file.header_at + 2)
        expected_ragged += [
            (file.path, n, *entry)
            for n, entry in numbered_lines
            if entry[0] in ("short", "long")
        ]

    assert_rows_equal(
        archive.ragged_line_audit(spark, tables, str(tmp_path)), expected_totals
    )
    assert_rows_equal(Store(spark, str(tmp_path)).read("ragged_lines"), expected_ragged)


def test_quoted_cells_can_contain_tabs_and_newlines(spark, tables, files):
    expected = [
        (file.path, row_no, *map(row.get, ["uid", "uri", "user_agent", "status_code"]))
        for file in files
        if file.log_type == "http"
        for row_no, row in enumerate(_parse_quoted_rows(file), start=1)
    ]
    assert_rows_equal(archive.parse_quoted_cells(spark, tables), expected)


def test_parses_escaped_and_unterminated_quotes(spark, odd_tables):
    parsed_df = archive.parse_quoted_cells(spark, odd_tables).filter(
        "path LIKE '%quotes%'"
    )
    uris = [row.uri for row in parsed_df.orderBy("row_no").collect()]
    assert uris == ["/a\tb", '/c\n#inside\n\n"d"ef', '/g"h', "/open\n#close\n"]


def _classify_line(line: str, column_count: int) -> str:
    if line[:1] in ("", "#"):
        return "comment" if line else "blank"
    cell_count = len(line.split("\t"))
    return (
        "short"
        if cell_count < column_count
        else "long" if cell_count > column_count else "exact"
    )


def _parse_quoted_rows(file: LogFile) -> list[dict[str, str]]:
    parts = re.sub("\r\n?", "\n", file.text).split("\n", file.header_at + 1)
    rows, cells = [], []
    for match in _CELL.finditer("".join(parts[file.header_at + 1 :])):
        if not cells and match[0] in ("", "\n"):
            continue
        cells.append((match[1] or "").replace('""', '"') + match[2])
        if match[3] != "\t":
            if not cells[0].startswith("#"):
                rows.append(
                    dict.fromkeys(file.columns, "") | dict(zip(file.columns, cells))
                )
            cells = []
    return rows
