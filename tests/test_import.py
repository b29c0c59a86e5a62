"""Test the importer on real log folders against a plain Python reference model."""

from __future__ import annotations

import os
from datetime import datetime
from pathlib import Path

import pytest

from tests.support.compare import assert_rows_equal, read_table_rows, collect_tuples
from tests.support.raw_files import (
    CONN_FIELDS,
    build_log_file,
    build_edge_case_archive,
    packed,
    get_snapshot_at,
    write_files,
)
from tests.support.slow_import import ReferenceStore, get_latest_folders
from wiretally.ingest import (
    ImportConfig,
    ImportOptions,
    ImportRun,
    NoLogFolders,
    compact_store,
    import_logs,
    loader,
    reports,
)
from wiretally.plans.dashboard import top_dns_queries, top_originators
from wiretally.sources.imported import SOURCE_PATH_COLUMN, ImportedLogs, stored_name

SNAPSHOT_TIMES = [datetime(2025, 3, 6), datetime(2025, 3, 12), datetime.max]
TRUST_METADATA_OPTIONS = ImportOptions(trust_size_and_time=True)
ONE_ROW = build_log_file(CONN_FIELDS, "1741000000 C1 10.0.0.1 100")
TWO_ROWS = ONE_ROW + b"1741000001\tC2\t10.0.0.1\t20\n"


@pytest.fixture
def logs_dir(tmp_path) -> Path:
    return tmp_path / "logs"


@pytest.fixture
def store_dir(tmp_path) -> str:
    return str(tmp_path / "store")


def assert_run_matches_model(
    run: ImportRun, model: ReferenceStore, outcomes: list
) -> None:
    expected = [
        (
            file.path,
            file.log_type,
            status,
            file.hash if status == "imported" else None,
            row_count,
        )
        for file, status, row_count in outcomes
    ]
    assert_rows_equal(reports.get_file_outcomes(run), expected)
    row_counts = [row_count for _, _, row_count in outcomes]
    assert run.totals.files_skipped == row_counts.count(0)
    assert run.totals.files_processed == len(row_counts) - row_counts.count(0)
    assert (run.totals.rows_imported, run.totals.rows_stored) == (
        sum(row_counts),
        model.rows_stored(),
    )
    assert run.logs.columns == model.columns


def assert_store_matches_model(logs: ImportedLogs, model: ReferenceStore) -> None:
    for log_type, columns in model.columns.items():
        quoted_columns = (f"`{stored_name(column)}`" for column in columns)
        assert_rows_equal(
            logs.table(log_type).select(SOURCE_PATH_COLUMN, *quoted_columns),
            model.table(log_type),
        )
    expected_ledger = [
        (
            path,
            file.hash,
            len(file.rows),
            run_no,
            model.loads[path],
            model.rows_stored(path),
        )
        for path, (run_no, file) in model.ledger.items()
    ]
    columns = [
        "filepath",
        "file_hash",
        "rows_imported",
        "run_no",
        "loads",
        "rows_stored",
    ]
    assert_rows_equal(logs.ledger().select(columns), expected_ledger)
    assert_rows_equal(
        reports.get_ledger_with_row_counts(logs).select(columns), expected_ledger
    )


def test_imported_tables_match_source_files(spark, tables, logs_dir, store_dir):
    files = get_snapshot_at(read_table_rows(tables, "log_archive"))
    model = ReferenceStore()
    run = import_logs(spark, write_files(logs_dir, files), store_dir)
    assert_run_matches_model(run, model, model.run(files))
    assert_store_matches_model(run.logs, model)


@pytest.mark.parametrize("lenient", [False, True], ids=["append", "widen_and_replace"])
def test_incremental_imports_handle_new_modified_and_corrupt_files(
    spark, logs_dir, store_dir, lenient
):
    options = ImportOptions(add_new_columns=lenient, replace_changed_files=lenient)
    model = ReferenceStore(add_new_columns=lenient, replace_changed_files=lenient)
    for snapshot_time in SNAPSHOT_TIMES:
        files = get_snapshot_at(build_edge_case_archive(), snapshot_time)
        run = import_logs(spark, write_files(logs_dir, files), store_dir, options)
        assert_run_matches_model(run, model, model.run(files))
    noop_run = import_logs(spark, str(logs_dir), store_dir, options)
    assert_run_matches_model(noop_run, model, model.run(files))
    assert noop_run.totals.rows_imported == 0
    assert_store_matches_model(noop_run.logs, model)

    compact_store(spark, store_dir)
    compacted_logs = ImportedLogs.open(spark, store_dir)
    assert compacted_logs.types_with_replaced_rows == []
    assert_store_matches_model(compacted_logs, model)


def test_days_option_counts_existing_folders(spark, logs_dir, store_dir):
    files = get_snapshot_at(build_edge_case_archive())
    model = ReferenceStore()
    folders = get_latest_folders(files, days=3)
    assert folders == ["2025-03-14", "2025-03-13", "2025-3-6"]
    run = import_logs(
        spark, write_files(logs_dir, files), store_dir, ImportOptions(days=3)
    )
    assert_run_matches_model(run, model, model.run(files, folders))
    folder_totals = [
        ("2025-03-14", 1, 0, 1),
        ("2025-03-13", 0, 0, 0),
        ("2025-3-6", 2, 0, 2),
    ]
    assert_rows_equal(
        reports.get_folder_totals(run), [*folder_totals, ("total", 3, 0, 3)]
    )


def test_imports_single_date_folder(spark, logs_dir, store_dir):
    write_files(
        logs_dir, {f"{day}/conn.log": TWO_ROWS for day in ("2025-03-06", "2025-3-6")}
    )
    run = import_logs(
        spark, f"file://{logs_dir}/2025-03-06/", store_dir, ImportOptions(days=7)
    )
    columns = ["ts", "uid", "id_orig_h", "orig_bytes"]
    assert_rows_equal(reports.summarise_tables(run.logs), [("conn", columns, 1, 2)])
    assert import_logs(spark, str(logs_dir), store_dir).totals.rows_stored == 4


@pytest.mark.parametrize("folder", ["", "missing", "2025-03-06", "2025-02-30"])
def test_import_fails_without_date_folders(spark, logs_dir, store_dir, folder):
    write_files(logs_dir, {"current/conn.log": ONE_ROW, "2025-02-30/conn.log": ONE_ROW})
    with pytest.raises(NoLogFolders):
        import_logs(spark, str(logs_dir / folder), store_dir)


def test_interrupted_import_hides_uncommitted_rows_and_resumes_on_next_run(
    spark, logs_dir, store_dir
):
    files = {"2025-03-02/conn.log": ONE_ROW, "2025-03-01/conn.log": TWO_ROWS}
    write_files(logs_dir, files)

    def interrupt_at_older_folder(load_result: loader.Load) -> None:
        if load_result.rows_imported == 2:
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        options = ImportOptions(dates_per_commit=1)
        import_logs(spark, str(logs_dir), store_dir, options, interrupt_at_older_folder)
    partial_logs = ImportedLogs.open(spark, store_dir)
    assert any("conn_log" in folder for folder in partial_logs.store.unused_folders())
    assert_rows_equal(
        reports.reconcile_row_counts(partial_logs), [("conn", 1, 1, 1, 1)]
    )

    run = import_logs(spark, str(logs_dir), store_dir)
    assert run.totals.rows_imported == 2
    assert_rows_equal(reports.reconcile_row_counts(run.logs), [("conn", 2, 3, 3, 2)])


def test_detects_change_with_same_size_and_mtime_unless_metadata_is_trusted(
    spark, logs_dir, store_dir
):
    import_logs(
        spark, write_files(logs_dir, {"2025-03-01/conn.log": ONE_ROW}), store_dir
    )
    path = logs_dir / "2025-03-01/conn.log"
    original_stat = path.stat()
    path.write_bytes(ONE_ROW.replace(b"C1", b"C7"))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    assert (
        import_logs(
            spark, str(logs_dir), store_dir, TRUST_METADATA_OPTIONS
        ).totals.rows_imported
        == 0
    )
    assert import_logs(spark, str(logs_dir), store_dir).totals.rows_imported == 1


def test_mtime_change_is_recorded_only_when_metadata_is_trusted(
    spark, logs_dir, store_dir
):
    import_logs(
        spark, write_files(logs_dir, {"2025-03-01/conn.log": ONE_ROW}), store_dir
    )
    os.utime(logs_dir / "2025-03-01/conn.log", (1, 1))
    load_results = []
    for options in (None, TRUST_METADATA_OPTIONS, TRUST_METADATA_OPTIONS):
        run = import_logs(spark, str(logs_dir), store_dir, options, load_results.append)
    assert [result.has_written for result in load_results] == [False, True, False]
    assert_rows_equal(
        run.logs.ledger().select("run_no", "loads", "rows_stored"), [(1, 1, 1)]
    )


def test_file_is_reported_as_failing_until_loaded(spark, logs_dir, store_dir):
    files = {"2025-03-01/conn.heals.log": b"", "2025-03-01/conn.stays.log": b""}
    import_logs(spark, write_files(logs_dir, files), store_dir)
    write_files(logs_dir, {"2025-03-01/conn.heals.log": ONE_ROW})
    logs = import_logs(spark, str(logs_dir), store_dir).logs
    assert_rows_equal(
        reports.get_failing_files(logs),
        [("2025-03-01/conn.stays.log", 2, "no_header", None)],
    )


def test_concurrent_file_changes_are_deferred_to_next_run(
    spark, logs_dir, store_dir, monkeypatch
):
    changes = {"grows": TWO_ROWS, "emptied": b"", "removed": None}
    changes["rewritten"] = ONE_ROW.replace(b"C1", b"C7")
    paths = {name: f"2025-03-01/conn.{name}.log" for name in changes}
    write_files(
        logs_dir, dict.fromkeys([*paths.values(), "2025-03-01/other.log"], ONE_ROW)
    )
    original_judge = loader._judge

    def modify_files_then_delegate(*args):
        write_files(
            logs_dir, {paths[name]: content for name, content in changes.items()}
        )
        return original_judge(*args)

    monkeypatch.setattr(loader, "_judge", modify_files_then_delegate)
    logs = import_logs(spark, str(logs_dir), store_dir).logs
    expected_failures = [
        (paths[name], 1, "changed_while_read", None)
        for name in changes
        if name != "grows"
    ]
    assert_rows_equal(reports.get_failing_files(logs), expected_failures)
    assert_rows_equal(
        reports.reconcile_row_counts(logs),
        [("conn", 1, 1, 1, 1), ("other", 1, 1, 1, 1)],
    )

    retried_df = import_logs(spark, str(logs_dir), store_dir).logs.table("conn")
    assert_rows_equal(retried_df.select("uid"), [("C1",), ("C1",), ("C2",), ("C7",)])


def test_migrates_unpartitioned_ledger(spark, logs_dir, store_dir):
    files = {"2025-03-01/conn.log": ONE_ROW, "2025-3-2/conn.log": ONE_ROW}
    logs = import_logs(spark, write_files(logs_dir, files), store_dir).logs
    logs.store.replace("ledger", logs.ledger().drop("folder_date"))
    logs.store.replace("file_reports", logs.file_reports())
    del logs.store.notes["bookkeeping_by_date"]
    logs.store.commit()
    run = import_logs(
        spark, write_files(logs_dir, {"2025-3-2/conn.log": TWO_ROWS}), store_dir
    )
    assert_rows_equal(reports.reconcile_row_counts(run.logs), [("conn", 2, 4, 4, 2)])


def test_multi_block_file_is_split_across_tasks(
    spark, logs_dir, store_dir, monkeypatch
):
    monkeypatch.setattr(loader, "MIN_TASK_BYTES", 1)
    lines = [f"1741000000 C{n} é{'x' * (n % 90)} {n}" for n in range(60_000)]
    files = {
        "2025-03-01/conn.log.gz": packed(
            build_log_file(CONN_FIELDS, *lines, newline="\r\n")
        )
    }
    lines.append("1741000000 small h 1")
    files["2025-03-01/conn.small.log"] = build_log_file(CONN_FIELDS, lines[-1])
    conn_df = import_logs(spark, write_files(logs_dir, files), store_dir).logs.table(
        "conn"
    )
    assert len(conn_df.inputFiles()) > 2
    stored_rows = collect_tuples(conn_df.select("ts", "uid", "id_orig_h", "orig_bytes"))
    assert sorted(map(" ".join, stored_rows)) == sorted(lines)


def test_highly_compressed_file_is_split_across_tasks(spark, logs_dir, store_dir):
    files = {
        "2025-03-01/conn.log.gz": packed(
            build_log_file(CONN_FIELDS, *["1741000000 C h 1"] * 600_000)
        )
    }
    conn_df = import_logs(spark, write_files(logs_dir, files), store_dir).logs.table(
        "conn"
    )
    assert len(conn_df.inputFiles()) > 1
    assert conn_df.count() == 600_000


def test_quoted_cells_can_be_imported(spark, logs_dir, store_dir):
    write_files(
        logs_dir,
        {"2025-03-01/http.log": build_log_file("uid uri", 'C1 "/a b', 'c"', "C2")},
    )
    run = import_logs(spark, str(logs_dir), store_dir, ImportOptions(quoted_cells=True))
    assert run.totals.rows_imported == 2
    assert_rows_equal(
        run.logs.table("http").select("uid", "uri"), [("C1", "/a\tb\nc"), ("C2", "")]
    )


def test_distinguishes_absent_empty_and_unset_values(spark, logs_dir, store_dir):
    files = {
        "2025-03-02/x.log": build_log_file("a", "1"),
        "2025-03-01/x.log": build_log_file("b a", "- 2", "(empty)"),
        "2025-03-01/y.log": build_log_file("_c"),
    }
    options = ImportOptions(add_new_columns=True)
    run = import_logs(spark, write_files(logs_dir, files), store_dir, options)
    assert_rows_equal(
        reports.profile_column_completeness(run.logs),
        [("x", "a", 0, 1, 0, 2), ("x", "b", 1, 0, 1, 1), ("y", "_c", 0, 0, 0, 0)],
    )


def test_jobs_filter_store_by_event_time_not_folder_date(spark, logs_dir, store_dir):
    import_logs(
        spark, write_files(logs_dir, {"2024-01-01/conn.log": TWO_ROWS}), store_dir
    )
    assert_rows_equal(top_originators(spark, store_dir), [("10.0.0.1", 120)])
    assert_rows_equal(
        top_originators(spark, store_dir, 1741000001000, 1741000002000),
        [("10.0.0.1", 20)],
    )
    assert_rows_equal(top_dns_queries(spark, store_dir), [])


def test_configuration_is_read_from_json():
    config_json = '{"logs_directory": "a", "database_path": "b", "days_back": 7, "cron_interval_hours": 6}'
    config = ImportConfig.from_json(config_json, trust_size_and_time=True)
    assert config == ImportConfig(
        "a", "b", ImportOptions(days=7, trust_size_and_time=True)
    )


@pytest.mark.parametrize(
    "flaw", [{"days_back": -1}, {"dates_per_commit": 0}, {"day_back": 1}]
)
def test_invalid_configuration_is_rejected(flaw):
    with pytest.raises(ValueError):
        ImportConfig.from_settings({"logs_directory": "a", "database_path": "b"} | flaw)
