"""Test the CLI end to end, from raw log files to job results."""

from __future__ import annotations

import json
import logging

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.raw_files import CONN_FIELDS, build_log_file, packed, write_files
from wiretally.catalog import JOBS, LIVE_JOBS
from wiretally.cli import main
from wiretally.ingest.runs import exclusive_run
from wiretally.plans.dashboard import top_originators

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def logs_dir(tmp_path) -> str:
    files = {
        "2025-03-03/conn.11:00:00-12:00:00.log.gz": packed(
            build_log_file(CONN_FIELDS, "1741000000 C1 new 100")
        ),
        "2025-03-03/conn.torn.log.gz": packed(
            build_log_file(CONN_FIELDS, "1741000000 C3 torn 1")
        )[:-1],
        "2025-03-02/conn.log": build_log_file(CONN_FIELDS, "1740900000 C2 old 7"),
    }
    return write_files(tmp_path / "logs", files)


@pytest.fixture
def database(tmp_path) -> str:
    return str(tmp_path / "store")


def test_jobs_read_logs_imported_with_config_file(
    logs_dir, database, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(logging.getLogger("wiretally"), "handlers", [])
    config_file = tmp_path / "import.json"
    log_file = tmp_path / "messages" / "import.txt"
    settings = {
        "logs_directory": logs_dir,
        "database_path": database,
        "log_file": str(log_file),
    }
    config_file.write_text(json.dumps(settings | {"days_back": None}))
    assert main(["import", "--config", str(config_file), "--days", "1"]) == 0
    assert "1 rows from 1 files" in log_file.read_text()
    assert "2025-03-03: 1 files added rows, 1 did not, 1 rows" in log_file.read_text()

    assert main(["status", "--database", database]) == 0
    status = capsys.readouterr().out
    assert "succeeded" in status
    assert "conn.torn.log.gz" in status
    assert main(["compact", "--database", database]) == 0

    save_args = [
        "--source",
        database,
        "--save",
        str(tmp_path / "top"),
        "--format",
        "csv",
    ]
    assert main(["run", "top_originators", "limit=5", *save_args]) == 0
    (csv_file,) = (tmp_path / "top").glob("*.csv")
    assert csv_file.read_text().split() == ["id_orig_h,total_orig_bytes", "new,100"]

    query = "query=SELECT max(uid) FROM conn"
    assert main(["run", "custom_panel", query, "--source", database]) == 0
    assert "|C1" in capsys.readouterr().out
    assert (
        main(
            [
                "run",
                "custom_panel",
                query,
                "--source",
                database,
                "--since",
                "2025-03-04",
            ]
        )
        == 0
    )
    assert "|NULL" in capsys.readouterr().out


@pytest.mark.parametrize("job", ["file_pickup", "connection_sink"])
def test_batch_job_reads_live_job_output(spark, logs_dir, database, job):
    assert main(["live", job, "--logs-dir", logs_dir, "--output-dir", database]) == 0
    assert_rows_equal(top_originators(spark, database), [("new", 100), ("old", 7)])


def test_audit_reads_packed_archive(logs_dir, database, capsys):
    assert main(["pack", "--logs-dir", logs_dir, "--tables-dir", database]) == 0
    assert main(["run", "header_drift", "--source", database]) == 0
    assert "ts,uid,id_orig_h,orig_bytes" in capsys.readouterr().out


def test_failures_return_exit_code_1(spark, logs_dir, database, caplog):
    assert (
        main(["import", "--logs-dir", f"{logs_dir}/none", "--database", database]) == 1
    )
    assert main(["import", "--logs-dir", logs_dir]) == 1
    assert main(["status", "--database", database]) == 1
    assert main(["run", "known_hosts", "--source", database]) == 1
    assert main(["run", "top_originators", "limt=3", "--source", database]) == 1
    assert "no parameter 'limt'" in caplog.text
    with exclusive_run(spark, database):
        assert main(["import", "--logs-dir", logs_dir, "--database", database]) == 1
    assert "another run is active" in caplog.text


def test_jobs_command_lists_all_jobs(capsys):
    assert main(["jobs"]) == 0
    assert {*JOBS, *LIVE_JOBS} <= set(capsys.readouterr().out.split())
