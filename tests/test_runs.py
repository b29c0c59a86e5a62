"""Tests that only one import runs at a time and that every run writes a report."""

from __future__ import annotations

import json
import os
import socket
import subprocess
import sys
import time
from pathlib import Path

import pytest

from tests.support.compare import assert_rows_equal
from wiretally.ingest.runs import (
    LEASE_SECONDS,
    RunInProgress,
    exclusive_run,
    run_history,
)


def create_unfinished_run(
    store_dir: Path, host: str, pid: int, age_seconds: float = 0
) -> None:
    owner_file = store_dir / "runs" / "00000001" / "owner.json"
    owner_file.parent.mkdir(parents=True)
    owner_file.write_text(json.dumps({"host": host, "pid": pid}))
    os.utime(owner_file, (time.time() - age_seconds,) * 2)


def test_concurrent_run_is_rejected(spark, tmp_path):
    with exclusive_run(spark, str(tmp_path)):
        with pytest.raises(RunInProgress), exclusive_run(spark, str(tmp_path)):
            pass
    with exclusive_run(spark, str(tmp_path)) as totals:
        assert totals.run_no == 2


def test_history_shows_successes_and_failures(spark, tmp_path):
    with exclusive_run(spark, str(tmp_path)) as totals:
        totals.rows_imported = 5
    with pytest.raises(OSError), exclusive_run(spark, str(tmp_path)):
        raise OSError("disk full")
    assert_rows_equal(
        run_history(spark, str(tmp_path)).select(
            "run_no", "status", "rows_imported", "error"
        ),
        [(1, "succeeded", 5, None), (2, "failed", 0, "OSError: disk full")],
    )


def test_run_owned_by_exited_process_does_not_block(spark, tmp_path):
    with subprocess.Popen([sys.executable, "-c", ""]) as process:
        pass
    create_unfinished_run(tmp_path, socket.gethostname(), process.pid)
    with exclusive_run(spark, str(tmp_path)) as totals:
        assert totals.run_no == 2


def test_run_on_another_host_blocks_until_lease_expires(spark, tmp_path):
    create_unfinished_run(tmp_path / "fresh", "elsewhere", 1)
    with pytest.raises(RunInProgress), exclusive_run(spark, str(tmp_path / "fresh")):
        pass
    create_unfinished_run(
        tmp_path / "stale", "elsewhere", 1, age_seconds=LEASE_SECONDS + 5
    )
    with exclusive_run(spark, str(tmp_path / "stale")) as totals:
        assert totals.run_no == 2


def test_long_run_renews_its_lease(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("wiretally.ingest.runs.LEASE_SECONDS", 2)
    with exclusive_run(spark, str(tmp_path)):
        time.sleep(2.5)
        with pytest.raises(RunInProgress), exclusive_run(spark, str(tmp_path)):
            pass
