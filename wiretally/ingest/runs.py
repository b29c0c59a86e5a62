"""Run locking and history. Only one numbered run is active per store, and each writes a report.

    <store>/runs/00000004/owner.json    owner's host and PID; creating it claims the run number
    <store>/runs/00000004/alive         heartbeat, rewritten periodically during the run
    <store>/runs/00000004/report.json   final status and totals

A killed run writes no report. It is considered inactive once its process is known to have exited or
its lease expires, so stale locks never need to be cleared manually.
"""

from __future__ import annotations

import json
import logging
import os
import socket
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from wiretally.storage.folder import HadoopFolder

LEASE_SECONDS = 120

_RUN_PATH_TEMPLATE = "runs/{:08d}"
_OWNER = "owner.json"
_ALIVE = "alive"
_REPORT = "report.json"
_REPORT_SCHEMA = (
    "run_no int, status string, started_at timestamp, finished_at timestamp, "
    "files_processed bigint, files_skipped bigint, rows_imported bigint, rows_stored bigint, "
    "error string"
)

log = logging.getLogger(__name__)


class RunInProgress(RuntimeError):
    """Raised when another run is still active on the store."""


@dataclass
class RunTotals:
    """Totals committed by a run. A file counts as processed if it added at least one row."""

    run_no: int
    files_processed: int = 0
    files_skipped: int = 0
    rows_imported: int = 0
    rows_stored: int = 0


@contextmanager
def exclusive_run(spark: SparkSession, store_dir: str) -> Iterator[RunTotals]:
    """Lock the store for its next run and write the run report on success or failure."""
    root = HadoopFolder(spark, store_dir)
    last_run_no = root.last_number(_RUN_PATH_TEMPLATE)
    run_path = _RUN_PATH_TEMPLATE.format(last_run_no + 1)
    owner = json.dumps({"host": socket.gethostname(), "pid": os.getpid()})
    if (
        last_run_no and _is_active(root, _RUN_PATH_TEMPLATE.format(last_run_no))
    ) or not root.claim(run_path, _OWNER, owner):
        raise RunInProgress(f"another run is active in {store_dir}")

    totals = RunTotals(last_run_no + 1)
    started_at = _utc_now_iso()
    error = None
    try:
        with _heartbeat(root, run_path):
            yield totals
    except BaseException as exc:
        error = f"{type(exc).__name__}: {exc}"
        raise
    finally:
        report = asdict(totals) | {
            "status": "failed" if error else "succeeded",
            "started_at": started_at,
            "finished_at": _utc_now_iso(),
            "error": error,
        }
        root.write(f"{run_path}/{_REPORT}", json.dumps(report))
        log.log(logging.ERROR if error else logging.INFO, "run report: %s", report)


def run_history(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the status, timestamps and totals from the reports of all finished runs."""
    reader = spark.read.schema(_REPORT_SCHEMA)
    return reader.json(
        f"{store_dir}/runs", pathGlobFilter=_REPORT, recursiveFileLookup=True
    )


def _is_active(root: HadoopFolder, run: str) -> bool:
    if root.exists(f"{run}/{_REPORT}"):
        return False
    owner = json.loads(root.read(f"{run}/{_OWNER}"))
    if owner["host"] == socket.gethostname() and not _process_exists(owner["pid"]):
        return False
    heartbeat_file = _ALIVE if root.exists(f"{run}/{_ALIVE}") else _OWNER
    return time.time() - root.modified_at(f"{run}/{heartbeat_file}") < LEASE_SECONDS


def _process_exists(pid: int) -> bool:
    try:
        os.getpgid(pid)
    except ProcessLookupError:
        return False
    return True


@contextmanager
def _heartbeat(root: HadoopFolder, run: str) -> Iterator[None]:
    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(LEASE_SECONDS / 4):
            root.write(f"{run}/{_ALIVE}", _utc_now_iso())

    thread = threading.Thread(target=renew_lease, daemon=True)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def _utc_now_iso() -> str:
    return datetime.now(timezone.utc).isoformat()
