"""Test that job results are unchanged when tasks fail after producing output and are retried."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tests.support.compare import assert_rows_equal, collect_dicts
from tests.support.raw_files import CONN_FIELDS, build_log_file, write_files
from wiretally.catalog import JOBS
from wiretally.ingest import import_logs, loader, reports
from wiretally.sources.tables import read_table


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, failing each task's first attempt after it yields all its batches."""

    def yield_then_fail(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    return df.mapInArrow(yield_then_fail, df.schema)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "approx_dns_heavy_hitters",
        "bytes_per_dns_name",
        "connection_listing",
        "known_certificates",
    ],
)
def test_task_retries_do_not_drop_or_duplicate_rows(spark, odd_tables, name):
    log_tables = ("conn_log", "dns_log", "ssl_log", "x509_log")
    flaky_source = {
        table: fail_first_task_attempt(read_table(spark, odd_tables, table))
        for table in log_tables
    }
    assert_rows_equal(
        JOBS[name](spark, flaky_source), collect_dicts(JOBS[name](spark, odd_tables))
    )


def test_import_writes_rows_exactly_once_despite_task_retries(
    spark, tmp_path, monkeypatch
):
    original_read_rows = loader.read_rows
    monkeypatch.setattr(
        loader,
        "read_rows",
        lambda *args: fail_first_task_attempt(original_read_rows(*args)),
    )
    files = {
        f"2025-03-0{n}/conn.log": build_log_file(CONN_FIELDS, f"1741{n}00000 C h 1")
        for n in (1, 2, 3)
    }
    run = import_logs(
        spark, write_files(tmp_path / "logs", files), str(tmp_path / "store")
    )
    assert_rows_equal(reports.reconcile_row_counts(run.logs), [("conn", 3, 3, 3, 3)])
