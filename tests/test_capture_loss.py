"""Test the daily aggregation of the sensor's capture loss reports."""

from __future__ import annotations

import re
import shutil
from collections import defaultdict
from datetime import date

from tests.support.compare import assert_rows_equal, read_table_rows, to_utc_datetime
from tests.support.made_up import create_log_df
from tests.support.raw_files import get_snapshot_at
from tests.support.slow_import import ReferenceStore
from wiretally.plans.sensor import capture_loss_by_day


def test_capture_loss_is_weighted_by_traffic_and_deduplicated(spark):
    records = [("1", "10", "100")] * 2 + [
        ("2", "0", "900"),
        ("3", "0", "0"),
        ("4", "-", "50"),
    ]
    records += [("junk", "1", "1"), ("86400", "9", "100")]
    rows = [dict(zip(("ts", "gaps", "acks"), record)) for record in records]
    source = {"capture_loss_log": create_log_df(spark, "capture_loss_log", rows)}
    assert_rows_equal(
        capture_loss_by_day(spark, source),
        [
            (date(1970, 1, 1), None, 2, 10, 1000, 1.0, 10.0, 1),
            (date(1970, 1, 2), None, 1, 9, 100, 9.0, 9.0, 0),
        ],
    )


def test_falls_back_to_archive_when_log_table_is_missing(
    spark, sample_tables, tmp_path
):
    shutil.copy(f"{sample_tables}/log_archive.parquet", tmp_path)
    model = ReferenceStore(add_new_columns=True)
    model.run(get_snapshot_at(read_table_rows(sample_tables, "log_archive")))
    gaps_by_day = defaultdict(list)
    for ts, gaps, acks in {
        row[1:] for row in model.table("capture_loss", ["ts", "gaps", "acks"])
    }:
        if re.fullmatch(
            r"[0-9]{10}\.[0-9]{6} [0-9]+ [1-9][0-9]*", f"{ts} {gaps} {acks}"
        ):
            gaps_by_day[to_utc_datetime(float(ts)).date()].append(int(gaps))

    assert gaps_by_day
    actual_df = capture_loss_by_day(spark, str(tmp_path)).select(
        "day", "reports", "gaps"
    )
    assert_rows_equal(
        actual_df, [(day, len(gaps), sum(gaps)) for day, gaps in gaps_by_day.items()]
    )
