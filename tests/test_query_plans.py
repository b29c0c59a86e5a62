"""Tests for the physical plan properties that determine whether a job scales."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from tests.support.compare import assert_rows_equal, read_table_rows
from tests.support.raw_files import (
    CONN_FIELDS,
    build_log_file,
    get_snapshot_at,
    write_files,
)
from wiretally.catalog import JOBS
from wiretally.functions.times import TimeRange
from wiretally.ingest import ImportOptions, import_logs
from wiretally.plans import dashboard
from wiretally.session import checkpoint, shared_folder
from wiretally.sources.archive import latest_versions
from wiretally.sources.tables import Within, read_table

# Jobs that must scan their log exactly once, mapped to the maximum number of shuffles allowed.
EXPECTED_SHUFFLES = {
    "plaintext_http_notices": 0,
    "new_device_notices": 1,
    "top_dns_queries": 1,
    "top_host_pairs": 1,
    "top_originators": 1,
    "approx_distinct_peers": 1,
    "approx_transfer_quantiles": 1,
    "outgoing_bytes_per_host": 2,
    "connections_per_5s": 2,
    "dns_volume_over_time": 2,
    "unique_dns_queries": 2,
    "raw_connections": 2,
    "known_hosts": 2,
    "known_services": 2,
    "upload_spikes": 2,
    "device_activity_sessions": 2,
    "bandwidth_over_time": 2,
    "external_names_to_local": 2,
    "beacon_candidates": 3,
    "tcp_scan_detection": 3,
}


@pytest.fixture
def plan(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", "2000")

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(("job", "most_shuffles"), EXPECTED_SHUFFLES.items())
def test_rows_are_aggregated_before_shuffle(
    spark, odd_tables, plan, job, most_shuffles
):
    plan_text = plan(JOBS[job](spark, odd_tables))
    assert plan_text.count("FileScan") == 1
    assert plan_text.count("Exchange") <= most_shuffles
    assert not re.search("SinglePartition|Python|Arrow|Pandas", plan_text)
    assert not most_shuffles or "Aggregate" in plan_text.rpartition("Exchange")[2]


def test_panel_pushes_down_time_filter_and_prunes_columns(spark, odd_tables, plan):
    plan_text = plan(dashboard.outgoing_bytes_per_host(spark, odd_tables))
    assert "LessThan(ts,1741975200), GreaterThanOrEqual(ts,1740808800)" in plan_text
    assert (
        "ReadSchema: struct<ts:string,id_orig_h:string,orig_bytes:string>" in plan_text
    )


@pytest.mark.parametrize("job", ["top_originators", "custom_panel"])
def test_panel_prunes_partitions_outside_time_range(spark, tmp_path, job):
    content = build_log_file(
        f"{CONN_FIELDS} id.resp_p resp_bytes", "1741000000 C1 h 1 1 1", "5 C2 h 1 1 1"
    )
    logs_dir = write_files(tmp_path, {"2025-03-03/conn.log": content})
    store_dir = tmp_path / "store"
    import_logs(spark, logs_dir, str(store_dir))
    (out_of_range_file,) = store_dir.rglob("_day=1970-01-01/*.parquet")
    out_of_range_file.write_text(
        "made up for the test: any job that opens this file fails"
    )
    source = str(store_dir)
    if job == "custom_panel":
        source = Within(source, TimeRange.since("2025-03-01"))
    assert len(JOBS[job](spark, source).collect()) == 1


@pytest.mark.usefixtures("as_if_large")
def test_panel_prunes_scan_with_many_replaced_files(spark, tmp_path, plan):
    store_dir = str(tmp_path / "store")
    options = ImportOptions(replace_changed_files=True)
    for bytes_sent in (1, 2):
        files = {
            "2025-03-03/conn.log": build_log_file(
                CONN_FIELDS, *[f"1741000000 C1 h {bytes_sent}"] * 9
            )
        }
        import_logs(spark, write_files(tmp_path, files), store_dir, options)
    panel_df = dashboard.top_originators(spark, store_dir)
    (scan,) = re.findall("FileScan.*", plan_text := plan(panel_df))
    assert "SortMergeJoin" in plan_text and "uid" not in scan
    assert re.search(
        r"PartitionFilters: \[[^]]*_day.*GreaterThanOrEqual\(ts,1740808800\)", scan
    )
    assert_rows_equal(panel_df, [("h", 18)])


@pytest.mark.usefixtures("as_if_large")
def test_files_with_one_version_are_not_shuffled(spark, odd_tables, plan):
    latest_df = latest_versions(read_table(spark, odd_tables, "log_archive"))
    assert "Exchange" not in plan(latest_df).partition("FileScan")[0]
    expected = get_snapshot_at(read_table_rows(odd_tables, "log_archive")).items()
    assert_rows_equal(latest_df.select("path", "content"), expected)


def test_checkpoint_uses_configured_shared_directory(spark):
    df = checkpoint(spark.range(3))
    assert "ReliableCheckpointRDD" in df.rdd.toDebugString().decode()
    assert (
        shared_folder(spark).removeprefix("file:")
        in spark.sparkContext.getCheckpointDir()
    )
