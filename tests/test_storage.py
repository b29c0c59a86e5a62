"""Tests for the store's atomic commits, idempotent batches and snapshot isolation."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from tests.support.compare import assert_rows_equal, collect_dicts
from wiretally.session import create_small_df
from wiretally.storage import CommitConflict, Store, apply_once
from wiretally.storage.folder import HadoopFolder


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: Store(spark, str(tmp_path))


@pytest.fixture
def table(spark):
    return lambda *rows: create_small_df(spark, rows, "value string, part int")


def test_writes_are_visible_only_after_commit(reopen, table):
    writer = reopen()
    writer.append("a", table(("x", 1)))
    writer.append("b", table(("y", 2)))
    assert reopen().table_names == []
    assert len(reopen().unused_folders()) == 2
    writer.commit()
    assert reopen().table_names == ["a", "b"]
    assert reopen().unused_folders() == []


def test_reader_keeps_snapshot_when_table_is_replaced(reopen, table):
    writer = reopen()
    writer.replace("t", table(("old", 1)))
    writer.commit()
    reader = reopen()
    writer.replace("t", table(("new", 1)))
    writer.commit()
    assert_rows_equal(reader.read("t"), [("old", 1)])
    assert_rows_equal(reopen().read("t"), [("new", 1)])


def test_missing_table_reads_as_empty_only_with_schema(reopen):
    assert reopen().read("t", "value string").collect() == []
    with pytest.raises(KeyError):
        reopen().read("t")


def test_second_concurrent_commit_raises_conflict(reopen, table):
    first_writer, second_writer = reopen(), reopen()
    first_writer.append("t", table(("first", 1)))
    second_writer.append("t", table(("second", 1)))
    first_writer.commit()
    with pytest.raises(CommitConflict):
        second_writer.commit()
    assert_rows_equal(reopen().read("t"), [("first", 1)])


def test_exactly_one_concurrent_claim_succeeds(spark, tmp_path):
    folder = HadoopFolder(spark, str(tmp_path))
    with ThreadPoolExecutor(8) as pool:
        claim_results = list(
            pool.map(lambda n: folder.claim("claims/1", "owner", str(n)), range(8))
        )
    assert claim_results.count(True) == 1
    assert folder.read("claims/1/owner") == str(claim_results.index(True))


def test_upsert_leaves_other_partitions_untouched(reopen, table):
    store = reopen()
    store.upsert("t", table(("a", 1), ("b", 11)), "part", DataFrame.union)
    files_before = set(store.read("t").inputFiles())
    store.upsert("t", table(("c", 1), ("d", 2)), "part", DataFrame.union)
    store.upsert("t", table(), "part", DataFrame.union)
    store.commit()

    assert_rows_equal(reopen().read("t"), [("a", 1), ("b", 11), ("c", 1), ("d", 2)])
    (unchanged_file,) = files_before & set(reopen().read("t").inputFiles())
    assert "/part=11/" in unchanged_file
    assert any(folder.endswith("/part=1") for folder in store.unused_folders())


def test_compaction_rewrites_only_fragmented_partitions(reopen, table):
    store = reopen()
    for rows in ([("a", 1), ("b", 2), ("c", None)], [("d", 2), ("e", None)]):
        store.append("parted", table(*rows), "part")
        store.append("whole", table(*rows))
    expected = collect_dicts(store.read("whole"))
    files_before = set(store.read("parted").inputFiles())
    for name, file_count in (("parted", 3), ("whole", 1)):
        store.compact(name)
        assert_rows_equal(store.read(name), expected)
        assert len(store.read(name).inputFiles()) == file_count
    (unchanged_file,) = files_before & set(store.read("parted").inputFiles())
    assert "/part=1/" in unchanged_file


def test_each_batch_is_applied_once_in_any_order(reopen):
    applied = []
    for batch_no in (3, 1, 3, 2, 1, 0, 2):
        apply_once(
            reopen(), batch_no, lambda _, batch_id=batch_no: applied.append(batch_id)
        )
    assert applied == [3, 1, 2, 0]
    assert reopen().version == 4


def test_failed_batch_can_be_retried(reopen, table):
    def write_and_fail(store: Store) -> None:
        store.append("t", table(("lost", 1)))
        raise OSError

    with pytest.raises(OSError):
        apply_once(reopen(), 1, write_and_fail)
    assert apply_once(reopen(), 1, lambda store: store.append("t", table(("kept", 1))))
    assert_rows_equal(reopen().read("t"), [("kept", 1)])
