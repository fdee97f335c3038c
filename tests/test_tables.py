"""Tests for table storage, the load journal and the writer lease under retries and failures."""

import os
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.rows import list_data_files, jan
from wardhouse.errors import WarehouseLockedError
from wardhouse.hospital import DATE, TEXT, build_schema
from wardhouse.sources.filesystem import Location
from wardhouse.sources.progress import FINISHED, LoadJournal, writer_lease
from wardhouse.sources.tables import (
    BatchedTable,
    DatePartitionedTable,
    KeyedTable,
    SnapshotTable,
)

SCHEMA = build_schema(day=DATE, note=TEXT)


@pytest.fixture
def notes(spark):
    return lambda *rows: spark.createDataFrame(
        [(jan(day), note) for day, note in rows], SCHEMA
    )


def with_failing_row(df):
    """Raise an error on the row whose note is "stop", to simulate a failure mid-write."""
    note = F.when(F.col("note") == "stop", F.raise_error("disk on fire")).otherwise(
        F.col("note")
    )
    return df.withColumn("note", note)


def test_rerun_overwrites_only_target_partitions_even_without_rows(
    spark, tmp_path, notes
):
    table = DatePartitionedTable(spark, f"{tmp_path}/t", SCHEMA, "day")
    assert collect_sorted_rows(table.read()) == []
    table.replace(notes((1, "a"), (2, "b"), (3, "c")), [jan(1), jan(2), jan(3)])
    original_files = list_data_files(f"{tmp_path}/t/day=2022-01-01")

    table.replace(notes((2, "B")), [jan(2), jan(3), jan(4)])
    assert collect_sorted_rows(table.read()) == [(jan(1), "a"), (jan(2), "B")]
    assert table.days_with_rows() == [jan(1), jan(2)]
    assert list_data_files(f"{tmp_path}/t/day=2022-01-01") == original_files


def test_partition_read_scans_exactly_its_own_parquet_files(spark, tmp_path, notes):
    table = DatePartitionedTable(spark, f"{tmp_path}/t", SCHEMA, "day")
    table.replace(notes((1, "a"), (1, "b"), (2, "c")), None, grouped_by_day=True)
    Path(f"{tmp_path}/t/day=2022-01-01/notes.txt").write_text("not a Parquet file")
    first_day_df = table.read([jan(1)])
    assert collect_sorted_rows(first_day_df, "note") == [("a",), ("b",)]
    assert all("2022-01-01" in path for path in first_day_df.inputFiles())


def test_failed_write_leaves_partitioned_table_unchanged(spark, tmp_path, notes):
    table = DatePartitionedTable(spark, f"{tmp_path}/t", SCHEMA, "day")
    table.replace(notes((1, "old")), [jan(1)])
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(with_failing_row(notes((1, "new"), (1, "stop"))), [jan(1)])
    assert collect_sorted_rows(table.read()) == [(jan(1), "old")]


def test_batch_writes_are_idempotent(spark, tmp_path, notes):
    table = BatchedTable(spark, f"{tmp_path}/t", SCHEMA, "day")
    for batch_id in (0, 1, 1):
        table.add(notes((1, f"batch {batch_id}")), batch_id)
    assert collect_sorted_rows(table.read([jan(1)])) == [
        (jan(1), "batch 0"),
        (jan(1), "batch 1"),
    ]


def test_snapshot_replace_is_atomic_and_supports_self_overwrite(spark, tmp_path, notes):
    table = SnapshotTable(spark, f"{tmp_path}/t", SCHEMA)
    table.replace(notes((1, "old")))
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(with_failing_row(notes((1, "new"), (2, "stop"))))
    original_df = table.read()
    table.replace(original_df.withColumn("note", F.upper("note")))
    assert collect_sorted_rows(table.read()) == [(jan(1), "OLD")]
    assert collect_sorted_rows(original_df) == [(jan(1), "old")]


def test_keyed_table_applies_changes_in_order_across_compactions(
    spark, tmp_path, notes
):
    table = KeyedTable(spark, f"{tmp_path}/t", SCHEMA, ["day"], fold_after=2)
    expected = {}
    for changes in (
        {1: "a", 2: "b"},
        {1: None, 3: "c"},
        {1: "d", 3: None},
        {2: "e"},
        {4: "f"},
    ):
        table.apply(notes(*changes.items()), delete=F.isnull("note"))
        expected |= changes
        assert collect_sorted_rows(table.read()) == [
            (jan(day), note) for day, note in expected.items() if note
        ]
    assert Location(spark, f"{tmp_path}/t").partition_values("base") == ["0", "3"]


def test_numbered_change_set_is_retryable_and_applied_only_once(spark, tmp_path, notes):
    table = KeyedTable(spark, f"{tmp_path}/t", SCHEMA, ["day"])
    table.apply(notes((1, "first")), 0)
    with pytest.raises(Exception, match="disk on fire"):
        table.apply(with_failing_row(notes((1, "lost"), (2, "stop"))), 1)
    assert collect_sorted_rows(table.read(), "note") == [("first",)]
    table.apply(notes((1, "second")), 1)
    table.apply(notes((1, "repeat")), 1)
    assert collect_sorted_rows(table.read(), "note") == [("second",)]


def test_latest_journal_entry_determines_load_status(spark, tmp_path):
    journal = LoadJournal(Location(spark, f"{tmp_path}/journal"))
    journal.mark([jan(1), jan(2), jan(4)], FINISHED)
    journal.outdate(lambda day: day >= jan(2))
    journal.mark([jan(2)], FINISHED)
    assert journal.stale() == [jan(4)]
    assert journal.unfinished([jan(day) for day in range(1, 5)]) == [jan(3), jan(4)]


def test_lease_is_renewed_while_held_and_released_on_exit(spark, tmp_path):
    lease_dir = Location(spark, f"{tmp_path}/lease")
    with writer_lease(lease_dir, seconds=2):
        time.sleep(2.5)
        with pytest.raises(WarehouseLockedError), writer_lease(lease_dir, seconds=2):
            pass
    with writer_lease(lease_dir):
        assert len(lease_dir.names()) == 1


def test_orphaned_lease_expires_without_being_deleted(spark, tmp_path):
    orphaned_lease = tmp_path / "00000000"
    orphaned_lease.touch()
    lease_dir = Location(spark, str(tmp_path))
    with pytest.raises(WarehouseLockedError), writer_lease(lease_dir):
        pass
    os.utime(orphaned_lease, (0, 0))
    for _ in range(2):
        with writer_lease(lease_dir):
            assert len(lease_dir.names()) == 2
    assert lease_dir.names() == [orphaned_lease.name]
