"""Tests that compaction reduces the file count and preserves rows, even after an interruption."""

import hashlib

import pytest

from blotter.plans.compaction import compact_staged
from blotter.schemas import OUTCOME
from blotter.sources.partitioned import (
    PartitionedTable,
    RowCountMismatchError,
    IncompleteTableError,
)
from blotter.sources.stores import staged_table
from blotter.workspace import create_empty_df
from tests.support import to_multiset, list_data_files

SCHEMA = "crime_id string, outcome_type string, source_file string, source_month string"
FRAGMENTED_PARTITIONS = ["2021-01", "01", "", "a/b %20:é", "x" * 300]
TARGET_FILE_BYTES = 1 << 20


def outcomes(spark, months, crime_ids=("a", "a", "A")):
    rows = [
        (crime_id, "Charged", f"{month}/x.csv", month)
        for month in months
        for crime_id in crime_ids
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def table(spark, output):
    """Create a staging table with two files per fragmented partition and one in 2021-02."""
    table = staged_table(spark, output, OUTCOME)
    table.overwrite(outcomes(spark, [*FRAGMENTED_PARTITIONS, "2021-02"]))
    table.append(outcomes(spark, FRAGMENTED_PARTITIONS), "second")
    return table


def test_compaction_rewrites_only_fragmented_partitions(spark, table):
    rows_before = to_multiset(table.read())
    unfragmented_files = {f for f in list_data_files(table.path) if "=2021-02/" in f}
    stats_df = compact_staged(spark, table.path, OUTCOME).drop("kind", "bytes_after")
    assert to_multiset(stats_df) == to_multiset(
        [("2021-02", 1, 1, 3, 2), *((m, 2, 1, 6, 2) for m in FRAGMENTED_PARTITIONS)]
    )
    files_after = list_data_files(table.path)
    assert len(files_after) == 6 and unfragmented_files < files_after

    assert table.compact_files(TARGET_FILE_BYTES) == []
    table.append(outcomes(spark, FRAGMENTED_PARTITIONS), "second")
    assert list_data_files(table.path) == files_after
    assert to_multiset(table.read()) == rows_before


def test_large_partition_is_compacted_near_target_file_size(spark, output):
    crime_ids = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(20_000)]
    table = staged_table(spark, output, OUTCOME)
    target_bytes = 150_000
    table.overwrite(
        outcomes(spark, ["2021-01"], crime_ids).repartition(30), clustered=True
    )
    assert table.compact_files(target_bytes) == ["2021-01"]
    _, file_count, total_bytes, _ = table.volumes().first()
    assert (
        total_bytes / target_bytes / 1.5
        <= file_count
        <= 1 + 2 * total_bytes / target_bytes
    )
    assert to_multiset(table.read().select("crime_id")) == to_multiset(zip(crime_ids))


@pytest.mark.parametrize("stopped_mode", ["static", "dynamic"])
def test_interrupted_compaction_can_be_retried(table, monkeypatch, stopped_mode):
    rows_before = to_multiset(table.read())
    original_write = PartitionedTable._write

    def fail_after_partial_write(self, df, path, mode):
        if mode != stopped_mode:
            return original_write(self, df, path, mode)
        original_write(
            self, df.filter("source_month = '01' AND crime_id = 'A'"), path, mode
        )
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(PartitionedTable, "_write", fail_after_partial_write)
        table.compact_files(TARGET_FILE_BYTES)
    if stopped_mode == "dynamic":
        with pytest.raises(IncompleteTableError):
            table.read()
    table.compact_files(TARGET_FILE_BYTES)
    assert to_multiset(table.read()) == rows_before
    assert len(list_data_files(table.path)) == 6


def test_row_count_mismatch_leaves_table_unchanged(table, monkeypatch):
    files_before = list_data_files(table.path)
    monkeypatch.setattr(
        PartitionedTable, "cluster", lambda _, df: df.filter("crime_id = 'a'")
    )
    with pytest.raises(RowCountMismatchError):
        table.compact_files(TARGET_FILE_BYTES)
    assert list_data_files(table.path) == files_before
    assert table.read().count() == 33


def test_compacting_empty_table_reports_no_partitions(spark, output):
    staged_table(spark, output, OUTCOME).overwrite(create_empty_df(spark, SCHEMA))
    assert compact_staged(spark, output, OUTCOME).isEmpty()
