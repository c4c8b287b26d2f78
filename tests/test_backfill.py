"""Tests for streaming into backfilled staging tables, including failures and restarts."""

from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException

from blotter.plans.merging import merge_output
from blotter.queries.streams import backfill_then_follow
from blotter.schemas import INCIDENT, OUTCOME
from blotter.sources.archives import unzip
from blotter.sources.partitioned import PartitionedTable
from blotter.sources.stores import OutputLayout, audit_table, merged_table
from blotter.sources.tables import RAW_ARCHIVES, RAW_FILES
from blotter.streaming.backfill import start_after_backfill
from blotter.streaming.files import start_ingest
from tests.plain_ingest import members, validate_files
from tests.sample_delivery import INCIDENT_HEADER
from tests.support import (
    archive_rows,
    to_multiset,
    list_data_files,
    file_rows,
    read_rows,
    write_tables,
    zipped,
)


def incidents(*crime_ids):
    return "\n".join(
        [
            INCIDENT_HEADER,
            *(f"{crime_id},2021-01,North,1,2,Theft,Open" for crime_id in crime_ids),
        ]
    )


def outcomes(*records):
    return "\n".join(["Crime ID,Outcome type", *records])


def run_backfill_and_stream(spark, data_dir, output):
    backfill_df = unzip(RAW_ARCHIVES.read(spark, data_dir))
    stream_df = RAW_FILES.stream(spark, data_dir)
    start_after_backfill(backfill_df, stream_df, output).awaitTermination()


def test_merged_table_matches_python_reference(spark, data_dir):
    landed_files = {
        row["file_path"]: row["file_bytes"] for row in read_rows(data_dir, "files")
    }
    trees = [
        validate_files(members(row["archive_bytes"]))
        for row in read_rows(data_dir, "archives")
    ]
    rows_by_kind = defaultdict(set)
    outcomes_by_crime_id = defaultdict(list)
    for tree in (*trees, validate_files(landed_files, leaves_only=False)):
        for file in tree.values():
            rows_by_kind[file.kind].update(file.rows)
    for crime_id, outcome in rows_by_kind[OUTCOME]:
        outcomes_by_crime_id[crime_id].append(outcome)
    assert to_multiset(backfill_then_follow(spark, data_dir)) == to_multiset(
        (
            crime_id,
            district,
            latitude,
            longitude,
            crime_type,
            last_outcome if outcome == "null" else outcome,
        )
        for crime_id, _, district, longitude, latitude, crime_type, last_outcome in rows_by_kind[
            INCIDENT
        ]
        for outcome in outcomes_by_crime_id[crime_id] or ["null"]
    )


def test_backfilled_and_streamed_rows_merge_after_restart(
    spark, tmp_path, output, monkeypatch
):
    backfill_files = {
        "2021-01/x.csv": incidents("a", "b"),
        "2021-01/outcomes.csv": outcomes("c,Fine", "z,"),
    }
    # Simulate a failed download with a synthetic error page.
    archives = archive_rows(zipped(backfill_files), b"<html>Not found</html>")
    landed_files = file_rows(
        {"2021-01/y.csv": incidents("b", "c"), "2021-01/old/notes.txt": ""}
    )
    data_dir = write_tables(tmp_path / "in", archives=archives, files=landed_files)
    layout = OutputLayout(output)
    original_append = PartitionedTable.append

    def fail_on_audit_append(table, df, token):
        if table.path == layout.file_audit:
            raise OSError("stopped after staging")
        original_append(table, df, token)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(PartitionedTable, "append", fail_on_audit_append)
        run_backfill_and_stream(spark, data_dir, output)
    files_before = list_data_files(layout.staged(INCIDENT))
    write_tables(
        data_dir,
        files=file_rows({"2021-02/outcomes.csv": outcomes("a,Fine", "a,Jail")}),
    )
    run_backfill_and_stream(spark, data_dir, output)

    assert list_data_files(layout.staged(INCIDENT)) == files_before
    assert merge_output(spark, output) == (4, 4, 5, 4)
    merged_df = (
        merged_table(spark, layout.merged).read().select("crimeId", "lastOutcome")
    )
    assert to_multiset(merged_df) == to_multiset(
        [("a", "Fine"), ("a", "Jail"), ("b", "Open"), ("c", "Fine")]
    )
    statuses = [*["staged"] * 4, "unreadable_archive", "bad_month"]
    assert to_multiset(
        audit_table(spark, layout.file_audit).read().select("status")
    ) == to_multiset(zip(statuses))


def test_backfill_refuses_to_overwrite_streamed_data(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path / "in", files=file_rows({"2021-01/x.csv": incidents(*"ab")})
    )
    start_ingest(RAW_FILES.stream(spark, data_dir), output).awaitTermination()
    with pytest.raises(ValueError, match="must come first"):
        run_backfill_and_stream(spark, data_dir, output)
