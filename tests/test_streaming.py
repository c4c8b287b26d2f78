"""Check that streams match batch results regardless of arrival order, batching and restarts."""

import os
import random
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from blotter import settings
from blotter.queries import streams_sql
from blotter.sources.report_store import read_report
from blotter.streaming import cases, files, incidents, outcomes, runner
from blotter.streaming.state import with_bucket
from tests import awkward
from tests.sample_delivery import TREE
from tests.support import (
    RAW_TABLES,
    assert_matches_sql,
    to_multiset,
    list_data_files,
    file_rows,
    incident,
    outcome,
    write_tables,
)

REPORT = "outcomes_by_district"

# Stream name -> (input tables, start function, output reader, reference SQL).
STREAMS = {
    "distinct": (
        ["incidents"],
        incidents.start_distinct,
        incidents.read_distinct,
        streams_sql.STREAM_DISTINCT_INCIDENTS,
    ),
    "quality": (
        ["incidents"],
        incidents.start_quality,
        incidents.read_quality,
        streams_sql.STREAM_MONTHLY_QUALITY,
    ),
    "latest": (
        ["outcomes"],
        outcomes.start_latest,
        outcomes.read_latest,
        streams_sql.STREAM_LATEST_OUTCOME,
    ),
    "merge": (
        ["incidents", "outcomes"],
        cases.start_merge,
        cases.read_merged,
        streams_sql.STREAM_MERGE_OUTCOMES,
    ),
    "report": (
        ["incidents", "outcomes"],
        partial(cases.start_report, report=REPORT),
        partial(read_report, name=REPORT),
        streams_sql.STREAM_OUTCOME_REPORT,
    ),
}


@pytest.fixture
def catch_up(spark, tmp_path, output, monkeypatch):
    """Return a function that writes input rows and runs a stream over them.

    With ``crash``, the first attempt fails after writing a batch but before committing it.
    """
    original_start = runner.start

    def start_with_failure(stream_df, output_dir, handler, *options):
        def write_then_fail(batch_df, batch_id):
            handler(batch_df, batch_id)
            raise OSError("stopped before the batch was committed")

        return original_start(stream_df, output_dir, write_then_fail, *options)

    def run_stream(start_query, crash=False, **rows_by_table):
        data_dir = write_tables(tmp_path / "landing", **rows_by_table)
        input_streams = [
            RAW_TABLES[name].stream(spark, data_dir) for name in rows_by_table
        ]
        if crash:
            with monkeypatch.context() as patch:
                patch.setattr(runner, "start", start_with_failure)
                with pytest.raises(
                    StreamingQueryException, match="before the batch was committed"
                ):
                    start_query(*input_streams, output).awaitTermination()
        start_query(*input_streams, output).awaitTermination()
        return data_dir

    return run_stream


@pytest.mark.parametrize("name", STREAMS)
def test_output_matches_reference_sql_after_each_batch(spark, output, catch_up, name):
    input_tables, start_query, read_output, sql = STREAMS[name]
    tables = awkward.tables(seed=1)
    for rows in tables.values():
        random.Random(0).shuffle(rows)
    for batch_index in range(3):
        rows_by_table = {table: tables[table][batch_index::3] for table in input_tables}
        data_dir = catch_up(start_query, crash=batch_index < 2, **rows_by_table)
        assert_matches_sql(read_output(spark, output), data_dir, sql)


def read_revised_ids(spark, table_path, id_col):
    return sorted(
        row[id_col]
        for row in spark.read.parquet(f"{table_path}/_revisions/rows").collect()
    )


def corrupt_files(paths):
    """Corrupt the files so that reads fail, and return a function that restores them."""
    original_contents = {file: file.read_bytes() for file in paths}
    assert original_contents
    for file in original_contents:
        file.write_bytes(b"spoilt")
    return lambda: [
        file.write_bytes(content) for file, content in original_contents.items()
    ]


def test_small_batch_does_not_read_or_rewrite_unrelated_history(
    spark, output, catch_up, salted
):
    initial_rows = [incident("a"), *(incident(str(number)) for number in range(500))]
    catch_up(
        cases.start_merge,
        incidents=initial_rows,
        outcomes=[outcome(str(n)) for n in range(500)],
    )
    files_before = list_data_files(f"{output}/merged")
    log_files = Path(output).glob("*/bucket=*/*.parquet")
    (target_row,) = with_bucket(spark.sql("SELECT 'a' AS crime_id")).collect()
    unrelated_files = [
        file for file in log_files if file.parent.name != f"bucket={target_row.bucket}"
    ]
    restore = corrupt_files(
        [*unrelated_files, *Path(output, "merged").rglob("*.parquet")]
    )
    catch_up(cases.start_merge, incidents=initial_rows, outcomes=[outcome("a", "Late")])
    restore()
    assert list_data_files(f"{output}/merged") == files_before
    assert read_revised_ids(spark, f"{output}/merged", "crimeId") == ["a"]
    merged_df = cases.read_merged(spark, output).select("lastOutcome")
    assert to_multiset(merged_df) == {("Late",): 1, ("Charged",): 500}


def test_revisions_are_compacted_when_batch_is_replayed(
    spark, output, catch_up, configure
):
    configure({settings.MAX_OPEN_REVISIONS.key: "1"})
    catch_up(
        cases.start_merge, incidents=[incident("a")], outcomes=[outcome("b", "Early")]
    )
    late_batch = {"incidents": [incident("b")], "outcomes": [outcome("a", "Late")]}
    catch_up(cases.start_merge, crash=True, **late_batch)
    assert {path.name for path in Path(output).glob("*/_revisions/rows/*")} == {
        "_revision=0"
    }
    merged_df = spark.read.parquet(f"{output}/merged").select("crimeId", "lastOutcome")
    assert to_multiset(merged_df) == to_multiset([("a", "Late"), ("b", "Early")])
    assert spark.read.parquet(f"{output}/incidents").count() == 2


def test_report_group_is_removed_when_last_case_is_retracted(spark, output, catch_up):
    start_query = STREAMS["report"][1]
    catch_up(start_query, incidents=[incident("a")], outcomes=[])
    assert to_multiset(read_report(spark, output, REPORT)) == to_multiset(
        [("Open", "North", 1, 100.0)]
    )
    catch_up(start_query, incidents=[], outcomes=[outcome("a", "Fined")])
    assert to_multiset(read_report(spark, output, REPORT)) == to_multiset(
        [("Fined", "North", 1, 100.0)]
    )


def test_latest_outcome_writes_only_changed_crimes_without_reading_sink(
    spark, output, catch_up
):
    history = [
        outcome(c, outcome_month=month)
        for c in "ab"
        for month in ("2021-01", "2021-05")
    ]
    catch_up(outcomes.start_latest, outcomes=history)
    files_before = list_data_files(f"{output}/latest")
    corrupt_files(Path(output, "latest").rglob("*.parquet"))
    stale_row = outcome("a", outcome_month="2021-03")
    newer_row = outcome("b", outcome_month="2021-06")
    catch_up(outcomes.start_latest, outcomes=[*history, stale_row, newer_row])
    assert list_data_files(f"{output}/latest") == files_before
    assert read_revised_ids(spark, f"{output}/latest", "crime_id") == ["b"]


def test_files_are_staged_exactly_once_across_restarts(spark, output, catch_up):
    for batch_index in range(2):
        catch_up(files.start_ingest, crash=True, files=file_rows(TREE)[batch_index::2])
    assert to_multiset(files.get_staged_volumes(spark, output)) == to_multiset(
        [
            ("incident", "2021-01", 2, 6, 5),
            ("incident", "2021-02", 1, 2, 2),
            ("outcome", "2021-01", 1, 3, 3),
            ("outcome", "2021-02", 1, 2, 1),
        ]
    )
    assert spark.read.parquet(f"{output}/file_audit").count() == len(TREE)


def test_files_with_old_mtimes_are_processed_in_size_limited_batches(
    spark, tmp_path, output
):
    def write_and_run(*crime_ids, mtime):
        for crime_id in crime_ids:
            write_tables(tmp_path, outcomes=[outcome(crime_id)])
        for file in (tmp_path / "raw_outcomes.parquet").iterdir():
            os.utime(file, (mtime, mtime))
        stream_df = RAW_TABLES["outcomes"].stream(
            spark, str(tmp_path), bytes_per_batch=1
        )
        outcomes.start_latest(stream_df, output).awaitTermination()

    write_and_run("a", mtime=1_700_000_000)
    write_and_run("b", "c", mtime=1_000_000_000)
    assert to_multiset(
        outcomes.read_latest(spark, output).select("crime_id")
    ) == to_multiset("abc")
    assert len(list(Path(output, "checkpoint", "commits").glob("[0-9]"))) == 3


def test_stream_leaves_session_config_unchanged(spark, catch_up):
    conf_before = spark.conf.getAll
    catch_up(incidents.start_quality, incidents=[incident("a")])
    assert spark.conf.getAll == conf_before
