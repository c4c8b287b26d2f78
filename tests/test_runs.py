"""Tests for stopping, retrying, resuming and rerunning the pipeline."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from blotter import workspace
from blotter.concurrency import run_concurrently
from blotter.operators.merge import merge
from blotter.plans import runs
from blotter.plans.merging import merge_output
from blotter.plans.publishing import publish
from blotter.plans.runs import Run
from blotter.sources.partitioned import IncompleteTableError
from blotter.sources.stores import OutputLayout, merged_table
from tests.support import to_multiset, list_data_files, create_raw_df, incident, outcome


@pytest.fixture
def tables(spark, tmp_path):
    rows_by_table = {
        "incidents": [incident("a"), incident("b", reported_by="South")],
        "outcomes": [outcome("a", "Fined"), outcome("a", "Charged")],
    }
    return [create_raw_df(spark, tmp_path, *table) for table in rows_by_table.items()]


def inject_merge_failures(monkeypatch, times):
    """Make the next ``times`` merges fail, leaving a partial table with only one district."""
    failures = iter(range(times))

    def flaky_merge(spark, output):
        counts = merge_output(spark, output)
        if next(failures, None) is None:
            return counts
        table = merged_table(spark, OutputLayout(output).merged)
        table.overwrite(
            workspace.materialize(table.read().filter("districtName = 'South'"))
        )
        raise OSError("storage went away")

    monkeypatch.setattr(runs, "merge_output", flaky_merge)


def test_stage_is_retried_after_transient_failure(spark, tables, output, monkeypatch):
    inject_merge_failures(monkeypatch, times=1)
    run = Run(spark, output)
    run.from_tables(*tables, until="merge")
    assert run.finished_stages() == ("staging", "merge")
    assert merged_table(spark, OutputLayout(output).merged).read().count() == 3


def test_restart_reruns_only_unfinished_stages(spark, tables, output, monkeypatch):
    inject_merge_failures(monkeypatch, times=2)
    with pytest.raises(OSError, match="storage went away"):
        Run(spark, output, "nightly").from_tables(*tables)
    staged_files = list_data_files(OutputLayout(output).staged("incident"))

    restarted_run = Run(spark, output, "nightly")
    assert restarted_run.output_counts().count() == 2
    counts_df = restarted_run.output_counts(restarted_run.from_tables(*tables).reused)
    assert list_data_files(OutputLayout(output).staged("incident")) == staged_files
    assert to_multiset(counts_df) == to_multiset(
        [
            ("staged_incidents", 2, True),
            ("staged_outcomes", 2, True),
            ("merged", 3, False),
            ("crime_types", 1, False),
            ("crime_types_by_district", 2, False),
            ("outcomes_by_district", 3, False),
            ("districts", 2, False),
            ("outcomes", 3, False),
        ]
    )


def test_publish_rejects_incomplete_table_after_failed_write(spark, tables, output):
    layout = OutputLayout(output)
    table = merged_table(spark, layout.merged)
    table.overwrite(merge(*tables))
    with pytest.raises(Exception, match="disk full"):
        failing_df = merge(*tables).withColumn(
            "crimeId", raise_error("disk full").cast("string")
        )
        table.overwrite(failing_df, clustered=True)
    with pytest.raises(IncompleteTableError):
        publish(spark, layout.merged, layout.reports)


def test_new_run_removes_stale_month_and_district_partitions(
    spark, tables, tmp_path, output
):
    first_run = Run(spark, output)
    first_run.from_tables(*tables, until="merge")
    new_rows = 2 * [
        incident("c", reported_by="West", source_file="feed/2021-05/west.csv")
    ]
    incidents_df = create_raw_df(spark, tmp_path, "incidents", new_rows)
    result = Run(spark, output).from_tables(incidents_df, tables[1], until="merge")
    assert result.reused == first_run.finished_stages() == ()
    partition_dirs = {str(Path(name).parent) for name in list_data_files(output)}
    assert partition_dirs == {
        "staged_incidents/source_month=2021-05",
        "staged_outcomes/source_month=2021-02",
        "merged/districtName=West",
    }


def test_intermediate_results_are_materialized_in_shared_directory(spark):
    root = workspace.qualify_path(spark, workspace.shared_root(spark))
    with workspace.scratch_space(spark):
        (df,) = run_concurrently(
            spark, [lambda: workspace.materialize(spark.range(3).coalesce(1))]
        )
        (file,) = df.inputFiles()
        assert workspace.qualify_path(spark, file).startswith(root)
        assert workspace.exists(spark, file)
    assert not workspace.exists(spark, file)


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))
