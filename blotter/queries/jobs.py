"""End-to-end batch jobs, each writing to a new output directory."""

import math

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.paths import source_month
from blotter.operators.reissues import get_current_incidents
from blotter.plans import merging
from blotter.plans.publishing import publish
from blotter.plans.runs import Run
from blotter.plans.updates import apply_late_outcomes, apply_reissues
from blotter.queries.inputs import merged_rows, read_raw_tables
from blotter.schemas import INCIDENT, INCIDENT_COLUMNS
from blotter.sources.report_store import read_documents, write_documents
from blotter.sources.stores import OutputLayout, merged_table, read_staged
from blotter.sources.tables import RAW_ARCHIVES, RAW_INCIDENTS, REISSUED_INCIDENTS
from blotter.workspace import new_temp_path

EXAMPLE_DISTRICT = "Tarn & Ossel/East Police"


def archives_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and ingest archives, merge and publish. Return reports with validation results."""
    run = Run(spark, new_temp_path(spark, "run"))
    return run.from_archives(RAW_ARCHIVES.read(spark, data_dir)).publication.rows


def merge_incident_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged tables, merge them into the district-partitioned table and read it back."""
    output_dir = new_temp_path(spark, "run")
    Run(spark, output_dir).from_tables(*read_raw_tables(spark, data_dir), until="merge")
    return merged_table(spark, OutputLayout(output_dir).merged).read()


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish reports from a stored merged table. Return all reports with validation results."""
    layout = _write_merged_table(spark, data_dir)
    return publish(spark, layout.merged, layout.reports).rows


def export_merged_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a stored merged table as unpartitioned Parquet and read the export back."""
    layout = _write_merged_table(spark, data_dir)
    return merging.export_merged(spark, layout.merged, f"{layout.root}/export")


def district_extract(
    spark: SparkSession, data_dir: str, district: str = EXAMPLE_DISTRICT
) -> DataFrame:
    """Read one district's partition from a stored merged table."""
    return merging.read_district(
        spark, _write_merged_table(spark, data_dir).merged, district
    )


def report_json_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each stored report to a JSON document and read the records back."""
    layout = _write_merged_table(spark, data_dir)
    publish(spark, layout.merged, layout.reports, tolerance=math.inf)
    write_documents(spark, layout.reports, f"{layout.root}/documents")
    return read_documents(spark, f"{layout.root}/documents")


def resume_stopped_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run after staging and resume it. Return each output's row count and reuse flag."""
    raw_tables = read_raw_tables(spark, data_dir)
    run = Run(spark, new_temp_path(spark, "run"), tolerance=math.inf)
    run.from_tables(*raw_tables, until="staging")
    return run.output_counts(run.from_tables(*raw_tables).reused)


def rerun_after_reissues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the merge, then rerun in place with the reissued files. Return the merged table."""
    incidents, outcomes = read_raw_tables(spark, data_dir)
    output_dir = new_temp_path(spark, "run")
    Run(spark, output_dir).from_tables(incidents, outcomes, until="merge")
    current_incidents = get_current_incidents(
        incidents, REISSUED_INCIDENTS.read(spark, data_dir)
    )
    Run(spark, output_dir).from_tables(current_incidents, outcomes, until="merge")
    return merged_table(spark, OutputLayout(output_dir).merged).read()


def upsert_late_outcomes(
    spark: SparkSession, data_dir: str, first_late_month: str = "2023-07"
) -> DataFrame:
    """Merge without the late-arriving outcome files, then upsert them. Return the changed rows."""
    incidents, outcomes = read_raw_tables(spark, data_dir)
    is_late = source_month("source_file") >= first_late_month
    output_dir = new_temp_path(spark, "run")
    Run(spark, output_dir).from_tables(
        incidents, outcomes.filter(~is_late), until="merge"
    )
    return apply_late_outcomes(outcomes.filter(is_late), output_dir)


def upsert_reissued_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the incidents, then replace the reissued files in place. Return the staged table."""
    staged_path = OutputLayout(new_temp_path(spark, "run")).staged(INCIDENT)
    merging.write_staged(RAW_INCIDENTS.read(spark, data_dir), staged_path, INCIDENT)
    apply_reissues(REISSUED_INCIDENTS.read(spark, data_dir), staged_path)
    return read_staged(spark, staged_path, INCIDENT).selectExpr(
        "source_file", *INCIDENT_COLUMNS, "reissued_at IS NOT NULL AS reissued"
    )


def _write_merged_table(spark: SparkSession, data_dir: str) -> OutputLayout:
    layout = OutputLayout(new_temp_path(spark, "run"))
    merged_table(spark, layout.merged).overwrite(merged_rows(spark, data_dir))
    return layout
