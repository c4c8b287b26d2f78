"""Streaming jobs, each run until it has processed all available data in the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from blotter.plans.merging import merge_output
from blotter.sources.archives import unzip
from blotter.sources.report_store import read_report
from blotter.sources.stores import OutputLayout, merged_table
from blotter.sources.tables import RAW_ARCHIVES, RAW_FILES, RAW_INCIDENTS, RAW_OUTCOMES
from blotter.streaming import backfill, cases, files, incidents, outcomes
from blotter.workspace import new_temp_path


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage incoming files. Return file, row and crime counts per kind and source month."""
    output_dir = new_temp_path(spark, "stream")
    files.start_ingest(RAW_FILES.stream(spark, data_dir), output_dir).awaitTermination()
    return files.get_staged_volumes(spark, output_dir)


def backfill_then_follow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from the archives, then stage incoming files. Return the merged table for both."""
    output_dir = new_temp_path(spark, "stream")
    archived_files = unzip(RAW_ARCHIVES.read(spark, data_dir))
    file_stream = RAW_FILES.stream(spark, data_dir)
    backfill.start_after_backfill(
        archived_files, file_stream, output_dir
    ).awaitTermination()
    merge_output(spark, output_dir)
    return merged_table(spark, OutputLayout(output_dir).merged).read()


def stream_distinct_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the incident stream."""
    output_dir = new_temp_path(spark, "stream")
    incidents.start_distinct(
        RAW_INCIDENTS.stream(spark, data_dir), output_dir
    ).awaitTermination()
    return incidents.read_distinct(spark, output_dir)


def stream_monthly_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming incidents and their missing values per district and month."""
    output_dir = new_temp_path(spark, "stream")
    incidents.start_quality(
        RAW_INCIDENTS.stream(spark, data_dir), output_dir
    ).awaitTermination()
    return incidents.read_quality(spark, output_dir)


def stream_merge_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the merged table from the incident and outcome streams."""
    output_dir = new_temp_path(spark, "stream")
    cases.start_merge(
        *_read_raw_streams(spark, data_dir), output_dir
    ).awaitTermination()
    return cases.read_merged(spark, output_dir)


def stream_outcome_report(
    spark: SparkSession, data_dir: str, report: str = "outcomes_by_district"
) -> DataFrame:
    """Maintain a report from the incident and outcome streams."""
    output_dir = new_temp_path(spark, "stream")
    cases.start_report(
        *_read_raw_streams(spark, data_dir), output_dir, report
    ).awaitTermination()
    return read_report(spark, output_dir, report)


def stream_latest_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each crime's latest outcome, handling out-of-order records."""
    output_dir = new_temp_path(spark, "stream")
    outcomes.start_latest(
        RAW_OUTCOMES.stream(spark, data_dir), output_dir
    ).awaitTermination()
    return outcomes.read_latest(spark, output_dir)


def _read_raw_streams(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [RAW_INCIDENTS.stream(spark, data_dir), RAW_OUTCOMES.stream(spark, data_dir)]
