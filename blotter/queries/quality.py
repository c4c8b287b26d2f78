"""Data quality checks for errors in district source data and their impact on the merge."""

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import delivery_quality, merge_quality
from blotter.operators.reissues import find_changed_crimes
from blotter.queries.inputs import (
    read_raw_tables,
    staged_incidents,
    staged_outcomes,
    load_staged_tables,
)
from blotter.sources.tables import RAW_INCIDENTS, REISSUED_INCIDENTS


def cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped from each file during staging and flag files dropped entirely."""
    return merge_quality.count_staging_losses_per_file(
        *read_raw_tables(spark, data_dir)
    )


def orphan_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outcome ids the merge drops because no incident matches, with the likely reason."""
    raw_incidents = RAW_INCIDENTS.read(spark, data_dir)
    return merge_quality.find_orphan_outcomes(
        raw_incidents, staged_outcomes(spark, data_dir)
    )


def outcome_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases per district by last outcome source and by whether the two sources agree."""
    return merge_quality.count_cases_by_outcome_source(
        *load_staged_tables(spark, data_dir)
    )


def conflicting_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids with conflicting incident rows and list the columns that differ."""
    return merge_quality.find_conflicting_incidents(staged_incidents(spark, data_dir))


def case_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of reported cases to distinct crimes per district and crime type."""
    return merge_quality.compute_case_inflation(*load_staged_tables(spark, data_dir))


def late_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each district's rows by filing lag in months."""
    return delivery_quality.compute_filing_lags(*read_raw_tables(spark, data_dir))


def delivery_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify monthly row counts as missing, low, high or ok against the district's median."""
    return delivery_quality.check_monthly_volumes(RAW_INCIDENTS.read(spark, data_dir))


def misplaced_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incident coordinates that are out of range or far from the reporting district."""
    return delivery_quality.find_location_outliers(RAW_INCIDENTS.read(spark, data_dir))


def label_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that differ only in case or whitespace and therefore split a report group."""
    return delivery_quality.find_spelling_variants(*read_raw_tables(spark, data_dir))


def reissue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crimes that each reissued file adds, removes or changes."""
    reissued = REISSUED_INCIDENTS.read(spark, data_dir)
    return find_changed_crimes(RAW_INCIDENTS.read(spark, data_dir), reissued)
