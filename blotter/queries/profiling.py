"""Profiling queries for the staged tables and their join, used to sanity-check a merge."""

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import profiling
from blotter.operators.copies import count_copies, sample_copies
from blotter.operators.merge import (
    build_cases_with_duplicate_counts,
    build_distinct_cases,
)
from blotter.queries.inputs import staged_incidents, staged_outcomes, load_staged_tables
from blotter.schemas import INCIDENT_COLUMNS, OUTCOME_COLUMNS

# Fraction of rows to sample for inspection, and the sampling seeds.
SAMPLE_FRACTION = 0.3
SAMPLE_SEED = 142
INCIDENT_SAMPLE_SEED = 140

EXAMPLE_CRIME_ID = "fceacbc9c1248e5aa2f536b3bb03de1908071b317c87610ca09f4e351f185968"


def profile_staged_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row counts, missing values, outcome labels and top repeated ids in one table."""
    return profiling.build_full_profile(*load_staged_tables(spark, data_dir))


def merge_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the merge's input rows and its joined rows before and after deduplication."""
    return profiling.count_merge_rows(*load_staged_tables(spark, data_dir))


def profile_missing_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each column of the staged incidents."""
    return profiling.count_missing_values(
        staged_incidents(spark, data_dir), INCIDENT_COLUMNS
    )


def profile_missing_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each column of the staged outcomes."""
    return profiling.count_missing_values(
        staged_outcomes(spark, data_dir), OUTCOME_COLUMNS
    )


def outcome_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged outcome rows per outcome type, most frequent first."""
    return profiling.value_counts(staged_outcomes(spark, data_dir), "outcome_type")


def last_outcome_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged incident rows per last outcome category, most frequent first."""
    return profiling.value_counts(
        staged_incidents(spark, data_dir), "last_outcome_category"
    )


def crime_id_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count joined rows per crime id before deduplication."""
    return profiling.compute_key_multiplicity(
        *load_staged_tables(spark, data_dir)
    ).select("crime_id", "counted")


def top_repeated_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 ids with the highest join fan-out, with their row counts on each side."""
    return profiling.find_top_repeated_ids(*load_staged_tables(spark, data_dir))


def duplicate_joined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined rows that occur more than once, most frequent first."""
    return profiling.find_duplicate_rows(*load_staged_tables(spark, data_dir))


def deduplicate_joined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct joined rows, with all eight columns to distinguish identical merged rows."""
    return build_distinct_cases(*load_staged_tables(spark, data_dir))


def lookup_crime(
    spark: SparkSession, data_dir: str, crime_id: str = EXAMPLE_CRIME_ID
) -> DataFrame:
    """Return all joined rows for a crime id, including duplicates."""
    return profiling.get_joined_rows_for_crime(
        *load_staged_tables(spark, data_dir), crime_id
    )


def outcome_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's outcome from both sources alongside the value the merge selects."""
    return profiling.compare_outcomes(*load_staged_tables(spark, data_dir))


def sample_joined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of the joined rows."""
    joined = build_cases_with_duplicate_counts(*load_staged_tables(spark, data_dir))
    return sample_copies(joined, SAMPLE_FRACTION, SAMPLE_SEED)


def sample_staged_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of the staged incidents."""
    incidents = staged_incidents(spark, data_dir).select(INCIDENT_COLUMNS)
    return sample_copies(count_copies(incidents), SAMPLE_FRACTION, INCIDENT_SAMPLE_SEED)


def sample_staged_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of the staged outcomes."""
    outcomes = staged_outcomes(spark, data_dir).select(OUTCOME_COLUMNS)
    return sample_copies(count_copies(outcomes), SAMPLE_FRACTION, SAMPLE_SEED)
