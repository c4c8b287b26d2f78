"""Monthly time series queries for crimes and their outcomes."""

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import lifecycle, trends
from blotter.queries.inputs import staged_incidents, staged_outcomes, load_staged_tables


def monthly_crime_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly crimes per district and type, with lags and a rolling 12-month total."""
    return trends.compute_crime_trend(staged_incidents(spark, data_dir))


def latest_outcome_per_crime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the latest outcome per crime, whereas the merged table has a row per outcome."""
    return lifecycle.get_latest_outcomes(*load_staged_tables(spark, data_dir))


def outcome_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crime's outcome history with validity intervals."""
    return lifecycle.history(staged_outcomes(spark, data_dir))


def outcome_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and duration of transitions between consecutive outcomes."""
    return lifecycle.summarize_transitions(staged_outcomes(spark, data_dir))


def months_to_first_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize resolved crime counts and months to first outcome per district and crime type."""
    return lifecycle.summarize_delays(
        lifecycle.compute_first_outcome_delays(*load_staged_tables(spark, data_dir))
    )


def open_crime_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crimes awaiting their first outcome per district and month."""
    return trends.backlog(
        lifecycle.compute_first_outcome_delays(*load_staged_tables(spark, data_dir))
    )


def outcome_report_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the outcome report at each monthly delivery to show revisions from late outcomes."""
    return trends.build_monthly_report_snapshots(*load_staged_tables(spark, data_dir))
