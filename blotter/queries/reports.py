"""Share-of-total reports, computed directly from the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import reports
from blotter.operators.merge import count_cases_per_incident
from blotter.queries.inputs import merged_rows, read_raw_tables


def kpi_crime_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case count and percentage of all cases per crime type, highest first."""
    return _build_report(spark, data_dir, "crime_types")


def kpi_crime_types_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases per crime type and district, with percentages of the grand total."""
    return _build_report(spark, data_dir, "crime_types_by_district")


def kpi_outcomes_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases per last outcome and district, with percentages of the grand total."""
    return _build_report(spark, data_dir, "outcomes_by_district")


def kpi_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case count and percentage of all cases per district, highest first."""
    return _build_report(spark, data_dir, "districts")


def kpi_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case count and percentage of all cases per last outcome, highest first."""
    return _build_report(spark, data_dir, "outcomes")


def all_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all five reports in one aggregation, to preview them without writing output."""
    return reports.build_all_reports(merged_rows(spark, data_dir))


def check_percent_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each report's rounded percentages sum to 100 within the publishing tolerance."""
    return reports.validate_percent_totals(all_kpis(spark, data_dir))


def report_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of case counts and percentages by crime type, last outcome and district."""
    return reports.cube(merged_rows(spark, data_dir))


def district_crime_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each district's crime types and compare their shares with the national shares."""
    return reports.compute_crime_mix(merged_rows(spark, data_dir))


def _build_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    group_keys = reports.REPORT_KEYS[name]
    if "lastOutcome" in group_keys:
        return reports.compute_share_of_total(merged_rows(spark, data_dir), group_keys)
    return reports.compute_share_from_counts(
        count_cases_per_incident(*read_raw_tables(spark, data_dir)), group_keys
    )
