"""Fast approximate queries for profiling a delivery before running the exact jobs."""

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import sketches
from blotter.queries.inputs import staged_incidents, load_staged_tables
from blotter.sources.tables import RAW_INCIDENTS
from blotter.workspace import new_temp_path, write_and_reload


def approx_distinct_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct crimes per district and year, with subtotals, from stored monthly sketches."""
    monthly_sketches = sketches.build_monthly_id_sketches(
        staged_incidents(spark, data_dir)
    )
    return sketches.estimate_distinct_crimes_by_year(
        write_and_reload(monthly_sketches, new_temp_path(spark, "id-sketches"))
    )


def approx_frequent_crime_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crime IDs that occur in at least 1 in 5,000 incident rows, with estimated counts."""
    return sketches.find_frequent_ids(RAW_INCIDENTS.read(spark, data_dir))


def approx_outcome_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of each district's crime IDs that will match an outcome in the merge."""
    return sketches.match_rates(*load_staged_tables(spark, data_dir))


def approx_district_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each district's centre and bounding box from outlier-resistant percentiles."""
    return sketches.estimate_district_extents(RAW_INCIDENTS.read(spark, data_dir))
