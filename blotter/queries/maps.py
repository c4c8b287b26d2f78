"""Geospatial crime queries."""

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.grid import count_crimes_per_cell, build_heat_map
from blotter.operators.hotspots import find_hotspots
from blotter.operators.near_repeats import near_repeat_counts
from blotter.sources.tables import RAW_INCIDENTS


def crime_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crime count and most frequent crime type per grid cell, for a heat map."""
    return build_heat_map(RAW_INCIDENTS.read(spark, data_dir))


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent grid cells with at least twice the mean crime count into regions."""
    return find_hotspots(count_crimes_per_cell(RAW_INCIDENTS.read(spark, data_dir)))


def near_repeat_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crimes within 200 metres of a same-type crime a month earlier, per type and month."""
    return near_repeat_counts(RAW_INCIDENTS.read(spark, data_dir))
