"""Aggregate crimes on a 0.01-degree spatial grid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count_distinct, explode, expr, lit

from blotter.functions.geo import is_valid_point
from blotter.operators.staging import drop_missing_keys
from blotter.schemas import MISSING_TEXT

CELLS_PER_DEGREE = 100
CELL_KEYS = ["cell_y", "cell_x"]


def filter_geolocated_incidents(raw_incidents: DataFrame) -> DataFrame:
    """Return the incidents that have a crime ID and valid coordinates."""
    return drop_missing_keys(raw_incidents).filter(is_valid_point())


def count_crimes_per_cell(raw_incidents: DataFrame) -> DataFrame:
    """Count the distinct crime IDs in each non-empty cell as ``crimes``."""
    return (
        _with_cell(raw_incidents)
        .groupBy(CELL_KEYS)
        .agg(count_distinct("crime_id").alias("crimes"))
    )


def build_heat_map(raw_incidents: DataFrame) -> DataFrame:
    """Return `count_crimes_per_cell` plus each cell's top crime type and its distinct ID count."""
    # Count each crime under its own type and under null, which represents the all-types total.
    rollup_types = array(coalesce("crime_type", lit(MISSING_TEXT)), lit(None))
    counts = (
        _with_cell(raw_incidents)
        .withColumn("crime_type", explode(rollup_types))
        .groupBy(*CELL_KEYS, "crime_type")
        .agg(count_distinct("crime_id").alias("ids"))
    )
    top_type_expr = (
        "min(struct(-ids AS fewest, crime_type)) FILTER (WHERE crime_type IS NOT NULL)"
    )
    cells = counts.groupBy(CELL_KEYS).agg(
        F.max("ids").alias("crimes"), expr(top_type_expr).alias("leader")
    )
    return cells.selectExpr(
        *CELL_KEYS,
        "crimes",
        "leader.crime_type AS top_crime_type",
        "-leader.fewest AS top_crimes",
    )


def _with_cell(raw_incidents: DataFrame) -> DataFrame:
    return filter_geolocated_incidents(raw_incidents).selectExpr(
        "*",
        f"int(floor(latitude * {CELLS_PER_DEGREE})) AS cell_y",
        f"int(floor(longitude * {CELLS_PER_DEGREE})) AS cell_x",
    )
