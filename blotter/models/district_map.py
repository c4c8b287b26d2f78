"""Predicts districts from coordinates, using the locations of the crimes each district reports.

The district map is a multi-resolution grid in which each cell is assigned to the district with the
most incidents in it. A point gets the district of the finest non-empty cell that contains it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, min_by

from blotter.models.holdout import split_by_month
from blotter.operators.grid import filter_geolocated_incidents
from blotter.operators.joins import lookup_join
from blotter.schemas import COORDINATES
from blotter.workspace import keeps_only_result, materialize

_FINEST_CELLS_PER_DEGREE = 256
# A cell at level n is 2^n finest cells wide. The last level has one cell for the whole globe.
_LEVELS = (0, 2, 3, 4, 5, 6, 8, 11, 17)
_CELL_KEYS = ["level", "cell_x", "cell_y"]
_INCIDENT_COLUMNS = ["crime_id", "crime_month", *COORDINATES, "reported_by"]


def fit_district_map(incidents: DataFrame) -> DataFrame:
    """Return the most frequent ``district`` for each non-empty cell at every grid level."""
    counts = _with_finest_cell(incidents).groupBy("x", "y", "reported_by").count()
    votes = (
        _explode_levels(counts)
        .groupBy(*_CELL_KEYS, "reported_by")
        .agg(F.sum("count").alias("votes"))
    )
    top_district = expr("min(struct(-votes, reported_by)).reported_by AS district")
    return votes.groupBy(_CELL_KEYS).agg(top_district)


def with_predicted_district(incidents: DataFrame, district_map: DataFrame) -> DataFrame:
    """Add each incident's ``predicted_district``. It is null only if the map is empty."""
    gridded_df = _with_finest_cell(incidents)
    cells = _explode_levels(gridded_df.select("x", "y").distinct())
    finest_match = min_by("district", "level").alias("predicted_district")
    predictions = (
        lookup_join(cells, district_map, _CELL_KEYS).groupBy("x", "y").agg(finest_match)
    )
    return lookup_join(gridded_df, materialize(predictions), ["x", "y"], "left").drop(
        "x", "y"
    )


@keeps_only_result
def infer_districts(raw_incidents: DataFrame, cutoff: str) -> DataFrame:
    """Fit the map on labelled incidents before ``cutoff`` and predict districts for the rest.

    Returned rows with a known district serve as the test set.
    """
    incidents = filter_geolocated_incidents(raw_incidents).select(_INCIDENT_COLUMNS)
    train_df, holdout_df = split_by_month(incidents, "reported_by", cutoff)
    return with_predicted_district(
        holdout_df.distinct(), materialize(fit_district_map(train_df.distinct()))
    )


def _with_finest_cell(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        f"int((longitude + 180) * {_FINEST_CELLS_PER_DEGREE}) AS x",
        f"int((latitude + 90) * {_FINEST_CELLS_PER_DEGREE}) AS y",
    )


def _explode_levels(df: DataFrame) -> DataFrame:
    return df.withColumn("level", explode(lit(list(_LEVELS)))).selectExpr(
        "*", "shiftright(x, level) AS cell_x", "shiftright(y, level) AS cell_y"
    )
