"""Near-repeat detection: crimes with a nearby crime of the same type in the previous month.

The search is exact but avoids a pairwise self-join in dense areas. Points are bucketed into cubes
on a 3D Cartesian grid, which needs no special handling at the poles or the date line.

1. In a cube small enough for any two points to be in range, the previous month's min and max ids
   resolve every crime at once. This handles the dense areas.
2. Each remaining crime probes the cubes within its radius. Pairwise comparison is used only where
   a cube has few points or few probes. A dense cube is tested against its bounding box, and is
   subdivided into octants for as long as many crimes remain unresolved.
"""

import math
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr

from blotter.functions.geo import EARTH_RADIUS_KM, to_cartesian_km
from blotter.functions.months import format_month_index, with_calendar_month
from blotter.operators.grid import filter_geolocated_incidents
from blotter.operators.joins import lookup_join, shuffle_join
from blotter.schemas import COORDINATES
from blotter.workspace import keeps_only_result, materialize

RADIUS_KM = 0.2
# Cubes with more points than this are subdivided rather than searched pairwise.
MAX_CUBE_POINTS = 128

_AXES = "xyz"
_CRIME = ["crime_type", "month", "crime_id", *COORDINATES]
_CUBE = ["crime_type", "month", *(f"cube_{axis}" for axis in _AXES)]
_OTHER_CRIME = "(low_id != crime_id OR high_id != crime_id)"


@keeps_only_result
def near_repeat_counts(
    raw_incidents: DataFrame,
    radius_km: float = RADIUS_KM,
    max_cube_points: int = MAX_CUBE_POINTS,
) -> DataFrame:
    """Count distinct ``crimes`` and ``near_repeats`` per crime type and month."""
    chord = 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
    crimes = materialize(
        with_calendar_month(filter_geolocated_incidents(raw_incidents), "crime_month")
        .filter("crime_type IS NOT NULL")
        .select(_CRIME)
        .distinct()
        .withColumns(to_cartesian_km())
    )
    prior_crimes = crimes.selectExpr(
        "crime_type",
        "month + 1 AS month",
        *_AXES,
        "crime_id AS low_id",
        "crime_id AS high_id",
    )
    unresolved = _exclude_same_cube_matches(crimes, prior_crimes, chord / math.sqrt(3))
    points = prior_crimes.groupBy("crime_type", "month", *_AXES).agg(
        *_id_range_aggregates()
    )
    matches = reduce(
        DataFrame.union, _search_neighbors(unresolved, points, chord, max_cube_points)
    ).distinct()

    def to_deltas(rows: DataFrame, crime_delta: int, repeat_delta: int) -> DataFrame:
        return rows.selectExpr(
            "crime_type",
            "month",
            f"{crime_delta} AS crime",
            f"{repeat_delta} AS repeat",
        )

    # Near repeats = all crimes - crimes with no same-cube match + neighbor search matches.
    deltas = (
        to_deltas(crimes, 1, 1)
        .union(to_deltas(unresolved, 0, -1))
        .union(to_deltas(matches, 0, 1))
    )
    counts = deltas.groupBy("crime_type", "month").agg(
        F.sum("crime").alias("crimes"), F.sum("repeat").alias("near_repeats")
    )
    return counts.select(
        "crime_type",
        format_month_index("month").alias("crime_month"),
        "crimes",
        "near_repeats",
    )


def _exclude_same_cube_matches(
    crimes: DataFrame, prior_crimes: DataFrame, cube_size: float
) -> DataFrame:
    """Return the crimes whose cube contained no other crime in the previous month."""
    id_ranges = (
        _with_cube_indices(prior_crimes, cube_size)
        .groupBy(_CUBE)
        .agg(*_id_range_aggregates())
    )
    joined = shuffle_join(
        _with_cube_indices(crimes, cube_size), id_ranges, _CUBE, "left"
    )
    return materialize(
        joined.filter(f"{_OTHER_CRIME} IS NOT TRUE").select(crimes.columns)
    )


def _search_neighbors(
    crimes: DataFrame, points: DataFrame, chord: float, max_points: int
) -> Iterator[DataFrame]:
    """Yield batches of crimes that have another crime's point in range. Batches may overlap."""
    cube_size = 4 * chord
    indices_template = f"sequence(floor(({{a}} - {chord}D) / {cube_size}D), floor(({{a}} + {chord}D) / {cube_size}D))"
    probes = _explode_to_cubes(crimes, indices_template)
    while True:
        points = _with_cube_indices(points, cube_size)
        dense_cubes = materialize(
            _compute_bounding_boxes(points).filter(col("points") > max_points)
        )
        sparse_points = lookup_join(
            points, dense_cubes.select(_CUBE), _CUBE, "left_anti"
        )
        yield _in_range(
            shuffle_join(probes, _prefix_other_coordinates(sparse_points), _CUBE), chord
        )
        if dense_cubes.isEmpty():
            return

        partly_in_range = _is_within_distance(
            "greatest(low_{a} - {a}, {a} - high_{a}, 0)", chord
        )
        fully_in_range = _is_within_distance(
            "greatest({a} - low_{a}, high_{a} - {a})", chord
        )
        candidates = (
            lookup_join(probes, dense_cubes, _CUBE)
            .filter(_OTHER_CRIME)
            .filter(partly_in_range)
        )
        candidates = materialize(candidates)
        matches = candidates.filter(fully_in_range).select(_CRIME)
        yield matches

        points = materialize(
            lookup_join(points, dense_cubes.select(_CUBE), _CUBE, "left_semi")
        )
        unresolved = materialize(
            candidates.select(probes.columns).join(matches, _CRIME, "left_anti")
        )
        if (
            unresolved.groupBy(_CUBE)
            .count()
            .filter(col("count") > max_points)
            .isEmpty()
        ):
            yield _in_range(
                lookup_join(_prefix_other_coordinates(points), unresolved, _CUBE), chord
            )
            return
        probes = _explode_to_cubes(unresolved, "array(2 * cube_{a}, 2 * cube_{a} + 1)")
        cube_size /= 2


def _prefix_other_coordinates(points: DataFrame) -> DataFrame:
    return points.withColumnsRenamed({axis: f"other_{axis}" for axis in _AXES})


def _in_range(candidates: DataFrame, chord: float) -> DataFrame:
    return (
        candidates.filter(_OTHER_CRIME)
        .filter(_is_within_distance("{a} - other_{a}", chord))
        .select(_CRIME)
    )


def _with_cube_indices(rows: DataFrame, cube_size: float) -> DataFrame:
    return rows.withColumns(
        {f"cube_{axis}": expr(f"floor({axis} / {cube_size}D)") for axis in _AXES}
    )


def _explode_to_cubes(rows: DataFrame, indices_template: str) -> DataFrame:
    """Explode to one row per cube, given a SQL template for the cube indices on axis ``{a}``."""
    for axis in _AXES:
        rows = rows.withColumn(
            f"cube_{axis}", explode(expr(indices_template.format(a=axis)))
        )
    return rows


def _compute_bounding_boxes(points: DataFrame) -> DataFrame:
    return points.groupBy(_CUBE).agg(
        count("*").alias("points"),
        *_id_range_aggregates(),
        *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
    )


def _id_range_aggregates() -> list[Column]:
    """Return min and max id aggregates, enough to tell if a group has an id besides a given one."""
    return [F.min("low_id").alias("low_id"), F.max("high_id").alias("high_id")]


def _is_within_distance(offset_template: str, chord: float) -> Column:
    """Check that the Euclidean distance is at most ``chord``, given the offset on axis ``{a}``."""
    squared_distance = " + ".join(
        f"pow({offset_template.format(a=axis)}, 2)" for axis in _AXES
    )
    return expr(squared_distance) <= chord**2
