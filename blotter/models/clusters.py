"""K-means clustering of crime locations, with distances measured in degrees."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr

from blotter.operators.grid import filter_geolocated_incidents
from blotter.schemas import COORDINATES
from blotter.workspace import keeps_only_result, materialize, create_empty_df

NUM_CENTRES = 40
# Convergence tolerance: the maximum distance in degrees between a centre and its cluster's mean.
TOLERANCE = 0.008

_MAX_STEPS = 200
_SCHEMA = "centre_number int, longitude double, latitude double, crimes bigint, squared_error double"

Point = tuple[float, float]


@keeps_only_result
def cluster_centres(
    raw_incidents: DataFrame, k: int = NUM_CENTRES, seed: int = 0
) -> DataFrame:
    """Return ``k`` cluster centres with their crime counts and squared errors.

    With fewer than ``k`` distinct locations, each location is a centre. Crimes are aggregated into
    weighted points first, so every iteration processes one row per location.
    """
    crimes = (
        filter_geolocated_incidents(raw_incidents)
        .select("crime_id", *COORDINATES)
        .distinct()
    )
    points = materialize(crimes.groupBy(COORDINATES).agg(F.count("*").alias("crimes")))
    centres = [
        tuple(point) for point in points.select(COORDINATES).limit(k + 1).collect()
    ]
    if len(centres) > k:
        centres = _fit_kmeans(points, k, seed)
    return refine_centres(points, sorted(centres), k)


def refine_centres(points: DataFrame, centres: list[Point], k: int) -> DataFrame:
    """Update centres until they converge with no empty clusters, and return a cluster summary.

    K-means may produce fewer than ``k`` centres or leave a cluster empty. The points with the
    largest weighted squared error are then used as new centres.
    """
    if not centres:
        return create_empty_df(points.sparkSession, _SCHEMA)
    while True:
        assignments = _assign_nearest_centre(points, centres)
        summary = assignments.groupBy("centre_number").agg(
            expr("first(centre[0]) AS longitude"),
            expr("first(centre[1]) AS latitude"),
            expr("sum(crimes) AS crimes"),
            expr("sum(crimes * distance) AS squared_error"),
            *(
                expr(f"sum(crimes * {axis}) / sum(crimes) AS mean_{axis}")
                for axis in COORDINATES
            ),
        )
        clusters = summary.collect()
        new_centres = _find_farthest_points(assignments, k - len(clusters))
        squared_shifts = (
            (row.longitude - row.mean_longitude) ** 2
            + (row.latitude - row.mean_latitude) ** 2
            for row in clusters
        )
        if (
            not new_centres
            and len(clusters) == len(centres)
            and max(squared_shifts) <= TOLERANCE**2
        ):
            return summary.drop("mean_longitude", "mean_latitude")
        centres = sorted(
            [(row.mean_longitude, row.mean_latitude) for row in clusters] + new_centres
        )


def _fit_kmeans(points: DataFrame, k: int, seed: int) -> list[Point]:
    features = points.select(
        array_to_vector(array(*COORDINATES)).alias("features"), "crimes"
    )
    kmeans = KMeans(
        k=k, seed=seed, weightCol="crimes", tol=TOLERANCE, maxIter=_MAX_STEPS
    )
    return [tuple(centre.tolist()) for centre in kmeans.fit(features).clusterCenters()]


def _assign_nearest_centre(points: DataFrame, centres: list[Point]) -> DataFrame:
    """Add each point's nearest ``centre``, its ``centre_number`` and the squared ``distance``."""
    distances = ", ".join(
        f"pow(longitude - {x}D, 2) + pow(latitude - {y}D, 2)" for x, y in centres
    )
    positions = ", ".join(f"array({x}D, {y}D)" for x, y in centres)
    return points.selectExpr("*", f"array({distances}) AS distances").selectExpr(
        *points.columns,
        "array_min(distances) AS distance",
        "int(array_position(distances, distance)) AS centre_number",
        f"element_at(array({positions}), centre_number) AS centre",
    )


def _find_farthest_points(assignments: DataFrame, count: int) -> list[Point]:
    if count <= 0:
        return []
    error = expr("crimes * distance")
    ranked_points = assignments.filter(error > 0).orderBy(error.desc(), *COORDINATES)
    return [
        tuple(point)
        for point in ranked_points.select(COORDINATES).limit(count).collect()
    ]
