"""Tests comparing the spatial operators with brute-force reference implementations."""

import math
import random
import statistics
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.operators import near_repeats
from blotter.operators.hotspots import label_connected_regions, filter_dense_cells
from blotter.operators.medians import exact_medians
from blotter.operators.near_repeats import near_repeat_counts
from blotter.operators.tile_tasks import ROW_WIDTH, connect_tile
from tests.support import to_multiset, create_raw_df, incident

CELL_SCHEMA = "cell_y int, cell_x int, crimes bigint"


def flood_fill(cells):
    """Yield the 8-connected regions of a set of (y, x) cells."""
    unvisited = set(cells)
    while unvisited:
        region = [unvisited.pop()]
        for y, x in region:
            neighbours = {
                (y + dy, x + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)
            } & unvisited
            unvisited -= neighbours
            region += neighbours
        yield region


def haversine_metres(a, b):
    (x1, y1), (x2, y2) = (map(math.radians, point) for point in (a, b))
    lon_term = math.cos(y1) * math.cos(y2) * math.sin((x1 - x2) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(min(1, math.sqrt(math.sin((y1 - y2) / 2) ** 2 + lon_term)))
    )


@settings(deadline=None, database=None)
@given(st.sets(st.tuples(st.integers(0, 11), st.integers(0, 11)), min_size=1))
def test_connect_tile_matches_flood_fill(cells):
    cell_ids = {cell: cell[0] * ROW_WIDTH + cell[1] for cell in cells}
    merges = connect_tile(
        pa.table(dict.fromkeys(["cell", "region"], list(cell_ids.values())))
    )
    expected = (
        (cell_ids[c], cell_ids[min(r)])
        for r in flood_fill(cells)
        for c in r
        if c != min(r)
    )
    assert to_multiset(merges) == to_multiset(expected)


def test_regions_are_merged_across_tiles_of_every_size(spark, salted):
    rng = random.Random(0)
    diagonal = {(y, -y) for y in range(-3000, 3000)}
    u_shape = {(y, x) for y in (5000, 5002) for x in range(2500)} | {(5001, 2500)}
    random_cells = {
        (rng.randrange(-880, -740), rng.randrange(360, 500)) for _ in range(9000)
    }
    corners = {(y, x) for y in (-9000, 8999, 9000) for x in (-18000, 18000)}
    cells = diagonal | u_shape | random_cells | corners
    regions_df = label_connected_regions(
        spark.createDataFrame([(*cell, 3) for cell in cells], CELL_SCHEMA)
    )
    expected = []
    for region in flood_fill(cells):
        summary = (*min(region), len(region), 3 * len(region))
        expected += ((*cell, 3, *summary) for cell in region)
    assert to_multiset(regions_df) == to_multiset(expected)


def test_cell_with_exactly_twice_the_mean_is_dense(spark):
    cells_df = spark.createDataFrame(
        [(0, x, n) for x, n in enumerate([1, 1, 2, 5, 6])], CELL_SCHEMA
    )
    assert to_multiset(filter_dense_cells(cells_df)) == to_multiset([(0, 4, 6)])


@pytest.mark.parametrize("max_cube_points", [1000, 3])
def test_near_repeat_counts_match_brute_force(spark, tmp_path, max_cube_points):
    rng = random.Random(0)
    point_generators = [
        lambda: (rng.gauss(-1.5, 0.01), rng.gauss(52.5, 0.006)),
        lambda: (rng.gauss(-1.5, 0.0002), rng.gauss(52.5, 0.0002)),
        lambda: (rng.choice([-1, 1]) * rng.uniform(179.994, 180), rng.gauss(0, 0.006)),
        lambda: (rng.uniform(-180, 180), rng.uniform(89.99, 90)),
        lambda: (rng.choice([10.0, 11.0, 12.0]), 10.0),
    ]
    months = ["2021-11", "2021-12", "2022-01", "2022-02"]
    crimes = {
        (
            rng.choice(["reused", str(n)]),
            rng.choice("AB"),
            rng.randrange(4),
            generate_point(),
        )
        for n, generate_point in enumerate(rng.choices(point_generators, k=1200))
    }
    totals, repeats = Counter(), Counter()
    for crime_id, crime_type, month, point in crimes:
        totals[crime_type, months[month]] += 1
        repeats[crime_type, months[month]] += any(
            haversine_metres(point, other[3]) <= 200
            for other in crimes
            if other[0] != crime_id and other[1:3] == (crime_type, month - 1)
        )
    rows = [
        incident(
            crime_id,
            crime_type=crime_type,
            crime_month=months[month],
            longitude=x,
            latitude=y,
        )
        for crime_id, crime_type, month, (x, y) in crimes
    ]
    raw_df = create_raw_df(spark, tmp_path, "incidents", rows + rows[:50])
    counts_df = near_repeat_counts(raw_df, max_cube_points=max_cube_points)
    assert to_multiset(counts_df) == to_multiset(
        (*group, total, repeats[group]) for group, total in totals.items()
    )


def test_near_repeats_scale_linearly_for_dense_clusters_at_radius_boundary(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    previous_points, current_points = (
        [(min_lon + rng.random() / 1000, rng.random() / 1000) for _ in range(600)]
        for min_lon in (10.0, 10.0024)
    )
    rows = [
        incident(f"{month}/{i}", crime_month=month, longitude=x, latitude=y)
        for month, points in (("2021-01", previous_points), ("2021-02", current_points))
        for i, (x, y) in enumerate(points)
    ]
    repeats = sum(
        any(haversine_metres(a, b) <= 200 for b in previous_points)
        for a in current_points
    )
    assert 100 < repeats < 500

    pair_counts = []
    original_in_range = near_repeats._in_range

    def in_range_spy(pairs, chord):
        pair_counts.append(pairs.count())
        return original_in_range(pairs, chord)

    monkeypatch.setattr(near_repeats, "_in_range", in_range_spy)
    counts_df = near_repeat_counts(
        create_raw_df(spark, tmp_path, "incidents", rows), max_cube_points=16
    )
    assert to_multiset(counts_df.drop("crime_type")) == to_multiset(
        [("2021-01", 600, 0), ("2021-02", 600, repeats)]
    )
    assert len(pair_counts) > 3
    # Comparisons must grow linearly (one full cube per point), not quadratically.
    assert sum(pair_counts) <= 16 * len(rows)


def test_medians_are_exact_when_groups_span_many_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)
    groups = {
        size: [(rng.random(), float(rng.randrange(3))) for _ in range(size)]
        for size in (1, 2, 3, 4, 10, 11, 1000, 1001)
    }
    rows = [(size, *pair) for size, pairs in groups.items() for pair in pairs]
    medians_df = exact_medians(
        spark.createDataFrame(rows, ["size", "a", "b"]), ["size"], ["a", "b"]
    )
    expected = (
        (size, *map(statistics.median, zip(*pairs))) for size, pairs in groups.items()
    )
    assert to_multiset(medians_df) == to_multiset(expected)
