"""Detect hotspot regions as connected components of high-crime grid cells.

Components are first computed within small tiles. Only boundary cells can connect to another tile,
so only those are passed to the next, larger tile size. Three passes cover the globe regardless of
a region's extent, and the tile sizes bound the number of cells per task.
"""

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from blotter.operators import tile_tasks
from blotter.operators.grid import CELL_KEYS, CELLS_PER_DEGREE
from blotter.operators.joins import lookup_join
from blotter.workspace import keeps_only_result, materialize

cloudpickle.register_pickle_by_value(tile_tasks)

# A cell is dense if its crime count is at least this multiple of the mean count per cell.
DENSITY_FACTOR = 2

_TILE_SIDES = (64, 2048, tile_tasks.ROW_WIDTH)
_SOUTH = -90 * CELLS_PER_DEGREE
_WEST = -180 * CELLS_PER_DEGREE


@keeps_only_result
def find_hotspots(
    cells: DataFrame, density_factor: float = DENSITY_FACTOR
) -> DataFrame:
    """Find the dense cells and group them into connected regions."""
    return label_connected_regions(filter_dense_cells(cells, density_factor))


def filter_dense_cells(
    cells: DataFrame, density_factor: float = DENSITY_FACTOR
) -> DataFrame:
    """Return the cells where ``crimes`` is at least ``density_factor`` times the overall mean."""
    cells = materialize(cells)
    totals = cells.selectExpr(
        "struct(count(*) AS cells, sum(crimes) AS crimes)"
    ).scalar()
    return cells.filter(
        col("crimes") >= density_factor * totals["crimes"] / totals["cells"]
    )


def label_connected_regions(cells: DataFrame) -> DataFrame:
    """Label each cell with its region's first cell, cell count and total crimes.

    Regions are 8-connected components: cells are adjacent if they share an edge or a corner.
    """
    width = tile_tasks.ROW_WIDTH
    labelled = cells.selectExpr(
        "*", f"cell_y - {_SOUTH} AS row", f"cell_x - {_WEST} AS column"
    )
    labelled = labelled.selectExpr(
        "*", f"bigint(row) * {width} + column AS cell", "cell AS region"
    )
    for subtile_size, tile_size in zip((1, *_TILE_SIDES), _TILE_SIDES):
        labelled = materialize(
            _merge_regions_across_tiles(labelled, subtile_size, tile_size)
        )
    region_totals = labelled.groupBy("region").agg(
        count("*").alias("region_cells"), F.sum("crimes").alias("region_crimes")
    )
    return lookup_join(labelled, region_totals, ["region"]).selectExpr(
        *CELL_KEYS,
        "crimes",
        f"int(region DIV {width} + {_SOUTH}) AS region_y",
        f"int(region % {width} + {_WEST}) AS region_x",
        "region_cells",
        "region_crimes",
    )


def _merge_regions_across_tiles(
    labelled: DataFrame, subtile_size: int, tile_size: int
) -> DataFrame:
    """Merge regions across subtile boundaries within each tile. Sizes are side lengths in cells."""
    region_mapping = (
        labelled.filter(
            f"(row + 1) % {subtile_size} <= 1 OR (column + 1) % {subtile_size} <= 1"
        )
        .selectExpr(
            "cell",
            "region",
            f"row DIV {tile_size} AS tile_y",
            f"column DIV {tile_size} AS tile_x",
        )
        .groupBy("tile_y", "tile_x")
        .applyInArrow(tile_tasks.connect_tile, "region bigint, joined bigint")
    )
    relabelled = lookup_join(labelled, materialize(region_mapping), ["region"], "left")
    return relabelled.withColumn("region", coalesce("joined", "region")).drop("joined")
