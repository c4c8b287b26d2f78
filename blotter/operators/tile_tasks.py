"""Connected components of adjacent cells in one map tile, computed inside a Spark task.

The module is shipped to the executors with the task, so it imports nothing from this package.
"""

import numpy as np
import pyarrow as pa

# A cell id is row * ROW_WIDTH + column. Rows are wider than the globe, so there is no wraparound.
ROW_WIDTH = 1 << 16

# Cell id offsets to the east, north-west, north and north-east neighbors.
_STEPS = np.array([1, ROW_WIDTH - 1, ROW_WIDTH, ROW_WIDTH + 1])


def connect_tile(tile: pa.Table) -> pa.Table:
    """Map each ``region`` to the smallest id in its component as ``joined``, if that differs."""
    tile = tile.sort_by("cell")
    cells = tile["cell"].to_numpy()
    regions, region_indices = np.unique(tile["region"].to_numpy(), return_inverse=True)

    neighbors = cells[:, None] + _STEPS
    neighbor_indices = np.minimum(np.searchsorted(cells, neighbors), len(cells) - 1)
    has_neighbor = cells[neighbor_indices] == neighbors
    src = region_indices[has_neighbor.nonzero()[0]]
    dst = region_indices[neighbor_indices[has_neighbor]]

    root = np.arange(len(regions))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]

    is_relabeled = regions[root] != regions
    return pa.table(
        {"region": regions[is_relabeled], "joined": regions[root][is_relabeled]}
    )
