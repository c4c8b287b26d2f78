"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a hash ring. A row's home node is the first node clockwise from
the hash of its key. Once a shard is full, further rows overflow clockwise to the first node whose
shard has spare capacity. No shard ever exceeds its capacity, and adding a shard or a few rows
reassigns only a small fraction of the rows.

All rows in one arc of the ring follow the same probe sequence. Routing is therefore computed from
per-arc row counts, whose number is bounded by the ring size, and each row then looks up its shard
by its rank within its arc.
"""

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    floor,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

from blotter.llm.arrays import to_list_array
from blotter.operators.copies import count_copies, expand_copies
from blotter.operators.joins import lookup_join
from blotter.workspace import (
    keeps_only_result,
    materialize,
    parquet_writer,
    scratch_space,
)

_RING_BITS = 63
_SECTOR_BITS = 12


@dataclass(frozen=True)
class HashRing:
    """A consistent hash ring whose total capacity is ``1 + slack`` times the row count.

    With no slack, shard row counts differ by at most one. With more slack, fewer rows overflow.
    """

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0

    def __post_init__(self):
        if self.shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise ValueError(
                "A ring needs a shard, a node per shard and a slack of 0 or more"
            )

    def nodes(self) -> list[tuple[int, int]]:
        """Return (position, shard) per node, clockwise. Positions don't depend on other shards."""
        return sorted(
            (_position(f"{shard}/{replica}"), shard)
            for shard in range(self.shards)
            for replica in range(self.virtual_nodes)
        )

    def capacities(self, num_rows: int) -> list[int]:
        """Return the maximum row count of each shard."""
        base, remainder = divmod(
            num_rows + math.ceil(num_rows * self.slack), self.shards
        )
        return [base + (shard < remainder) for shard in range(self.shards)]

    def route(
        self, arc_counts: dict[int, int]
    ) -> dict[int, list[tuple[int, int, int]]]:
        """Return each arc's allocations as (exclusive end rank, shard, rank-to-slot offset).

        Each shard is filled from its own arcs first, so overflow never displaces a home row.
        """
        owners = [shard for _, shard in self.nodes()]
        capacity = self.capacities(sum(arc_counts.values()))
        load = [0] * self.shards
        routes = {arc: [] for arc in sorted(arc_counts)}
        assigned = dict.fromkeys(arc_counts, 0)

        def allocate(arc: int, node: int) -> None:
            shard = owners[node % len(owners)]
            if num_rows := min(
                arc_counts[arc] - assigned[arc], capacity[shard] - load[shard]
            ):
                routes[arc].append(
                    (assigned[arc] + num_rows, shard, load[shard] - assigned[arc])
                )
                assigned[arc] += num_rows
                load[shard] += num_rows

        for arc in routes:
            allocate(arc, arc)
        for arc in routes:
            node = arc
            while assigned[arc] < arc_counts[arc]:
                node += 1
                allocate(arc, node)
        return routes


@keeps_only_result
def assign_shards(
    df: DataFrame, ring: HashRing, key: str = "doc_id", lane_rows: int = 100_000
) -> DataFrame:
    """Return each input row as the struct ``row``, with its ``shard`` and ``slot`` in that shard.

    Slots are contiguous from 0, and the result is independent of input order and partitioning.
    Null keys are treated like any other key. Duplicate rows each get a slot, and a key too large
    for one shard overflows as usual. Arcs are ranked in salted buckets of about ``lane_rows`` rows.
    Entire rows are compared, which Spark doesn't support for variant columns: cast to string first.
    """
    spark = df.sparkSession
    counted = count_copies(df.select(struct("*").alias("row")))
    counted = materialize(_with_home_node(counted, col("row")[key], ring))
    arc_counts = dict(counted.groupBy("arc").agg(F.sum("copies")).collect())
    routes = _build_route_table(spark, ring, arc_counts)

    hash_fraction = shiftrightunsigned(xxhash64(col("row").cast("string")), 11) / (
        1 << 53
    )
    salted = counted.join(broadcast(routes), "arc").withColumn("draw", hash_fraction)
    salted = salted.withColumn(
        "lane", floor(col("draw") * ceil(col("arc_rows") / lane_rows))
    )
    buckets = salted.groupBy("arc", "lane").agg(F.sum("copies").alias("copies"))
    buckets = buckets.select(
        "arc", "lane", _count_preceding_copies(["arc"], ["lane"]).alias("lane_start")
    )
    start = col("lane_start") + _count_preceding_copies(["arc", "lane"], ["draw"])
    ranked = lookup_join(salted, buckets, ["arc", "lane"]).select(
        "row", "legs", "copies", start.alias("start")
    )

    rank = col("start") + col("copy") - 1
    allocation = F.filter("legs", lambda candidate: rank < candidate["stop"])[0]
    return expand_copies(ranked).select(
        "row",
        allocation["shard"].alias("shard"),
        (rank + allocation["shift"]).alias("slot"),
    )


def write_shards(df: DataFrame, path: str, ring: HashRing, key: str = "doc_id") -> None:
    """Write Parquet files sorted by ``slot`` to ``<path>/shard=<n>``. Fails if ``path`` exists.

    Input columns named ``shard`` or ``slot`` are replaced.
    """
    columns = [
        col("row")[name].alias(name) for name in df.drop("shard", "slot").columns
    ]
    with scratch_space(df.sparkSession):
        sharded = assign_shards(df, ring, key).select(*columns, "shard", "slot")
        writer = parquet_writer(sharded.orderBy("shard", "slot"))
        writer.mode("errorifexists").partitionBy("shard").save(path)


def _position(name: str) -> int:
    return int.from_bytes(hashlib.sha256(name.encode()).digest()[:8]) >> (
        64 - _RING_BITS
    )


def _with_home_node(df: DataFrame, key: Column, ring: HashRing) -> DataFrame:
    """Add each key's home node index as ``arc``, searching only the nodes in its ring sector."""
    positions = np.array([position for position, _ in ring.nodes()])
    shift = _RING_BITS - _SECTOR_BITS
    sectors = np.arange((1 << _SECTOR_BITS) + 1)
    offsets = np.searchsorted(positions >> shift, sectors)
    columns = {
        "sector": sectors[:-1],
        "before": offsets[:-1],
        "nodes": to_list_array(positions, offsets),
    }
    sector_lookup = df.sparkSession.createDataFrame(pa.table(columns))
    position = shiftrightunsigned(xxhash64(key), 64 - _RING_BITS)
    node_index = col("before") + size(F.filter("nodes", lambda node: node < position))
    return df.join(
        broadcast(sector_lookup), shiftright(position, shift) == col("sector")
    ).select(*df.columns, (node_index % len(positions)).cast("int").alias("arc"))


def _build_route_table(
    spark: SparkSession, ring: HashRing, arc_counts: dict[int, int]
) -> DataFrame:
    routes = ring.route(arc_counts)
    allocation_type = pa.struct(
        [("stop", pa.int64()), ("shard", pa.int32()), ("shift", pa.int64())]
    )
    columns = {
        "arc": pa.array(list(routes), pa.int32()),
        "arc_rows": pa.array([arc_counts[arc] for arc in routes], pa.int64()),
        "legs": pa.array(list(routes.values()), pa.list_(allocation_type)),
    }
    return spark.createDataFrame(pa.table(columns))


def _count_preceding_copies(partition_cols: list[str], order_cols: list[str]) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("copies").over(window) - col("copies")
