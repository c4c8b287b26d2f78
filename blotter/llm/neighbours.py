"""Approximate nearest neighbour search by inner product, using a distributed inverted multi-index.

Vectors are rows of ``vec_id`` and ``embedding``. A row is excluded if its id is null, or if its
embedding is null, all zeros or has a null or non-finite component. Short vectors are zero-padded.

The index is a table of all vectors and their cells. Adjacent cells are grouped into *blocks* of
bounded size, and oversized cells are split across several blocks. Each query is routed to the
blocks of the cells it probes, where only the entries of those cells are reranked using the
original vectors. Only the codebooks and cell sizes are broadcast.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice, takewhile

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    exists,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from blotter.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
)
from blotter.llm.corpus import broadcast_model
from blotter.llm.multi_index import Codebooks, to_matrix, select_top_k_pairs
from blotter.operators.joins import LookupTable
from blotter.operators.sizing import get_shuffle_partitions
from blotter.workspace import keeps_only_result, materialize

_QUERY_SCHEMA = "query_id bigint, query_hash bigint"
_PAIRS_SCHEMA = f"{_QUERY_SCHEMA}, vec_id bigint, cell bigint, score double"
_QUERY_BATCH_SIZE = 256
# A cell's cost against the probe budget is capped at this multiple of the mean cell size.
_SKEW_FACTOR = 8
# Below this size, shuffling a query to a block costs more than reranking the block.
_MIN_BLOCK_ROWS = 256


@dataclass(frozen=True)
class IndexSettings:
    """Index sizing parameters and limits on driver-side training.

    The codebooks are sized for about ``cell_rows`` vectors per cell, up to ``max_centroids`` each,
    and fitted on at most ``training_rows`` vectors. The probe budget is calibrated on at most
    ``calibration_queries`` queries. A task reranks about ``block_rows`` entries for about
    ``lane_queries`` queries at a time. The block size is reduced if some tasks would otherwise be
    idle, which does not affect results.
    """

    cell_rows: int = 32
    max_centroids: int = 1024
    training_rows: int = 32_768
    calibration_queries: int = 256
    target_recall: float = 0.95
    block_rows: int = 8192
    lane_queries: int = 1024
    seed: int = 0


class CellLayout:
    """The codebooks, the cell-to-block mapping and the probe cost of each cell."""

    def __init__(self, codebooks: Codebooks, sizes: np.ndarray, block_rows: int):
        self.codebooks = codebooks
        offsets = lengths_to_offsets(sizes)
        self.first_block = offsets[:-1] // block_rows
        self.blocks = -(-sizes // block_rows)
        self._charges = np.minimum(
            sizes, math.ceil(_SKEW_FACTOR * sizes.mean())
        ).tolist()

    def spending(self, query: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield each non-empty cell, nearest first, with the total probe cost of earlier cells."""
        cumulative_cost = 0
        for cell in self.codebooks.traverse(query):
            if cost := self._charges[cell]:
                yield cell, cumulative_cost
                cumulative_cost += cost


@dataclass(frozen=True)
class MultiIndex:
    """Materialized ``entries`` (vec_id, embedding, cell) and the `CellLayout` that locates them."""

    entries: DataFrame
    cells: CellLayout
    settings: IndexSettings


@keeps_only_result
def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Run `build_index`, `calibrate_budget` and `search`, adding measured ``recall`` to each row."""
    index = build_index(vectors, settings)
    budget, recall = calibrate_budget(index, queries, k)
    return search(index, queries, k, budget).withColumn("recall", lit(recall))


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> MultiIndex:
    """Fit the codebooks on a sample and materialize every valid vector with its cell."""
    valid_df = _filter_valid_vectors(vectors)
    num_rows, dimensions = valid_df.selectExpr(
        "count(*)", "greatest(2, max(size(embedding)))"
    ).first()
    sample = _sample_by_hash(valid_df, settings.training_rows).toArrow()["embedding"]
    sample = np.unique(to_matrix(sample, dimensions), axis=0)
    num_centroids = min(
        settings.max_centroids, 1 + math.isqrt(num_rows // settings.cell_rows)
    )
    codebooks = Codebooks.fit(sample, num_centroids, settings.seed)

    def quantise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell_ids = codebooks.cells_of(to_matrix(batch["embedding"], dimensions))
            yield batch.append_column("cell", pa.array(cell_ids))

    entries = materialize(
        valid_df.mapInArrow(quantise, valid_df.selectExpr("*", "0L AS cell").schema)
    )
    non_empty_cells, counts = entries.groupBy("cell").count().toArrow().columns
    sizes = np.bincount(non_empty_cells, counts, codebooks.cells).astype(np.int64)
    rows_per_task = max(_MIN_BLOCK_ROWS, num_rows // get_shuffle_partitions(vectors))
    layout = CellLayout(codebooks, sizes, min(settings.block_rows, rows_per_task))
    return MultiIndex(entries, layout, settings)


def calibrate_budget(
    index: MultiIndex, queries: DataFrame, k: int
) -> tuple[int, float]:
    """Return the smallest probe budget meeting the target recall on a query sample, and its recall.

    Ground-truth neighbours for the sample are found by brute force over all entries.
    """
    dimensions = index.cells.codebooks.dimensions
    distinct_queries = _prepare_queries(queries, dimensions)
    sample = _sample_by_hash(
        distinct_queries, index.settings.calibration_queries
    ).toArrow()
    sample_bc = queries.sparkSession.sparkContext.broadcast(sample)

    def brute_force_search(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _rerank(
                sample_bc.value, pa.table(batch), dimensions, k
            ).to_batches()

    ground_truth: dict[tuple, list[int]] = {}
    for pair in _rank_top_k(
        index.entries.mapInArrow(brute_force_search, _PAIRS_SCHEMA), k
    ).collect():
        ground_truth.setdefault((pair.query_id, pair.query_hash), []).append(pair.cell)
    min_budgets = []
    keys = zip(sample["query_id"].to_pylist(), sample["query_hash"].to_pylist())
    for key, query in zip(keys, to_matrix(sample["embedding"], dimensions)):
        target_cells = set(ground_truth.get(key, ()))
        target_probes = (
            probe for probe in index.cells.spending(query) if probe[0] in target_cells
        )
        cost_before_cell = dict(islice(target_probes, len(target_cells)))
        min_budgets += [
            cost_before_cell[cell] + 1 for cell in ground_truth.get(key, ())
        ]
    if not min_budgets:
        return k + 1, 1.0
    budget = max(
        k + 1,
        int(np.quantile(min_budgets, index.settings.target_recall, method="higher")),
    )
    return budget, float(np.mean(np.array(min_budgets) <= budget))


def search(index: MultiIndex, queries: DataFrame, k: int, budget: int) -> DataFrame:
    """Find each query's top ``k`` neighbours among about ``budget`` entries of its nearest cells.

    Returns ``query_id``, one-based ``rank``, ``vec_id`` and ``score`` (the inner product in double
    precision). Ties are broken by the smaller id. Entries with the query's own id are excluded.
    Duplicate queries are deduplicated, while duplicate entries are returned once per occurrence.
    """
    layout_bc = broadcast_model(queries.sparkSession, index.cells)
    dimensions = index.cells.codebooks.dimensions
    probes = materialize(
        _prepare_queries(queries, dimensions)
        .repartition(get_shuffle_partitions(queries), "query_id", "query_hash")
        .mapInArrow(
            partial(_probe, layout_bc, budget),
            f"{_QUERY_SCHEMA}, embedding array<double>, block bigint, cells array<int>",
        )
    )
    entries = index.entries.withColumn(
        "turn", xxhash64("vec_id", "embedding")
    ).mapInArrow(
        partial(_assign_blocks, layout_bc),
        index.entries.selectExpr("*", "0L AS block").schema,
    )

    # Handle skew by replicating heavily probed blocks and salting queries across the replicas.
    num_salts = ceil(count("*") / index.settings.lane_queries).alias("lanes")
    salt_counts = LookupTable(probes.groupBy("block").agg(num_salts), ["block"])
    query_salt = pmod(xxhash64("query_id", "query_hash"), "lanes")
    salted_probes = salt_counts.join(probes, "inner").withColumn("lane", query_salt)
    replicas = salt_counts.join(entries, "inner").selectExpr(
        "*", "explode(sequence(0, lanes - 1)) AS lane"
    )
    tiles = (
        salted_probes.drop("lanes")
        .groupBy("block", "lane")
        .cogroup(replicas.drop("lanes").groupBy("block", "lane"))
    )
    pairs = tiles.applyInArrow(
        lambda left, right: _rerank(left, right, dimensions, k), _PAIRS_SCHEMA
    )
    return _rank_top_k(pairs, k).select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>)"
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    return df.filter(isnotnull("vec_id") & is_finite & is_nonzero)


def _prepare_queries(queries: DataFrame, dimensions: int) -> DataFrame:
    """Deduplicate valid queries and add a hash to distinguish vectors that share an id.

    Embeddings are truncated to the index's ``dimensions``, since any extra components would only
    be multiplied by zero.
    """
    columns = ["vec_id AS query_id", "xxhash64(embedding) AS query_hash", "embedding"]
    distinct_queries = _filter_valid_vectors(queries).distinct().selectExpr(*columns)
    return distinct_queries.withColumn("embedding", F.slice("embedding", 1, dimensions))


def _sample_by_hash(df: DataFrame, sample_size: int) -> DataFrame:
    return df.orderBy(xxhash64(*df.columns)).limit(sample_size)


def _rank_top_k(pairs: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id", "query_hash").orderBy(
        desc("score"), "vec_id"
    )
    return pairs.withColumn("rank", row_number().over(window)).filter(col("rank") <= k)


def _assign_blocks(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each entry to one of its cell's blocks.

    Queries probe every block of a cell, so any deterministic assignment works.
    """
    layout: CellLayout = shared.value
    for batch in batches:
        cell_ids = batch["cell"].to_numpy()
        blocks = (
            layout.first_block[cell_ids]
            + batch["turn"].to_numpy() % layout.blocks[cell_ids]
        )
        yield batch.drop_columns("turn").append_column("block", pa.array(blocks))


def _probe(
    shared: Broadcast, budget: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and block, listing the cells to probe in that block."""
    layout: CellLayout = shared.value
    for batch in batches:
        for row_idx, query in enumerate(
            to_matrix(batch["embedding"], layout.codebooks.dimensions)
        ):
            within_budget = takewhile(
                lambda probe: probe[1] < budget, layout.spending(query)
            )
            cell_ids = np.array([cell for cell, _ in within_budget], np.int32)
            blocks = concat_ranges(
                layout.first_block[cell_ids], layout.blocks[cell_ids]
            )
            order = np.argsort(blocks)
            blocks = blocks[order]
            cell_ids = np.repeat(cell_ids, layout.blocks[cell_ids])[order]
            offsets = run_offsets(blocks)
            probe_rows = batch.take(np.full(len(offsets) - 1, row_idx))
            probe_rows = probe_rows.append_column(
                "block", pa.array(blocks[offsets[:-1]])
            )
            yield probe_rows.append_column("cells", to_list_array(cell_ids, offsets))


def _rerank(queries: pa.Table, entries: pa.Table, dimensions: int, k: int) -> pa.Table:
    """Return each query's top ``k`` entries, restricted to its ``cells`` if that column exists."""
    entries = entries.sort_by("cell")
    vectors = to_matrix(entries["embedding"], dimensions)
    ids = entries["vec_id"].to_numpy()
    results = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    for start in range(0, len(queries) if len(entries) else 0, _QUERY_BATCH_SIZE):
        batch = queries.slice(start, _QUERY_BATCH_SIZE)
        query_vectors = to_matrix(batch["embedding"], dimensions)
        if "cells" in batch.column_names:
            scores = _score_probed_entries(
                query_vectors, batch["cells"], vectors, entries["cell"].to_numpy()
            )
        else:
            scores = query_vectors @ vectors.T
        scores[batch["query_id"].to_numpy()[:, None] == ids] = -np.inf
        query_idx, entry_idx, top_scores = select_top_k_pairs(
            query_vectors, vectors, ids, scores, k
        )
        results.append((query_idx + start, entry_idx, top_scores))
    query_idx, entry_idx, top_scores = map(np.concatenate, zip(*results))
    columns = chain(
        queries.select(["query_id", "query_hash"]).take(query_idx).columns,
        entries.select(["vec_id", "cell"]).take(entry_idx).columns,
    )
    return pa.table(
        [*columns, top_scores], ["query_id", "query_hash", "vec_id", "cell", "score"]
    )


def _score_probed_entries(
    queries: np.ndarray,
    probed_cells: pa.ChunkedArray,
    entries: np.ndarray,
    entry_cells: np.ndarray,
) -> np.ndarray:
    """Return each query's inner products with the entries in its probed cells, -inf elsewhere."""
    probed_cells = probed_cells.combine_chunks()
    cells = probed_cells.flatten().to_numpy()
    order = np.argsort(cells)
    cells = cells[order]
    query_idx = offsets_to_row_indices(probed_cells.offsets.to_numpy())[order]
    offsets = run_offsets(cells)
    entry_starts, entry_stops = np.searchsorted(
        entry_cells, [cells[offsets[:-1]], cells[offsets[:-1]] + 1]
    )
    scores = np.full((len(queries), len(entries)), -np.inf)
    for start, stop, lo, hi in zip(offsets, offsets[1:], entry_starts, entry_stops):
        scores[query_idx[start:stop], lo:hi] = (
            queries[query_idx[start:stop]] @ entries[lo:hi].T
        )
    return scores
