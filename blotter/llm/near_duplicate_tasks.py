"""Executor-side functions for `blotter.llm.near_duplicates`."""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from blotter.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack_ragged,
    count_true_per_row,
    offsets_to_row_indices,
)
from blotter.llm.shingle_weights import WeightedTexts
from blotter.llm.weighted_sampling import WeightedMinHashSampler, hash_bands

# Sketches store only shingles shared with another text, since unique ones cannot add to an overlap.
SKETCH_SCHEMA = (
    "node binary, buckets array<bigint>, size bigint, shared double, total double, "
    "shingles binary, weights binary"
)
# Prevents floating-point rounding from rejecting a similarity exactly at the threshold.
ROUNDING_TOLERANCE = 1e-6


def sketch_block(
    threshold: float,
    sampler: WeightedMinHashSampler,
    band_rows: int,
    block: WeightedTexts,
) -> pa.Table:
    """Build sketches for texts whose fraction of shared shingle weight reaches the threshold."""
    text_idx = offsets_to_row_indices(block.offsets)
    is_shared = block.frequencies > 1
    total_weight = np.bincount(text_idx, block.weights, len(block.digests)).astype(
        float
    )
    shared_weight = np.bincount(
        text_idx, block.weights * is_shared, len(block.digests)
    ).astype(float)
    is_candidate = (shared_weight > 0) & (
        shared_weight >= (threshold - ROUNDING_TOLERANCE) * total_weight
    )
    candidates = np.flatnonzero(is_candidate)

    signatures = np.zeros((len(candidates), sampler.samples), np.uint64)
    for signature, start, stop in zip(
        signatures, block.offsets[candidates], block.offsets[candidates + 1]
    ):
        signature[:] = sampler.sample(
            block.shingles[start:stop], block.weights[start:stop]
        )
    buckets = hash_bands(signatures, band_rows)
    mask = is_shared & is_candidate[text_idx]
    sizes = count_true_per_row(is_shared, block.offsets)[candidates]
    columns = {
        "node": block.digests.take(candidates),
        "buckets": to_list_array(
            buckets.ravel(), np.arange(len(candidates) + 1) * buckets.shape[1]
        ),
        "size": sizes,
        "shared": shared_weight[candidates],
        "total": total_weight[candidates],
        "shingles": pack_ragged(block.shingles[mask], lengths_to_offsets(sizes)),
        "weights": pack_ragged(block.weights[mask], lengths_to_offsets(sizes)),
    }
    return pa.table(columns)


def compare_tiles(
    threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges between the roots of similar query and candidate sketches in each tile.

    Input must be sorted by ``tile``. Rows where ``asks`` is true are queries; the rest are
    candidates.
    """
    schema = pa.schema([("a", pa.binary()), ("b", pa.binary())])
    edges = []
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, tile_rows in groupby(rows, itemgetter("tile")):
        edges += _find_spanning_edges(list(tile_rows), threshold)
        if len(edges) >= 10_000:
            yield pa.record_batch(list(zip(*edges)), schema)
            edges = []
    if edges:
        yield pa.record_batch(list(zip(*edges)), schema)


def _find_spanning_edges(
    rows: list[dict], threshold: float
) -> Iterator[tuple[bytes, bytes]]:
    """Yield a spanning forest of the similarity graph between a tile's queries and candidates."""
    rows.sort(key=itemgetter("asks"))
    num_candidates = sum(not row["asks"] for row in rows)
    if not 0 < num_candidates < len(rows):
        return
    weights = np.frombuffer(b"".join(row["weights"] for row in rows), np.float32)
    shingles = np.frombuffer(b"".join(row["shingles"] for row in rows), np.uint64)
    offsets = lengths_to_offsets(
        [len(row["weights"]) // weights.itemsize for row in rows]
    )
    totals = np.array([row["total"] for row in rows])
    vocabulary, shingles = np.unique(shingles, return_inverse=True)
    root_to_idx = {row["root"]: idx for idx, row in enumerate(rows)}
    labels = np.array([root_to_idx[row["root"]] for row in rows])

    query_weights = np.zeros(len(vocabulary), np.float32)
    candidate_slice = slice(offsets[num_candidates])
    for query_idx in range(num_candidates, len(rows)):
        if (labels[:num_candidates] == labels[query_idx]).all():
            continue
        query_slice = slice(offsets[query_idx], offsets[query_idx + 1])
        query_weights[shingles[query_slice]] = weights[query_slice]
        min_weights = np.minimum(
            query_weights[shingles[candidate_slice]], weights[candidate_slice]
        )
        overlaps = np.add.reduceat(min_weights, offsets[:num_candidates], dtype=float)
        query_weights[shingles[query_slice]] = 0
        similarities = overlaps / (
            totals[:num_candidates] + totals[query_idx] - overlaps
        )
        matched = np.unique(
            labels[:num_candidates][similarities >= threshold - ROUNDING_TOLERANCE]
        )
        for label in matched[matched != labels[query_idx]]:
            yield rows[query_idx]["root"], rows[label]["root"]
        labels[np.isin(labels, matched)] = labels[query_idx]
