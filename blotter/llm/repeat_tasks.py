"""Executor-side functions for `blotter.llm.repeats`."""

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blotter.llm.arrays import (
    to_list_array,
    flag_run_starts,
    lengths_to_offsets,
    release_memory,
    count_true_per_row,
    run_offsets,
    iter_text_blocks,
    unpack_ragged,
)
from blotter.llm.shingles import GOLDEN_GAMMA, sliding_uint64
from blotter.llm.spill import MemoryBudget, spill_file
from blotter.llm.suffix_sort import sort_suffixes

RUN_SCHEMA = "digest binary, anchor bigint, offset bigint, start bigint, stop bigint, copies bigint"
WINDOWS_SCHEMA = "digest binary, start bigint, stop bigint"
SPANS_SCHEMA = "digest binary, spans array<struct<start: bigint, stop: bigint>>"

# Windows per section (bounds the runs held in memory) and per stride (keeps hashes in CPU cache).
_SECTION_SIZE = 1 << 19
_STRIDE = 1 << 15
_POSITION_MASK = np.uint64((1 << 32) - 1)
# Shard sentinels: 0 terminates the text and 1 terminates a piece. Byte values are offset past them.
_PIECE_END, _FIRST_BYTE = 1, 2


def anchor_runs(
    min_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows, from ``start`` to ``stop``, that share an anchor (minimizer).

    ``offset`` is the anchor's position relative to ``start``. Consecutive runs with identical
    bytes, as in periodic text, are collapsed into one row and counted in ``copies``.
    """
    for block in iter_text_blocks(batches, _SECTION_SIZE):
        data, offsets = unpack_ragged(block["text"])
        for start in range(0, len(data) - min_bytes + 1, _SECTION_SIZE):
            section = data[start : start + _SECTION_SIZE + min_bytes - 1]
            yield _find_section_runs(
                section, offsets - start, block["digest"], min_bytes
            )


def unique_windows(
    min_bytes: int,
    shard_bytes: int,
    budget: MemoryBudget,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows that occur only once, given distinct pieces sorted by anchor."""
    for _, group in groupby(
        _assign_shards(_drop_fully_duplicated_anchors(batches), shard_bytes),
        lambda p: p[0],
    ):
        text, pieces = _build_shard_text(batch for _, batch in group)
        is_repeated = _flag_repeated_windows(text, min_bytes, budget)
        sizes = pieces["size"].to_numpy()
        offsets = lengths_to_offsets(sizes + 1)[:-1]
        is_single_copy = pieces["copies"].to_numpy() == 1
        piece_indices, runs = [], []
        for idx in np.flatnonzero(is_single_copy):
            repeat_mask = is_repeated[
                offsets[idx] : offsets[idx] + sizes[idx] - min_bytes + 1
            ]
            if not repeat_mask.all():
                runs.append(
                    np.flatnonzero(np.diff(repeat_mask, prepend=True, append=True))
                )
                piece_indices += [idx] * (len(runs[-1]) // 2)
        if piece_indices:
            run_pieces = pieces.take(piece_indices)
            starts, stops = (
                np.concatenate(runs).reshape(-1, 2).T + run_pieces["start"].to_numpy()
            )
            columns = {"digest": run_pieces["digest"], "start": starts, "stop": stops}
            yield from pa.table(columns).to_batches()
    release_memory()


def covered_spans(
    min_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's maximal spans of windows where the signed ``runs`` have a positive sum."""
    for batch in batches:
        # Put the text index in the high bits so that a single sweep handles all texts.
        text_base = pc.list_parent_indices(batch["runs"]).to_numpy() << 32
        starts, stops, signs = (
            field.to_numpy() for field in batch["runs"].flatten().flatten()
        )
        positions, events = np.unique(
            np.append(text_base + starts, text_base + stops), return_inverse=True
        )
        repeated = np.flatnonzero(
            np.cumsum(np.bincount(events, np.append(signs, -signs))) > 0
        )
        if not repeated.size:
            continue
        starts = positions[repeated]
        stops = positions[repeated + 1] + min_bytes - 1
        gaps = np.flatnonzero(starts[1:] > stops[:-1])
        starts = starts[np.append(0, gaps + 1)]
        stops = stops[np.append(gaps, -1)]
        span_offsets = run_offsets(starts >> 32)
        bounds = [starts % (1 << 32), stops % (1 << 32)]
        spans = pa.StructArray.from_arrays(bounds, ["start", "stop"])
        digests = batch["digest"].take(starts[span_offsets[:-1]] >> 32)
        yield pa.record_batch(
            {"digest": digests, "spans": to_list_array(spans, span_offsets)}
        )


def _find_section_runs(
    data: np.ndarray, offsets: np.ndarray, digests: pa.Array, min_bytes: int
) -> pa.RecordBatch:
    run_starts, anchor_positions, anchors = _find_minimizers(data, min_bytes)
    bounds = np.union1d(run_starts, offsets.clip(0, len(data) - min_bytes + 1))
    text_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
    stops = np.minimum(bounds[1:], offsets[text_idx + 1] - min_bytes + 1)
    in_bounds = bounds[:-1] < stops
    starts = bounds[:-1][in_bounds]
    stops = stops[in_bounds]
    text_idx = text_idx[in_bounds]
    run_idx = np.searchsorted(run_starts, starts, "right") - 1

    dedup_idx = np.flatnonzero(
        ~_flag_consecutive_duplicates(data, starts, stops, anchors[run_idx], min_bytes)
    )
    copies = np.diff(dedup_idx, append=len(starts))
    columns = {
        "digest": digests.take(text_idx[dedup_idx]),
        "anchor": anchors[run_idx[dedup_idx]].view(np.int64),
        "offset": anchor_positions[run_idx[dedup_idx]] - starts[dedup_idx],
        "start": starts[dedup_idx] - offsets[text_idx[dedup_idx]],
        "stop": stops[dedup_idx + copies - 1] - offsets[text_idx[dedup_idx]],
        "copies": copies,
    }
    return pa.record_batch(columns)


def _flag_consecutive_duplicates(
    data: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    anchors: np.ndarray,
    min_bytes: int,
) -> np.ndarray:
    """Flag each run that directly follows a run with identical bytes."""
    is_duplicate = (
        ~flag_run_starts(anchors)
        & ~flag_run_starts(stops - starts)
        & (starts == np.roll(stops, 1))
    )
    for first, last in np.flatnonzero(np.diff(is_duplicate, append=False)).reshape(
        -1, 2
    ):
        period = stops[first] - starts[first]
        candidates = slice(first + 1, last + 1)
        content = data[starts[first] : stops[last] + min_bytes - 1]
        mismatches = (
            np.flatnonzero(content[period:] != content[:-period]) + stops[first]
        )
        ends = stops[candidates] + min_bytes - 1
        is_duplicate[candidates] = np.searchsorted(
            mismatches, starts[candidates]
        ) == np.searchsorted(mismatches, ends)
    return is_duplicate


def _find_minimizers(data: np.ndarray, window_size: int) -> tuple[np.ndarray, ...]:
    """Return the window start, minimizer position and hash wherever the minimizer changes."""
    ngram_size = 1 << max(3, window_size.bit_length() - 3)
    uint64_values = sliding_uint64(data)
    minimizers = []
    for start in range(0, len(data) - window_size + 1, _STRIDE):
        hashes = (
            uint64_values[start : min(start + _STRIDE + window_size - 1, len(data)) - 7]
            * GOLDEN_GAMMA
        )
        for half in (1 << bit for bit in range(3, ngram_size.bit_length() - 1)):
            hashes = ((hashes[:-half] >> np.uint64(29)) ^ hashes[:-half]) + hashes[
                half:
            ]
            hashes *= GOLDEN_GAMMA
        # Store the position in the low bits so that ties go to the leftmost n-gram.
        minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        ngrams_per_window = window_size - ngram_size + 1
        while covered < ngrams_per_window:
            step = min(covered, ngrams_per_window - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        window_starts = np.flatnonzero(flag_run_starts(minima))
        positions = (minima[window_starts] & _POSITION_MASK).astype(np.int64)
        minimizers.append((window_starts + start, positions + start, hashes[positions]))
    window_starts, positions, hashes = map(np.concatenate, zip(*minimizers))
    is_run_start = flag_run_starts(positions)
    return window_starts[is_run_start], positions[is_run_start], hashes[is_run_start]


def _drop_fully_duplicated_anchors(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop anchors whose pieces are all duplicated, since none of their windows can be unique."""
    for batch in batches:
        group_offsets = run_offsets(batch["anchor"].to_numpy())
        keep_mask = (
            count_true_per_row(batch["copies"].to_numpy() == 1, group_offsets) > 0
        )
        # Keep the first and last groups because they may continue in adjacent batches.
        keep_mask[[0, -1]] = True
        yield batch.filter(np.repeat(keep_mask, np.diff(group_offsets)))


def _assign_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (shard id, batch) pairs, closing a full shard only at an anchor boundary."""
    shard_id, size, last_anchor = 0, 0, None
    for batch in batches:
        anchors = batch["anchor"].to_numpy()
        if size >= shard_bytes and anchors[-1] != last_anchor:
            split_idx = np.searchsorted(anchors, last_anchor, "right")
            yield shard_id, batch.slice(0, split_idx)
            shard_id = shard_id + 1
            size = 0
            batch = batch.slice(split_idx)
        yield shard_id, batch
        size = size + batch["piece"].nbytes
        last_anchor = anchors[-1]


def _build_shard_text(batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, pa.Table]:
    """Return the pieces as one memory-mapped array, plus their metadata including ``size``."""
    metadata_batches = []
    with spill_file() as file:
        for batch in batches:
            data, offsets = unpack_ragged(batch["piece"])
            file.write(
                np.insert(data.astype(np.int16) + _FIRST_BYTE, offsets[1:], _PIECE_END)
            )
            # take() copies the rows, so the source batch and its piece data can be freed.
            metadata = batch.select(["digest", "start", "copies"]).take(
                np.arange(len(batch))
            )
            metadata_batches.append(
                metadata.append_column("size", pa.array(np.diff(offsets)))
            )
        file.write(np.zeros(1, np.int16))
        file.flush()
        return np.asarray(np.memmap(file, np.int16, "r")), pa.Table.from_batches(
            metadata_batches
        )


def _flag_repeated_windows(
    text: np.ndarray, min_bytes: int, budget: MemoryBudget
) -> np.ndarray:
    """Flag suffixes that share a prefix of ``min_bytes`` symbols with a suffix array neighbour."""
    suffix_array, lcp = sort_suffixes(text, 256 + _FIRST_BYTE, min_bytes, budget)
    is_repeated = budget.zeros(len(text), bool)
    for chunk in budget.slices(len(text)):
        ranks = np.flatnonzero(lcp[chunk] == min_bytes) + chunk.start
        is_repeated[suffix_array[ranks]] = is_repeated[suffix_array[ranks - 1]] = True
    return is_repeated
