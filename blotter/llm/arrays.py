"""NumPy views of Arrow batches, for code that runs inside tasks.

A ragged array is a pair of flat ``values`` and ``offsets``: row ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target amount of text that a task processes at a time, regardless of Spark's Arrow batch size.
BLOCK_BYTES = 2 << 20


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``block_bytes`` of ``text`` each, never splitting a row."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1
        )
        split_points = np.linspace(
            0, offsets[-1], 1 + max(1, round(offsets[-1] / block_bytes))
        )
        for start, stop in pairwise(np.unique(np.searchsorted(offsets, split_points))):
            yield batch.slice(start, stop - start)
    release_memory()


def release_memory() -> None:
    """Release freed memory to the OS. A reused worker would otherwise retain it across tasks."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def to_lowercase(texts: pa.Array) -> pa.Array:
    """Lowercase the texts, replacing invalid UTF-8 (which Spark allows) with U+FFFD."""
    try:
        return pc.utf8_lower(texts.cast(pa.large_binary()).cast(pa.large_string()))
    except pa.ArrowInvalid:
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return pc.utf8_lower(
            pa.array([text.decode(errors="replace") for text in raw_texts])
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def count_true_per_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each row of a ragged boolean array."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flag_run_starts(values: np.ndarray) -> np.ndarray:
    """Flag the first value and every value that differs from its predecessor."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    return np.append(np.flatnonzero(flag_run_starts(values)), len(values))


def unpack_ragged(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary column to a ragged array, treating nulls as empty rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack_ragged(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a ragged array into a binary column to avoid per-element overhead in Spark."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
