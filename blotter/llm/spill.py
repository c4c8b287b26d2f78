"""Disk-backed arrays and a priority queue that let a task process more data than fits in memory.

Like Spark's own spills, the files live in the executor's local directories. They are anonymous and
are deleted when the task ends. Nothing else reads them, so a failed task can be retried elsewhere.
"""

import os
import tempfile
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

# Bit width of a row index within a batch, small enough to pack alongside a sort key.
BATCH_BITS = 15
# Estimated working memory per batch row, and memory overhead per buffered run of tuples.
_BYTES_PER_BATCH_ROW = 256
_BYTES_PER_RUN = 128


@dataclass(frozen=True)
class MemoryBudget:
    """Memory limit for a queue, in bytes. Arrays over a quarter of this size are memory-mapped."""

    bytes: int = 32 << 20

    @property
    def batch(self) -> int:
        """The batch size in rows."""
        return min(1 << BATCH_BITS, max(4, self.bytes // _BYTES_PER_BATCH_ROW))

    def slices(self, size: int) -> list[slice]:
        return [
            slice(start, min(size, start + self.batch))
            for start in range(0, size, self.batch)
        ]

    def zeros(self, size: int, dtype=np.int32) -> np.ndarray:
        if size * np.dtype(dtype).itemsize <= self.bytes // 4:
            return np.zeros(size, dtype)
        with spill_file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))


def spill_file() -> BinaryIO:
    """Open an anonymous temporary file in the executor's Spark local directory."""
    local_dirs = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
    return tempfile.TemporaryFile(dir=next(filter(os.path.isdir, local_dirs), None))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of one batch of keys below 2**48, via the much faster ``np.sort``."""
    packed = (keys.astype(np.int64) << BATCH_BITS) | np.arange(len(keys))
    return np.sort(packed) & ((1 << BATCH_BITS) - 1)


class SpillingQueue:
    """A monotone priority queue: pushed priorities must not be lower than those already popped.

    Tuples are the columns of an int32 matrix whose first row is the priority. ``bounds`` partitions
    the priorities into *bins*, each of which must cover a single priority or receive at most one
    batch of tuples. Tuples with equal priority are popped in FIFO order.
    """

    def __init__(self, bounds: np.ndarray, budget: MemoryBudget):
        self._bounds, self._budget = bounds, budget
        self._on_disk = [deque() for _ in bounds[1:]]
        self._in_memory = [deque() for _ in bounds[1:]]
        self._held_bytes = 0
        self._file: BinaryIO | None = None

    def push(self, tuples: np.ndarray) -> None:
        """Add up to one batch of tuples."""
        tuples = tuples.take(stable_argsort(tuples[0]), axis=1)
        offsets = np.searchsorted(tuples[0], self._bounds)
        bins = np.flatnonzero(np.diff(offsets))
        for bin_idx, start, stop in zip(
            bins.tolist(), offsets[bins].tolist(), offsets[bins + 1].tolist()
        ):
            self._in_memory[bin_idx].append(tuples[:, start:stop])
        self._held_bytes += tuples.nbytes + len(bins) * _BYTES_PER_RUN
        if self._held_bytes > self._budget.bytes:
            self._spill()

    def drain(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """Pop batches from the lowest bin, with its bounds. Pushes are allowed while draining."""
        try:
            for bin_idx, (on_disk, in_memory) in enumerate(
                zip(self._on_disk, self._in_memory)
            ):
                while on_disk or in_memory:
                    low, high = self._bounds[bin_idx : bin_idx + 2].tolist()
                    yield low, high, self._take_batch(on_disk, in_memory)
        finally:
            if self._file:
                self._file.close()

    def _take_batch(self, on_disk: deque, in_memory: deque) -> np.ndarray:
        runs, remaining = [], self._budget.batch
        while on_disk and on_disk[0][-1] <= remaining:
            offset, num_fields, count = on_disk.popleft()
            buffer = os.pread(self._file.fileno(), 4 * num_fields * count, offset)
            runs.append(np.frombuffer(buffer, np.int32).reshape(num_fields, count))
            remaining -= count
        while not on_disk and in_memory and in_memory[0].shape[1] <= remaining:
            runs.append(in_memory.popleft())
            remaining -= runs[-1].shape[1]
        return np.concatenate(runs, axis=1)

    def _spill(self) -> None:
        self._file = self._file or spill_file()
        for on_disk, in_memory in zip(self._on_disk, self._in_memory):
            while in_memory:
                run = self._take_batch(deque(), in_memory)
                on_disk.append((self._file.tell(), *run.shape))
                self._file.write(run.tobytes())
        self._file.flush()
        self._held_bytes = 0
