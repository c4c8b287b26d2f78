"""Build a shard's suffix and longest common prefix (LCP) arrays by external induced sorting.

Follows Bingmann, Fischer and Osipov (2013). A suffix is *S-type* if it is smaller than the next one
and *L-type* if it is larger. An S-type suffix after an L-type one is a leftmost S-type (*LMS*)
suffix. Seeded with the sorted LMS suffixes, an ascending pass over a priority queue sorts all
L-type suffixes and a descending pass sorts all suffixes, because each popped suffix induces the one
before it in the text. The LMS suffixes are sorted by naming the LMS substrings by rank and
recursively sorting the reduced string of names.

A queue tuple is (priority, position, LCP with the previous tuple). The LCP of two adjacent induced
suffixes is one more than that of the suffixes that induced them, so LCP values are induced along
with the order. The text is compared directly only where that fails, such as at a bucket's start.

Queues spill to disk, large arrays are memory-mapped, and all processing is batched.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from blotter.llm.arrays import flag_run_starts
from blotter.llm.spill import MemoryBudget, SpillingQueue, stable_argsort

# Positions and priorities must fit in 32-bit integers.
MAX_SYMBOLS = (1 << 30) - 1

_UNKNOWN = -1
# With about this many bins, few suffixes are pushed into the bin that is being popped.
_BINS = 24
_MIN_BIN_SIZE = 4096

Batches = Iterable[tuple[np.ndarray, np.ndarray]]


def sort_suffixes(
    text: np.ndarray,
    alphabet_size: int,
    max_lcp: int,
    budget: MemoryBudget = MemoryBudget(),
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's LCP with its predecessor, capped at ``max_lcp``.

    Symbols must be less than ``alphabet_size``, and the text must end with a unique 0 sentinel.
    """
    if len(text) > MAX_SYMBOLS:
        raise ValueError(f"A shard may have {MAX_SYMBOLS} symbols, not {len(text)}")
    suffix_array = budget.zeros(len(text))
    lcps = budget.zeros(len(text) + 1)
    if len(text) > 1:
        level = _RecursionLevel(text, alphabet_size, budget)
        descending = level.induce(level.sorted_seeds(max_lcp), max_lcp)
        _fill_from_batches(descending, suffix_array[::-1], lcps[::-1])
    return suffix_array, lcps[:-1]


class _RecursionLevel:
    """State for one recursion level. A suffix's key is twice its first symbol, plus 1 if S-type."""

    def __init__(self, text: np.ndarray, alphabet_size: int, budget: MemoryBudget):
        self._text = text
        self._budget = budget
        self._top_key = 2 * alphabet_size - 1
        self._keys = self._classify()
        self._seeds = self._find_seeds()
        self._bounds = self._bin_bounds()

    def sorted_seeds(self, max_lcp: int) -> Batches:
        """Yield batches of LMS positions in suffix order, with their LCP values."""
        lms = self._seeds
        names, num_names, order = self._name_stretches()
        if num_names < len(lms):
            # Each name represents at least two symbols.
            order, reduced_lcps = sort_suffixes(
                names, num_names, max_lcp // 2 + 1, self._budget
            )
        else:
            reduced_lcps = self._budget.zeros(len(lms))
        for chunk in self._budget.slices(len(lms)):
            lms_idx = order[chunk]
            prev_idx = order.take(np.arange(chunk.start, chunk.stop) - 1)
            min_lcps = lms[lms_idx + reduced_lcps[chunk]] - lms[lms_idx]
            yield lms[lms_idx], self._extend(
                lms[lms_idx], lms[prev_idx], min_lcps, max_lcp
            )

    def induce(self, lms_batches: Batches, max_lcp: int) -> Batches:
        """Induce all suffixes in descending order, with their LCP values."""
        size, budget = len(self._text), self._budget
        positions, lcps = budget.zeros(size), budget.zeros(size + 1)
        ascending = self._sweep(lms_batches, max_lcp, descending=False)
        l_suffixes = (
            tuples[1:].compress(tuples[0] & 1 == 0, axis=1) for tuples in ascending
        )
        count = _fill_from_batches(l_suffixes, positions, lcps)
        positions, lcps = positions[:count][::-1], lcps[1 : count + 1][::-1]
        reversed_batches = (
            (positions[chunk], lcps[chunk]) for chunk in budget.slices(count)
        )
        return (
            tuples[1:]
            for tuples in self._sweep(reversed_batches, max_lcp, descending=True)
        )

    def _classify(self) -> np.ndarray:
        text = self._text
        keys = self._budget.zeros(
            len(text), np.int16 if self._top_key < 1 << 15 else np.int32
        )
        keys[-1] = 1
        for chunk in reversed(self._budget.slices(len(text) - 1)):
            symbols = text[chunk]
            next_symbols = text[chunk.start + 1 : chunk.stop + 1]
            is_smaller = np.append(symbols < next_symbols, keys[chunk.stop] & 1)
            mismatch_idx = np.where(
                symbols != next_symbols, np.arange(len(symbols)), len(symbols)
            )
            keys[chunk] = (
                2 * symbols
                + is_smaller[np.minimum.accumulate(mismatch_idx[::-1])[::-1]]
            )
        return keys

    def _find_seeds(self) -> np.ndarray:
        keys, prev_keys = self._keys[1:], self._keys[:-1]
        lms_batches = (
            [np.flatnonzero(keys[chunk] & ~prev_keys[chunk] & 1) + chunk.start + 1]
            for chunk in self._budget.slices(len(keys))
        )
        lms = self._budget.zeros(len(self._text) // 2)
        return lms[: _fill_from_batches(lms_batches, lms)]

    def _bin_bounds(self) -> np.ndarray:
        """Partition the keys into bins that cover one key or hold at most one batch of suffixes."""
        counts = self._budget.zeros(self._top_key + 1)
        for chunk in self._budget.slices(len(self._keys)):
            np.add.at(counts, self._keys[chunk].astype(np.intp), np.int32(1))
        bin_size = min(
            self._budget.batch // 2, max(_MIN_BIN_SIZE, len(self._keys) // _BINS)
        )
        bounds, total = [[0, len(counts)]], 0
        for chunk in self._budget.slices(len(counts)):
            ends = total + np.cumsum(counts[chunk])
            split_keys = (
                np.flatnonzero(ends // bin_size > (ends - counts[chunk]) // bin_size)
                + chunk.start
            )
            bounds += [split_keys + 1, split_keys[counts[split_keys] > bin_size]]
            total = ends[-1]
        return np.unique(np.concatenate(bounds)).astype(np.int32)

    def _name_stretches(self) -> tuple[np.ndarray, int, np.ndarray]:
        """Name LMS substrings by rank. Return the names, their distinct count and the sort order.

        Inducing from unsorted LMS suffixes sorts exactly these substrings.
        """
        lms = self._seeds
        keys = self._keys
        budget = self._budget
        chunks = budget.slices(len(lms))
        lms_lookup = budget.zeros(len(keys) // 2 + 1)
        for chunk in chunks:
            lms_lookup[lms[chunk] >> 1] = np.arange(chunk.start, chunk.stop)
        order = budget.zeros(len(lms))
        names = budget.zeros(len(lms))
        num_names = 0
        induced = self.induce(
            ((lms[chunk], np.zeros_like(lms[chunk])) for chunk in chunks), 0
        )
        index_batches = (
            [lms_lookup[pos[keys[pos] & ~keys[pos - 1] & 1 == 1] >> 1]]
            for pos, _ in induced
        )
        _fill_from_batches(index_batches, order[::-1])
        for chunk in chunks:
            lms_idx = order.take(np.arange(chunk.start - 1, chunk.stop))
            pos = lms[lms_idx]
            lengths = lms.take(lms_idx + 1, mode="clip") - pos + 1
            limit = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
            is_new = (
                self._extend(pos[1:], pos[:-1], np.zeros_like(limit), limit)
                < lengths[1:]
            )
            is_new[0] |= chunk.start == 0
            names[lms_idx[1:]] = num_names - 1 + np.cumsum(is_new)
            num_names += int(is_new.sum())
        return names, num_names, order

    def _sweep(
        self, initial_batches: Batches, max_lcp: int, descending: bool
    ) -> Iterator[np.ndarray]:
        """Yield the initial and induced suffixes in order. Only even priorities are induced."""

        def get_priority(positions: np.ndarray) -> np.ndarray:
            keys = self._keys.take(positions)
            return self._top_key - keys if descending else keys

        bounds = self._top_key + 1 - self._bounds[::-1] if descending else self._bounds
        queue = SpillingQueue(bounds, self._budget)
        for positions, lcps in initial_batches:
            queue.push(np.array([get_priority(positions), positions, lcps], np.int32))
        last_position = len(self._text) - 1
        for low, high, tuples in queue.drain():
            min_priority = 0
            if high - low > 1:
                tuples = self._settle(tuples, get_priority, high)
                min_priority = high
            if max_lcp:
                self._complete_prefixes(tuples, last_position, max_lcp)
            last_position = tuples[1, -1]
            yield tuples
            predecessors = self._before(tuples[1])
            candidates = np.array(
                [get_priority(predecessors), predecessors, tuples[2]], np.int32
            )
            selected = np.flatnonzero(
                (candidates[0] & 1 == 0) & (candidates[0] >= min_priority)
            )
            if selected.size and max_lcp:
                queue.push(_with_induced_prefixes(candidates, selected, max_lcp))
            elif selected.size:
                queue.push(candidates.take(selected, axis=1))

    def _settle(self, tuples: np.ndarray, get_priority, high: int) -> np.ndarray:
        """Sort a multi-key bin, including the suffixes it induces into the same bin."""
        generations, parents, count = [tuples], [], 0
        while True:
            predecessors = self._before(generations[-1][1])
            priorities = get_priority(predecessors)
            in_bin = np.flatnonzero((priorities & 1 == 0) & (priorities < high))
            if not in_bin.size:
                break
            parents.append(count + in_bin)
            count += len(predecessors)
            unknown_lcps = np.full(len(in_bin), _UNKNOWN)
            generations.append(
                np.array(
                    [priorities[in_bin], predecessors[in_bin], unknown_lcps], np.int32
                )
            )
        num_popped = tuples.shape[1]
        tuples = np.concatenate(generations, axis=1)
        order = stable_argsort(tuples[0])
        if parents:
            # Within a key, newly induced suffixes sort last, in the order of their parent suffixes.
            rank = np.empty_like(order)
            rank[order] = np.arange(len(order))
            slots = np.flatnonzero(order >= num_popped)
            parent_idx = np.concatenate(parents)
            key_offsets = tuples[0, num_popped:].astype(np.int64) * len(order)
            for _ in parents:
                induced_order = num_popped + stable_argsort(
                    key_offsets + rank[parent_idx]
                )
                if np.array_equal(order[slots], induced_order):
                    break
                order[slots], rank[induced_order] = induced_order, slots
        return tuples.take(order, axis=1)

    def _before(self, positions: np.ndarray) -> np.ndarray:
        """Return preceding positions, wrapping so the sentinel is induced like any S suffix."""
        return np.where(positions, positions, len(self._text)) - 1

    def _complete_prefixes(
        self, tuples: np.ndarray, last_position: int, max_lcp: int
    ) -> None:
        priorities, positions, lcps = tuples
        missing = np.flatnonzero(flag_run_starts(priorities) | (lcps == _UNKNOWN))
        prev_positions = np.append(last_position, positions[missing[1:] - 1])
        lcps[missing] = self._extend(
            positions[missing], prev_positions, 0 * missing, max_lcp
        )

    def _extend(
        self, left: np.ndarray, right: np.ndarray, min_lcps: np.ndarray, limit
    ) -> np.ndarray:
        """Compute each suffix pair's LCP, starting from ``min_lcps`` and capped at ``limit``."""
        lcps = min_lcps.astype(np.int64)
        limit = np.broadcast_to(limit, min_lcps.shape)
        active = np.flatnonzero(lcps < limit)
        while active.size:
            # Compare one symbol at a time while many pairs remain. The last few have longer
            # matches, so compare those in blocks.
            width = 1 if active.size > 256 else 32
            offsets = lcps[active, None] + np.arange(width)
            positions = (side[active, None] + offsets for side in (left, right))
            equal = np.equal(*(self._text.take(pos, mode="clip") for pos in positions))
            num_matched = (
                equal[:, 0]
                if width == 1
                else np.logical_and.accumulate(equal, 1).sum(axis=1)
            )
            lcps[active] += num_matched
            active = active[num_matched == width]
            active = active[lcps[active] < limit[active]]
        return np.minimum(lcps, limit)


def _with_induced_prefixes(
    candidates: np.ndarray, selected: np.ndarray, max_lcp: int
) -> np.ndarray:
    """Return the selected tuples, replacing their parent suffixes' LCP values with their own.

    The LCP of two parent suffixes is the range minimum of the LCP values between them.
    """
    parent_lcps = candidates[2]
    group_keys = (np.cumsum(parent_lcps == 0)[selected] << 31) | candidates[0, selected]
    order = stable_argsort(group_keys)
    selected, tuples = selected[order], candidates.take(selected[order], axis=1)
    range_mins = np.minimum.reduceat(np.append(parent_lcps, np.int32(0)), selected + 1)
    tuples[2, 1:] = np.minimum(range_mins[:-1] + 1, max_lcp)
    tuples[2, flag_run_starts(group_keys[order])] = _UNKNOWN
    return tuples


def _fill_from_batches(batches: Iterable, *targets: np.ndarray) -> int:
    """Copy each batch's arrays into the targets in order and return the number of rows written."""
    num_rows = 0
    for batch in batches:
        for target, values in zip(targets, batch):
            target[num_rows : num_rows + len(values)] = values
        num_rows += len(batch[0])
    return num_rows
