"""Improved consistent weighted sampling (Ioffe, 2010): MinHash for weighted sets.

The probability that two sets produce the same sample equals their weighted Jaccard similarity:
the sum of the element-wise minimum weights divided by the sum of the maximum weights.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from blotter.llm.shingles import GOLDEN_GAMMA, mix64

_TABLE_BITS = 15
# Elements per batch, small enough for their random values to fit in the CPU cache.
_STRIDE = 256


class WeightedMinHashSampler:
    """Draws ``num_samples`` independent samples from weighted sets of 64-bit hashes.

    Each (element, sample) pair needs three random values that are consistent across sets. They
    come from three seeded lookup tables, each indexed by a different bit range of the element.
    """

    def __init__(self, num_samples: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        size = (1 << _TABLE_BITS) + num_samples - 1
        tables = (
            rng.gamma(2, size=size),
            np.log(rng.gamma(2, size=size)),
            rng.random(size),
        )
        self._tables = np.array(tables, np.float32)
        self.samples = num_samples

    def sample(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one hash per sample, combining the selected element and its quantised weight."""
        tables = sliding_window_view(self._tables, self.samples, axis=1)
        rows = [
            (elements >> np.uint64(_TABLE_BITS * n)) % (1 << _TABLE_BITS)
            for n in range(3)
        ]
        log_weights = np.log(weights, dtype=np.float32)
        sample_ids = np.arange(self.samples)
        min_log_value = np.full(self.samples, np.inf)
        signature = np.zeros(self.samples, np.uint64)
        for start in range(0, len(elements), _STRIDE):
            batch = slice(start, start + _STRIDE)
            rate, log_cost, shift = (
                table[row[batch]] for table, row in zip(tables, rows)
            )
            level = np.floor(log_weights[batch, None] / rate + shift)
            log_value = log_cost - rate * (level - shift + 1)
            min_idx = log_value.argmin(axis=0)
            is_new_min = log_value[min_idx, sample_ids] < min_log_value
            levels = level[min_idx, sample_ids].astype(np.int64).view(np.uint64)
            min_log_value[is_new_min] = log_value[min_idx, sample_ids][is_new_min]
            signature[is_new_min] = (elements[start + min_idx] + levels * GOLDEN_GAMMA)[
                is_new_min
            ]
        return signature


def hash_bands(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each signature in LSH bands of ``band_size`` samples. Different bands never collide."""
    num_texts, num_samples = signatures.shape
    salted = mix64(mix64(signatures) + np.arange(num_samples, dtype=np.uint64))
    return (
        salted.reshape(num_texts, num_samples // band_size, band_size)
        .sum(axis=2)
        .view(np.int64)
    )
