"""64-bit hashing of the words and shingles (word n-grams) in a block of texts.

Words are delimited by ASCII whitespace: space and the control bytes from tab to carriage return.
"""

from typing import NamedTuple

import numpy as np

from blotter.llm.arrays import lengths_to_offsets, concat_ranges, offsets_to_row_indices

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Each word's hash and starting byte position, and the offsets that group the words by text."""

    hashes: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte position, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Tokenize texts, given as a ragged byte array, into hashed words."""
    in_word = (data != 32) & (data - np.uint8(9) > 4)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    return Words(
        _hash_spans(data, starts, lengths), starts, np.searchsorted(starts, offsets)
    )


def hash_shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``size``-word shingles and their per-text offsets.

    A text with at least one word but fewer than ``size`` produces a single shingle.
    """
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that a short text's shingle doesn't extend into the next text.
    text_starts = words.offsets[:-1] + size * np.arange(len(word_counts))
    padded = np.zeros(len(words.hashes) + size * (len(word_counts) + 1), np.uint64)
    padded[concat_ranges(text_starts, word_counts)] = words.hashes
    hashes = padded[:-size].copy()
    for step in range(1, size):
        hashes *= GOLDEN_GAMMA
        hashes += padded[step : step - size]
    shingle_counts = np.maximum(word_counts - size + 1, word_counts > 0)
    return mix64(
        hashes[concat_ranges(text_starts, shingle_counts)]
    ), lengths_to_offsets(shingle_counts)


def repeated_words(words: Words, size: int) -> np.ndarray:
    """Return a mask of the words covered by a ``size``-word shingle repeated within its text."""
    hashes, offsets = hash_shingles(words, size)
    hashes += offsets_to_row_indices(offsets).astype(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(hashes)
    duplicates = np.flatnonzero(np.diff(hashes[order]) == 0)
    first_words = concat_ranges(words.offsets[:-1], np.diff(offsets))[
        order[np.append(duplicates, duplicates + 1)]
    ]
    is_repeated = np.zeros(len(words.hashes), bool)
    for step in range(size):
        is_repeated[first_words + step] = True
    return is_repeated


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    uint64_view = sliding_uint64(data)

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = uint64_view[positions] & _BYTE_PREFIX_MASKS[np.minimum(remaining, 8)]
        return mix64(chunks + remaining.astype(np.uint64) * GOLDEN_GAMMA)

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, extra_chunks)
    chunk_offsets = 8 * concat_ranges(1, extra_chunks)
    tail_hashes = hash_chunks(
        starts[span_idx] + chunk_offsets, lengths[span_idx] - chunk_offsets
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(extra_chunks)[:-1]
    )
    return hashes
