"""Rule-based quality filtering by compression ratio.

The compression ratio of prose falls in a narrow band. Spam and boilerplate fall below it, and
encoded data and noise above it. Short texts compress worse than long ones, so the band depends on
the length. Fixed-size chunks are checked as well as the whole text, because a repetitive section
and a random section would otherwise average out to an acceptable ratio.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from blotter.llm.arrays import concat_ranges, count_true_per_row, unpack_ragged
from blotter.llm.corpus import filter_texts, map_texts
from blotter.llm.shingles import repeated_words, split_words

_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, compression_ratio double, "
    "odd_chunk_share double, reason string"
)

_SPACES_AND_CONTINUATIONS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet.

    ``bands`` lists (bytes, min ratio, max ratio), where a ratio is compressed size over original
    size. Limits are interpolated on a log scale between the listed lengths and clamped beyond them.
    """

    min_words: int = 10
    window_words: int = 5
    max_repeated_percent: int = 20
    bands: tuple[tuple[int, float, float], ...] = (
        (16, 0.40, 1.70),
        (64, 0.30, 1.25),
        (256, 0.25, 0.98),
        (1024, 0.22, 0.78),
        (4096, 0.18, 0.70),
        (16384, 0.15, 0.66),
        (65536, 0.12, 0.64),
    )
    chunk_bytes: int = 2048
    max_odd_chunk_share: float = 0.3
    zstd_level: int = 3

    def limits(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum compression ratios allowed for the given text sizes."""
        lengths, min_ratios, max_ratios = np.array(self.bands).T
        log_sizes = np.log(np.maximum(sizes, 1))
        knots = np.log(lengths)
        return np.interp(log_sizes, knots, min_ratios), np.interp(
            log_sizes, knots, max_ratios
        )


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, quality metrics and rule results for each document, including duplicates.

    - ``n_words`` and ``word_chars`` count words and their code points, ``n_symbols`` the characters
      ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and
      ``n_repeat_words`` the words in an n-gram that occurs more than once in the text.
    - ``base_failed`` is true if there are too few words or too many repeated ones.
    - ``compression_ratio`` covers the whole text, and ``odd_chunk_share`` is the fraction of its
      bytes in chunks whose ratio is outside the allowed band.
    - ``reason`` names the first failed rule, and ``kept`` is true if all rules pass.

    A null text is treated as empty: all its metrics are 0 and it fails the minimum word count.
    Texts are never truncated.
    """
    return map_texts(
        documents, lambda texts: _assess_texts(texts, rules).values(), _SCHEMA
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `assess_quality`, preserving all input columns."""
    return filter_texts(documents, lambda texts: _assess_texts(texts, rules)["kept"])


def _assess_texts(texts: pa.Array, rules: QualityRules) -> dict[str, np.ndarray]:
    data, offsets = unpack_ragged(texts)
    words = split_words(data, offsets)
    n_words = np.diff(words.offsets)
    n_repeated = count_true_per_row(
        repeated_words(words, rules.window_words), words.offsets
    )
    raw_texts = texts.cast(pa.large_binary()).to_pylist()

    sizes = np.diff(offsets)
    ratios = _compute_compression_ratios(data, offsets[:-1], sizes, rules)
    min_ratios, max_ratios = rules.limits(sizes)
    outlier_fraction = _count_outlier_chunk_bytes(
        data, offsets, ratios, rules
    ) / np.maximum(sizes, 1)
    violations = {
        "too_few_words": n_words < rules.min_words,
        "repeated_words": 100 * n_repeated > rules.max_repeated_percent * n_words,
        "repetitive": ratios < min_ratios,
        "incompressible": ratios > max_ratios,
        "odd_chunks": outlier_fraction > rules.max_odd_chunk_share,
    }
    return {
        "n_words": n_words,
        "word_chars": [
            len(text.translate(None, _SPACES_AND_CONTINUATIONS)) for text in raw_texts
        ],
        "n_symbols": sizes
        - [len(text.translate(None, _SYMBOLS)) for text in raw_texts],
        "n_dup_lines": [_count_duplicate_lines(text) for text in raw_texts],
        "n_repeat_words": n_repeated,
        "base_failed": violations["too_few_words"] | violations["repeated_words"],
        "kept": ~np.any(list(violations.values()), axis=0),
        "compression_ratio": ratios,
        "odd_chunk_share": outlier_fraction,
        "reason": np.select(list(violations.values()), list(violations), None),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_outlier_chunk_bytes(
    data: np.ndarray, offsets: np.ndarray, text_ratios: np.ndarray, rules: QualityRules
) -> np.ndarray:
    """Count each text's bytes in chunks whose compression ratio is outside the allowed band.

    A shorter final chunk is checked against the band for its own size.
    """
    n_chunks = -(-np.diff(offsets) // rules.chunk_bytes)
    text_idx = np.repeat(np.arange(len(n_chunks)), n_chunks)
    starts = offsets[text_idx] + concat_ranges(0, n_chunks) * rules.chunk_bytes
    sizes = np.minimum(offsets[text_idx + 1] - starts, rules.chunk_bytes)
    ratios = text_ratios[text_idx]
    is_split = n_chunks[text_idx] > 1
    ratios[is_split] = _compute_compression_ratios(
        data, starts[is_split], sizes[is_split], rules
    )
    min_ratios, max_ratios = rules.limits(sizes)
    return np.bincount(
        text_idx, sizes * ((ratios < min_ratios) | (ratios > max_ratios)), len(n_chunks)
    )


def _compute_compression_ratios(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, rules: QualityRules
) -> np.ndarray:
    compress = zstandard.ZstdCompressor(rules.zstd_level).compress
    view = memoryview(data)
    spans = zip(starts.tolist(), (starts + sizes).tolist())
    compressed_sizes = [
        len(compress(view[start:stop])) if stop > start else 0 for start, stop in spans
    ]
    return compressed_sizes / np.maximum(sizes, 1)
