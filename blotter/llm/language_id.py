"""Language identification using unigram models over a shared, fixed vocabulary of subword pieces.

Each language has its own probability for every piece. The likelihood of a text is the sum over all
its segmentations, computed in one pass by the forward algorithm, so no language is restricted to a
segmentation that favours another. The probabilities are learned by expectation maximization (EM)
from all labelled texts; the vocabulary itself is never changed.

Texts are lowercased, and each run of non-letter ASCII characters is collapsed to a single space.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import (
    to_lowercase,
    pack_ragged,
    concat_ranges,
    offsets_to_row_indices,
    iter_text_blocks,
    unpack_ragged,
)
from blotter.llm.corpus import (
    broadcast_model,
    filter_texts,
    low_footprint_scope,
    map_texts,
)
from blotter.llm.vocabulary import (
    Lattice,
    Vocabulary,
    deduplicate_segments,
    build_lattices,
    with_leading_space,
)
from blotter.workspace import materialize, scratch_space

UNDETERMINED = "und"

# Longer runs of letters with no natural boundary are split at this length, not truncated.
_SEGMENT_BYTES = 256
# Number of segment counts that a task buffers before flushing them to the shuffle.
_MAX_BUFFERED_SEGMENTS = 600_000
_LANGUAGE_BATCH_SIZE = 8


@dataclass(frozen=True)
class LanguageModel:
    """Sorted languages, their log priors, and log probabilities indexed by language and piece."""

    vocabulary: Vocabulary
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods indexed by language and text, marginalized over segmentations."""
        data, text_offsets, segment_offsets = _segment_texts(texts, self.vocabulary)
        data, unique_offsets, segment_ids = deduplicate_segments(data, segment_offsets)
        segment_log_probs = np.zeros((len(self.languages), len(unique_offsets) - 1))
        for segment_indices, lattice in build_lattices(
            self.vocabulary, data, unique_offsets[:-1], np.diff(unique_offsets)
        ):
            for start in range(0, len(self.languages), _LANGUAGE_BATCH_SIZE):
                lang_slice = slice(start, start + _LANGUAGE_BATCH_SIZE)
                log_alpha = _forward(
                    lattice, self.vocabulary, self.log_probabilities[lang_slice]
                )
                segment_log_probs[lang_slice, segment_indices] = log_alpha[
                    :, lattice.ends
                ]
        text_indices = offsets_to_row_indices(
            np.searchsorted(segment_offsets, text_offsets)
        )
        return np.array(
            [
                np.bincount(text_indices, row[segment_ids], len(texts))
                for row in segment_log_probs
            ]
        )

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its posterior probability."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        texts = to_lowercase(texts)
        log_joint = self.log_likelihoods(texts) + self.log_priors[:, None]
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        predictions = np.array(self.languages, object)[log_joint.argmax(axis=0)]
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        return np.where(has_letter, predictions, UNDETERMINED), posterior * has_letter


def fit_language_model(
    documents_df: DataFrame,
    vocabulary: Vocabulary,
    iterations: int = 3,
    smoothing: float = 0.01,
) -> LanguageModel:
    """Fit a model on all rows with non-null ``text`` and ``lang``, including duplicates.

    The texts are scanned once to count each distinct segment, and EM iterates over those counts.
    A fraction ``smoothing`` of each language's probability mass is spread uniformly over the
    vocabulary, so an unseen piece is equally unlikely in every language. Only per-language piece
    counts are collected to the driver.
    """
    spark = documents_df.sparkSession
    labelled_df = documents_df.selectExpr(
        "string(text) AS text", "string(lang) AS lang"
    ).dropna()
    vocabulary_bc = broadcast_model(spark, vocabulary)
    with scratch_space(spark), low_footprint_scope(spark):
        partial_counts_df = labelled_df.mapInArrow(
            partial(_count_segments, vocabulary_bc),
            "lang string, segment binary, n bigint",
        )
        segment_counts_df = materialize(
            partial_counts_df.groupBy("lang", "segment").agg(F.sum("n").alias("n"))
        )
        lang_totals = dict(
            sorted(segment_counts_df.groupBy("lang").agg(F.sum("n")).collect())
        )
        languages = tuple(lang_totals)
        log_probs = np.full((len(languages), len(vocabulary)), -np.log(len(vocabulary)))
        for _ in range(iterations if languages else 0):
            log_probs_bc = spark.sparkContext.broadcast(dict(zip(languages, log_probs)))
            expected_counts = _run_e_step(
                segment_counts_df,
                vocabulary_bc,
                log_probs_bc,
                languages,
                len(vocabulary),
            )
            probs = expected_counts / expected_counts.sum(axis=1, keepdims=True)
            log_probs = np.log((1 - smoothing) * probs + smoothing / len(vocabulary))
    log_priors = np.log(
        [total / sum(lang_totals.values()) for total in lang_totals.values()]
    )
    return LanguageModel(vocabulary, languages, log_priors, log_probs)


def identify_languages(documents_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each document, including duplicates.

    Predictions use the full text and no other input; ties are broken by language name. The result
    is ``und`` with score 0 if the text is null or has no letters, or the model has no languages.
    """
    model_bc = broadcast_model(documents_df.sparkSession, model)
    schema = "lang_pred string, score double"
    return map_texts(documents_df, lambda texts: model_bc.value.predict(texts), schema)


def filter_by_language(
    documents_df: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.65,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    All columns are preserved. ``languages`` defaults to every language in the model.
    """
    model_bc = broadcast_model(documents_df.sparkSession, model)
    target_languages = list(model.languages if languages is None else languages)

    def is_target_language(texts: pa.Array) -> np.ndarray:
        predictions, scores = model_bc.value.predict(texts)
        return np.isin(predictions, target_languages) & (scores >= min_score)

    return filter_texts(documents_df, is_target_language)


def _segment_texts(texts: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, ...]:
    """Reduce lowercased texts to words and return the bytes, text offsets and segment offsets."""
    data, text_offsets = with_leading_space(*unpack_ragged(texts))
    is_letter = (data >= 128) | (data - np.uint8(ord("a")) < 26)
    keep_indices = np.flatnonzero(is_letter | np.roll(is_letter, -1))
    data = np.where(is_letter, data, np.uint8(32))[keep_indices]
    text_offsets = np.searchsorted(keep_indices, text_offsets)
    segment_offsets = vocabulary.cuts(data, text_offsets)
    long_indices = np.flatnonzero(np.diff(segment_offsets) > _SEGMENT_BYTES)
    num_splits = (np.diff(segment_offsets)[long_indices] - 1) // _SEGMENT_BYTES
    split_offsets = np.repeat(
        segment_offsets[long_indices], num_splits
    ) + _SEGMENT_BYTES * concat_ranges(1, num_splits)
    return (
        data,
        text_offsets,
        np.insert(
            segment_offsets, np.repeat(long_indices + 1, num_splits), split_offsets
        ),
    )


def _count_segments(
    vocabulary_bc: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffered_counts: dict[str, list[pa.StructArray]] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while buffered_counts:
            lang, chunks = buffered_counts.popitem()
            segments, counts = pa.concat_arrays(chunks).flatten()
            encoded = segments.dictionary_encode()
            totals = np.bincount(encoded.indices, counts).astype(np.int64)
            columns = [pa.repeat(lang, len(totals)), encoded.dictionary, totals]
            yield pa.record_batch(columns, ["lang", "segment", "n"])

    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            for block in iter_text_blocks(
                [batch.filter(pc.equal(batch["lang"], lang))]
            ):
                data, _, segment_offsets = _segment_texts(
                    to_lowercase(block["text"]), vocabulary_bc.value
                )
                buffered_counts.setdefault(lang, []).append(
                    pack_ragged(data, segment_offsets).value_counts()
                )
                if (
                    sum(
                        len(chunk)
                        for chunks in buffered_counts.values()
                        for chunk in chunks
                    )
                    > _MAX_BUFFERED_SEGMENTS
                ):
                    yield from flush()
    yield from flush()


def _run_e_step(
    segment_counts_df: DataFrame,
    vocabulary_bc: Broadcast,
    log_probs_bc: Broadcast,
    languages: tuple,
    vocab_size: int,
) -> np.ndarray:
    """Compute expected piece counts per language under the current model (the E-step)."""

    def compute_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        expected_counts = np.zeros((len(languages), vocab_size))
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                lang_batch = batch.filter(pc.equal(batch["lang"], lang))
                (data, offsets), weights = (
                    unpack_ragged(lang_batch["segment"]),
                    lang_batch["n"].to_numpy(),
                )
                for segment_indices, lattice in build_lattices(
                    vocabulary_bc.value, data, offsets[:-1], np.diff(offsets)
                ):
                    expected_counts[languages.index(lang)] += _compute_expected_counts(
                        lattice,
                        vocabulary_bc.value,
                        log_probs_bc.value[lang],
                        weights[segment_indices],
                    )
        nonzero_indices = np.flatnonzero(expected_counts)
        yield pa.record_batch(
            [nonzero_indices, expected_counts.flat[nonzero_indices]], ["cell", "uses"]
        )

    partial_counts_df = segment_counts_df.mapInArrow(
        compute_partial_counts, "cell bigint, uses double"
    )
    flat_indices, totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("uses")).toArrow().columns
    )
    return np.bincount(flat_indices, totals, len(languages) * vocab_size).reshape(
        len(languages), vocab_size
    )


def _forward(
    lattice: Lattice, vocabulary: Vocabulary, log_probs: np.ndarray
) -> np.ndarray:
    """Return the log of the total probability of all paths to each node, by language and node."""
    log_alpha = np.zeros((len(log_probs), lattice.nodes))
    for step in range(1, lattice.steps + 1):
        column = lattice.column(step)
        byte_log_probs = log_probs.take(
            vocabulary.byte_ids[lattice.bytes[column]], axis=1
        )
        log_alpha[:, column] = log_alpha[:, lattice.before(step)] + byte_log_probs
        for sources, piece_ids, targets in lattice.edges(step):
            for row, lang_log_probs in zip(log_alpha, log_probs):
                row[targets] = _log_add(
                    row[targets], row[sources] + lang_log_probs[piece_ids]
                )
    return log_alpha


def _compute_expected_counts(
    lattice: Lattice, vocabulary: Vocabulary, log_probs: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts with the forward-backward algorithm.

    The backward pass distributes each node's weight over its incoming edges in proportion to their
    contribution to its forward probability.
    """
    (log_alpha,) = _forward(lattice, vocabulary, log_probs[None])
    node_weights = np.zeros(lattice.nodes)
    expected_counts = np.zeros(len(vocabulary))
    node_weights[lattice.ends] = weights
    for step in range(lattice.steps, 0, -1):
        column = lattice.column(step)
        byte_edges = (
            lattice.before(step),
            vocabulary.byte_ids[lattice.bytes[column]],
            column,
        )
        for sources, piece_ids, targets in (byte_edges, *lattice.edges(step)):
            edge_probs = np.exp(
                log_alpha[sources] + log_probs[piece_ids] - log_alpha[targets]
            )
            edge_weights = node_weights[targets] * edge_probs
            node_weights[sources] += edge_weights
            np.add.at(expected_counts, piece_ids, edge_weights)
    return expected_counts


def _log_add(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute ``np.logaddexp`` for finite inputs, using operations that run several times faster."""
    return np.maximum(a, b) + np.log(1 + np.exp(-np.abs(a - b)))
