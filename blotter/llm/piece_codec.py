"""SentencePiece encoding with a single-pass Viterbi search, and decoding.

The vocabulary's automaton reads each byte once. Its output links list every piece that ends at that
position, and each match relaxes the position's best score. The result is the segmentation with the
highest sum of piece scores, as in unigram encoding. With a BPE model file this yields valid
vocabulary ids, but not always the ones that applying its merges would produce.

Texts are not normalized, so decoding restores them byte for byte.
"""

from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from blotter.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack_ragged,
    concat_ranges,
    unpack_ragged,
)
from blotter.llm.corpus import broadcast_model, map_texts, rename_columns_by_position
from blotter.llm.vocabulary import (
    NO_PIECE,
    Lattice,
    Vocabulary,
    deduplicate_segments,
    build_lattices,
    with_leading_space,
)

# Longer segments are too rare to vectorize efficiently, so they are processed one at a time.
_LANE_BYTES = 128
# As in SentencePiece, a byte fallback scores this much below the lowest-scoring piece.
_FALLBACK_PENALTY = 10.0
_DECODE_BATCH_SIZE = 512


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    keep_columns: Iterable[Column | str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each document, including duplicates, returning ``keep_columns`` and piece ``ids``.

    A null or empty text has no ids. Out-of-vocabulary characters fall back to byte pieces, and
    control piece names are treated as plain text. Ties go to the segmentation with the longest last
    piece. Texts are never truncated.
    """
    broadcast_vocab = broadcast_model(documents.sparkSession, vocabulary)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [to_list_array(*encode_texts(texts, broadcast_vocab.value))]

    return map_texts(documents, encode_batch, "ids array<int>", keep_columns)


def count_tokens(
    documents: DataFrame,
    vocabulary: Vocabulary,
    keep_columns: Iterable[Column | str] = ("doc_id",),
) -> DataFrame:
    """Tokenize like `encode`, but return the token count ``n_tokens`` instead of the ids."""
    broadcast_vocab = broadcast_model(documents.sparkSession, vocabulary)

    def count_batch_tokens(texts: pa.Array) -> list[np.ndarray]:
        return [np.diff(encode_texts(texts, broadcast_vocab.value)[1])]

    return map_texts(documents, count_batch_tokens, "n_tokens bigint", keep_columns)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, replacing any existing column of that name.

    Null ids give a null text. Control pieces, null elements and out-of-vocabulary ids are skipped,
    and invalid UTF-8 is replaced with U+FFFD.
    """
    broadcast_vocab = broadcast_model(encoded.sparkSession, vocabulary)
    encoded = encoded.drop("text")

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_SIZE):
                block = batch.slice(start, _DECODE_BATCH_SIZE)
                yield block.append_column(
                    "text", decode_ids(block["ids"], broadcast_vocab.value)
                )

    renamed = rename_columns_by_position(encoded, "ids")
    decoded = renamed.mapInArrow(
        decode_batches, renamed.selectExpr("*", "string(NULL) AS text").schema
    )
    return decoded.toDF(*encoded.columns, "text")


def check_round_trip(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Check that each document decodes back to its original text.

    Returns the output of `encode` plus ``n_tokens``, ``n_byte_tokens`` and an ``exact`` match flag.
    """
    broadcast_vocab = broadcast_model(documents.sparkSession, vocabulary)

    def check_batch(texts: pa.Array) -> list:
        ids, offsets = encode_texts(texts, broadcast_vocab.value)
        byte_token_offsets = lengths_to_offsets(
            np.isin(ids, broadcast_vocab.value.byte_ids)
        )[offsets]
        id_lists = to_list_array(ids, offsets)
        is_exact = pc.equal(decode_ids(id_lists, broadcast_vocab.value), texts)
        return [id_lists, np.diff(offsets), np.diff(byte_token_offsets), is_exact]

    schema = "ids array<int>, n_tokens bigint, n_byte_tokens bigint, exact boolean"
    return map_texts(documents, check_batch, schema)


def encode_texts(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Encode a batch of texts into a ragged array of piece ids."""
    data, offsets = with_leading_space(*unpack_ragged(texts))
    split_points = vocabulary.cuts(data, offsets)
    data, bounds, segment_indices = deduplicate_segments(data, split_points)
    starts, lengths = bounds[:-1], np.diff(bounds)
    fallback_score = vocabulary.scores.min() - _FALLBACK_PENALTY

    # Store each selected piece id at the position of its last byte.
    piece_by_end = np.full(len(data), NO_PIECE, np.int32)
    short_indices = np.flatnonzero(lengths <= _LANE_BYTES)
    for lanes, lattice in build_lattices(
        vocabulary, data, starts[short_indices], lengths[short_indices]
    ):
        for lane, from_end, pieces in _find_viterbi_paths(
            lattice, vocabulary, fallback_score
        ):
            piece_by_end[bounds[short_indices[lanes[lane]] + 1] - from_end] = pieces
    for long_idx in np.flatnonzero(lengths > _LANE_BYTES):
        span = slice(bounds[long_idx], bounds[long_idx + 1])
        _mark_viterbi_path(
            data[span].tobytes(), vocabulary, fallback_score, piece_by_end[span]
        )

    piece_ends = np.flatnonzero(piece_by_end != NO_PIECE)
    token_offsets = np.searchsorted(piece_ends, bounds)
    token_counts = np.diff(token_offsets)[segment_indices]
    ids = piece_by_end[piece_ends][
        concat_ranges(token_offsets[segment_indices], token_counts)
    ]
    return ids, lengths_to_offsets(token_counts)[np.searchsorted(split_points, offsets)]


def decode_ids(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """Decode a batch of id lists into texts."""
    ids = id_lists.flatten().fill_null(NO_PIECE).to_numpy()
    valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary)))
    data, piece_offsets = unpack_ragged(vocabulary.pieces.take(valid_ids))
    row_offsets = lengths_to_offsets(
        pc.list_value_length(id_lists).fill_null(0).to_numpy()
    )
    raw_texts = pack_ragged(data, piece_offsets[row_offsets]).to_pylist()
    texts = [text.removeprefix(b" ").decode(errors="replace") for text in raw_texts]
    return pa.array(
        texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
    )


def _find_viterbi_paths(
    lattice: Lattice, vocabulary: Vocabulary, fallback_score: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Run a vectorized Viterbi search and yield each lane's best path, last piece first.

    Each step yields the active lanes, their piece ids, and the distance from each piece's last byte
    to the end of its lane.
    """
    best_scores = np.zeros(lattice.nodes)
    best_pieces = vocabulary.byte_ids[lattice.bytes]
    backpointers = np.zeros(lattice.nodes, np.int64)
    for step in range(1, lattice.steps + 1):
        column = lattice.column(step)
        prev_column = lattice.before(step)
        best_scores[column] = best_scores[prev_column] + fallback_score
        backpointers[column] = np.arange(prev_column.start, prev_column.stop)
        for sources, pieces, targets in lattice.edges(step):
            scores = best_scores[sources] + vocabulary.scores[pieces]
            improved = np.flatnonzero(scores > best_scores[targets])
            targets = targets[improved]
            best_scores[targets], best_pieces[targets] = (
                scores[improved],
                pieces[improved],
            )
            backpointers[targets] = sources[improved]

    nodes = lattice.ends
    lanes = np.arange(len(lattice.ends))
    from_end = np.ones(len(lanes), np.int64)
    while lanes.size:
        pieces = best_pieces[nodes]
        nodes = backpointers[nodes]
        yield lanes, from_end, pieces
        active = np.flatnonzero(nodes >= len(lattice.ends))
        from_end = (from_end + vocabulary.lengths[pieces])[active]
        nodes, lanes = nodes[active], lanes[active]


def _mark_viterbi_path(
    segment: bytes,
    vocabulary: Vocabulary,
    fallback_score: float,
    piece_by_end: np.ndarray,
) -> None:
    """Run a scalar `_find_viterbi_paths` on one segment, writing the path to ``piece_by_end``."""
    transitions, output, output_link = map(
        memoryview, (vocabulary.moves, vocabulary.output, vocabulary.output_link)
    )
    scores, lengths, byte_ids = map(
        memoryview, (vocabulary.scores, vocabulary.lengths, vocabulary.byte_ids)
    )
    best_scores = array("d", [0.0])
    best_pieces = array("i", [NO_PIECE])
    state = 0
    for end, byte in enumerate(segment, 1):
        state = transitions[state, byte]
        best_score = best_scores[-1] + float(fallback_score)
        best_piece = byte_ids[byte]
        piece = output[state]
        while piece != NO_PIECE:
            if (
                score := best_scores[end - lengths[piece]] + scores[piece]
            ) > best_score:
                best_score, best_piece = score, piece
            piece = output_link[piece]
        best_scores.append(best_score)
        best_pieces.append(best_piece)
    end = len(segment)
    while end:
        piece_by_end[end - 1] = best_pieces[end]
        end -= lengths[best_pieces[end]]
