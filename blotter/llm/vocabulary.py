"""A SentencePiece vocabulary with an Aho-Corasick automaton for matching its pieces in text."""

import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece

from blotter.llm.arrays import lengths_to_offsets, pack_ragged, unpack_ragged

DEFAULT_MODEL = "piece_bpe_32k.model"
NO_PIECE = -1

# The character that represents a space in SentencePiece models.
_SPACE_MARK = "▁"
# Number of segments run through the automaton in one vectorised batch.
_LANES = 8192


class Vocabulary:
    """Pieces indexed by id, as UTF-8 bytes with literal spaces, and their matching automaton.

    ``moves[state, byte]`` is the transition table, with failure links already resolved.
    ``output[state]`` is the longest piece ending at that state, and ``output_link[piece]`` is the
    longest piece that is a proper suffix of ``piece``. ``byte_ids`` holds the byte fallback pieces,
    used where no other piece matches. Byte fallback and empty pieces are not in the automaton.
    """

    def __init__(
        self, pieces: Sequence[bytes], scores: Sequence[float], byte_ids: Sequence[int]
    ):
        self.pieces = pa.array(pieces, pa.binary())
        self.lengths = np.array([len(piece) for piece in pieces])
        self.scores = np.array(scores, float)
        self.byte_ids = np.array(byte_ids, np.int32)
        matchable_ids = np.setdiff1d(np.flatnonzero(self.lengths), self.byte_ids)
        self._compile({pieces[id]: id for id in matchable_ids.tolist()})

    def __len__(self) -> int:
        return len(self.pieces)

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return segment offsets, splitting texts between bytes that are not adjacent in any piece.

        No piece can span these boundaries, so each distinct segment only needs processing once.
        """
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._never_adjacent[
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        ]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _compile(self, ids: dict[bytes, int]) -> None:
        prefixes = sorted(
            {piece[:end] for piece in ids for end in range(len(piece) + 1)} | {b""}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        depth = np.array([len(prefix) for prefix in prefixes])
        parent = np.array([states[prefix[:-1]] for prefix in prefixes])
        last_byte = np.array([prefix[-1] if prefix else 0 for prefix in prefixes])
        terminal = np.array(
            [ids.get(prefix, NO_PIECE) for prefix in prefixes], np.int32
        )

        self.moves = np.zeros((len(prefixes), 256), np.min_scalar_type(len(prefixes)))
        self.output, failure = terminal.copy(), np.zeros(len(prefixes), np.int64)
        for length in range(1, depth.max() + 1):
            level = np.flatnonzero(depth == length)
            failure[level] = self.moves[parent[level], last_byte[level]]
            self.moves[parent[level], last_byte[level]] = level
            self.moves[level] = self.moves[failure[level]]
            inherited = self.output[failure[level]]
            self.output[level] = np.where(
                terminal[level] == NO_PIECE, inherited, terminal[level]
            )
        self.output_link = np.full(len(self), NO_PIECE, np.int32)
        self.output_link[terminal[terminal != NO_PIECE]] = self.output[
            failure[terminal != NO_PIECE]
        ]
        self._never_adjacent = np.ones(1 << 16, bool)
        self._never_adjacent[((last_byte[parent] << 8) | last_byte)[depth > 1]] = False


class Lattice:
    """All possible tokenizations of a batch of segments, sorted longest first, one per lane.

    A node is a byte position in a segment. ``column(step)`` selects the nodes at position ``step``
    in lane order, so one array operation advances every segment. ``bytes`` holds the byte
    preceding each node.
    """

    def __init__(
        self, vocabulary: Vocabulary, data: np.ndarray, starts, lengths: np.ndarray
    ):
        self._vocabulary = vocabulary
        self.steps = int(lengths[0])
        self._widths = np.searchsorted(-lengths, -np.arange(self.steps + 1), "right")
        self._columns = lengths_to_offsets(self._widths)
        self.nodes = int(self._columns[-1])
        self.ends = self._columns[lengths] + np.arange(len(lengths))
        self.bytes = np.zeros(self.nodes, np.uint8)
        self._longest = np.zeros(self.nodes, np.int64)
        state = np.zeros(len(lengths), np.int64)
        for step in range(1, self.steps + 1):
            column = self.column(step)
            width = self._widths[step]
            self.bytes[column] = data[starts[:width] + (step - 1)]
            state = vocabulary.moves[state[:width], self.bytes[column]]
            self._longest[column] = vocabulary.output[state]

    def column(self, step: int) -> slice:
        return slice(self._columns[step], self._columns[step + 1])

    def before(self, step: int) -> slice:
        """Return the slice of nodes one byte before those in ``column(step)``."""
        return slice(
            self._columns[step - 1], self._columns[step - 1] + self._widths[step]
        )

    def edges(self, step: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (sources, pieces, targets) for edges ending at ``step``, following output links."""
        pieces = self._longest[self.column(step)]
        lanes = np.arange(self._widths[step])
        while (matches := np.flatnonzero(pieces != NO_PIECE)).size:
            pieces, lanes = pieces[matches], lanes[matches]
            sources = self._columns[step - self._vocabulary.lengths[pieces]] + lanes
            yield sources, pieces, self._columns[step] + lanes
            pieces = self._vocabulary.output_link[pieces].astype(np.int64)


def build_lattices(
    vocabulary: Vocabulary, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, Lattice]]:
    """Batch segments by length and yield each batch's segment indices and lattice."""
    order = np.argsort(-lengths)
    for batch_start in range(0, len(order), _LANES):
        segment_ids = order[batch_start : batch_start + _LANES]
        yield segment_ids, Lattice(
            vocabulary, data, starts[segment_ids], lengths[segment_ids]
        )


def deduplicate_segments(
    data: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the bytes and offsets of the distinct segments, and each segment's index into them."""
    encoded = pack_ragged(data, boundaries).dictionary_encode()
    return *unpack_ragged(encoded.dictionary), encoded.indices.to_numpy()


def with_leading_space(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend a space to each non-empty text so its first word is tokenized like any other."""
    is_nonempty = np.diff(offsets) > 0
    return np.insert(data, offsets[:-1][is_nonempty], 32), offsets + lengths_to_offsets(
        is_nonempty
    )


@lru_cache(maxsize=2)
def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load the pieces and scores of a model with byte fallback, by default from ``TOKENIZER_DIR``.

    The file is read on the driver. The executors don't need it.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(
            f"{model_file} has no byte fallback, so it can't encode every text"
        )

    def to_bytes(id: int) -> bytes:
        if model.is_control(id) or model.is_unknown(id) or model.is_unused(id):
            return b""
        if model.is_byte(id):
            return bytes([byte_ids.index(id)])
        return model.id_to_piece(id).replace(_SPACE_MARK, " ").encode()

    ids = range(model.get_piece_size())
    return Vocabulary(
        [to_bytes(id) for id in ids], [model.get_score(id) for id in ids], byte_ids
    )
