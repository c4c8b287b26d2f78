"""Best-fit packing of documents into training sequences of several allowed lengths.

Document chunks are placed longest first, each into the open sequence with the tightest fit. If none
has enough space, a new sequence is opened with the capacity that has the lowest cost per token.
Finally, every sequence is shrunk to the cheapest capacity that still holds its contents. A document
is split into multiple chunks only if it exceeds the maximum sequence length.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from blotter.llm.corpus import text_digest
from blotter.llm.piece_codec import count_tokens, encode
from blotter.llm.vocabulary import Vocabulary
from blotter.operators.copies import count_copies, expand_copies
from blotter.operators.joins import shuffle_join
from blotter.workspace import keeps_only_result, materialize

_PIECE_COLUMNS = ["doc_id", "digest", "copy", "token_start", "n_tokens"]


@dataclass(frozen=True)
class SequenceLengths:
    """Allowed sequence lengths and their cost model, in units of compute per token.

    The cost of a sequence is the sum of a fixed ``overhead``, its padded length, and a quadratic
    attention term that equals the linear term at ``attention_length``. With the defaults, a full
    sequence of 2,048 tokens has the lowest cost per token.
    """

    capacities: tuple[int, ...] = (512, 1024, 2048, 4096, 8192)
    overhead: float = 128.0
    attention_length: float = 32768.0

    def __post_init__(self):
        if not self.capacities or min(self.capacities) < 1:
            raise ValueError(
                "Packing needs at least one length, and all must be positive"
            )

    def cost(self, capacity: int) -> float:
        return self.overhead + capacity + capacity**2 / self.attention_length

    def cheapest(self, min_tokens: int, available: int) -> int:
        """Return the capacity that fits ``min_tokens`` at the lowest cost per token.

        Assumes that up to ``available`` tokens can be used to fill the sequence.
        """
        candidates = (
            capacity for capacity in sorted(self.capacities) if capacity >= min_tokens
        )
        return min(
            candidates,
            key=lambda capacity: self.cost(capacity) / min(capacity, available),
        )


def pack_best_fit(
    sizes: Sequence[int], lengths: SequenceLengths
) -> tuple[list[int], ...]:
    """Run best-fit bin packing on ``sizes``, which must be sorted in descending order.

    Returns each item's sequence index, each item's offset, and each sequence's capacity.
    """
    seq_indices, offsets, used_tokens = [], [], []
    open_sequences: list[tuple[int, int]] = []
    remaining_tokens = sum(sizes)
    for size in sizes:
        best_fit_idx = bisect_left(open_sequences, (size, 0))
        if best_fit_idx < len(open_sequences):
            free_space, seq_idx = open_sequences.pop(best_fit_idx)
        else:
            free_space = lengths.cheapest(size, remaining_tokens)
            seq_idx = len(used_tokens)
            used_tokens.append(0)
        seq_indices.append(seq_idx)
        offsets.append(used_tokens[seq_idx])
        used_tokens[seq_idx] += size
        remaining_tokens -= size
        if free_space > size:
            insort(open_sequences, (free_space - size, seq_idx))
    return (
        seq_indices,
        offsets,
        [lengths.cheapest(n_tokens, n_tokens) for n_tokens in used_tokens],
    )


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    lengths: SequenceLengths = SequenceLengths(),
) -> DataFrame:
    """Count each document's tokens and pack the documents with `pack_lengths`.

    Each count includes a trailing separator token, so no document is empty.
    """
    token_counts = count_tokens(documents, vocabulary, ["doc_id", text_digest()])
    return pack_lengths(
        token_counts.withColumn("n_tokens", col("n_tokens") + 1), lengths
    )


@keeps_only_result
def pack_lengths(
    documents: DataFrame,
    lengths: SequenceLengths = SequenceLengths(),
    pool_pieces: int = 10_000,
) -> DataFrame:
    """Compute the layout for rows of ``doc_id``, ``digest`` (any content key) and ``n_tokens``.

    Returns one row per chunk: those three columns for the chunk, its ``token_start`` in the
    document, its ``sequence_id``, that sequence's ``capacity`` and its ``offset`` in the sequence.
    Every token is placed exactly once. Duplicate rows are all packed and distinguished by ``copy``.
    Null ids are passed through, and rows with a null length or no tokens produce no chunks.

    Chunks are hash-partitioned into pools of about ``pool_pieces``, which are packed in parallel.
    Each pool has the corpus's length distribution and wastes at most one trailing sequence. The
    layout doesn't depend on the order or partitioning of the input.
    """
    max_length = max(lengths.capacities)
    doc_tokens = col("n_tokens").cast("bigint")
    counted = count_copies(
        documents.select("doc_id", "digest", doc_tokens).filter(doc_tokens > 0)
    )
    token_start = explode(sequence(lit(0), doc_tokens - 1, lit(max_length)))
    chunks = materialize(
        expand_copies(counted)
        .withColumn("token_start", token_start)
        .withColumn("n_tokens", least(doc_tokens - col("token_start"), lit(max_length)))
        .select(_PIECE_COLUMNS)
    )
    n_pools = max(1, math.ceil(chunks.count() / pool_pieces))
    schema = chunks.selectExpr(
        "*", "0L AS sequence_id", "0L AS capacity", "0L AS offset"
    ).schema

    def pack_pool(key: tuple, pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [
                ("n_tokens", "descending"),
                *((name, "ascending") for name in _PIECE_COLUMNS),
            ]
        )
        seq_indices, offsets, capacities = pack_best_fit(
            pool["n_tokens"].to_pylist(), lengths
        )
        sequence_ids = np.array(seq_indices) * n_pools + key[0].as_py()
        layout_columns = [sequence_ids, np.array(capacities)[seq_indices], offsets]
        return pa.table(
            [*pool.select(_PIECE_COLUMNS).columns, *layout_columns], schema.names
        )

    pooled = chunks.withColumn("pool", pmod(xxhash64(*_PIECE_COLUMNS), lit(n_pools)))
    return pooled.groupBy("pool").applyInArrow(pack_pool, schema)


def build_sequences(
    layout: DataFrame,
    documents: DataFrame,
    vocabulary: Vocabulary,
    separator_id: int,
    pad_id: int,
) -> DataFrame:
    """Build sequences from a `pack_documents` layout, with padded ``ids`` and chunk ``offsets``."""
    encoded = encode(
        documents.select("text").fillna("").distinct(), vocabulary, [text_digest()]
    )
    chunks = shuffle_join(layout, encoded, ["digest"])
    ids = F.slice(array_append("ids", separator_id), col("token_start") + 1, "n_tokens")
    sorted_chunks = sort_array(collect_list(struct("offset", ids.alias("ids"))))
    content = flatten("parts.ids")
    padding = array_repeat(lit(pad_id), (col("capacity") - F.size(content)).cast("int"))
    return (
        chunks.groupBy("sequence_id", "capacity")
        .agg(sorted_chunks.alias("parts"))
        .withColumns({"ids": concat(content, padding), "offsets": col("parts.offset")})
        .drop("parts")
    )
