"""Tests for best-fit sequence packing: token coverage, padding and sequence cost."""

from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from blotter.llm import queries
from blotter.llm.packing import (
    SequenceLengths,
    pack_best_fit,
    build_sequences,
    pack_documents,
    pack_lengths,
)
from blotter.llm.piece_codec import encode
from blotter.llm.vocabulary import load_vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import to_multiset

# When fully packed, a 20-token sequence has the lowest cost per token.
SMALL_LENGTHS = SequenceLengths((10, 20, 40), overhead=4, attention_length=100)


def assert_valid_layout(layout, lengths):
    sequences = defaultdict(list)
    for chunk in sorted(layout, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    for chunks in sequences.values():
        end_offsets = [chunk.offset + chunk.n_tokens for chunk in chunks]
        assert [chunk.offset for chunk in chunks] == [0, *end_offsets[:-1]]
        min_capacity = min(
            capacity for capacity in lengths.capacities if capacity >= end_offsets[-1]
        )
        assert {chunk.capacity for chunk in chunks} == {min_capacity}


def test_best_fit_matches_hand_computed_example():
    sequences, offsets, capacities = pack_best_fit(
        [30, 15, 12, 9, 5, 5, 4], SMALL_LENGTHS
    )
    assert sequences == [0, 1, 2, 0, 1, 2, 3]
    assert offsets == [0, 0, 0, 30, 15, 12, 0]
    assert capacities == [40, 20, 20, 10]


def test_underfilled_sequence_is_downsized():
    assert pack_best_fit([6, 6, 6], SequenceLengths((6, 11)))[2] == [6, 6, 6]


@given(st.lists(st.integers(1, 40)))
def test_best_fit_matches_brute_force(sizes):
    sizes, free_space, expected = sorted(sizes, reverse=True), [], []
    for i, size in enumerate(sizes):
        if not any(space >= size for space in free_space):
            candidates = [
                capacity for capacity in SMALL_LENGTHS.capacities if capacity >= size
            ]
            free_space.append(
                min(
                    candidates,
                    key=lambda c: SMALL_LENGTHS.cost(c) / min(c, sum(sizes[i:])),
                )
            )
        expected.append(
            free_space.index(min(space for space in free_space if space >= size))
        )
        free_space[expected[-1]] -= size
    assert pack_best_fit(sizes, SMALL_LENGTHS)[0] == expected


def test_pooled_packing_handles_skew_regardless_of_partitioning(spark):
    lengths_df = spark.range(900).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id",
        "'' AS digest",
        "if(id % 3 = 0, 7, nullif(id % 95, 4)) AS n_tokens",
    )
    layout = pack_lengths(lengths_df, SMALL_LENGTHS, pool_pieces=200).collect()
    assert_valid_layout(layout, SMALL_LENGTHS)
    assert sum(chunk.n_tokens for chunk in layout) == sum(
        r.n_tokens or 0 for r in lengths_df.collect()
    )
    assert to_multiset(
        pack_lengths(lengths_df.repartition(5), SMALL_LENGTHS, pool_pieces=200)
    ) == to_multiset(layout)


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    vocabulary = load_vocabulary()
    layout_df = pack_documents(docs_df, vocabulary)
    sequences = build_sequences(
        layout_df, docs_df, vocabulary, separator_id=2, pad_id=0
    ).collect()
    assert all(len(sequence.ids) == sequence.capacity for sequence in sequences)
    tokens_by_sequence = {sequence.sequence_id: sequence.ids for sequence in sequences}
    tokens_by_doc = defaultdict(list)
    for chunk in layout_df.orderBy("token_start").collect():
        chunk_tokens = tokens_by_sequence[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.n_tokens
        ]
        tokens_by_doc[chunk.doc_id, chunk.digest, chunk["copy"]] += chunk_tokens
    expected = [
        (row.doc_id, [*row.ids, 2]) for row in encode(docs_df, vocabulary).collect()
    ]
    assert to_multiset(
        (key[0], tokens) for key, tokens in tokens_by_doc.items()
    ) == to_multiset(expected)


def test_stored_documents_pack_with_under_one_percent_padding(spark, data_dir):
    layout = queries.packed_sequences(spark, data_dir).collect()
    assert_valid_layout(layout, SequenceLengths())
    total_capacity = sum(
        {chunk.sequence_id: chunk.capacity for chunk in layout}.values()
    )
    assert sum(chunk.n_tokens for chunk in layout) > 0.99 * total_capacity


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(documents(spark, []), load_vocabulary()).isEmpty()


def test_lengths_must_be_positive():
    with pytest.raises(ValueError):
        SequenceLengths((0, 8))
