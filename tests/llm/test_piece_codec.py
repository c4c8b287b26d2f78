"""Tests for optimal token segmentation and encode/decode round trips."""

import os
import struct
from functools import cache
from pathlib import Path

import pyarrow as pa
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from blotter.llm import queries
from blotter.llm.arrays import to_list_array
from blotter.llm.piece_codec import (
    count_tokens,
    decode,
    decode_ids,
    encode,
    encode_texts,
)
from blotter.llm.vocabulary import DEFAULT_MODEL, Vocabulary, load_vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_rows
from tests.support import to_multiset


def encode_to_ids(texts, vocabulary):
    return to_list_array(*encode_texts(pa.array(texts, pa.string()), vocabulary))


@settings(deadline=None, max_examples=60)
@given(
    st.dictionaries(
        st.text("ab ", min_size=1, max_size=5), st.integers(-9, -1), max_size=25
    ),
    st.text("ab c", max_size=12),
    st.sampled_from([1, 20]),
)
def test_encoder_finds_highest_scoring_segmentation(piece_scores, pattern, repetitions):
    pieces = [bytes([byte]) for byte in range(256)] + [
        piece.encode() for piece in piece_scores
    ]
    vocabulary = Vocabulary(pieces, [0] * 256 + list(piece_scores.values()), range(256))
    fallback_score = min(piece_scores.values(), default=0) - 10
    text = pattern * repetitions

    @cache
    def get_best_score(suffix):
        if not suffix:
            return 0
        matches = [
            (piece, score)
            for piece, score in piece_scores.items()
            if suffix.startswith(piece)
        ]
        return max(
            [
                score + get_best_score(suffix[len(p) :])
                for p, score in [(suffix[0], fallback_score), *matches]
            ]
        )

    (ids,) = encode_to_ids([text], vocabulary).to_pylist()
    assert b"".join(pieces[token_id] for token_id in ids).decode() == (
        text and f" {text}"
    )
    assert sum(
        vocabulary.scores[token_id] or fallback_score for token_id in ids
    ) == get_best_score(text and f" {text}")


def test_scores_match_sentencepiece_unigram(data_dir, tmp_path):
    model = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
    # SentencePiece sums in float32, where the model's -1e9 whitespace score causes precision loss.
    model = model.replace(struct.pack("<f", -1e9), struct.pack("<f", -4e4))
    # The appended bytes set the model's type to unigram.
    (tmp_path / "model").write_bytes(model + b"\x12\x02\x18\x01")
    processor = sentencepiece.SentencePieceProcessor(model_file=str(tmp_path / "model"))
    vocabulary = load_vocabulary(str(tmp_path / "model"))
    texts = [row["text"] for row in read_rows(data_dir, "documents")[:60]]
    words = sorted(set(" ".join(texts).split()))
    actual = [
        vocabulary.scores[ids].sum()
        for ids in encode_to_ids(words, vocabulary).to_pylist()
    ]
    assert actual == [
        vocabulary.scores[ids].sum() for ids in processor.encode(words, num_threads=1)
    ]


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text(), max_size=4))
def test_arbitrary_text_round_trips(texts):
    assert (
        decode_ids(
            encode_to_ids(texts, load_vocabulary()), load_vocabulary()
        ).to_pylist()
        == texts
    )


def test_edge_case_rows_round_trip(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    vocabulary = load_vocabulary()
    decoded = decode(encode(docs_df, vocabulary), vocabulary).collect()
    expected = [(doc_id, text or "") for doc_id, text, _ in EDGE_CASE_ROWS]
    assert [(row.doc_id, row.text) for row in decoded] == expected
    assert all(
        bool(row.ids) == bool(row.text) and min(row.ids, default=3) > 2
        for row in decoded
    )
    assert to_multiset(count_tokens(docs_df, vocabulary)) == to_multiset(
        (r.doc_id, len(r.ids)) for r in decoded
    )


def test_decode_handles_null_special_and_invalid_ids(spark):
    vocabulary = load_vocabulary()
    (hello_ids,) = encode_to_ids(["hello"], vocabulary).to_pylist()
    id_lists = [
        None,
        [],
        [1, *hello_ids, None, -4, 10**6, 2],
        [int(vocabulary.byte_ids[0xC3])],
    ]
    encoded_df = spark.createDataFrame(pa.table({"ids": id_lists, "text": ["old"] * 4}))
    assert [row.text for row in decode(encoded_df, vocabulary).collect()] == [
        None,
        "",
        "hello",
        "�",
    ]


def test_decode_preserves_other_columns_regardless_of_name(spark):
    vocabulary = load_vocabulary()
    docs_df = documents(spark, [(1, "hello")])
    (hello_ids,) = encode_to_ids(["hello"], vocabulary).to_pylist()
    docs_df = docs_df.withColumn("ids", lit(hello_ids))
    assert (
        decode(docs_df.drop("text"), vocabulary).first().asDict()
        == docs_df.first().asDict()
    )


def test_stored_documents_round_trip(spark, data_dir):
    actual_df = queries.piece_round_trip(spark, data_dir).select("exact")
    assert to_multiset(actual_df) == {(True,): len(read_rows(data_dir, "documents"))}


def test_empty_input_returns_no_rows(spark):
    assert encode(documents(spark, []), load_vocabulary()).isEmpty()
