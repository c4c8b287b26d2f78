"""Tests for language identification: likelihoods over all segmentations and held-out accuracy."""

import math

import numpy as np
import pyarrow as pa
import pytest

from blotter.llm import queries
from blotter.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from blotter.llm.vocabulary import Vocabulary, load_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    read_rows,
)
from tests.support import to_multiset

PIECES = [bytes([byte]) for byte in range(256)] + [
    b"a",
    b"b",
    b" a",
    b"ab",
    b"ba",
    b"aba",
    b" ab",
]
TINY_VOCABULARY = Vocabulary(PIECES, [0] * len(PIECES), range(256))


def enumerate_segmentations(text):
    if not text:
        return [[]]
    prefix_matches = [
        (piece_id, piece)
        for piece_id, piece in enumerate(PIECES)
        if text.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefix_matches
        for rest in enumerate_segmentations(text[len(piece) :])
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, lang=lang), lang) for lang in SYLLABLES for n in range(10)
    ]
    return fit_language_model(
        documents(spark, rows + EDGE_CASE_ROWS), load_vocabulary()
    )


def test_likelihood_sums_over_all_segmentations():
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), size=10)
    model = LanguageModel(
        TINY_VOCABULARY, tuple("abcdefghij"), np.zeros(10), np.log(probabilities)
    )
    raw_to_normalized = {"abab": " abab", "ab, 12 baé!": " ab baé", "": "", "c": " c"}
    expected = [
        [
            sum(row[ids].prod() for ids in enumerate_segmentations(text.encode()))
            for text in raw_to_normalized.values()
        ]
        for row in probabilities
    ]
    assert model.log_likelihoods(pa.array(list(raw_to_normalized))) == pytest.approx(
        np.log(expected)
    )


def test_em_iteration_weights_piece_counts_by_segmentation_probability(spark):
    docs = documents(spark, [(1, "abab Abab ba", "x"), (2, "bbb", None)])
    fitted_model = fit_language_model(
        docs, TINY_VOCABULARY, iterations=1, smoothing=1e-12
    )
    expected_counts = np.zeros(len(PIECES))
    for word in (b" abab", b" abab", b" ba"):
        weights = [len(PIECES) ** -len(ids) for ids in enumerate_segmentations(word)]
        for ids, weight in zip(enumerate_segmentations(word), weights):
            np.add.at(expected_counts, ids, weight / sum(weights))
    assert np.exp(fitted_model.log_probabilities[0]) == pytest.approx(
        expected_counts / expected_counts.sum(), abs=1e-9
    )


def test_predicts_language_of_held_out_documents(spark, data_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(data_dir, "documents")}
    held_out = queries.document_languages(spark, data_dir).filter("held_out").collect()
    assert 0.2 < len(held_out) / len(labels) < 0.3
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.98


def test_handles_edge_case_rows(spark, model):
    rows = identify_languages(documents(spark, EDGE_CASE_ROWS), model).collect()
    assert [row.doc_id for row in rows] == [row[0] for row in EDGE_CASE_ROWS]
    undetermined = [(row.doc_id, row.score) for row in rows if row.lang_pred == "und"]
    assert undetermined == [(1, 0), (2, 0), (3, 0), (None, 0), (-7, 0)]
    assert [row.lang_pred for row in rows[4:9]] == ["en", "en", "en", "de", "fr"]
    assert all(0 <= row.score <= 1 for row in rows)


def test_long_text_is_not_truncated(model):
    mixed_language_text = f"{generate_text(1, 3000)} {generate_text(2, 9000, 'de')}"
    text_without_spaces = generate_text(3, 500, "fr").replace(" ", "")
    assert list(
        model.predict(pa.array([mixed_language_text, text_without_spaces]))[0]
    ) == ["de", "fr"]


def test_tie_resolves_to_first_language():
    uniform_log_probs = np.full((2, len(PIECES)), -math.log(len(PIECES)))
    languages, scores = LanguageModel(
        TINY_VOCABULARY, ("x", "y"), np.zeros(2), uniform_log_probs
    ).predict(pa.array(["ab"]))
    assert (languages[0], scores[0]) == ("x", 0.5)


def test_filter_by_language_returns_matching_rows_unchanged(spark, model):
    docs = documents(spark, EDGE_CASE_ROWS[:11])
    filtered_df = filter_by_language(docs, model, ["de", "fr"])
    assert to_multiset(filtered_df) == to_multiset(docs.filter("lang IN ('de', 'fr')"))


def test_model_without_labels_predicts_undetermined(spark):
    empty_model = fit_language_model(documents(spark, []), TINY_VOCABULARY)
    assert identify_languages(documents(spark, []), empty_model).isEmpty()
    assert to_multiset(
        identify_languages(documents(spark, [(1, "ab")]), empty_model)
    ) == to_multiset([(1, "und", 0.0)])
