"""Tests for the quality model, which learns passage attention from document-level labels only."""

import numpy as np
import pytest

from blotter.llm import attention, queries
from blotter.llm.quality_model import PASSAGE_WORDS, fit_quality_model, score_quality
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_rows


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int").coalesce(1)


def generate_noisy_text(seed, num_passages, at):
    """Generate prose with the passage at index `at`, if any, in uppercase with exclamation marks."""
    passages = [generate_text((seed, n), PASSAGE_WORDS) for n in range(num_passages)]
    return " ".join(
        p.upper().replace(" ", "!! ") if n == at else p for n, p in enumerate(passages)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, generate_noisy_text(n, 6, n % 12)) for n in range(100, 220)]
    train_labels = [(n, int(n % 12 >= 6)) for n in range(100, 220)]
    edge_case_labels = [
        (1, 0),
        (2, None),
        (5, 1),
        (5, 1),
        (6, 0),
        (6, 1),
        (None, 1),
        (9999, 0),
    ]
    return fit_quality_model(
        documents(spark, rows + EDGE_CASE_ROWS),
        labels(spark, train_labels + edge_case_labels),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = attention.init_weights(4, 3, rng)
    weights = attention.Weights(
        *(rng.normal(size=layer.shape) for layer in initial_weights)
    )
    inputs = rng.normal(size=(7, 4))
    offsets = np.array([0, 1, 4, 7])
    targets = np.array([1, 0, 1])

    def compute_loss():
        scores = attention.forward(weights, inputs, offsets).scores
        return -np.log(np.where(targets, scores, 1 - scores)).mean()

    for layer, gradient in zip(
        weights, attention.compute_gradients(weights, inputs, offsets, targets)
    ):
        for index in np.ndindex(layer.shape):
            base_loss = compute_loss()
            layer[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_attention_finds_noisy_passage_at_end_of_long_text(spark, model):
    docs_df = documents(
        spark,
        [
            (1, generate_noisy_text("a", 20, at=19)),
            (2, generate_noisy_text("a", 20, at=None)),
        ],
    )
    noisy, clean = score_quality(docs_df, model).collect()
    assert noisy.score < 0.3 < clean.score
    assert (noisy.n_passages, noisy.top_passage) == (
        20,
        19,
    ) and noisy.top_attention > 0.5


def test_predicts_held_out_labels(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(data_dir, "labels")
    }
    predictions = queries.quality_scores(spark, data_dir).filter("held_out").collect()
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in predictions
            if true_labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= 0.9


def test_scores_all_edge_case_rows(spark, model):
    rows = score_quality(documents(spark, EDGE_CASE_ROWS), model).collect()
    assert [row.doc_id for row in rows] == [row[0] for row in EDGE_CASE_ROWS]
    assert all(0 <= row.score <= 1 for row in rows)
    assert rows[0][1:] == pytest.approx(rows[1][1:]) and rows[4] == pytest.approx(
        rows[5]
    )
    assert rows[12].n_passages == 469


def test_training_sample_respects_document_and_byte_limits(spark):
    docs_df = documents(
        spark, [(n, "a" * 100 if n % 2 else "b" * 100) for n in range(20)]
    )
    labels_df = labels(spark, [(n, n % 2) for n in range(20)])
    for limit in ({"max_documents": 1}, {"max_bytes": 199}):
        assert sorted(
            fit_quality_model(docs_df, labels_df, **limit).mean[[ord("a"), ord("b")]]
        ) == [0, 1]


def test_score_defaults_to_half_without_labels(spark):
    untrained_model = fit_quality_model(documents(spark, []), labels(spark, []))
    assert score_quality(documents(spark, []), untrained_model).isEmpty()
    assert (
        score_quality(documents(spark, [(1, "text")]), untrained_model).first().score
        == 0.5
    )
