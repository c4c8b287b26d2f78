"""A quality classifier that learns passage-level attention from document-level labels.

Each document is a bag of passages of `PASSAGE_WORDS` words. Passage features cover character
frequencies, hashed word frequencies and repetition, and a gated-attention network scores the bag.
A low-quality passage can therefore lower a long document's score instead of being averaged out, and
the attention weights identify that passage.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, octet_length, xxhash64

from blotter.llm.arrays import (
    lengths_to_offsets,
    pack_ragged,
    concat_ranges,
    count_true_per_row,
    offsets_to_row_indices,
    unpack_ragged,
)
from blotter.llm.attention import AttentionNetwork, train
from blotter.llm.corpus import map_texts, text_or_empty
from blotter.llm.shingles import repeated_words, split_words
from blotter.operators.joins import detect_hot_keys, salted_join

PASSAGE_WORDS = 64

# One class per ASCII character, plus one shared by all non-ASCII bytes.
_BYTE_CLASSES = 129
_WORD_CLASSES = 64
_REPEAT_WINDOWS = (2, 5)
_NUM_FEATURES = _BYTE_CLASSES + _WORD_CLASSES + len(_REPEAT_WINDOWS) + 2


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 8000,
    max_bytes: int = 24 << 20,
    seed: int = 0,
) -> AttentionNetwork:
    """Train the classifier on the documents in ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Training runs on one machine, on whole documents sampled in hash order up to ``max_documents``
    or ``max_bytes``. Rows with a null id or label are ignored, duplicate rows count once, and
    conflicting labels for the same id are averaged. With no labels, the model scores every
    document 0.5.
    """
    doc_labels = labels.select("doc_id", "quality").dropna().distinct()
    doc_labels = doc_labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    join_keys = ["doc_id", "text_hash"]
    texts = documents.select(
        "doc_id", "text", xxhash64(text_or_empty()).alias("text_hash")
    )
    sizes = texts.select(
        *join_keys, octet_length(text_or_empty()).alias("size")
    ).distinct()
    sort_keys = [xxhash64(lit(seed), *join_keys), *join_keys]
    sample = (
        salted_join(
            sizes,
            doc_labels,
            ["doc_id"],
            "inner",
            detect_hot_keys(documents, ["doc_id"]),
        )
        .filter(col("size") <= max_bytes)
        .orderBy(*sort_keys)
        .limit(max_documents)
        .withColumn("filled", F.sum("size").over(Window.orderBy(*sort_keys)))
        .filter(col("filled") <= max_bytes)
    )

    def featurize_batch(batch: pa.Array) -> list[pa.Array]:
        features, offsets = extract_passage_features(batch)
        return [
            pack_ragged(features.astype(np.float16).ravel(), offsets * _NUM_FEATURES)
        ]

    train_df = (
        texts.join(broadcast(sample), join_keys)
        .select(*join_keys, "label", "text")
        .distinct()
    )
    bags = map_texts(
        train_df, featurize_batch, "features binary", [*join_keys, "label"]
    ).toArrow()
    bags = bags.sort_by([(name, "ascending") for name in join_keys])
    features, offsets = unpack_ragged(bags["features"], np.float16)
    targets = bags["label"].to_numpy()
    return train(
        features.reshape(-1, _NUM_FEATURES),
        offsets // _NUM_FEATURES,
        targets,
        seed=seed,
    )


def score_quality(documents: DataFrame, model: AttentionNetwork) -> DataFrame:
    """Score each document, including duplicates, using all of its passages and no other input.

    Returns ``doc_id``, ``score`` (the probability of label 1), ``n_passages``, the zero-based index
    of the ``top_passage`` and its ``top_attention``. Ties go to the first passage. A null or empty
    text is treated as a single passage with no words.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        features, offsets = extract_passage_features(texts)
        result = model.run(features, offsets)
        top_idx = np.lexsort((-result.attention, offsets_to_row_indices(offsets)))[
            offsets[:-1]
        ]
        return [
            result.scores,
            np.diff(offsets),
            top_idx - offsets[:-1],
            result.attention[top_idx],
        ]

    schema = "score double, n_passages bigint, top_passage bigint, top_attention double"
    return map_texts(documents, score_batch, schema)


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one feature row per passage, and the offsets that group the passages by text."""
    data, offsets = unpack_ragged(texts)
    words = split_words(data, offsets)
    n_passages = np.maximum(1, -(-np.diff(words.offsets) // PASSAGE_WORDS))
    passage_offsets = lengths_to_offsets(n_passages)
    first_words = np.repeat(
        words.offsets[:-1], n_passages
    ) + PASSAGE_WORDS * concat_ranges(0, n_passages)
    word_offsets = np.append(first_words, len(words.hashes))
    byte_offsets = np.append(words.starts, len(data))[word_offsets]
    byte_offsets[passage_offsets] = offsets

    n_words = np.diff(word_offsets)
    repeat_counts = (
        count_true_per_row(repeated_words(words, size), word_offsets)
        for size in _REPEAT_WINDOWS
    )
    columns = [
        _compute_sqrt_frequencies(
            np.minimum(data, _BYTE_CLASSES - 1), byte_offsets, _BYTE_CLASSES
        ),
        _compute_sqrt_frequencies(
            (words.hashes % _WORD_CLASSES).astype(np.uint8), word_offsets, _WORD_CLASSES
        ),
        *(n_repeated / np.maximum(n_words, 1) for n_repeated in repeat_counts),
        n_words / PASSAGE_WORDS,
        np.log1p(np.diff(byte_offsets) / np.maximum(n_words, 1)),
    ]
    return np.column_stack(columns), passage_offsets


def _compute_sqrt_frequencies(
    classes: np.ndarray, offsets: np.ndarray, n_classes: int
) -> np.ndarray:
    """Return the square root of each class's frequency per passage, to upweight rare classes."""
    sizes = np.diff(offsets)
    bin_indices = np.repeat(np.arange(len(sizes)) * n_classes, sizes) + classes
    counts = np.bincount(bin_indices, minlength=len(sizes) * n_classes).reshape(
        -1, n_classes
    )
    return np.sqrt(counts / np.maximum(sizes, 1)[:, None])
