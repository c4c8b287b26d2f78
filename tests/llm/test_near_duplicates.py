"""Tests for near-duplicate clustering against a brute-force pairwise reference."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from blotter.llm import queries
from blotter.llm.components import connected_components
from blotter.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    find_near_duplicate_classes,
)
from blotter.llm.shingle_weights import CountingLayout, TfIdf, map_weighted_texts
from blotter.llm.shingles import mix64
from blotter.llm.weighted_sampling import WeightedMinHashSampler
from blotter.workspace import scratch_space
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    generate_text,
    read_rows,
)
from tests.support import to_multiset


def brute_force_clusters(rows):
    """Yield (doc_id, cluster ID, cluster size) per row, using exact weighted Jaccard similarity."""
    shingle_counts = {}
    inverted_index = defaultdict(list)
    for text in {row[1] or "" for row in rows}:
        words = text.lower().encode().split()
        num_shingles = max(len(words) - 4, bool(words))
        shingle_counts[text] = Counter(
            tuple(words[i : i + 5]) for i in range(num_shingles)
        )
        for shingle in shingle_counts[text]:
            inverted_index[shingle].append(text)
    smoothing = 1 + 0.01 * len(shingle_counts)

    def tf_idf(text, shingle):
        idf = 1 + math.log(
            (len(shingle_counts) + smoothing)
            / (len(inverted_index[shingle]) + smoothing)
        )
        return (1 + math.log(shingle_counts[text][shingle])) * idf

    overlaps = Counter()
    clusters = {text: {text} for text in shingle_counts}
    for shingle, texts in inverted_index.items():
        for a, b in combinations(texts, 2):
            overlaps[a, b] += min(tf_idf(a, shingle), tf_idf(b, shingle))
    totals = {
        text: sum(tf_idf(text, shingle) for shingle in shingle_counts[text])
        for text in shingle_counts
    }
    for (a, b), overlap in overlaps.items():
        if overlap / (totals[a] + totals[b] - overlap) >= 0.8:
            clusters.update(
                dict.fromkeys(clusters[a] | clusters[b], clusters[a] | clusters[b])
            )
    ids_by_cluster = defaultdict(list)
    for row in rows:
        ids_by_cluster[min(clusters[row[1] or ""])].append(row[0])
    for ids in ids_by_cluster.values():
        cluster_id = min((doc_id for doc_id in ids if doc_id is not None), default=None)
        yield from ((doc_id, cluster_id, len(ids)) for doc_id in ids)


def generate_near_duplicates():
    """Generate incrementally edited texts, with many pairs on each side of the similarity threshold."""
    rng, texts = random.Random(0), []
    for seed in range(4):
        variants = [generate_text(seed, 150)]
        for _ in range(25):
            parent = rng.choice(variants)
            positions = rng.sample(range(150), rng.randint(1, 4))
            variants.append(replace_words(parent, *positions))
        texts += variants
    return list(
        enumerate(
            texts
            + [
                f"{generate_text('footer', 60)} {generate_text(n, 30)}"
                for n in range(10, 30)
            ]
        )
    )


def test_minhash_collision_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(0)
    elements = mix64(np.arange(600, dtype=np.uint64))
    a, b = rng.gamma(1, 3, size=(2, 600))
    sampler = WeightedMinHashSampler(4000)
    collision_rate = np.mean(
        sampler.sample(elements, a) == sampler.sample(elements[100:], b[100:])
    )
    b[:100] = 0
    assert collision_rate == pytest.approx(
        np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.025
    )


def test_document_frequencies_are_exact_with_multilevel_fan_out(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    texts = {text for _, text in generate_near_duplicates()}
    doc_frequencies = Counter(word for text in texts for word in set(text.split()))
    actual_df = map_weighted_texts(
        documents(spark, generate_near_duplicates()),
        TfIdf(shingle_words=1),
        CountingLayout(range_bytes=5000, fan_out=3),
        lambda block: pa.table({"frequency": block.frequencies.astype(int)}),
        "frequency bigint",
    )
    assert to_multiset(actual_df) == to_multiset(
        (count,) for count in doc_frequencies.values() for _ in range(count)
    )


def test_connected_components_handles_chain_star_and_self_loops(spark):
    chain = random.Random(0).sample(range(30), 30)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(50, 70)),
        (7, 7),
        (80, 80),
    ]
    with scratch_space(spark):
        actual = to_multiset(
            connected_components(
                spark.createDataFrame(edges, "a int, b int").coalesce(1)
            )
        )
    assert actual == to_multiset(
        [(n, 0) for n in range(1, 30)] + [(n, 50) for n in (*range(51, 70), 99)]
    )


def test_clusters_match_brute_force_with_small_tiles(spark):
    config = NearDuplicateConfig(tile_shingles=500)
    actual_df = find_near_duplicate_classes(
        documents(spark, generate_near_duplicates()), config
    )
    expected = list(brute_force_clusters(generate_near_duplicates()))
    assert 24 < len({row[1] for row in expected}) < 100
    assert to_multiset(actual_df) == to_multiset(expected)


def test_stored_documents_match_brute_force(spark, data_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    expected = [
        (doc_id, cluster_id) for doc_id, cluster_id, _ in brute_force_clusters(rows)
    ]
    assert to_multiset(queries.near_duplicates(spark, data_dir)) == to_multiset(
        expected
    )


def test_edge_cases_match_brute_force_with_salted_joins(spark, salted):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "ONE"),
        (21, replace_words(generate_text("very long", 30_000), 29_000)),
        (None, "one"),
    ]
    rows += [(100 + n, generate_text("hot")) for n in range(40)]
    assert to_multiset(
        find_near_duplicate_classes(documents(spark, rows))
    ) == to_multiset(brute_force_clusters(rows))


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    expected = [
        (1, replace_words(generate_text(1), 0)),
        (3, generate_text(2), "de"),
        (None, generate_text(3)),
        (5, None),
    ]
    expected += [(7, generate_text(4))]
    duplicates = [
        (2, generate_text(1)),
        (None, generate_text(1)),
        (3, generate_text(2), "en"),
        (None, generate_text(3)),
        (6, ""),
    ]
    actual_df = drop_near_duplicates(documents(spark, duplicates + expected))
    assert to_multiset(actual_df) == to_multiset(documents(spark, expected))


def test_empty_input_returns_no_rows_and_preserves_session_config(spark):
    original_conf = spark.conf.getAll
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
    assert spark.conf.getAll == original_conf
