"""Tests for multi-index nearest neighbour search: cell traversal, exact scoring and recall."""

import math

import numpy as np
import pyarrow as pa
import pytest

from blotter.llm import queries
from blotter.llm.multi_index import Codebooks
from blotter.llm.neighbours import (
    IndexSettings,
    build_index,
    nearest_neighbours,
    search,
)
from blotter.settings import configured
from tests.llm.corpus import read_rows
from tests.support import to_multiset


def create_vectors_df(spark, rows):
    columns = {
        "vec_id": pa.array([row[0] for row in rows], pa.int64()),
        "embedding": pa.array([row[1] for row in rows], pa.list_(pa.float64())),
    }
    extra_columns = dict.fromkeys(
        ["score", "rank", "cell", "query_id", "block"], columns["vec_id"]
    )
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(2)


def brute_force_neighbours(rows, k):
    for query_id, query in (row for row in rows if row[0] % 20 == 0):
        candidates = [
            (-np.cumsum(np.multiply(query, v))[-1], i) for i, v in rows if i != query_id
        ]
        for rank, (distance, vec_id) in enumerate(sorted(candidates)[:k], 1):
            yield query_id, rank, vec_id, float(-distance)


def test_cells_are_traversed_in_order_of_summed_distance():
    rng = np.random.default_rng(0)
    codebooks = Codebooks.fit(rng.normal(size=(300, 7)), 9)
    query = rng.normal(size=7)
    dot_products = [
        np.concatenate([a, b]) @ query
        for a in codebooks.first
        for b in codebooks.second
    ]
    assert list(codebooks.traverse(query)) == np.argsort(dot_products)[::-1].tolist()


def test_full_budget_search_is_exact_on_skewed_data(spark):
    points = np.random.default_rng(1).normal(size=(600, 9))
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors_df = create_vectors_df(spark, rows)
    index = build_index(
        vectors_df, IndexSettings(cell_rows=8, block_rows=64, lane_queries=8)
    )
    assert index.entries.count() == 600 and index.cells.blocks.max() > 1
    actual_df = search(index, vectors_df.filter("vec_id % 20 = 0"), k=5, budget=600)
    assert sorted(map(tuple, actual_df.collect())) == list(
        brute_force_neighbours(rows, 5)
    )


def test_small_index_has_one_block_per_shuffle_partition_with_same_results(spark):
    points = np.random.default_rng(3).normal(size=(2400, 6))
    vectors_df = create_vectors_df(spark, list(enumerate(points.tolist())))
    block_counts, results = [], []
    for num_partitions in ("1", "8"):
        with configured(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            index = build_index(vectors_df)
        block_counts.append(len(set(index.cells.first_block)))
        results.append(
            to_multiset(
                search(index, vectors_df.filter("vec_id % 200 = 0"), k=5, budget=300)
            )
        )
    assert block_counts == [1, 8]
    assert results[0] == results[1]


def test_small_budget_gives_high_recall_on_clustered_vectors(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(30, 16))[rng.integers(30, size=1500)]
    points += rng.normal(0, 0.1, points.shape)
    rows = list(
        enumerate((points / np.linalg.norm(points, axis=1, keepdims=True)).tolist())
    )
    vectors_df = create_vectors_df(spark, rows)
    index = build_index(vectors_df, IndexSettings(cell_rows=2))
    actual_df = search(index, vectors_df.filter("vec_id % 20 = 0"), k=10, budget=120)
    expected = to_multiset((row[0], row[2]) for row in brute_force_neighbours(rows, 10))
    assert len(
        to_multiset(actual_df.select("query_id", "vec_id")) & expected
    ) >= 0.95 * len(expected)


def test_recall_on_stored_vectors_is_high_and_matches_reported_value(
    spark, larger_data_dir
):
    embeddings = read_rows(larger_data_dir, "embeddings")
    rows = [(row["vec_id"], np.array(row["embedding"])) for row in embeddings]
    expected = {
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_neighbours(rows, 20)
    }
    actual = queries.nearest_vectors(spark, larger_data_dir).collect()
    recall = len(
        expected & {(row.query_id, row.vec_id, row.score) for row in actual}
    ) / len(expected)
    assert len(actual) == len(expected)
    assert recall >= 0.93 and recall == pytest.approx(actual[0].recall)


def test_handles_edge_case_ids_and_vectors(spark):
    valid_rows = [
        (0, [1, 2, 0]),
        (0, [1, 2, 0]),
        (-20, [-1]),
        (3, [2, 0, 5]),
        (2, [0, 1, 0]),
    ]
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, math.nan], [-math.inf, 1]]
    vectors_df = create_vectors_df(
        spark, [*valid_rows, (None, [9, 9]), *zip(range(20, 200, 20), invalid_vectors)]
    )
    actual_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), k=20
    ).drop("recall")
    assert sorted(map(tuple, actual_df.collect())) == [
        (-20, 1, 2, 0.0),
        (-20, 2, 0, -1.0),
        (-20, 3, 0, -1.0),
        (-20, 4, 3, -2.0),
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, -20, -1.0),
    ]


def test_query_can_have_more_dimensions_than_indexed_vectors(spark):
    vectors_df = create_vectors_df(spark, [(1, [1, 0]), (2, [0, 1])])
    queries_df = create_vectors_df(spark, [(7, [1, 2, 9]), (8, [3]), (9, [0, 0, 5])])
    actual_df = nearest_neighbours(vectors_df, queries_df, k=1).drop("recall")
    assert sorted(map(tuple, actual_df.collect())) == [
        (7, 1, 2, 2.0),
        (8, 1, 1, 3.0),
        (9, 1, 1, 0.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert nearest_neighbours(
        create_vectors_df(spark, rows), create_vectors_df(spark, rows), k=3
    ).isEmpty()


def test_empty_index_returns_no_rows(spark):
    assert nearest_neighbours(
        create_vectors_df(spark, []), create_vectors_df(spark, [(1, [1, 2, 3])]), k=3
    ).isEmpty()
