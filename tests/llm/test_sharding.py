"""Tests for consistent-hash sharding: balance, ring placement and stability when resharding."""

from bisect import bisect_left
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import create_map, lit, shiftrightunsigned, xxhash64

from blotter.llm import queries
from blotter.llm.sharding import HashRing, assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, documents, write_documents
from tests.support import to_multiset


def assert_balanced_and_contiguous(assignments, num_shards):
    slots_by_shard = defaultdict(list)
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(assignments) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.fixture(scope="module")
def keys(spark):
    return spark.range(5000).toDF("doc_id")


@pytest.mark.parametrize("slack", [0.0, 0.1])
def test_overflow_rows_skip_only_full_shards(keys, slack):
    ring = HashRing(shards=7, virtual_nodes=4, slack=slack)
    position = shiftrightunsigned(xxhash64("row.doc_id"), 1).alias("position")
    assignments = assign_shards(keys, ring).select(position, "shard").collect()
    nodes = ring.nodes()
    capacity = ring.capacities(5000)
    load = Counter(r.shard for r in assignments)
    assert all(load[shard] <= capacity[shard] for shard in load)
    overflow_count = 0
    for row in assignments:
        node_index = start_index = bisect_left(nodes, (row.position, 0))
        while (shard := nodes[node_index % len(nodes)][1]) != row.shard:
            assert load[shard] == capacity[shard]
            node_index += 1
        overflow_count += node_index != start_index
    assert 0 < overflow_count < 2000


def test_adding_shard_reassigns_few_rows(keys):
    before, after = (
        assign_shards(keys, HashRing(num_shards)).collect() for num_shards in (16, 17)
    )
    assert_balanced_and_contiguous(before, 16)
    assert_balanced_and_contiguous(after, 17)
    reassigned = {(row.row, row.shard) for row in after} - {
        (row.row, row.shard) for row in before
    }
    assert len(reassigned) < 2.2 * 5000 / 17


def test_hot_key_assignment_is_independent_of_lane_rows_and_partitioning(spark):
    skewed_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "id % 100 AS kind"
    )
    assignments = assign_shards(skewed_df, HashRing(5)).collect()
    assert_balanced_and_contiguous(assignments, 5)
    repartitioned_assignments = assign_shards(
        skewed_df.repartition(3), HashRing(5), lane_rows=50
    ).collect()
    assert Counter(repartitioned_assignments) == Counter(assignments)


def test_assigns_slots_to_all_edge_case_rows(spark, tmp_path):
    assignments = queries.ring_shards(
        spark, write_documents(tmp_path, EDGE_CASE_ROWS)
    ).collect()
    assert_balanced_and_contiguous(assignments, 16)
    expected_sizes = [
        (doc_id, len((text or "").encode()) + 1) for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert to_multiset(row[:2] for row in assignments) == to_multiset(expected_sizes)
    assert {row.text_crc32 for row in assignments if row.doc_id in (1, 2, 4)} == {
        0,
        2053932785,
    }


def test_written_shards_contain_all_rows(spark, output):
    docs_df = documents(spark, EDGE_CASE_ROWS).withColumn(
        "tags", create_map(lit("a"), "lang")
    )
    write_shards(docs_df, output, HashRing(4))
    written_df = spark.read.parquet(output)
    assert_balanced_and_contiguous(written_df.collect(), 4)
    assert to_multiset(written_df.drop("shard", "slot")) == to_multiset(
        docs_df.drop("shard", "slot")
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), HashRing(16)).isEmpty()
