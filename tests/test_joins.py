"""Tests that skew-safe joins match a plain join and spread hot keys across partitions."""

import pytest
from pyspark.sql.functions import col, spark_partition_id

from blotter import settings
from blotter.operators.joins import (
    BloomKeyFilter,
    detect_hot_keys,
    build_salt_table,
    lookup_join,
    salted_join,
    with_salt_bucket_count,
)
from blotter.operators.merge import build_distinct_cases
from blotter.workspace import write_and_reload
from tests.support import to_multiset, get_final_plan, create_raw_df, incident, outcome


@pytest.fixture(scope="module")
def rows(spark, tmp_path_factory):
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 != 0 THEN id END AS key"
    skewed_df = spark.range(900, numPartitions=4).selectExpr(
        key_expr, "id % 2 AS parity"
    )
    return write_and_reload(skewed_df, str(tmp_path_factory.mktemp("rows")))


@pytest.fixture(scope="module")
def partners(spark):
    return spark.range(400).selectExpr("nullif(id % 200, 7) AS key", "id AS partner")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(rows, partners, strategy, how):
    assert to_multiset(lookup_join(rows, partners, ["key"], how)) == to_multiset(
        rows.join(partners, "key", how)
    )


@pytest.mark.parametrize("kept", ["true", "false"])
def test_bloom_filter_matches_semi_join_even_if_saturated_or_empty(
    rows, partners, strategy, kept
):
    keys_df = partners.select("key").distinct().filter(kept)
    assert to_multiset(BloomKeyFilter(keys_df).matching(rows)) == to_multiset(
        rows.join(keys_df, "key", "left_semi")
    )


def test_salted_join_is_correct_with_misidentified_hot_keys(rows, partners):
    rare_keys_df = rows.filter("key BETWEEN 1 AND 20").selectExpr(
        "xxhash64(key) key_hash", "key count"
    )
    salt_table = build_salt_table(rare_keys_df.withColumn("count", col("count") * 50))
    joined_df = salted_join(rows, partners, ["key"], "left", salt_table)
    assert to_multiset(joined_df) == to_multiset(rows.join(partners, "key", "left"))


def test_only_hot_keys_are_salted(rows, salted):
    salted_df = with_salt_bucket_count(
        rows, ["key"], detect_hot_keys(rows, ["key"])
    ).filter("_lanes > 1")
    assert {row.key for row in salted_df.collect()} == {None, 0}


def test_number_of_salted_keys_is_not_capped(spark, salted):
    df = spark.range(1001 * 30).selectExpr("id % 1001 AS key")
    assert (
        with_salt_bucket_count(df, ["key"], detect_hot_keys(df, ["key"]))
        .filter("_lanes = 1")
        .isEmpty()
    )


def test_detects_hot_key_in_highly_compressed_file(spark, tmp_path):
    df = write_and_reload(
        spark.range(400_000).selectExpr("'same' AS key"), str(tmp_path)
    )
    assert detect_hot_keys(df, ["key"]).count() == 1


def test_lookup_join_does_not_require_shared_storage(
    rows, partners, strategy, monkeypatch
):
    monkeypatch.delattr("blotter.workspace.shared_root")
    assert lookup_join(rows, partners, ["key"]).count() > 0


def test_lookup_over_byte_limit_is_not_broadcast(spark, rows, configure):
    configure(
        {
            settings.BROADCAST_BYTES.key: "5000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    wide_df = spark.range(1, 3).selectExpr("id AS key", "repeat('x', 3000) AS filler")
    assert "BroadcastHashJoin" not in get_final_plan(
        lookup_join(rows, wide_df, ["key"])
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [("400", True), ("399", False)])
def test_lookup_is_broadcast_only_within_row_limit(
    rows, partners, configure, limit, is_broadcast
):
    configure(
        {
            settings.BROADCAST_ROWS.key: limit,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert (
        "BroadcastHashJoin" in get_final_plan(lookup_join(rows, partners, ["key"]))
    ) == is_broadcast


def test_merge_spreads_skewed_crime_id_across_partitions(
    spark, tmp_path, salted, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    incidents = [incident("reused", longitude=i / 1000) for i in range(3000)]
    outcomes = [
        outcome("reused", label) for label in ("Fined", "Charged") for _ in range(500)
    ]
    cases_df = build_distinct_cases(
        create_raw_df(spark, tmp_path, "incidents", incidents),
        create_raw_df(spark, tmp_path, "outcomes", outcomes),
    )
    partition_sizes = [
        row["count"] for row in cases_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6000
    assert max(partition_sizes) < 2000
