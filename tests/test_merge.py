"""Tests for staging, joining and sampling, using data that is easy to verify by hand."""

import math
import random
from collections import Counter

import pytest

from blotter.operators.copies import expand_copies, sample_copies
from blotter.operators.merge import joined_rows, merge
from blotter.operators.profiling import count_merge_rows
from blotter.operators.staging import stage
from blotter.queries import profiling, profiling_sql
from blotter.sources.stores import merged_table, staged_table
from tests.support import (
    to_multiset,
    get_final_plan,
    create_raw_df,
    incident,
    outcome,
    run_sql,
    measure_shuffle,
)


@pytest.fixture
def staged(spark, tmp_path):
    def stage_tables(incidents, outcomes):
        tables = {"incidents": incidents, "outcomes": outcomes}
        return [
            stage(create_raw_df(spark, tmp_path, name, rows))
            for name, rows in tables.items()
        ]

    return stage_tables


def test_staging_requires_two_keyed_rows_per_file_counting_duplicates(staged, strategy):
    sparse_rows = [
        incident(crime_id, source_file="sparse.csv") for crime_id in ("b", None)
    ]
    incidents_df, _ = staged([incident("a"), incident("a"), *sparse_rows], [])
    assert to_multiset(incidents_df.select("crime_id")) == to_multiset(["a", "a"])


def test_missing_values_are_filled_with_null_string_and_negative_zero(staged):
    incomplete_row = incident("a", crime_type=None, longitude=None, latitude=math.nan)
    incidents_df, _ = staged([incomplete_row, incomplete_row], [])
    row = incidents_df.first()
    assert (row.crime_type, str(row.longitude), str(row.latitude)) == (
        "null",
        "-0.0",
        "-0.0",
    )


def test_merge_deduplicates_outcomes_and_falls_back_on_null_outcome_type(staged):
    outcomes = [outcome("a", label) for label in ("Fined", "Fined", "Open", None)] + [
        outcome("z")
    ]
    tables = staged([incident("a"), incident("a"), incident("b")], outcomes)
    expected = [("a", "Fined"), ("a", "Open"), ("a", "Open"), ("b", "Open")]
    assert to_multiset(merge(*tables).select("crimeId", "lastOutcome")) == to_multiset(
        expected
    )
    assert joined_rows(*tables).count() == 9


def test_merge_shuffles_each_side_once(staged, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    ids = [str(i) for i in range(2000)]
    merged_df = merge(*staged([*map(incident, ids)], [*map(outcome, ids)]))
    assert measure_shuffle(merged_df.sparkSession, merged_df.collect).rows == 2 * len(
        ids
    )


def test_hex_ids_are_compactly_encoded_for_shuffle(spark, tmp_path, output):
    rng = random.Random(0)
    outcomes = [outcome(rng.randbytes(32).hex()) for _ in range(5000)]
    outcomes_df = create_raw_df(spark, tmp_path, "outcomes", outcomes).selectExpr(
        "*", "'2021-02' source_month"
    )
    table = staged_table(spark, output, "outcome")
    assert measure_shuffle(
        spark, lambda: table.overwrite(outcomes_df)
    ).bytes < 48 * len(outcomes)
    assert to_multiset(table.read().select("crime_id")) == to_multiset(
        outcomes_df.select("crime_id")
    )


def test_arbitrary_ids_round_trip_without_collisions(spark, staged, output, strategy):
    ids = [
        "0a",
        "0A",
        "a",
        "000a",
        "0a ",
        "",
        "61",
        "\n",
        "\x01\n",
        "\x00",
        "é",
        "0g",
        "ab" * 32,
    ]
    incidents = [incident(crime_id) for crime_id in ids + 30 * ["0a"]]
    outcomes = [outcome(crime_id, str(i)) for i, crime_id in enumerate(ids)]
    table = merged_table(spark, output)
    table.overwrite(merge(*staged(incidents, outcomes)))
    expected = [(crime_id, str(i)) for i, crime_id in enumerate(ids)]
    assert to_multiset(table.read().select("crimeId", "lastOutcome")) == to_multiset(
        expected
    )


def test_joined_rows_are_counted_without_being_materialised(staged):
    tables = staged(100_000 * [incident("a")], 100_000 * [outcome("a")])
    assert tuple(count_merge_rows(*tables).first()) == (100_000, 100_000, 10**10, 1)


def test_copies_are_expanded_across_blocks_and_partitions(spark):
    expanded_df = expand_copies(spark.sql("SELECT 'a' AS name, 3000001L AS copies"))
    totals_df = expanded_df.selectExpr(
        "copy", "spark_partition_id() AS task"
    ).selectExpr("count(*)", "sum(copy)", "count(DISTINCT task) > 3")
    assert tuple(totals_df.first()) == (3_000_001, 3_000_001 * 3_000_002 // 2, True)


def test_sample_depends_on_seed_not_partitioning(spark):
    counts_df = spark.range(500).selectExpr("id", "id % 3 + 1 AS copies")
    sample = to_multiset(sample_copies(counts_df, 0.3, seed=1))
    assert sample == to_multiset(sample_copies(counts_df.repartition(7), 0.3, seed=1))
    assert sample != to_multiset(sample_copies(counts_df, 0.3, seed=2))
    assert set(sample.values()) == {1, 2, 3}


@pytest.mark.parametrize(
    ("query", "population", "group"),
    [
        (profiling.sample_joined_rows, profiling_sql.JOINED_ROWS, 2),
        (profiling.sample_staged_incidents, profiling_sql.STAGED_INCIDENTS, 2),
        (profiling.sample_staged_outcomes, profiling_sql.STAGED_OUTCOMES, 1),
    ],
)
def test_samples_contain_about_30_percent_of_each_group(
    spark, data_dir, query, population, group
):
    sample = to_multiset(query(spark, data_dir))
    rows = to_multiset(run_sql(data_dir, population))
    assert sample <= rows
    sample_sizes, group_sizes = (
        Counter(row[group] for row in multiset.elements())
        for multiset in (sample, rows)
    )
    for sample_size, total in [
        (sample.total(), rows.total()),
        *((sample_sizes[g], n) for g, n in group_sizes.items()),
    ]:
        assert abs(sample_size - 0.3 * total) <= 5 * math.sqrt(0.21 * total) + 1


def test_lookup_pushes_down_id_filter_to_both_scans(spark, data_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = (
        profiling.lookup_crime(spark, data_dir, "sought")
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert plan.toString().count("EqualTo(crime_id,sought)") == 2


@pytest.mark.parametrize(
    ("query", "measure"),
    [
        (profiling.outcome_type_counts, "counted"),
        (profiling.last_outcome_category_counts, "counted"),
        (profiling.duplicate_joined_rows, "count"),
    ],
)
def test_counts_are_sorted_descending(spark, data_dir, query, measure):
    counts = [row[measure] for row in query(spark, data_dir).collect()]
    assert counts == sorted(counts, reverse=True)


def test_full_profile_reuses_id_exchange_for_totals_and_top_values(spark, data_dir):
    plan = get_final_plan(profiling.profile_staged_data(spark, data_dir))
    assert any("ReusedExchange [crime_id" in line for line in plan.splitlines())
