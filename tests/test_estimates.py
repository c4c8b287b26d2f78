"""Tests that approximate query results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from blotter.operators import sketches
from blotter.queries import estimates, estimates_sql
from tests import awkward
from tests.support import run_sql, write_tables


@pytest.fixture(scope="module", params=["delivered", "awkward"])
def tables_dir(request, larger_data_dir, tmp_path_factory):
    if request.param == "delivered":
        return larger_data_dir
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


def exact(data_dir, sql):
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def test_approx_distinct_crimes(spark, tables_dir):
    sql = estimates_sql.EXACT_DISTINCT_CRIMES
    result_df = estimates.approx_distinct_crimes(spark, tables_dir)
    actual = {row[:2]: row[2] for row in result_df.collect()}
    expected = {row[:2]: row[2] for row in exact(tables_dir, sql)}
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_merged_sketches_do_not_double_count_ids(spark):
    def build_sketch(first_id, month):
        df = spark.range(first_id, first_id + 200_000).selectExpr(
            "string(id) AS crime_id",
            "'North' AS reported_by",
            f"'{month}' AS crime_month",
        )
        return sketches.build_monthly_id_sketches(df)

    sketches_df = (
        build_sketch(0, "2021-12")
        .union(build_sketch(0, "2021-12"))
        .union(build_sketch(100_000, "2022-01"))
    )
    yearly_df = sketches.estimate_distinct_crimes_by_year(sketches_df).filter(
        "reported_by IS NULL"
    )
    expected = {2021: 200_000, 2022: 200_000, None: 300_000}
    assert dict(yearly_df.drop("reported_by").collect()) == pytest.approx(
        expected, rel=0.05
    )


def assert_frequency_estimates(actual, exact_counts):
    total_rows = sum(exact_counts.values())
    assert {
        key for key, count in exact_counts.items() if count >= 0.0002 * total_rows
    } <= set(actual)
    for key, estimate in actual.items():
        assert exact_counts[key] >= 0.0001 * total_rows
        assert abs(estimate - exact_counts[key]) <= 0.0001 * total_rows


def test_approx_frequent_crime_ids(spark, tables_dir):
    sql = estimates_sql.ROWS_PER_CRIME_ID
    actual = dict(estimates.approx_frequent_crime_ids(spark, tables_dir).collect())
    assert_frequency_estimates(actual, dict(exact(tables_dir, sql)))


@pytest.mark.parametrize("partitions", [2, 16])
def test_finds_frequent_ids_near_threshold_in_high_cardinality_input(
    spark, configure, partitions
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    crime_id_expr = (
        "if(id % 10 = 0, 'often ' || int(sqrt(id / 10)), string(id)) AS crime_id"
    )
    df = spark.range(1_000_000, numPartitions=partitions).selectExpr(crime_id_expr)
    counts = df.groupBy("crime_id").count().toArrow().to_pydict()
    actual = dict(sketches.find_frequent_ids(df).collect())
    assert_frequency_estimates(actual, dict(zip(counts["crime_id"], counts["count"])))


def test_approx_outcome_match_rate(spark, tables_dir):
    sql = estimates_sql.EXACT_MATCH_RATES
    actual = estimates.approx_outcome_match_rate(spark, tables_dir).collect()
    for row, (district, crime_count, rate) in zip(
        sorted(actual), exact(tables_dir, sql), strict=True
    ):
        assert row.reported_by == district
        assert row.crimes == pytest.approx(crime_count, rel=0.05, abs=2)
        assert row.match_rate == pytest.approx(rate, abs=0.05)


def test_match_rate_is_exact_for_small_district_in_skewed_input(spark):
    ids_df = spark.range(500_003).selectExpr("id", "string(id) AS crime_id")
    incidents_df = ids_df.selectExpr(
        "crime_id", "if(id < 3, 'tiny', 'huge') AS reported_by"
    )
    large_district, small_district = sorted(
        sketches.match_rates(incidents_df, ids_df.filter("id % 4 = 0")).collect()
    )
    assert tuple(small_district) == ("tiny", 3, 1 / 3)
    assert large_district.crimes == pytest.approx(500_000, rel=0.05)
    assert large_district.match_rate == pytest.approx(0.25, abs=0.02)


def test_approx_district_extent(spark, tables_dir):
    sql = estimates_sql.SORTED_COORDINATES
    actual = estimates.approx_district_extent(spark, tables_dir).collect()
    for row, (district, *axes) in zip(
        sorted(actual), exact(tables_dir, sql), strict=True
    ):
        assert row[:2] == (district, len(axes[0]))
        for values, quantiles in zip(axes, (row[2:5], row[5:8])):
            for probability, value in zip((0.01, 0.5, 0.99), quantiles):
                ranks = range(
                    bisect_left(values, value) + 1, bisect_right(values, value) + 1
                )
                rank_error = min(abs(rank - probability * row.points) for rank in ranks)
                assert rank_error <= 0.002 * row.points + 1
