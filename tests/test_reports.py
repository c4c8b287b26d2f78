"""Tests for percentage calculation, pre-publish validation and stored reports."""

from pathlib import Path

from pyspark.sql.functions import col, lit

from blotter.functions.shares import percent_of
from blotter.operators.reports import (
    REPORT_KEYS,
    build_all_reports,
    validate_percent_totals,
)
from blotter.plans.merging import read_district
from blotter.plans.publishing import publish
from blotter.queries import reports
from blotter.sources.report_store import read_report, list_published_reports
from blotter.sources.stores import merged_table
from tests.support import (
    to_multiset,
    list_data_files,
    get_final_plan,
    incident,
    outcome,
    write_tables,
)


def merged_rows(spark, num_rows, district="'North'", crime_type="'Theft'"):
    return spark.range(num_rows, numPartitions=4).selectExpr(
        "string(id) AS crimeId",
        f"{district} AS districtName",
        "1D AS latitude",
        "2D AS longitude",
        f"{crime_type} AS crimeType",
        "'Open' AS lastOutcome",
    )


def test_percent_of_rounds_half_up(spark):
    percents_df = spark.range(4001).select("id", percent_of(col("id"), lit(4000)))
    actual = dict(percents_df.collect())
    assert actual[23] == 0.58
    assert actual == {count: (25 * count + 5) // 10 / 100 for count in range(4001)}


def test_validation_accepts_percent_totals_from_99_5_to_100_5(spark):
    rows = [
        (str(last), pct)
        for last in (0.09, 0.1, 1.1, 1.11)
        for pct in (*994 * [0.1], last)
    ]
    validation_df = validate_percent_totals(
        spark.createDataFrame(rows, "report string, percent double")
    )
    actual = dict(validation_df.select("percent_total", "passed").collect())
    assert actual == {99.49: False, 99.5: True, 100.5: True, 100.51: False}


def test_publish_lists_and_skips_reports_that_fail_validation(spark, output):
    # Each of the 3,000 groups rounds to 0.03 percent, so the total is only 90.
    cases_df = merged_rows(spark, 3000, crime_type="string(id)")
    merged_table(spark, f"{output}/merged").overwrite(cases_df)
    result = publish(spark, f"{output}/merged", f"{output}/reports")
    assert result.failed == ["crime_types", "crime_types_by_district"]
    assert result.rows.filter("NOT passed").count() == 6000
    assert list_published_reports(spark, f"{output}/reports") == list(REPORT_KEYS)[2:]
    assert read_report(spark, f"{output}/reports", "districts").collect() == [
        ("North", 3000, 100)
    ]


def test_build_all_reports_uses_single_scan_of_three_columns(spark, output):
    table = merged_table(spark, output)
    table.overwrite(merged_rows(spark, 10))
    plan = get_final_plan(build_all_reports(table.read()))
    assert plan.count("FileScan") == 1
    assert (
        "ReadSchema: struct<crimeType:string,lastOutcome:string,_districtName:string>"
        in plan
    )


def test_report_from_raw_tables_is_sorted_prunes_columns_and_avoids_python_udfs(
    spark, data_dir
):
    report_df = reports.kpi_crime_types_by_district(spark, data_dir)
    percents = [row.percent for row in report_df.collect()]
    assert percents == sorted(percents, reverse=True)
    plan = get_final_plan(report_df)
    assert not any(
        term in plan for term in ("remarks", "Python", "Cartesian", "NestedLoop")
    )


def test_read_district_prunes_other_partitions(spark, tmp_path):
    district_expr = "element_at(array('01', '1', '', 'A & B/C '), int(id % 4) + 1)"
    merged_table(spark, str(tmp_path)).overwrite(
        merged_rows(spark, 8, district=district_expr)
    )
    # Corrupt one partition so that the test fails if it is read.
    for file in (tmp_path / "districtName=1").glob("*.parquet"):
        file.write_bytes(b"spoilt")
    for district in ("01", "", "A & B/C "):
        rows = read_district(spark, str(tmp_path), district).collect()
        assert [row.districtName for row in rows] == [district, district]
    assert read_district(spark, str(tmp_path), "unknown").collect() == []


def test_edge_case_district_names_round_trip(spark, output):
    names = [
        "x" * 300,
        "/" * 72,
        "é" * 200,
        "__HIVE_DEFAULT_PARTITION__",
        "~a",
        "a\0b",
        "..",
        "",
    ]
    cases_df = merged_rows(spark, len(names))
    input_df = cases_df.withColumn(
        "districtName", lit(names)[col("crimeId").cast("int")]
    )
    table = merged_table(spark, output)
    table.overwrite(input_df)
    assert to_multiset(table.read()) == to_multiset(input_df)
    assert all(
        read_district(spark, output, name).first().districtName == name
        for name in names
    )


def test_report_profiles_each_table_once_and_writes_nothing(
    spark, data_dir, monkeypatch
):
    scanned_files = []
    original_to_arrow = type(spark.range(0)).toArrow

    def spy_to_arrow(df):
        scanned_files.extend(Path(file).name for file in df.inputFiles())
        return original_to_arrow(df)

    monkeypatch.setattr(type(spark.range(0)), "toArrow", spy_to_arrow)
    monkeypatch.delattr("blotter.workspace.shared_root")
    assert reports.kpi_outcomes(spark, data_dir).collect()
    assert sorted(scanned_files) == ["raw_incidents.parquet", "raw_outcomes.parquet"]


def test_collected_results_are_not_profiled_again(spark, data_dir, monkeypatch):
    collected_dfs = []
    original_to_arrow = type(spark.range(0)).toArrow

    def spy_to_arrow(df):
        collected_dfs.append(df)
        return original_to_arrow(df)

    monkeypatch.setattr(type(spark.range(0)), "toArrow", spy_to_arrow)
    reports.kpi_outcomes(spark, data_dir)
    assert len(collected_dfs) == 2


def test_report_without_outcome_column_counts_cases_without_explode(spark, tmp_path):
    incidents = [incident("a"), incident("a"), incident("b", crime_type="Theft")]
    outcomes = [outcome("a", label) for label in ("Fined", "Fined", "Open", None)]
    data_dir = write_tables(tmp_path, incidents=incidents, outcomes=outcomes)
    report_df = reports.kpi_crime_types(spark, data_dir)
    assert report_df.collect() == [("Burglary", 3, 75), ("Theft", 1, 25)]
    assert "Generate" not in get_final_plan(report_df)


def test_outcomes_for_non_skewed_keys_are_shuffled_once(spark, data_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_final_plan(reports.kpi_outcomes(spark, data_dir))
    outcome_subplan = plan[plan.index("collect_set(outcome_type") :]
    assert (
        "SortMergeJoin" in plan
        and outcome_subplan.count("Exchange hashpartitioning") == 1
    )


def test_skewed_district_is_written_by_multiple_tasks(spark, output, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"})
    cases_df = merged_rows(spark, 100_000, district="if(id < 9, 'Small', 'Huge')")
    merged_table(spark, output).overwrite(cases_df)
    assert sum("Huge" in name for name in list_data_files(output)) > 1
