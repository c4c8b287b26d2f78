"""End-to-end tests for the CLI jobs, using real directories and ZIP files."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from blotter.cli import main
from blotter.plans.updates import apply_late_outcomes, apply_reissues
from blotter.sources.stores import merged_table
from tests.sample_delivery import (
    INCIDENT_HEADER,
    EXPECTED_MERGED_ROWS,
    EXPECTED_REPORTS,
    EXPECTED_ROW_COUNTS,
    TREE,
)
from tests.support import (
    to_multiset,
    list_data_files,
    day_timestamp,
    create_raw_df,
    incident,
    outcome,
    write_tree,
    zipped,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture(scope="module")
def finished_run(spark, tmp_path_factory):
    run_dir = tmp_path_factory.mktemp("run")
    archive_dir = write_tree(run_dir / "in 100%", {"history 1.zip": zipped(TREE)})
    assert (
        main(
            [
                "run",
                str(run_dir / "out"),
                "--archives",
                archive_dir,
                "--min-bytes",
                "100",
            ]
        )
        == 0
    )
    return run_dir / "out"


def read_json_output(capsys):
    return json.loads(capsys.readouterr().out.splitlines()[-1])


def test_run_from_archive_partitions_merged_table_by_district(spark, finished_run):
    assert to_multiset(
        merged_table(spark, f"{finished_run}/merged").read()
    ) == to_multiset(EXPECTED_MERGED_ROWS)
    partitions = {
        name.split("/")[0] for name in list_data_files(finished_run / "merged")
    }
    assert partitions == {
        "districtName=North",
        "districtName=South",
        "districtName=null",
    }


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_is_single_file_sorted_by_percent_descending(finished_run, name):
    (file,) = (finished_run / "reports" / name).glob("*.parquet")
    assert [
        tuple(row.values()) for row in pq.read_table(file).to_pylist()
    ] == EXPECTED_REPORTS[name]


def test_ingest_merge_and_publish_from_directory(spark, tmp_path, output, capsys):
    assert (
        main(["ingest", output, "--folder", write_tree(tmp_path / "in 100%", TREE)])
        == 0
    )
    assert read_json_output(capsys) == {"staged": 5, "too_few_rows": 2, "not_csv": 1}
    assert set(pq.read_table(f"{output}/file_audit")["file_path"].to_pylist()) == set(
        TREE
    )

    staged_paths = [f"{output}/staged_outcomes", f"{output}/staged_incidents"]
    assert main(["merge", *staged_paths, f"{output}/merged"]) == 0
    assert read_json_output(capsys) == EXPECTED_ROW_COUNTS

    assert main(["publish", f"{output}/merged", f"{output}/reports"]) == 0
    assert to_multiset(pq.read_table(f"{output}/reports/districts")) == to_multiset(
        EXPECTED_REPORTS["districts"]
    )


def test_json_document_excludes_fields_from_other_reports(finished_run, output):
    assert main(["documents", f"{finished_run}/reports", output]) == 0
    (file,) = Path(output, "report=districts").glob("*.json")
    assert json.loads(file.read_text("utf-8")) == {
        "success": True,
        "results": [
            {"districtName": "North", "cases": 5, "percent": 62.5},
            {"districtName": "South", "cases": 2, "percent": 25.0},
            {"districtName": "null", "cases": 1, "percent": 12.5},
        ],
    }


def test_single_file_export_includes_district_column(finished_run, output):
    assert main(["export", f"{finished_run}/merged", output, "--single-file"]) == 0
    (file,) = Path(output).glob("*.parquet")
    assert to_multiset(pq.read_table(file)) == to_multiset(
        (row[0], *row[2:], row[1]) for row in EXPECTED_MERGED_ROWS
    )


def test_failed_download_preserves_existing_staged_data(tmp_path, output):
    assert (
        main(["ingest", output, "--folder", write_tree(tmp_path / "good", TREE)]) == 0
    )
    files_before = list_data_files(f"{output}/staged_incidents")
    # Simulate a failed download with a synthetic error page.
    archive_dir = write_tree(
        tmp_path / "bad", {"history.zip": "<html>Try again later</html>"}
    )
    assert main(["run", output, "--archives", archive_dir]) == 1
    assert list_data_files(f"{output}/staged_incidents") == files_before
    assert pq.read_table(f"{output}/file_audit")["status"].to_pylist() == [
        "undersized_archive"
    ]


def test_strict_ingest_fails_on_invalid_month_directory(
    tmp_path, output, caplog, capsys
):
    tree = {**TREE, "2024-01/x.csv": TREE["2021-01/south-street.csv"]}
    input_dir = write_tree(tmp_path / "in", tree)
    assert main(["ingest", output, "--folder", input_dir, "--strict"]) == 1
    assert "2024-01/x.csv: bad_month" in caplog.text
    assert (
        main(["ingest", output, "--folder", input_dir, "--strict", "--calendar-months"])
        == 0
    )
    assert read_json_output(capsys)["staged"] == 6


def test_run_resumes_with_higher_tolerance_after_report_failure(tmp_path, output):
    # Each of the 3,000 crime types rounds to 0.03%, so the total is only 90%.
    records = (f"{i},2021-01,North,1,1,type {i},Open" for i in range(3000))
    input_dir = write_tree(
        tmp_path / "in", {"2021-01/a.csv": "\n".join([INCIDENT_HEADER, *records])}
    )
    command = ["run", output, "--folder", input_dir, "--run-id", "january"]
    assert main(command) == main(command) == 1
    merged_files = list_data_files(f"{output}/merged")
    assert main([*command, "--tolerance", "10"]) == 0
    assert list_data_files(f"{output}/merged") == merged_files
    assert len(pq.read_table(f"{output}/reports/crime_types")) == 3000


def test_watch_stages_each_file_exactly_once(spark, tmp_path, output):
    for month in ("2021-01", "2021-02"):
        landed_files = {
            path: text for path, text in TREE.items() if path.startswith(month)
        }
        assert main(["watch", write_tree(tmp_path / "in", landed_files), output]) == 0
    staged_paths = [f"{output}/staged_outcomes", f"{output}/staged_incidents"]
    assert main(["merge", *staged_paths, f"{output}/merged"]) == 0
    assert to_multiset(merged_table(spark, f"{output}/merged").read()) == to_multiset(
        EXPECTED_MERGED_ROWS
    )


def test_ingest_watch_and_updates_share_output_directory(spark, tmp_path, output):
    january_files = {
        path: text for path, text in TREE.items() if path.startswith("2021-01")
    }
    staged_paths = [f"{output}/staged_outcomes", f"{output}/staged_incidents"]
    merged_path = f"{output}/merged"
    assert (
        main(["ingest", output, "--folder", write_tree(tmp_path / "in", january_files)])
        == 0
    )
    assert main(["watch", write_tree(tmp_path / "in", TREE), output]) == 0

    reissue = {
        "source_file": "2021-02/north-street (100% final).csv",
        "reissued_at": day_timestamp(1),
    }
    apply_reissues(
        create_raw_df(spark, tmp_path, "reissued", 2 * [incident("x", **reissue)]),
        staged_paths[1],
    )
    assert main(["merge", *staged_paths, merged_path]) == 0
    apply_late_outcomes(
        create_raw_df(spark, tmp_path, "outcomes", 2 * [outcome("x", "Late")]), output
    )
    assert main(["compact", merged_path]) == 0
    expected = [
        *EXPECTED_MERGED_ROWS[:3],
        *EXPECTED_MERGED_ROWS[4:7],
        ("x", "North", 52.5, -1.5, "Burglary", "Late"),
    ]
    assert to_multiset(merged_table(spark, merged_path).read()) == to_multiset(expected)


def test_convert_and_audit_report_file_counts(tmp_path, capsys):
    input_dir = write_tree(tmp_path / "in", TREE)
    assert main(["convert", input_dir, str(tmp_path / "typed 100%")]) == 0
    assert read_json_output(capsys) == {"converted": 7, "not_csv": 1}
    assert len(list_data_files(tmp_path / "typed 100%" / "files-1")) == 7
    assert (
        main(
            ["audit", str(tmp_path / "audit"), "--folder", input_dir, "--min-rows", "1"]
        )
        == 0
    )
    assert read_json_output(capsys) == {"staged": 7, "not_csv": 1}


def test_compact_staged_preserves_merge_result(spark, tmp_path, output, capsys):
    initial_files = {
        path: text for path, text in TREE.items() if path != "2021-01/south-street.csv"
    }
    assert (
        main(["ingest", output, "--folder", write_tree(tmp_path / "in", initial_files)])
        == 0
    )
    assert main(["watch", write_tree(tmp_path / "in", TREE), output]) == 0
    assert main(["compact-staged", output]) == 0
    assert read_json_output(capsys) == {"files_before": 5, "files_after": 4}
    staged_paths = [f"{output}/staged_outcomes", f"{output}/staged_incidents"]
    merged_path = f"{output}/merged"
    assert main(["merge", *staged_paths, merged_path]) == 0
    assert to_multiset(merged_table(spark, merged_path).read()) == to_multiset(
        EXPECTED_MERGED_ROWS
    )


def test_mirror_reports_stale_files(tmp_path, capsys):
    mirror_dir = write_tree(tmp_path / "mirror 100%", {"2020-12/old.parquet": ""})
    assert main(["mirror", write_tree(tmp_path / "in", TREE), mirror_dir]) == 0
    lines = list(map(json.loads, capsys.readouterr().out.splitlines()))
    assert lines == [{"converted": 7, "not_csv": 1}, {"stale": "2020-12/old.parquet"}]


def test_query_writes_result_to_output_path(data_dir, output):
    assert main(["query", "top_repeated_crimes", data_dir, "--output", output]) == 0
    assert sorted(pq.read_table(output)["place"].to_pylist()) == list(range(1, 21))
