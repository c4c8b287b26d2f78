"""Tests for in-place updates to stored tables."""

import pyarrow.parquet as pq
import pytest

from blotter import settings, workspace
from blotter.operators.merge import merge
from blotter.operators.staging import stage
from blotter.plans.merging import write_staged
from blotter.plans.runs import Run
from blotter.plans.updates import apply_late_outcomes, apply_reissues
from blotter.sources.partitioned import PartitionedTable, IncompleteTableError
from blotter.sources.revisions import RevisedTable
from blotter.sources.stores import OutputLayout, merged_table, read_staged
from tests.support import (
    to_multiset,
    list_data_files,
    day_timestamp,
    create_raw_df,
    incident,
    outcome,
    measure_shuffle,
)

JANUARY, NEIGHBOUR, MARCH, MAY = (
    f"feed/{name}.csv" for name in ("2021-01/a", "2021-01/b", "2021-03/a", "2021-05/a")
)


def make_reissued_incidents(source_file, crime_ids, reissue_day=0):
    return [
        incident(i, source_file=source_file, reissued_at=day_timestamp(reissue_day))
        for i in crime_ids
    ]


@pytest.fixture
def reissue(spark, tmp_path, output):
    """Stage three files and return a function that applies reissues and returns the staged IDs."""
    rows = (
        make_reissued_incidents(JANUARY, "ab")
        + make_reissued_incidents(NEIGHBOUR, "cd")
        + make_reissued_incidents(MARCH, "ef")
    )
    write_staged(create_raw_df(spark, tmp_path, "incidents", rows), output, "incident")

    def apply(reissued_rows):
        apply_reissues(
            create_raw_df(spark, tmp_path, "reissued", reissued_rows), output
        )
        return "".join(sorted(pq.read_table(output)["crime_id"].to_pylist()))

    return apply


def test_reissue_replaces_source_file_without_rewriting_other_months(reissue, output):
    march_files = {name for name in list_data_files(output) if "2021-03" in name}
    reissued_rows = (
        make_reissued_incidents(JANUARY, "xx", 2)
        + make_reissued_incidents(JANUARY, "op", 1)
        + make_reissued_incidents(MAY, "yz")
    )
    assert reissue(reissued_rows) == "cdefxxyz"
    assert march_files and march_files < list_data_files(output)


def test_stale_and_duplicate_reissues_write_nothing(reissue, output):
    reissue(make_reissued_incidents(JANUARY, "xy", 2))
    files_before = list_data_files(output)
    assert (
        reissue(make_reissued_incidents(JANUARY, "op", 1))
        == reissue(make_reissued_incidents(JANUARY, "xy", 2))
        == "cdefxy"
    )
    assert list_data_files(output) == files_before


def test_reissue_below_min_rows_empties_partition_until_newer_version(reissue):
    assert reissue(make_reissued_incidents(MARCH, "x", 2)) == "abcd"
    assert reissue(make_reissued_incidents(MARCH, "op", 1)) == "abcd"
    assert reissue(make_reissued_incidents(MARCH, "yz", 3)) == "abcdyz"


def test_apply_late_outcomes_matches_full_rebuild_and_is_idempotent(
    spark, tmp_path, output
):
    def make_outcomes_df(*files):
        return create_raw_df(
            spark, tmp_path, "outcomes", [row for file in files for row in file]
        )

    def make_file_rows(month, *pairs):
        return [
            outcome(*pair, source_file=f"feed/{month}/outcomes.csv") for pair in pairs
        ]

    rows = [incident("a"), incident("a", crime_month="2021-02"), incident("b")]
    incidents_df = create_raw_df(
        spark, tmp_path, "incidents", [*rows, incident("c", reported_by="South")]
    )
    initial_rows = make_file_rows("2021-02", ("b", "Charged"), ("z", "Fined"))
    late_rows = make_file_rows("2021-03", ("a", "Fined"), ("b", None)) + make_file_rows(
        "2021-04", ("c", "Alone")
    )
    latest_rows = make_file_rows("2021-05", ("a", "Cleared"), ("b", "Charged"))
    Run(spark, output).from_tables(
        incidents_df, make_outcomes_df(initial_rows), until="merge"
    )
    table = merged_table(spark, OutputLayout(output).merged)
    initial_files = list_data_files(table.path)

    changes_df = apply_late_outcomes(make_outcomes_df(late_rows), output)
    assert to_multiset(
        changes_df.select("crimeId", "lastOutcome", "copies_before", "copies_after")
    ) == to_multiset([("a", "Open", 2, 0), ("a", "Fined", 0, 2), ("b", "Open", 0, 1)])
    revisions_path = f"{table.path}/_revisions/rows"
    assert to_multiset(
        spark.read.parquet(revisions_path).select("crimeId")
    ) == to_multiset("aabb")
    apply_late_outcomes(make_outcomes_df(latest_rows), output)
    revision_files = list_data_files(f"{table.path}/_revisions")
    assert apply_late_outcomes(make_outcomes_df(late_rows), output).collect() == []
    assert list_data_files(f"{table.path}/_revisions") == revision_files
    assert to_multiset(table.read()) == to_multiset(
        merge(
            stage(incidents_df),
            stage(make_outcomes_df(initial_rows, late_rows, latest_rows)),
        )
    )
    assert (
        read_staged(spark, OutputLayout(output).staged("outcome"), "outcome").count()
        == 6
    )
    assert list_data_files(table.path) == initial_files

    rows_before_compaction = to_multiset(table.read())
    table.compact()
    assert (
        to_multiset(spark.read.parquet(table.path).select(table.read().columns))
        == rows_before_compaction
    )
    assert {
        name.split("/")[0] for name in initial_files & list_data_files(table.path)
    } == {"districtName=South"}
    assert not any("_revisions" in file for file in table.read().inputFiles())


def test_apply_late_outcomes_does_not_shuffle_unaffected_crimes(
    spark, tmp_path, configure
):
    ids = [str(number) for number in range(20_000)]
    output = str(tmp_path / "output")
    incidents_df = create_raw_df(spark, tmp_path, "incidents", [*map(incident, ids)])
    outcomes_df = create_raw_df(spark, tmp_path, "outcomes", [*map(outcome, ids)])
    Run(spark, output).from_tables(incidents_df, outcomes_df, until="merge")
    late_rows = [
        outcome(i, "Fined", source_file="feed/2021-09/outcomes.csv") for i in ids[::100]
    ]
    late_df = create_raw_df(spark, tmp_path, "outcomes", late_rows)
    configure(
        {
            settings.BROADCAST_ROWS.key: "100",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert (
        measure_shuffle(spark, lambda: apply_late_outcomes(late_df, output)).rows
        < len(ids) / 2
    )
    merged_df = merged_table(spark, OutputLayout(output).merged).read()
    assert to_multiset(merged_df) == to_multiset(
        merge(incidents_df, outcomes_df.union(late_df))
    )


def test_upsert_interrupted_during_partition_swap_is_recoverable(
    spark, output, monkeypatch
):
    def make_df(*rows):
        return spark.createDataFrame(rows, table.schema)

    def truncate_partition_then_fail(*_):
        make_df().drop("part").write.mode("overwrite").parquet(f"{output}/part=p")
        raise OSError(
            "stopped between removing a partition and moving its successor in"
        )

    table = PartitionedTable(
        spark, output, "key string, value int, part string", "part"
    )
    table.overwrite(make_df(("a", 1, "p"), ("b", 1, "p"), ("c", 1, "q")))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(PartitionedTable, "_write", truncate_partition_then_fail)
        table.upsert(make_df(("a", 2, "p")), make_df(("a", 2, "p")).drop("value"))
    with pytest.raises(IncompleteTableError):
        table.read()
    table.recover()
    assert to_multiset(table.read()) == to_multiset(
        [("a", 2, "p"), ("b", 1, "p"), ("c", 1, "q")]
    )


def test_upsert_does_not_read_unaffected_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "key string, part string", "part")
    table.overwrite(spark.createDataFrame([("a", ""), ("b", "other")], table.schema))
    # Corrupt one partition so that the test fails if it is read.
    for file in (tmp_path / "part=other").glob("*.parquet"):
        file.write_bytes(b"spoilt")
    updates_df = spark.createDataFrame([("c", "")], table.schema)
    table.upsert(updates_df, updates_df)
    assert to_multiset(table.read_partitions([""])) == to_multiset(
        [("a", ""), ("c", "")]
    )


def test_interrupted_append_is_applied_exactly_once_on_retry(
    spark, output, monkeypatch
):
    def fail_move(*_):
        raise OSError("stopped while moving the files in")

    table = PartitionedTable(
        spark, output, "key string, part string", "part", starts_empty=True
    )
    df = spark.sql("VALUES ('a', 'p 5%/'), ('b', '') AS rows(key, part)")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(workspace, "move_data_files", fail_move)
        table.append(df, "first")
    with pytest.raises(IncompleteTableError):
        table.read()
    for idempotency_token in ("first", "first", "second"):
        table.append(df, idempotency_token)
    assert to_multiset(table.read()) == to_multiset(df.union(df))


def test_read_returns_latest_committed_revision_across_compaction(spark, output):
    def make_df(values_sql):
        return spark.sql(
            f"SELECT *, 'p' AS part FROM VALUES {values_sql} AS rows(key, value)"
        )

    table = RevisedTable(
        spark, output, "key string, value int, part string", "part", keys=("key",)
    )
    table.overwrite(make_df("('a', 1), ('a', 1), ('b', 1)"))
    table.revise(make_df("('a', 2), ('c', 2)"))
    table.compact()
    table.revise(make_df("('c', 3)"))
    table.revise(make_df("('c', 4), ('c', 4)"))
    with pytest.raises(Exception, match="disk full"):
        table.revise(
            make_df("('b', 5)")
            .repartition(1)
            .filter("raise_error('disk full') IS NULL")
        )
    expected_df = make_df("('a', 2), ('b', 1), ('c', 4), ('c', 4)")
    assert (
        to_multiset(table.read())
        == to_multiset(table.read_partitions(["p"]))
        == to_multiset(expected_df)
    )
