"""Tests for CSV ingestion: parsing by header name, validation and staging."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import array, concat, spark_partition_id, transform

from blotter.functions.csv_text import field_values
from blotter.operators.csv_files import audit_files, decode_records
from blotter.operators.csv_records import with_records
from blotter.plans.ingest import audit_delivery, ingest
from blotter.queries import deliveries, jobs, jobs_sql, streams
from blotter.schemas import INCIDENT_COLUMNS, OUTCOME_COLUMNS
from blotter.sources.stores import OutputLayout, read_staged
from tests import plain_ingest
from tests.plain_ingest import MISSING_TOKENS, REQUIRED_HEADERS
from tests.sample_delivery import INCIDENT_HEADER, TREE
from tests.support import (
    archive_rows,
    as_bytes,
    assert_matches_sql,
    to_multiset,
    list_data_files,
    file_rows,
    create_raw_df,
    read_rows,
    write_tables,
    zipped,
)

OUTCOME_HEADER = "Crime ID,Outcome type"
TWO_OUTCOMES = f"{OUTCOME_HEADER}\na,Fined\nb,Fined\n"


def make_csv_with_longitudes(*longitudes, crime_id="a"):
    records = (f"{crime_id},2021-01,North,{value},1,Theft,Open" for value in longitudes)
    return "\n".join([INCIDENT_HEADER, *records])


# The malformed content in these files is synthetic test data.
FILES_AND_STATUSES = {
    "d/2021-01/digits-outcomes.csv": (
        f"{OUTCOME_HEADER}\n007,Fined\n007,Fined",
        "staged",
    ),
    "d/2021-01/marked-outcomes.csv": (
        '\ufeff\r\n"Outcome type",Crime ID,Crime ID\r\n'
        '"a,""b""\r\nc\\", x ,y\r\n\r\n"NA",z,,extra\r\n',
        "staged",
    ),
    "d/2021-01/short-outcomes.csv": (f"{OUTCOME_HEADER}\na\n \n", "staged"),
    "d/2021-01/long-outcomes.csv": (
        TWO_OUTCOMES + 'c,"' + 'é""\n,' * 50_000 + '"',
        "staged",
    ),
    "d/2021-01/worded-outcomes.csv": (
        f"{OUTCOME_HEADER},Latitude\na,,north\nb,,",
        "staged",
    ),
    "d/2021-01/numbers.csv": (
        make_csv_with_longitudes("+1.", "-.5", "1E-2", '"3"', "NaN", ""),
        "staged",
    ),
    "d/2021-01/spaced.csv": (make_csv_with_longitudes("1", " 2"), "bad_number"),
    "d/2021-01/infinite.csv": (make_csv_with_longitudes("1", "Infinity"), "bad_number"),
    "d/2021-01/suffixed.csv": (make_csv_with_longitudes("1", "2d"), "bad_number"),
    "d/2021-01/broken-line.csv": (make_csv_with_longitudes("1", '"2\n"'), "bad_number"),
    "d/2021-01/unkeyed-bad.csv": (
        make_csv_with_longitudes("x", crime_id=""),
        "bad_number",
    ),
    "d/2021-01/header-only.csv": (INCIDENT_HEADER, "too_few_rows"),
    "d/2021-01/tokens-outcomes.csv": (
        "\n".join(
            [OUTCOME_HEADER, "a,x", *(f'"{token}",x' for token in MISSING_TOKENS)]
        ),
        "too_few_rows",
    ),
    "d/2021-01/X-OUTCOMES.csv": (TWO_OUTCOMES, "missing_columns"),
    "d/2021-01/case-outcomes.csv": (
        TWO_OUTCOMES.replace("ID", "Id,Id,Id"),
        "missing_columns",
    ),
    "d/2021-01/empty.csv": ("", "unreadable"),
    "d/2021-01/blank.csv": ("\ufeff\r\n\n", "unreadable"),
    "d/2021-01/cut-outcomes.csv": (TWO_OUTCOMES + 'c,"Fin""', "unreadable"),
    "d/2021-01/latin-outcomes.csv": (
        TWO_OUTCOMES.encode() + b"c,caf\xe9",
        "unreadable",
    ),
    "d/2021-01/half-outcomes.csv": (
        TWO_OUTCOMES.encode() + b"c,\xed\xa0\x80",
        "unreadable",
    ),
    "d/2021-01/outcomes.CSV": (TWO_OUTCOMES, "not_csv"),
    "d/2021-99/outcomes.csv": (TWO_OUTCOMES, "staged"),
    "d/2019-12/outcomes.csv": (TWO_OUTCOMES, "bad_month"),
    "d/2021-02/outcomes.csv": (TWO_OUTCOMES, "not_leaf"),
    "d/2021-02/old/older/notes.txt": ("", "bad_month"),
    "outcomes.csv": (TWO_OUTCOMES, "not_leaf"),
}
EDGE_CASE_TREE = {
    path: as_bytes(content) for path, (content, _) in FILES_AND_STATUSES.items()
}
STATUSES = {path: status for path, (_, status) in FILES_AND_STATUSES.items()}


@pytest.fixture(scope="module", params=["delivered", "odd"])
def tables_dir(request, data_dir, tmp_path_factory):
    if request.param == "delivered":
        return data_dir
    # d/2021-02 is a leaf directory in the second archive but has subdirectories in the first.
    trees = [
        EDGE_CASE_TREE,
        {"d/2021-02/outcomes.csv": TWO_OUTCOMES},
        {"outcomes.csv": TWO_OUTCOMES},
    ]
    archives = archive_rows(*map(zipped, trees), zipped(TREE)[:-9])
    edge_case_dir = tmp_path_factory.mktemp("odd")
    return write_tables(
        edge_case_dir, files=file_rows(EDGE_CASE_TREE), archives=archives
    )


def read_file_tree(data_dir):
    return {row["file_path"]: row["file_bytes"] for row in read_rows(data_dir, "files")}


def staged_from_archives(data_dir, min_bytes=0):
    for archive in read_rows(data_dir, "archives"):
        if len(archive["archive_bytes"]) >= min_bytes:
            tree = plain_ingest.members(archive["archive_bytes"])
            for path, result in plain_ingest.validate_files(tree).items():
                yield from (
                    (archive["archive_id"], path, result, row) for row in result.rows
                )


def test_parser_matches_csv_module_on_random_text(spark, tmp_path):
    rng = random.Random(0)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\r\n",
        "a",
        "é",
        " ",
        "\\",
        "\U0001f6b2",
        "\x85",
    ]
    tree = {
        str(n): "".join(rng.choices(tokens, k=n % 25)).encode() for n in range(4000)
    }
    files_df = with_records(create_raw_df(spark, tmp_path, "files", file_rows(tree)))
    parsed_col = concat(array("header"), transform("records", field_values))
    expected = {path: plain_ingest.parse_csv(content) for path, content in tree.items()}
    assert dict(files_df.select("file_path", parsed_col).collect()) == expected


def test_rejected_files_are_quarantined_with_their_reason(
    spark, tmp_path, output, strategy
):
    audit_df = audit_delivery(
        create_raw_df(spark, tmp_path, "files", file_rows(EDGE_CASE_TREE)), output
    )
    assert dict(audit_df.select("file_path", "status").collect()) == STATUSES
    quarantine_df = spark.read.parquet(OutputLayout(output).quarantine).select(
        "file_path", "reason", "file_bytes"
    )
    expected = (
        (p, status, EDGE_CASE_TREE[p])
        for p, status in STATUSES.items()
        if status != "staged"
    )
    assert to_multiset(quarantine_df) == to_multiset(expected)


def test_large_file_is_split_across_partitions_but_validated_as_a_whole(
    spark, tmp_path
):
    large_csv = make_csv_with_longitudes(
        *range(90_000), crime_id='"an id with a line break\r\n"'
    )
    tree = {
        "2021-01/sound.csv": large_csv,
        "2021-01/worded.csv": large_csv + "\na,2021-01,North,west",
        "2021-01/cut.csv": large_csv + '\n"a',
        "2021-01/cut-and-misnamed.csv": large_csv.replace("Month", "month") + '\n"a',
    }
    records_df = decode_records(
        create_raw_df(spark, tmp_path, "files", file_rows(tree))
    )
    assert to_multiset(
        audit_files(records_df).select("file_path", "status", "record_count")
    ) == to_multiset(
        zip(
            tree,
            ["staged", "bad_number", "unreadable", "unreadable"],
            [90_000, *3 * [None]],
        )
    )
    valid_df = records_df.filter("file_path LIKE '%sound.csv'").withColumn(
        "task", spark_partition_id()
    )
    totals_df = valid_df.selectExpr("sum(longitude)", "count(DISTINCT task) > 1")
    assert totals_df.first() == (sum(range(90_000)), True)


def test_file_ingest_audit(spark, tables_dir):
    results = plain_ingest.validate_files(read_file_tree(tables_dir))
    expected = (
        (p, r.kind, r.status, r.record_count, r.keyed_records)
        for p, r in results.items()
    )
    assert to_multiset(deliveries.file_ingest_audit(spark, tables_dir)) == to_multiset(
        expected
    )


def test_archive_ingest_audit(spark, tmp_path):
    padding = {"cover.txt": random.Random(0).randbytes(1_000_000)}
    large_zip = zipped(EDGE_CASE_TREE | padding)
    data_dir = write_tables(
        tmp_path, archives=archive_rows(large_zip, large_zip[:-9], zipped(TREE))
    )
    expected = [
        (1, path, result.kind, result.status, result.record_count, result.keyed_records)
        for path, result in plain_ingest.validate_files(
            EDGE_CASE_TREE | padding
        ).items()
    ]
    expected.append((2, None, None, "unreadable_archive", None, None))
    expected.append((3, None, None, "undersized_archive", None, None))
    assert to_multiset(deliveries.archive_ingest_audit(spark, data_dir)) == to_multiset(
        expected
    )


def test_check_required_columns(spark, tables_dir):
    expected = []
    for path, content in read_file_tree(tables_dir).items():
        kind = "outcome" if "outcomes" in path.split("/")[-1] else "incident"
        header = (plain_ingest.parse_csv(content) or [[]])[0]
        missing = [name for name in REQUIRED_HEADERS[kind] if name not in header]
        extra = [name for name in header if name not in REQUIRED_HEADERS[kind]]
        if path.endswith(".csv"):
            expected.append((path, kind, missing, extra, not missing))
    assert to_multiset(
        deliveries.check_required_columns(spark, tables_dir)
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("kind", "query"),
    [
        ("incident", deliveries.stage_incident_files),
        ("outcome", deliveries.stage_outcome_files),
    ],
)
def test_staged_files_match_reference_implementation(spark, tables_dir, kind, query):
    results = plain_ingest.validate_files(read_file_tree(tables_dir))
    expected = (
        (p, r.month, *row)
        for p, r in results.items()
        if r.kind == kind
        for row in r.rows
    )
    assert to_multiset(query(spark, tables_dir)) == to_multiset(expected)


def test_ingest_archives(spark, tables_dir, salted):
    def pad_to_union_schema(kind, row):
        return (*row, None) if kind == "incident" else (row[0], *[None] * 6, row[1])

    expected = (
        (
            archive_id,
            path,
            result.kind,
            result.month,
            *pad_to_union_schema(result.kind, row),
        )
        for archive_id, path, result, row in staged_from_archives(tables_dir)
    )
    assert to_multiset(deliveries.ingest_archives(spark, tables_dir)) == to_multiset(
        expected
    )


def test_archives_to_reports(spark, data_dir, tmp_path):
    columns = {"incident": INCIDENT_COLUMNS, "outcome": OUTCOME_COLUMNS}
    rows = defaultdict(list)
    for _, path, result, row in staged_from_archives(data_dir, min_bytes=1_000_000):
        rows[f"{result.kind}s"].append(
            dict(zip(columns[result.kind], row), source_file=path)
        )
    assert rows
    reports_df = jobs.archives_to_reports(spark, data_dir)
    assert_matches_sql(
        reports_df, write_tables(tmp_path, **rows), jobs_sql.PUBLISH_REPORTS
    )


def test_stream_file_ingest(spark, tables_dir):
    ids_by_group = defaultdict(list)
    for result in plain_ingest.validate_files(
        read_file_tree(tables_dir), leaves_only=False
    ).values():
        if result.rows:
            ids_by_group[result.kind, result.month].append(
                [row[0] for row in result.rows]
            )
    expected = (
        (
            *group,
            len(ids_per_file),
            sum(map(len, ids_per_file)),
            len(set().union(*ids_per_file)),
        )
        for group, ids_per_file in ids_by_group.items()
    )
    assert to_multiset(streams.stream_file_ingest(spark, tables_dir)) == to_multiset(
        expected
    )


def test_reingest_overwrites_all_existing_partitions(
    spark, tmp_path, output, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    for tree in (TREE, {"2021-03/outcomes.csv": TWO_OUTCOMES}):
        ingest(create_raw_df(spark, tmp_path, "files", file_rows(tree)), output)
    layout = OutputLayout(output)
    assert read_staged(spark, layout.staged("incident"), "incident").count() == 0
    partitions = {
        name.split("/")[0] for name in list_data_files(layout.staged("outcome"))
    }
    assert partitions == {"source_month=2021-03"}
