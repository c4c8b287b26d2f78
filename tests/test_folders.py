"""Tests that directory, archive and table sources give the same results at any chunk size."""

import io
import random

import pyarrow.parquet as pq
import pytest

from blotter.operators.csv_files import audit_files, decode_records
from blotter.plans.convert import convert_to_parquet
from blotter.sources.archives import list_archive_files, unzip, unzip_files
from blotter.sources.file_tasks import read_file_chunks
from blotter.sources.folders import read_tree
from blotter.sources.partitioned import PartitionedTable
from blotter.streaming.files import ingest_new_files, get_staged_volumes
from tests.plain_ingest import parse_csv
from tests.sample_delivery import TREE
from tests.support import (
    archive_rows,
    to_multiset,
    file_rows,
    create_raw_df,
    write_tree,
    zipped,
)

TWO_INCIDENTS = TREE["2021-01/south-street.csv"]
STATUSES = {
    "2021-01/_x.csv": "staged",
    "2021-01/.x.csv": "staged",
    "2021-01/a:b %20[é]*.csv": "staged",
    "2021-01/empty.csv": "unreadable",
    "_drop/2021-02/c.csv": "staged",
    "2021-03/x.csv": "not_leaf",
    "2021-03/sub/empty.txt": "bad_month",
}
HIDDEN_FILES = {path: "" if "empty" in path else TWO_INCIDENTS for path in STATUSES}


@pytest.mark.parametrize("chunk_bytes", [1 << 20, 50])
def test_audit_is_consistent_across_sources(spark, tmp_path, chunk_bytes):
    archive_dir = write_tree(tmp_path / "zip", {"all.zip": zipped(HIDDEN_FILES)})
    archives_df = create_raw_df(
        spark, tmp_path, "archives", archive_rows(zipped(HIDDEN_FILES))
    )
    sources = [
        create_raw_df(spark, tmp_path, "files", file_rows(HIDDEN_FILES)),
        read_tree(spark, write_tree(tmp_path / "in", HIDDEN_FILES), chunk_bytes),
        unzip_files(list_archive_files(spark, archive_dir), chunk_bytes=chunk_bytes),
        unzip(archives_df, chunk_bytes=chunk_bytes),
    ]
    expected = to_multiset(
        (*file, 2 if file[1] == "staged" else None) for file in STATUSES.items()
    )
    for files_df in sources:
        audit_df = audit_files(decode_records(files_df))
        assert (
            to_multiset(audit_df.select("file_path", "status", "record_count"))
            == expected
        )


def test_chunked_parsing_matches_whole_file_parsing_on_random_input():
    rng = random.Random(0)
    tokens = ['"', '"', '""', ",", ",", "\n", "\n", "\r\n", "a", "é", "﻿"]
    for i in range(4000):
        content = "".join(rng.choices(tokens, k=i % 25)).encode()
        chunks = read_file_chunks(
            io.BytesIO(content), "x.csv", len(content), chunk_bytes=7
        )
        parsed_chunks, expected = [
            parse_csv(chunk["file_bytes"]) for chunk in chunks
        ], parse_csv(content)
        if expected is None:
            assert None in parsed_chunks
        else:
            assert all(records[0] == expected[0] for records in parsed_chunks)
            assert [
                record for records in parsed_chunks for record in records[1:]
            ] == expected[1:]


def test_inferred_schema_is_consistent_across_chunks(spark, tmp_path, output):
    input_dir = write_tree(
        tmp_path / "in", {"_n.csv": "\n".join(["n", *map(str, range(99)), "0.5"])}
    )
    assert (
        convert_to_parquet(read_tree(spark, input_dir, chunk_bytes=100), output).count()
        == 3
    )
    assert pq.read_table(f"{output}/files-1")["n"].to_pylist() == [*range(99), 0.5]


def test_watch_ingests_each_file_exactly_once_after_failure(
    spark, tmp_path, output, monkeypatch
):
    input_dir = write_tree(tmp_path / "in", HIDDEN_FILES)
    original_append = PartitionedTable.append

    def fail_on_audit_append(table, df, token):
        if table.path.endswith("file_audit"):
            raise OSError("stopped after staging")
        original_append(table, df, token)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(PartitionedTable, "append", fail_on_audit_append)
        ingest_new_files(spark, input_dir, output, bytes_per_batch=600)
    ingest_new_files(spark, input_dir, output)
    assert sorted(
        pq.read_table(f"{output}/file_audit")["file_path"].to_pylist()
    ) == sorted(HIDDEN_FILES)
    volumes_df = get_staged_volumes(spark, output).select("source_month", "staged_rows")
    assert to_multiset(volumes_df) == to_multiset(
        [("2021-01", 6), ("2021-02", 2), ("2021-03", 2)]
    )
