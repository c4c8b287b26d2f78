"""Tests for extracting ZIP archives from binary columns and from files in storage."""

import hashlib
import random
import zipfile
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from blotter.operators.members import repeated_members
from blotter.plans.ingest import store_members
from blotter.queries import deliveries
from blotter.sources import zip_tasks
from blotter.sources.archives import list_archive_files, unzip, unzip_files
from blotter.sources.file_tasks import StorageError, StoredFile
from tests import plain_ingest
from tests.support import (
    archive_rows,
    to_multiset,
    day_timestamp,
    create_raw_df,
    read_rows,
    write_tree,
    zipped,
)

ENTRIES = [
    ("folder/", ""),
    ("folder/a.csv", "first"),
    ("folder/a.csv", "second"),
    ("../../outside.txt", "up"),
    ("/absolute.txt", "root"),
    ("ŵ \\ 100%.txt", ""),
    ("inner.zip", zipped({"hidden.txt": "inside"})),
]
MEMBERS = plain_ingest.members(zipped(ENTRIES))

# Synthetic corrupt archives. The last one has a valid member followed by a corrupt member.
CORRUPT_ARCHIVES = [
    b"",
    b"<html>Not found</html>",
    zipped(ENTRIES)[:-30],
    zipped({"a": "loses its header", "b": "sound"})[30:],
    zipped({"a": "sound", "b": "altered"}, zipfile.ZIP_STORED).replace(
        b"altered", b"ALTERED"
    ),
]


@pytest.mark.parametrize("held_bytes", [1 << 20, 0])
def test_unzip_is_atomic_per_archive(spark, tmp_path, monkeypatch, held_bytes):
    monkeypatch.setattr(zip_tasks, "_HELD_BYTES", held_bytes)
    rows = archive_rows(zipped(ENTRIES), zipped([]), *CORRUPT_ARCHIVES)
    archives_df = create_raw_df(spark, tmp_path, "archives", rows)
    assert MEMBERS["folder/a.csv"] == b"second"
    expected = [(1, *member, None) for member in MEMBERS.items()]
    expected += [
        (archive_id, None, None, "unreadable_archive") for archive_id in range(3, 8)
    ]
    assert to_multiset(unzip(archives_df).drop("fetched_at", "chunk")) == to_multiset(
        expected
    )


def test_min_archive_size_is_inclusive(spark, tmp_path):
    archive = zipped({"a": "x"})
    archives_df = create_raw_df(spark, tmp_path, "archives", archive_rows(archive))
    assert unzip(archives_df, len(archive)).first().problem is None
    assert unzip(archives_df, len(archive) + 1).first().problem == "undersized_archive"


def test_unzip_files_extracts_by_byte_range(spark, tmp_path):
    rng = random.Random(0)
    entries = {f"2021-01/{i}.csv": rng.randbytes(rng.randrange(300)) for i in range(60)}
    archives = [zipped(entries), zipped(ENTRIES), *CORRUPT_ARCHIVES]
    input_dir = write_tree(
        tmp_path, {f"{i}.zip": content for i, content in enumerate(archives)}
    )
    members_df = unzip_files(
        list_archive_files(spark, input_dir), min_bytes=30, range_bytes=32
    )
    expected = [(*member, None) for member in (entries | MEMBERS).items()]
    expected += [(None, None, "undersized_archive")] + 3 * [
        (None, None, "unreadable_archive")
    ]
    assert to_multiset(
        members_df.select("file_path", "file_bytes", "problem")
    ) == to_multiset(expected)


def test_decompression_error_does_not_affect_other_archives(spark, tmp_path):
    # Deliberately corrupt the bzip2 stream.
    corrupt_zip = zipped({"a": "text"}, zipfile.ZIP_BZIP2).replace(b"1AY&SY", b"spoilt")
    input_dir = write_tree(
        tmp_path, {"1.zip": corrupt_zip, "2.zip": zipped({"b": "sound"})}
    )
    members_df = unzip_files(list_archive_files(spark, input_dir)).select(
        "file_path", "problem"
    )
    assert to_multiset(members_df) == to_multiset(
        [(None, "unreadable_archive"), ("b", None)]
    )


def test_unzip_ranges_does_not_require_central_directory(tmp_path):
    archive = tmp_path / "a.zip"
    archive.write_bytes(zipped({"a": "first", "b": "second"}))
    ranges = list(
        zip_tasks.plan_ranges(1, [pa.record_batch({"uri": [archive.as_uri()]})])
    )
    archive.write_bytes(archive.read_bytes().partition(b"PK\x01\x02")[0])
    (members,) = zip_tasks.unzip_ranges(100, ranges)
    assert len(ranges[0]) == 2 and members["file_bytes"].to_pylist() == [
        b"first",
        b"second",
    ]


def test_storage_error_is_not_treated_as_corruption():
    def failing_read(*_):
        raise OSError("connection lost")

    with pytest.raises(StorageError):
        zipfile.ZipFile(
            StoredFile(SimpleNamespace(size=lambda: 100, read_at=failing_read))
        )


def test_store_members_prevents_path_traversal(spark, tmp_path):
    archives_df = create_raw_df(
        spark, tmp_path, "archives", archive_rows(zipped(ENTRIES), CORRUPT_ARCHIVES[1])
    )
    output = tmp_path / "a" / "b" / "out"
    paths_before = set(tmp_path.rglob("*"))
    stored_df = store_members(unzip(archives_df), str(output))
    assert to_multiset(stored_df.select("file_path", "file_bytes")) == to_multiset(
        MEMBERS.items()
    )
    assert spark.read.parquet(f"{output}/rejected_archives").first().archive_id == 2
    new_files = [
        path for path in set(tmp_path.rglob("*")) - paths_before if path.is_file()
    ]
    assert all(output in path.parents for path in new_files)


def test_large_members_are_stored_in_small_row_groups(spark, tmp_path):
    rng = random.Random(0)
    archive = zipped(
        {str(i): rng.randbytes(1 << 20) for i in range(20)}, zipfile.ZIP_STORED
    )
    store_members(
        unzip(create_raw_df(spark, tmp_path, "archives", archive_rows(archive))),
        str(tmp_path),
    )
    files = (tmp_path / "members").glob("*.parquet")
    assert max(pq.read_metadata(file).num_row_groups for file in files) > 1


def test_duplicate_members_are_ranked_by_fetch_time_archive_id_and_path(
    spark, tmp_path, strategy
):
    archive_contents = [
        {"a": "same"},
        {"z": "same", "y": "same", "e": ""},
        {"b": "same", "c": "same\n", "e": ""},
    ]
    rows = archive_rows(*map(zipped, archive_contents))
    for row, fetch_day in zip(rows, (9, 1, 1)):
        row["fetched_at"] = day_timestamp(fetch_day)
    duplicates_df = repeated_members(
        unzip(create_raw_df(spark, tmp_path, "archives", rows))
    )
    assert to_multiset(duplicates_df) == to_multiset(
        [(1, "a", 2, "y", 4), (2, "z", 2, "y", 4), (3, "b", 2, "y", 4)]
    )


def read_archive_members(data_dir):
    return sorted(
        (archive["fetched_at"], archive["archive_id"], path, content)
        for archive in read_rows(data_dir, "archives")
        for path, content in plain_ingest.members(archive["archive_bytes"]).items()
    )


def test_unpack_archives(spark, data_dir):
    expected = (
        (archive_id, path, len(content), hashlib.sha256(content).hexdigest())
        for _, archive_id, path, content in read_archive_members(data_dir)
    )
    assert to_multiset(deliveries.unpack_archives(spark, data_dir)) == to_multiset(
        expected
    )


def test_repeated_deliveries(spark, data_dir):
    first_seen, expected = {}, []
    for _, archive_id, path, content in read_archive_members(data_dir):
        if content and content in first_seen:
            expected.append((archive_id, path, *first_seen[content], len(content)))
        first_seen.setdefault(content, (archive_id, path))
    assert to_multiset(deliveries.repeated_deliveries(spark, data_dir)) == to_multiset(
        expected
    )


def test_worker_input_batch_size_is_bounded(spark, tmp_path, salted, monkeypatch):
    def report_batch_sizes(_, batches):
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [{"chunk": batch.num_rows}], zip_tasks.MEMBER_SCHEMA
            )

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    monkeypatch.setattr(zip_tasks, "unzip_values", report_batch_sizes)
    archive = zipped({"a.csv": bytes(1 << 20)}, zipfile.ZIP_STORED)
    archives_df = create_raw_df(
        spark, tmp_path, "archives", archive_rows(*24 * [archive])
    )
    batch_sizes = [row.chunk for row in unzip(archives_df).collect()]
    assert sum(batch_sizes) == 24 and max(batch_sizes) <= 5


def test_worker_output_batch_size_is_bounded():
    archive = zipped({f"{i}.csv": bytes(1 << 20) for i in range(24)})
    batch = pa.RecordBatch.from_pylist([archive_rows(archive)[0] | {"problem": None}])
    batch_sizes = [
        members.num_rows for members in zip_tasks.unzip_values(1 << 30, [batch])
    ]
    assert sum(batch_sizes) == 24 and max(batch_sizes) <= 5


def test_unzip_preserves_configured_arrow_batch_size(spark, tmp_path, configure):
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "12345"})
    unzip(create_raw_df(spark, tmp_path, "archives", []))
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "12345"
