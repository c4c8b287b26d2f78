"""Executor-side functions for extracting ZIP archives.

This module is shipped to the executors with the task, so it may only import project modules that
are shipped too.
"""

import io
import lzma
import pickle
import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby
from zipfile import BadZipFile, ZipFile, ZipInfo

import pyarrow as pa

from blotter.sources.file_tasks import (
    StoredFile,
    to_record_batches,
    read_file_chunks,
    resolve_filesystem,
    iter_rows,
)

UNREADABLE_ARCHIVE = "unreadable_archive"

_ARCHIVE = [("archive_id", pa.int64()), ("fetched_at", pa.timestamp("us", "UTC"))]
_PROBLEM = ("problem", pa.string())
MEMBER_SCHEMA = pa.schema(
    [
        *_ARCHIVE,
        ("file_path", pa.string()),
        ("chunk", pa.int32()),
        ("file_bytes", pa.binary()),
        _PROBLEM,
    ]
)
RANGE_SCHEMA = pa.schema(
    [
        *_ARCHIVE,
        ("uri", pa.string()),
        ("range", pa.int64()),
        ("entries", pa.binary()),
        _PROBLEM,
    ]
)

_HELD_BYTES = 128 << 20
_READ_AHEAD_BYTES = 256 << 10
# Estimated overhead of opening a member, expressed in bytes of content.
_BYTES_PER_MEMBER = 1024

# Exceptions raised by zipfile and its decoders for corrupt, encrypted or unsupported content.
_DAMAGE = (
    BadZipFile,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    struct.error,
    zlib.error,
)


class _PreindexedZipFile(ZipFile):
    """A ZipFile that skips reading the central directory because its entries are already known."""

    def _RealGetContents(self) -> None:
        pass


def unzip_values(
    chunk_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the archives in ``archive_bytes``, emitting one error row per corrupt archive."""
    rows = (
        row
        for archive in iter_rows(batches)
        for row in _read_whole_archive(archive, chunk_bytes)
    )
    return to_record_batches(rows, MEMBER_SCHEMA)


def plan_ranges(
    range_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split the entries of the archive at each ``uri`` into ranges of about ``range_bytes``."""
    rows = (
        row
        for archive in iter_rows(batches)
        for row in _split_archive_into_ranges(archive, range_bytes)
    )
    return to_record_batches(rows, RANGE_SCHEMA)


def unzip_ranges(
    chunk_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the members in each range produced by `plan_ranges`."""
    rows = (
        row
        for range_row in iter_rows(batches)
        for row in _read_archive_range(range_row, chunk_bytes)
    )
    return to_record_batches(rows, MEMBER_SCHEMA)


def _read_whole_archive(archive: dict, chunk_bytes: int) -> Iterator[dict]:
    if archive["problem"]:
        yield archive
        return
    try:
        zip_file = ZipFile(io.BytesIO(archive["archive_bytes"]))
        members = _list_members(zip_file)
        chunks = _decode_members(zip_file, members, chunk_bytes)
        # Emit nothing until the whole archive has decoded. Decode twice if too large to buffer.
        if sum(member.file_size for member in members) <= _HELD_BYTES:
            chunks = list(chunks)
        else:
            for _ in _decode_members(zip_file, members, chunk_bytes):
                pass
    except _DAMAGE:
        yield archive | {"problem": UNREADABLE_ARCHIVE}
        return
    for chunk in chunks:
        yield archive | chunk


def _split_archive_into_ranges(archive: dict, range_bytes: int) -> Iterator[dict]:
    filesystem, path = resolve_filesystem(archive["uri"])
    with filesystem.open_input_file(path) as source:
        try:
            members = _list_members(ZipFile(io.BufferedReader(StoredFile(source))))
        except _DAMAGE:
            yield archive | {"problem": UNREADABLE_ARCHIVE}
            return
    members.sort(key=lambda member: member.header_offset)
    cumulative_sizes = accumulate(
        member.file_size + _BYTES_PER_MEMBER for member in members
    )
    for range_id, group in groupby(
        zip(cumulative_sizes, members), lambda pair: pair[0] // range_bytes
    ):
        yield archive | {
            "range": range_id,
            "entries": pickle.dumps([member for _, member in group]),
        }


def _read_archive_range(range_row: dict, chunk_bytes: int) -> Iterator[dict]:
    if range_row["problem"]:
        yield range_row
        return
    filesystem, path = resolve_filesystem(range_row["uri"])
    with filesystem.open_input_file(path) as source:
        zip_file = _PreindexedZipFile(
            io.BufferedReader(StoredFile(source), _READ_AHEAD_BYTES)
        )
        try:
            for chunk in _decode_members(
                zip_file, pickle.loads(range_row["entries"]), chunk_bytes
            ):
                yield range_row | chunk
        except _DAMAGE:
            yield range_row | {"problem": UNREADABLE_ARCHIVE}


def _decode_members(
    zip_file: ZipFile, members: list[ZipInfo], chunk_bytes: int
) -> Iterator[dict]:
    for member in members:
        with zip_file.open(member) as source:
            for chunk in read_file_chunks(
                source, member.orig_filename, member.file_size, chunk_bytes
            ):
                yield chunk | {"file_path": member.orig_filename}


def _list_members(zip_file: ZipFile) -> list[ZipInfo]:
    last_entry_by_name = {entry.orig_filename: entry for entry in zip_file.infolist()}
    members = [
        entry for name, entry in last_entry_by_name.items() if not name.endswith("/")
    ]
    if not all(0 <= member.header_offset < zip_file.start_dir for member in members):
        raise BadZipFile("The directory points outside the archive")
    return members
