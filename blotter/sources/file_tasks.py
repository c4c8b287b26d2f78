"""List and read files inside Spark tasks using PyArrow filesystems.

This module is pickled by value and sent to executors, so it imports nothing from this package.
"""

import codecs
import io
import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType

# Larger files are read in chunks of about this size. A single value must stay under 2 GB.
CHUNK_BYTES = 64 << 20
# A record spanning more than this many chunks is assumed to have an unterminated quote.
_CHUNKS_PER_RECORD = 8

LISTING_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("modified_at", pa.timestamp("us", "UTC")),
        ("size_bytes", pa.int64()),
        ("is_folder", pa.bool_()),
    ]
)
FILE_SCHEMA = pa.schema(
    [*list(LISTING_SCHEMA)[:2], ("chunk", pa.int32()), ("file_bytes", pa.binary())]
)

# Kept small because each Python worker holds several copies of its input and output batches.
BATCH_BYTES = 4 << 20
_BYTES_PER_ROW = 512

# Matches a CSV record and its line terminator. A quote starts quoting only at the start of a field.
_LINE = rb'(?:[^"\n]++|(?<![^,\n])"(?:[^"]++|"")*+"|(?<=[^,\n])")*+\n'
_WHOLE_LINES = re.compile(rb"(?:%b)*+" % _LINE)
_HEADER_LINE = re.compile(rb"(?:\r?\n)*+%b" % _LINE)


class StorageError(Exception):
    """A read failure unrelated to the file's content. Fails the task so that Spark retries it."""


class StoredFile(io.RawIOBase):
    """A file wrapper that distinguishes storage errors from a decoder's ``OSError``."""

    def __init__(self, source: pa.NativeFile):
        self._source, self._position = source, 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._source.size())[whence]
        if not 0 <= position <= self._source.size():
            raise OSError("The position lies outside the file")
        self._position = position
        return position

    def readinto(self, buffer) -> int:
        try:
            content = self._source.read_at(len(buffer), self._position)
        except OSError as error:
            raise StorageError(str(error)) from error
        buffer[: len(content)] = content
        self._position += len(content)
        return len(content)


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def list_folders(
    root_uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List the direct children of each ``file_path`` under the root, regardless of name or size."""
    filesystem, root = resolve_filesystem(root_uri)
    entries = (
        {
            "file_path": f"{folder['file_path']}/{entry.base_name}".lstrip("/"),
            "modified_at": entry.mtime or datetime.fromtimestamp(0, UTC),
            "size_bytes": entry.size,
            "is_folder": entry.type == FileType.Directory,
        }
        for folder in iter_rows(batches)
        for entry in filesystem.get_file_info(
            FileSelector(f"{root}/{folder['file_path']}")
        )
        if entry.type in (FileType.File, FileType.Directory)
    )
    return to_record_batches(entries, LISTING_SCHEMA)


def read_files(
    root_uri: str, chunk_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the content of each listed file using `read_file_chunks`."""
    filesystem, root = resolve_filesystem(root_uri)

    def read_file(file: dict) -> Iterator[dict]:
        with filesystem.open_input_file(f"{root}/{file['file_path']}") as source:
            for chunk in read_file_chunks(
                source, file["file_path"], source.size(), chunk_bytes
            ):
                yield file | chunk

    return to_record_batches(
        (row for file in iter_rows(batches) for row in read_file(file)), FILE_SCHEMA
    )


def read_file_chunks(
    source: BinaryIO, name: str, size: int, chunk_bytes: int
) -> Iterator[dict]:
    """Yield ``file_bytes`` as one row or, for large files, as rows indexed by ``chunk``."""
    if size <= chunk_bytes:
        yield {"file_bytes": source.read()}
        return
    blocks = iter(partial(source.read, chunk_bytes), b"")
    chunks = _split_csv(blocks, chunk_bytes) if name.endswith(".csv") else blocks
    for chunk_index, content in enumerate(chunks):
        yield {"chunk": chunk_index, "file_bytes": content}


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for index in range(batch.num_rows):
            yield from batch.slice(index, 1).to_pylist()


def to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into record batches of bounded size, filling missing fields with null."""
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append({name: row.get(name) for name in schema.names})
        buffer_bytes += _BYTES_PER_ROW + sum(
            len(v) for v in buffer[-1].values() if isinstance(v, bytes)
        )
        if buffer_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _split_csv(blocks: Iterator[bytes], chunk_bytes: int) -> Iterator[bytes]:
    """Split a CSV at record boundaries, repeating the header in each chunk.

    If the file is malformed, at least one chunk is malformed too.
    """
    header = b""
    buffer = next(blocks, b"").removeprefix(codecs.BOM_UTF8)
    for block in blocks:
        if not header and (header_match := _HEADER_LINE.match(buffer)):
            header = header_match[0]
            buffer = buffer[header_match.end() :]
        if header and (end := _WHOLE_LINES.match(buffer).end()):
            yield codecs.BOM_UTF8 + header + buffer[:end]
            buffer = buffer[end:]
        if len(buffer) > _CHUNKS_PER_RECORD * chunk_bytes:
            yield header + b'"'
            return
        buffer += block
    yield codecs.BOM_UTF8 + header + buffer
