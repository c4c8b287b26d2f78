"""Write typed columns to Parquet files inside Spark tasks.

Spark's built-in writer supports one schema per job, but each converted CSV has its own. This module
is sent to executors with the task, so its only package imports are modules shipped the same way.
"""

import errno
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem

from blotter.sources.file_tasks import to_record_batches, resolve_filesystem

_COLUMN = pa.struct(
    [
        ("column_name", pa.string()),
        ("inferred_type", pa.string()),
        ("null_count", pa.int64()),
    ]
)
MANIFEST_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("problem", pa.string()),
        ("parquet_file", pa.string()),
        ("row_count", pa.int64()),
        ("columns", pa.list_(_COLUMN)),
    ]
)
MIRRORED_SCHEMA = pa.schema(
    [("file_path", pa.string()), ("problem", pa.string()), ("row_count", pa.int64())]
)

UNSTORABLE = "unstorable"
# Non-retryable errors caused by a file name that is too long or conflicts with an existing path.
_NAME_ERRORS = (errno.ENAMETOOLONG, errno.EEXIST, errno.EISDIR, errno.ENOTDIR)


def write_typed_files(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each row's typed ``columns`` to its ``parquet_file`` and yield manifest batches."""
    filesystem, folder = resolve_filesystem(uri)
    for batch in batches:
        column_stats = [
            _write(filesystem, folder, name, columns) if name else None
            for name, columns in zip(
                batch["parquet_file"].to_pylist(), batch["columns"]
            )
        ]
        passthrough_columns = [batch[name] for name in MANIFEST_SCHEMA.names[:-1]]
        yield pa.record_batch(
            [*passthrough_columns, column_stats], schema=MANIFEST_SCHEMA
        )


def write_whole_files(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream each file's consecutive chunks into a single file at its ``parquet_path``.

    Returns each file's ``problem``, or the ``row_count`` read back from the written file.
    """
    filesystem, folder = resolve_filesystem(uri)
    chunks = (
        {name: batch[name][index] for name in batch.schema.names}
        for batch in batches
        for index in range(batch.num_rows)
    )

    def write_file(file_chunks: Iterator[dict]) -> dict:
        first_chunk = next(file_chunks)
        if problem := first_chunk["problem"].as_py():
            return {"problem": problem}
        name = first_chunk["parquet_path"].as_py()
        try:
            _write_atomically(
                filesystem,
                folder,
                name,
                (_table(c["columns"]) for c in chain([first_chunk], file_chunks)),
            )
        except OSError as error:
            if error.errno not in _NAME_ERRORS:
                raise
            return {"problem": UNSTORABLE}
        with filesystem.open_input_file(f"{folder}/{name}") as written_file:
            return {"row_count": pq.read_metadata(written_file).num_rows}

    chunks_by_file = groupby(chunks, lambda chunk: chunk["file_path"].as_py())
    return to_record_batches(
        ({"file_path": path} | write_file(group) for path, group in chunks_by_file),
        MIRRORED_SCHEMA,
    )


def _write(
    filesystem: FileSystem, folder: str, name: str, columns: pa.ListScalar
) -> list[tuple]:
    table = _table(columns)
    types = columns.values.field("inferred_type").to_pylist()
    _write_atomically(filesystem, folder, name, iter([table]))
    return list(
        zip(table.column_names, types, (array.null_count for array in table.columns))
    )


def _table(columns: pa.ListScalar) -> pa.Table:
    types = columns.values.field("inferred_type").to_pylist()
    arrays = [
        pa.nulls(column["size"].as_py()) if dtype == "void" else column[dtype].values
        for column, dtype in zip(columns, types)
    ]
    return pa.Table.from_arrays(arrays, columns.values.field("name").to_pylist())


def _write_atomically(
    filesystem: FileSystem, folder: str, name: str, tables: Iterator[pa.Table]
) -> None:
    """Write to a temporary file and rename it, so a retried task safely replaces the output."""
    first_table = next(tables)
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    filesystem.create_dir(f"{folder}/{name}".rpartition("/")[0])
    with pq.ParquetWriter(
        temp_path, first_table.schema, filesystem=filesystem
    ) as writer:
        for table in chain([first_table], tables):
            writer.write_table(table)
    try:
        filesystem.move(temp_path, f"{folder}/{name}")
    except OSError:
        filesystem.delete_file(temp_path)
        raise
