"""Manage intermediate results and marker files on storage shared by all executors.

Temporary data is written under ``spark.checkpoint.dir``, so it survives the loss of the executor
that computed it.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Spark reads thousands of rows per batch. Multi-megabyte rows, such as whole files, fit in memory
# only if row groups are small and the writer checks their size frequently.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 8 << 20,
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 4,
}

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file://{_get_local_root().name}"


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's directory in the shared root."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_root(spark)}/blotter-{app_id}/{prefix}-{uuid.uuid4().hex}"


def parquet_writer(rows: DataFrame, large_rows: bool = False) -> DataFrameWriter:
    """Return an overwrite-mode writer using the session's codec, or zstd (good for hex ids)."""
    codec = rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    writer = rows.write.mode("overwrite").format("parquet").option("compression", codec)
    large_rows = large_rows or "file_bytes" in rows.columns
    return writer.options(**_SMALL_ROW_GROUPS) if large_rows else writer


def write_and_reload(
    rows: DataFrame,
    path: str,
    large_rows: bool = False,
    partition_by: str | None = None,
) -> DataFrame:
    """Overwrite ``path`` with the rows as Parquet and return a DataFrame that reads them back."""
    writer = parquet_writer(rows, large_rows).option("partitionOverwriteMode", "static")
    writer.save(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.read.schema(schema).parquet().limit(0)


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet directory, or return an empty DataFrame if it does not exist."""
    if not exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path)


def materialize(
    rows: DataFrame, large_rows: bool = False, partition_by: str | None = None
) -> DataFrame:
    """Materialize the rows to truncate their lineage and give Spark accurate size statistics.

    The data is deleted when the enclosing `scratch_space`, if any, exits.
    """
    return write_and_reload(
        rows, _new_step_path(rows.sparkSession), large_rows, partition_by
    )


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Store data materialized in this context in a temporary directory that is deleted on exit."""
    folder = new_temp_path(spark, "scratch")
    token = _scratch_folder.set(folder)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        filesystem, path = _get_fs_and_path(spark, folder)
        filesystem.delete(path, True)


def keeps_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and delete its large intermediate data.

    The operator's first argument must be a DataFrame.
    """

    @wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        result_path = _new_step_path(rows.sparkSession)
        with scratch_space(rows.sparkSession):
            return write_and_reload(operator(rows, *args, **kwargs), result_path)

    return wrapper


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    filesystem, path = _get_fs_and_path(spark, location)
    return filesystem.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the path with its scheme and authority, so it resolves identically on every node."""
    filesystem, path = _get_fs_and_path(spark, location)
    return filesystem.makeQualified(path).toString()


def to_uri(spark: SparkSession, location: str) -> str:
    """Encode the result of `qualify_path` as a URI that tasks can open through Arrow."""
    return quote(qualify_path(spark, location), safe=":/@")


def partition_folder_name(spark: SparkSession, column: str, value: str) -> str:
    """Return the directory name that Spark uses for a partition."""
    catalog_utils = (
        spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    )
    return catalog_utils.getPartitionPathString(column, value)


def move_data_files(spark: SparkSession, source: str, target: str) -> None:
    """Move the Parquet files under ``source`` to ``target``, preserving their relative paths."""
    filesystem, folder = _get_fs_and_path(spark, source)
    prefix = qualify_path(spark, source)
    listing = filesystem.listFiles(folder, True)
    files = []
    while listing.hasNext():
        files.append(listing.next().getPath())
    for file in (file for file in files if file.getName().endswith(".parquet")):
        _, target_path = _get_fs_and_path(
            spark, target + file.toString().removeprefix(prefix)
        )
        if not (
            filesystem.mkdirs(target_path.getParent())
            and filesystem.rename(file, target_path)
        ):
            raise OSError(
                f"{file.toString()} could not be moved to {target_path.toString()}"
            )


def write_marker(spark: SparkSession, location: str, text: str) -> None:
    """Write a short status string to a marker file."""
    filesystem, path = _get_fs_and_path(spark, location)
    with closing(filesystem.create(path, True)) as stream:
        stream.write(text.encode())


def read_marker(spark: SparkSession, location: str) -> str | None:
    """Return the text written by `write_marker`, or None if the file does not exist."""
    filesystem, path = _get_fs_and_path(spark, location)
    if not filesystem.exists(path):
        return None
    with closing(filesystem.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Ensure a ``_SUCCESS`` marker exists, even if the committer is configured not to write one."""
    if not is_complete(spark, folder):
        write_marker(spark, f"{folder}/_SUCCESS", "")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the last overwrite of the directory completed."""
    return exists(spark, f"{folder}/_SUCCESS")


@cache
def _get_local_root() -> tempfile.TemporaryDirectory:
    """Return the fallback shared root for local mode. It is deleted when Python exits."""
    return tempfile.TemporaryDirectory(prefix="blotter-")


def _new_step_path(spark: SparkSession) -> str:
    scratch_dir = _scratch_folder.get()
    return (
        f"{scratch_dir}/{uuid.uuid4().hex}"
        if scratch_dir
        else new_temp_path(spark, "step")
    )


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
