"""A Parquet table that supports read, overwrite, append, upsert and compaction."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    concat,
    count,
    expr,
    get,
    lit,
    octet_length,
    pmod,
    sha2,
    transform,
    when,
)
from pyspark.sql.types import StructType

from blotter import workspace
from blotter.functions.ids import pack_id, unpack_id
from blotter.operators.joins import lookup_join

# Escaping may triple a value's length, and file names are limited to 255 bytes.
_MAX_FOLDER_NAME_BYTES = 72
# Matches Spark's default partition name, NUL (invalid in paths) and the prefix of hashed names.
_UNSAFE_FOLDER_NAME_PATTERN = r"\A__HIVE_DEFAULT_PARTITION__\z|\x00|\A~"

_SWAPPING = "swapping"
_APPENDING = "appending"
_DONE = "done"

# Compaction shuffles adjacent rows in runs of this length, since they compress well together.
_ROWS_PER_RUN = 256


class IncompleteTableError(RuntimeError):
    """The table is missing, or a write to it was interrupted."""


class RowCountMismatchError(RuntimeError):
    """A partition and its copy have different row counts. The original is left unchanged."""


@dataclass(frozen=True)
class PartitionedTable:
    """A Hive-style Parquet table, optionally partitioned by the string column ``partition_by``.

    The schema is explicit, so an empty table is readable and a partition value like ``01`` stays a
    string. Values that are unsafe as folder names are hashed, with the original kept in the files.
    Reading before the first write completes returns no rows if ``starts_empty`` is set and raises
    otherwise. Files are sorted by ``sort_by`` so that lookups can skip pages. Values in
    ``id_column`` are packed for the shuffle and stored in their original form.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: str | None = None
    starts_empty: bool = False
    sort_by: str | None = None
    id_column: str | None = field(default=None, kw_only=True)

    def is_written(self) -> bool:
        return workspace.is_complete(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the whole table."""
        return self._as_declared(self._scan())

    def read_partitions(self, values: Sequence[str]) -> DataFrame:
        """Read the given partitions, pruning all others."""
        target_folders = transform(
            lit(list(values)).cast("array<string>"), _partition_folder_name
        )
        folder = coalesce(self.partition_by, lit(""))
        return self._as_declared(
            self._scan().filter(array_contains(target_folders, folder))
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values in ``df``, at most one per partition folder."""
        return [value for (value,) in df.select(self.partition_by).distinct().collect()]

    def cluster(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by the partition column, splitting large partitions across tasks."""
        if not self.partition_by:
            return df
        if not (id_col := self.id_column):
            return df.hint("rebalance", self.partition_by)
        packed_df = df.withColumn(id_col, pack_id(id_col))
        return packed_df.hint("rebalance", self.partition_by).withColumn(
            id_col, unpack_id(id_col)
        )

    def as_stored(self, df: DataFrame) -> DataFrame:
        """Convert rows to the storage layout, hashing values that are unsafe as folder names."""
        if not self.partition_by:
            return df
        value = col(self.partition_by)
        original_value = when(_needs_hashed_name(value), value)
        columns = {
            self._true_name: original_value,
            self.partition_by: _partition_folder_name(value),
        }
        return self._in_order(df.withColumns(columns))

    def overwrite(self, df: DataFrame, clustered: bool = False) -> None:
        """Overwrite the whole table, including partitions absent from ``df``."""
        self._write(
            self.as_stored(df if clustered else self.cluster(df)), self.path, "static"
        )
        workspace.mark_complete(self.spark, self.path)

    def append(self, df: DataFrame, token: str) -> None:
        """Append rows as new files, using ``token`` as an idempotency key.

        Files are staged and then moved into place. `recover` completes an interrupted move.
        """
        if not self.is_written():
            if not self.starts_empty:
                raise IncompleteTableError(
                    f"{self.path} holds no completely written table"
                )
            self.overwrite(workspace.create_empty_df(self.spark, self.schema))
        self.recover()
        if not workspace.exists(self.spark, self._receipt(token)):
            self._write(self.as_stored(self.cluster(df)), self._pending, "static")
            self._record(_APPENDING, token)
            self.recover()

    def upsert(self, updates_df: DataFrame, keys_df: DataFrame) -> None:
        """Replace all stored rows matching the distinct keys in ``keys_df`` with ``updates_df``.

        ``keys_df`` must include the partition column, and only its partitions are read or written.
        The new data is fully staged before any partition is swapped, so `recover` can complete
        an interrupted update.
        """
        partitions = self.partitions_of(keys_df)
        if not partitions:
            return
        unchanged_df = lookup_join(
            self.read_partitions(partitions), keys_df, keys_df.columns, "left_anti"
        )
        merged_df = self.cluster(
            unchanged_df.unionByName(updates_df, allowMissingColumns=True)
        )
        pending_df = workspace.write_and_reload(
            self.as_stored(merged_df), self._pending
        )
        folders_df = keys_df.select(
            _partition_folder_name(col(self.partition_by)).alias("folder")
        )
        workspace.write_and_reload(
            folders_df.subtract(pending_df.select(self.partition_by).distinct()),
            self._emptied,
        )
        self._record(_SWAPPING)
        self.recover()

    def volumes(self) -> DataFrame:
        """Return per-partition totals of non-empty ``files`` and their ``bytes`` and ``rows``."""
        return self._volumes(self._scan())

    def compact_files(self, target_bytes: int) -> list[str]:
        """Compact small files to about ``target_bytes`` each and return the rewritten partitions.

        A partition is skipped if its files, allowing for one extra, average at least half the
        target size. The rest are copied, validated by row count and swapped as in `upsert`. The
        copy's compressed size determines how many output files each partition needs.
        """
        if target_bytes <= 0:
            raise ValueError("The target size must be positive")
        self.recover()
        fragmented_df = self.volumes().filter(
            col("files") > 1 + 2 * col("bytes") / target_bytes
        )
        expected_counts = dict(
            fragmented_df.select(self.partition_by, "rows").collect()
        )
        if not expected_counts:
            return []
        clustered_df = self.cluster(self.read_partitions(list(expected_counts)))
        self._write(self.as_stored(clustered_df), self._pending, "static")
        actual_counts = dict(
            self._volumes(self._saved()).select(self.partition_by, "rows").collect()
        )
        if actual_counts != expected_counts:
            raise RowCountMismatchError(
                f"{self.path} has the rows {expected_counts}, but its copy {actual_counts}"
            )
        workspace.write_and_reload(
            workspace.create_empty_df(self.spark, "folder string"), self._emptied
        )
        self._record(_SWAPPING, str(target_bytes))
        self.recover()
        return sorted(expected_counts)

    def recover(self) -> None:
        """Complete the last update if it was interrupted. Call this before staging the next one."""
        state, detail = self._progress()
        if state == _APPENDING:
            workspace.move_data_files(self.spark, self._pending, self.path)
            workspace.write_marker(self.spark, self._receipt(detail), "")
            self._record(_DONE)
        elif state == _SWAPPING:
            pending_df = (
                self._in_files(self._saved(), int(detail)) if detail else self._saved()
            )
            empty_df = workspace.create_empty_df(self.spark, self._stored_schema).drop(
                self.partition_by
            )
            self._write(self._in_order(pending_df), self.path, "dynamic")
            for (name,) in (
                self.spark.read.schema("folder string").parquet(self._emptied).collect()
            ):
                folder = workspace.partition_folder_name(
                    self.spark, self.partition_by, name
                )
                workspace.write_and_reload(empty_df, f"{self.path}/{folder}")
            workspace.mark_complete(self.spark, self.path)
            self._record(_DONE)
            workspace.write_and_reload(empty_df, self._pending)

    @property
    def _pending(self) -> str:
        return f"{self.path}/_update/rows"

    @property
    def _emptied(self) -> str:
        return f"{self.path}/_update/emptied"

    @property
    def _true_name(self) -> str:
        return f"_{self.partition_by}"

    @property
    def _stored_schema(self) -> str:
        return (
            f"{self.schema}, {self._true_name} string"
            if self.partition_by
            else self.schema
        )

    def _receipt(self, token: str) -> str:
        return f"{self.path}/_update/appended/{token}"

    def _progress(self) -> tuple[str, str]:
        status = workspace.read_marker(self.spark, f"{self.path}/_update/status") or ""
        return status.partition(" ")[::2]

    def _record(self, state: str, detail: str = "") -> None:
        """Persist the update state, along with the append token or compaction target size."""
        workspace.write_marker(
            self.spark, f"{self.path}/_update/status", f"{state} {detail}"
        )

    def _saved(self) -> DataFrame:
        return self.spark.read.schema(self._stored_schema).parquet(self._pending)

    def _volumes(self, stored_df: DataFrame) -> DataFrame:
        file_stats_df = stored_df.groupBy(
            self._value(), "_metadata.file_path", "_metadata.file_size"
        ).count()
        return file_stats_df.groupBy(self.partition_by).agg(
            count("*").alias("files"),
            F.sum("file_size").alias("bytes"),
            F.sum("count").alias("rows"),
        )

    def _in_files(self, stored_df: DataFrame, target_bytes: int) -> DataFrame:
        """Repartition scanned rows into one task per output file of about ``target_bytes``."""
        partition_sizes = dict(
            self._volumes(stored_df).select(self.partition_by, "bytes").collect()
        )
        file_counts = [
            math.ceil(size / target_bytes) for size in partition_sizes.values()
        ]
        partition_index = (
            array_position(lit(list(partition_sizes)), self._value()).cast("int") - 1
        )
        task_offset = get(
            lit(list(accumulate(file_counts, initial=0))), partition_index
        )
        run_hash = expr(
            f"hash(_metadata.file_path, _metadata.row_index DIV {_ROWS_PER_RUN})"
        )
        task_id = task_offset + pmod(run_hash, get(lit(file_counts), partition_index))
        return (
            stored_df.withColumn("_task", task_id)
            .repartitionById(sum(file_counts), "_task")
            .drop("_task")
        )

    def _scan(self) -> DataFrame:
        if self._progress()[0] in (_SWAPPING, _APPENDING):
            raise IncompleteTableError(
                f"An update of {self.path} was cut short and must be run again"
            )
        if self.is_written():
            return self.spark.read.schema(self._stored_schema).parquet(self.path)
        if self.starts_empty:
            return workspace.create_empty_df(self.spark, self._stored_schema)
        raise IncompleteTableError(f"{self.path} holds no completely written table")

    def _value(self) -> Column:
        """Return a stored row's original partition value, even if its folder name is hashed."""
        return coalesce(self._true_name, self.partition_by, lit("")).alias(
            self.partition_by
        )

    def _as_declared(self, stored_df: DataFrame) -> DataFrame:
        if self.partition_by:
            stored_df = stored_df.withColumn(self.partition_by, self._value())
        return stored_df.select(StructType.fromDDL(self.schema).names)

    def _in_order(self, stored_df: DataFrame) -> DataFrame:
        if not self.sort_by:
            return stored_df
        return stored_df.sortWithinPartitions(self.partition_by, self.sort_by)

    def _write(self, stored_df: DataFrame, path: str, overwrite_mode: str) -> None:
        writer = workspace.parquet_writer(stored_df).option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.save(path, partitionBy=self.partition_by)


def _needs_hashed_name(value: Column) -> Column:
    return (octet_length(value) > _MAX_FOLDER_NAME_BYTES) | value.rlike(
        _UNSAFE_FOLDER_NAME_PATTERN
    )


def _partition_folder_name(value: Column) -> Column:
    return when(
        _needs_hashed_name(value), concat(lit("~"), sha2(value, 256))
    ).otherwise(value)
