"""Mirror a delivery folder as Parquet, preserving each CSV's relative path and base name."""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, when
from pyspark.sql.pandas.types import from_arrow_schema

from blotter import workspace
from blotter.functions.paths import is_csv
from blotter.operators.sizing import get_shuffle_partitions
from blotter.operators.trees import flag_leaf_folders
from blotter.operators.type_inference import parse_typed_columns
from blotter.sources import parquet_tasks
from blotter.sources.file_tasks import CHUNK_BYTES
from blotter.sources.folders import list_tree, read_listed_files

cloudpickle.register_pickle_by_value(parquet_tasks)

CONVERTED = "converted"

# Reserved for the manifest: the only output path that does not mirror a source file.
_MANIFEST_PATH = "_mirror/manifest"


def mirror_folder(
    spark: SparkSession, source: str, output: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Convert each well-formed CSV in the leaf folders, with a per-file schema and no cleaning.

    ``<source>/2021-01/x.csv`` becomes the single file ``<output>/2021-01/x.parquet`` regardless of
    size, and a later run fully overwrites it. Nothing is deleted; see `find_stale_files`.

    The manifest is written last and returned. It lists the ``size_bytes`` and ``status`` of every
    file: not_leaf, not_csv, unreadable, ragged, unstorable (the target name is too long or already
    in use) or converted. Converted files also have a ``parquet_path`` and its ``row_count``.
    """
    first_path, second_path = sorted(
        f"{workspace.qualify_path(spark, folder)}/" for folder in (source, output)
    )
    if second_path.startswith(first_path):
        raise ValueError("Neither a folder nor its mirror may lie inside the other")
    with workspace.scratch_space(spark):
        files = flag_leaf_folders(list_tree(spark, source))
        csv_files = files.filter(col("in_leaf") & is_csv("file_path"))
        write_results = _write_parquet_files(
            read_listed_files(csv_files, source, chunk_bytes), output
        )
        status = (
            when(~col("in_leaf"), "not_leaf")
            .when(~is_csv("file_path"), "not_csv")
            .otherwise(coalesce("problem", lit(CONVERTED)))
        )
        manifest = files.join(write_results.hint("merge"), "file_path", "left").select(
            "file_path",
            "size_bytes",
            status.alias("status"),
            when(status == CONVERTED, _parquet_path()).alias("parquet_path"),
            "row_count",
        )
        return workspace.write_and_reload(manifest, f"{output}/{_MANIFEST_PATH}")


def find_stale_files(spark: SparkSession, output: str) -> DataFrame:
    """Return the ``parquet_path`` of mirrored files whose source is missing or no longer converts.

    Deletion is left to the caller so that a mistyped or partially mounted source can't wipe the
    mirror. Stale files never appear in the manifest.
    """
    output_files = list_tree(spark, output).select(
        col("file_path").alias("parquet_path")
    )
    path = col("parquet_path")
    mirrored_files = output_files.filter(
        path.endswith(".parquet") & ~path.startswith(f"{_MANIFEST_PATH}/")
    )
    current_files = spark.read.parquet(f"{output}/{_MANIFEST_PATH}").filter(
        col("status") == CONVERTED
    )
    return mirrored_files.join(current_files, "parquet_path", "left_anti")


def _write_parquet_files(csv_files: DataFrame, output: str) -> DataFrame:
    """Write one Parquet file per CSV.

    A large file's pieces are decoded in parallel and shuffled to one partition only for the write.
    """
    reserved_path_problem = when(
        col("file_path").startswith(f"{_MANIFEST_PATH}/"), parquet_tasks.UNSTORABLE
    )
    pieces = (
        parse_typed_columns(csv_files)
        .withColumns(
            {
                "problem": coalesce("problem", reserved_path_problem),
                "parquet_path": _parquet_path(),
            }
        )
        .repartition(get_shuffle_partitions(csv_files), "file_path")
        .sortWithinPartitions("file_path", "chunk", "piece")
    )
    write_partition = partial(
        parquet_tasks.write_whole_files,
        workspace.to_uri(csv_files.sparkSession, output),
    )
    return pieces.mapInArrow(
        write_partition, from_arrow_schema(parquet_tasks.MIRRORED_SCHEMA)
    )


def _parquet_path() -> Column:
    return regexp_replace("file_path", r"\.csv\z", ".parquet")
