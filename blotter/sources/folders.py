"""Read a folder tree into a DataFrame of ``file_path`` and ``file_bytes``.

Spark's built-in file sources skip empty files and names that begin with ``_`` or ``.``. Every
delivered file must be accounted for, so tasks list the tree breadth-first and then read the files
by path. Large files span multiple rows, indexed by ``chunk``.
"""

from functools import partial, reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import from_arrow_schema

from blotter.operators.sizing import get_shuffle_partitions
from blotter.sources import file_tasks
from blotter.workspace import materialize, to_uri

cloudpickle.register_pickle_by_value(file_tasks)


def read_tree(
    spark: SparkSession, folder: str, chunk_bytes: int = file_tasks.CHUNK_BYTES
) -> DataFrame:
    """Recursively read all files under ``folder``, with paths relative to it."""
    return read_listed_files(list_tree(spark, folder), folder, chunk_bytes)


def list_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Return a snapshot of each file's ``file_path``, ``modified_at`` and ``size_bytes``."""
    list_children = partial(file_tasks.list_folders, to_uri(spark, folder))
    folders_df = spark.range(1, numPartitions=1).select(lit("").alias("file_path"))
    level_dfs = []
    while num_folders := folders_df.count():
        repartitioned_df = folders_df.repartition(
            min(num_folders, get_shuffle_partitions(folders_df)), "file_path"
        )
        entries_df = repartitioned_df.mapInArrow(
            list_children, from_arrow_schema(file_tasks.LISTING_SCHEMA)
        )
        level_dfs.append(materialize(entries_df))
        folders_df = level_dfs[-1].filter("is_folder")
    return reduce(DataFrame.union, level_dfs).filter("NOT is_folder").drop("is_folder")


def read_listed_files(
    listing_df: DataFrame, folder: str, chunk_bytes: int = file_tasks.CHUNK_BYTES
) -> DataFrame:
    """Read the content of the files that `list_tree` found under ``folder``."""
    read_files = partial(
        file_tasks.read_files, to_uri(listing_df.sparkSession, folder), chunk_bytes
    )
    repartitioned_df = listing_df.repartition(
        get_shuffle_partitions(listing_df), "file_path"
    )
    return repartitioned_df.mapInArrow(
        read_files, from_arrow_schema(file_tasks.FILE_SCHEMA)
    )
