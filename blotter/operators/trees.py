"""Folder structure of the delivered files, inferred from the ``file_path`` column alone.

Deliveries are stored in *leaf* folders: those with no files in any subfolder. In a table with an
``archive_id``, each archive is treated as a separate tree.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    count,
    expr,
    inline,
    isnull,
    lit,
    struct,
    transform,
)

from blotter.functions import paths
from blotter.functions.months import is_month
from blotter.functions.text import matches_fully
from blotter.operators.joins import lookup_join

# Default pattern for the month folder names accepted during ingestion.
MONTH_FOLDER_PATTERN = r"[0-3]{4}-[0-9]{2}"

_FOLDER_KEYS = ["tree", "folder"]


def flag_leaf_folders(files: DataFrame) -> DataFrame:
    """Add each file's ``folder`` and an ``in_leaf`` flag for whether it is a leaf folder."""
    folders = _with_folder(files).select(_FOLDER_KEYS).distinct()
    folder_entry = array(struct("folder", lit(True).alias("holds_files")))
    ancestor_entries = transform(
        paths.get_ancestor_dirs("folder"),
        lambda folder: struct(folder.alias("folder"), lit(False).alias("holds_files")),
    )
    non_leaf_folders = (
        folders.select("tree", inline(concat(folder_entry, ancestor_entries)))
        .groupBy(_FOLDER_KEYS)
        .agg(
            expr("bool_or(holds_files) AND NOT bool_and(holds_files) AS has_subfolders")
        )
        .filter("has_subfolders")
    )
    joined = lookup_join(_with_folder(files), non_leaf_folders, _FOLDER_KEYS, "left")
    return joined.withColumn("in_leaf", isnull("has_subfolders")).drop(
        "tree", "has_subfolders"
    )


def find_source_files(files: DataFrame) -> DataFrame:
    """Return the files in leaf folders, with their month and the kind inferred from their name."""
    file_sizes = files.selectExpr(
        "file_path", "bigint(octet_length(file_bytes)) AS size_bytes"
    )
    leaf_files = flag_leaf_folders(file_sizes).filter("in_leaf")
    return leaf_files.select(
        "file_path",
        paths.basename("file_path").alias("file_name"),
        paths.source_month("file_path").alias("source_month"),
        paths.infer_file_kind("file_path").alias("kind"),
        paths.is_csv("file_path").alias("is_csv"),
        "size_bytes",
    )


def validate_month_folders(
    files: DataFrame, pattern: str = MONTH_FOLDER_PATTERN
) -> DataFrame:
    """Check whether each leaf folder name matches ``pattern`` and is a valid calendar month."""
    leaf_files = flag_leaf_folders(files.select("file_path")).filter("in_leaf")
    folder_name = paths.basename("folder")
    return leaf_files.groupBy("folder").agg(
        folder_name.alias("folder_name"),
        count("*").alias("file_count"),
        matches_fully(folder_name, pattern).alias("pattern_ok"),
        is_month(folder_name).alias("calendar_ok"),
    )


def _with_folder(files: DataFrame) -> DataFrame:
    tree_id = (
        coalesce("archive_id", lit(0)) if "archive_id" in files.columns else lit(0)
    )
    return files.withColumns({"tree": tree_id, "folder": paths.dirname("file_path")})
