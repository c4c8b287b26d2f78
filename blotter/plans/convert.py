"""Conversion of arbitrary CSV files to Parquet, without any cleaning."""

from functools import partial
from itertools import count

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    format_string,
    isnull,
    lit,
    nullif,
    posexplode,
    regexp_replace,
    right,
    sha2,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from blotter.operators.type_inference import parse_typed_columns
from blotter.sources import file_tasks, parquet_tasks
from blotter.workspace import exists, scratch_space, write_and_reload, to_uri

cloudpickle.register_pickle_by_value(file_tasks)
cloudpickle.register_pickle_by_value(parquet_tasks)


def convert_to_parquet(files: DataFrame, output: str) -> DataFrame:
    """Write each well-formed CSV, of any size, to one Parquet folder with its own inferred schema.

    ``2021-01/x.csv`` becomes ``<output>/files-1/2021-01_x.<checksum of the path>.parquet``. The
    next conversion to the same output writes to ``files-2``, so it contains no stale files and a
    failure leaves the previous version intact. The ``manifest`` is overwritten last and returned.
    It maps each source file to its ``parquet_file`` parts and their ``columns``, or to the
    ``problem`` that caused it to be skipped.
    """
    spark = files.sparkSession
    version_dir = next(
        f"files-{n}" for n in count(1) if not exists(spark, f"{output}/files-{n}")
    )
    path_template = f"{version_dir}/%s/part-%05d-%05d.parquet"
    part_path = format_string(
        path_template, _safe_folder_name("file_path"), "chunk", "piece"
    )
    with scratch_space(spark):
        typed_pieces = parse_typed_columns(files).withColumn(
            "parquet_file", when(isnull("problem"), part_path)
        )
        manifest = typed_pieces.mapInArrow(
            partial(parquet_tasks.write_typed_files, to_uri(spark, output)),
            from_arrow_schema(parquet_tasks.MANIFEST_SCHEMA),
        )
        return write_and_reload(manifest, f"{output}/manifest")


def list_converted_columns(manifest: DataFrame) -> DataFrame:
    """Return one row per column of each converted file in a manifest."""
    columns = manifest.select("file_path", "row_count", posexplode("columns"))
    return (
        columns.selectExpr(
            "file_path", "row_count", "pos + 1 AS column_number", "col.*"
        )
        .groupBy("file_path", "column_number", "column_name", "inferred_type")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("null_count").alias("null_count"),
        )
    )


def _safe_folder_name(path_col: str) -> Column:
    """Build a unique, filesystem-safe folder name from the sanitized path and its checksum."""
    sanitized = regexp_replace(
        regexp_replace(path_col, r"\.csv\z", ""), "[^A-Za-z0-9-]+", "_"
    )
    stem = regexp_replace(right(sanitized, lit(150)), r"\A_", "")
    checksum = substring(sha2(path_col, 256), 1, 32)
    return concat_ws(".", nullif(stem, lit("")), checksum, lit("parquet"))
