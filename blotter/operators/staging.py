"""Cleaning of raw rows for staging. Incidents and outcomes go through the same three steps."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    grouping,
    isnotnull,
    rand,
    when,
    xxhash64,
)

from blotter.operators.joins import (
    get_sample_fraction,
    collect_if_small,
    is_hot_key,
    build_salt_table,
    lookup_join,
)
from blotter.schemas import MISSING_COORDINATE, MISSING_TEXT

# Minimum number of rows with a crime id for a file to be staged.
MIN_FILE_ROWS = 2


def drop_missing_keys(rows: DataFrame) -> DataFrame:
    """Drop rows with a null crime id, since they cannot be joined."""
    return rows.filter("crime_id IS NOT NULL")


def find_sparse_files(rows: DataFrame, min_rows: int = MIN_FILE_ROWS) -> DataFrame:
    """Return the ``source_file`` values that have fewer than ``min_rows`` rows."""
    row_counts = rows.groupBy("source_file").count()
    return row_counts.filter(col("count") < min_rows).select("source_file")


def drop_sparse_files(rows: DataFrame, min_rows: int = MIN_FILE_ROWS) -> DataFrame:
    """Drop all rows from files that have fewer than ``min_rows`` rows."""
    return lookup_join(
        rows, find_sparse_files(rows, min_rows), ["source_file"], "left_anti"
    )


def fill_missing(
    rows: DataFrame,
    text_fill: str = MISSING_TEXT,
    coordinate_fill: float = MISSING_COORDINATE,
) -> DataFrame:
    """Fill null text and null or NaN coordinates, so they group and count like other values."""
    fill_values = {"string": text_fill, "double": coordinate_fill}
    # Leave the join key unchanged so that filters on it are still pushed down to the scan.
    dtypes = rows.drop("crime_id").dtypes
    return rows.fillna(
        {name: fill_values[dtype] for name, dtype in dtypes if dtype in fill_values}
    )


def clean(rows: DataFrame) -> DataFrame:
    """Apply the stateless, row-level steps of `stage`, which also work on streaming DataFrames."""
    return fill_missing(drop_missing_keys(rows))


def stage(rows: DataFrame, min_rows: int = MIN_FILE_ROWS) -> DataFrame:
    """Drop rows with null keys, then files left with too few rows, and fill missing values."""
    return fill_missing(drop_sparse_files(drop_missing_keys(rows), min_rows))


def stage_and_find_hot_ids(
    rows: DataFrame, min_rows: int = MIN_FILE_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Return the results of `stage` and `detect_hot_keys` on the id, from one statistics scan."""
    keyed_rows = drop_missing_keys(rows)
    sampled_hash = when(
        rand(0) < get_sample_fraction(rows), xxhash64("crime_id")
    ).alias("key_hash")
    is_sparse_or_hot = when(col("is_file"), col("count") < min_rows).otherwise(
        isnotnull("key_hash") & is_hot_key(rows, col("count"))
    )
    flagged_groups = (
        keyed_rows.select("source_file", sampled_hash)
        .groupingSets([["source_file"], ["key_hash"]], "source_file", "key_hash")
        .agg((grouping("key_hash") == 1).alias("is_file"), count("*").alias("count"))
        .filter(is_sparse_or_hot)
    )
    collected = collect_if_small(flagged_groups)
    stats = flagged_groups if collected is None else collected
    sparse_files = stats.filter("is_file").select("source_file")
    hot_key_counts = stats.filter("NOT is_file")
    if collected is None:
        valid_rows = lookup_join(keyed_rows, sparse_files, ["source_file"], "left_anti")
        hot_keys = build_salt_table(hot_key_counts)
    else:
        # Size estimates and emptiness checks on subsets of a small local table trigger no job.
        valid_rows = keyed_rows.join(
            broadcast(sparse_files), "source_file", "left_anti"
        )
        hot_keys = (
            None if hot_key_counts.isEmpty() else build_salt_table(hot_key_counts)
        )
    return fill_missing(valid_rows), hot_keys
