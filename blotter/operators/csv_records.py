"""Split the ``file_bytes`` of CSV files into records, and large files into smaller CSVs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    lit,
    octet_length,
    posexplode_outer,
    sequence,
    size,
    transform,
    try_element_at,
    when,
)

from blotter.functions import csv_text
from blotter.operators.sizing import repartition_files

_LARGE_FILE_THRESHOLD_BYTES = 4 << 20
_RECORDS_PER_PIECE = 20_000


def with_records(files: DataFrame) -> DataFrame:
    """Add each file's ``header`` column names and unparsed ``records``.

    Both are null if the content is invalid UTF-8, has no header or ends inside a quoted field.
    """
    lines = col("lines")
    is_readable = csv_text.is_complete_record(try_element_at(lines, lit(-1)))
    return (
        files.withColumn("lines", csv_text.split_records(col("file_bytes")))
        .withColumn("header", when(is_readable, csv_text.field_values(get(lines, 0))))
        .withColumn(
            "records", expr("if(header IS NULL, NULL, slice(lines, 2, size(lines)))")
        )
        .drop("lines")
    )


def get_chunk_columns(files: DataFrame) -> list[str]:
    """Return a list with the chunk index column, or an empty list if the source has none."""
    return ["chunk"] if "chunk" in files.columns else []


def is_large_file() -> Column:
    """Check whether a file is too large to process in a single task."""
    return octet_length("file_bytes") > _LARGE_FILE_THRESHOLD_BYTES


def split_and_repartition_files(files: DataFrame) -> DataFrame:
    """Split large files into smaller CSVs and repartition all files across tasks.

    Each split repeats the file's header and has a zero-based index in ``piece``. If a file is
    unreadable, so is its last split.
    """
    content = col("file_bytes")
    split_contents = transform(
        sequence(lit(2), size("lines"), lit(_RECORDS_PER_PIECE)),
        lambda start: csv_text.join_records(
            get("lines", 0), F.slice("lines", start, _RECORDS_PER_PIECE)
        ),
    )
    contents = when(size("lines") > 1, split_contents).otherwise(array(content))
    metadata_columns = files.drop("file_bytes").columns
    splits = files.withColumn(
        "lines", when(is_large_file(), csv_text.split_records(content))
    ).select(*metadata_columns, posexplode_outer(contents).alias("piece", "file_bytes"))
    return repartition_files(splits, *metadata_columns, "piece")
