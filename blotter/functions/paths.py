"""Column expressions that extract metadata from the paths of delivered files."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    concat,
    endswith,
    left,
    length,
    lit,
    split,
    substring_index,
    transform,
    when,
)

from blotter.schemas import INCIDENT, OUTCOME


def basename(path: Column | str) -> Column:
    """Return the last component of the path."""
    return substring_index(path, "/", -1)


def dirname(path: Column | str) -> Column:
    """Return the path up to its last slash, or an empty string for a top-level entry."""
    return left(path, length(path) - length(basename(path)) - 1)


def source_month(path: Column | str) -> Column:
    """Return the parent directory's name, which by convention is the delivery month."""
    return substring_index(substring_index(concat(lit("/"), path), "/", -2), "/", 1)


def get_ancestor_dirs(directory: Column | str) -> Column:
    """Return all ancestors of the directory, from the root down."""
    segments = split(directory, "/")
    prefixes = transform(
        segments, lambda _, depth: array_join(F.slice(segments, 1, depth), "/")
    )
    return array_except(prefixes, array(directory))


def infer_file_kind(path: Column | str) -> Column:
    """Return `OUTCOME` if the file name contains "outcomes", otherwise `INCIDENT`."""
    return when(basename(path).contains("outcomes"), OUTCOME).otherwise(INCIDENT)


def is_csv(path: Column | str) -> Column:
    """Check whether the path ends in ``.csv`` (case-sensitive)."""
    return endswith(path, lit(".csv"))
