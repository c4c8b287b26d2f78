"""Two-decimal percentages, computed with integer arithmetic so that ties always round up."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function


def percent_of(count: Column, total: Column) -> Column:
    """Return ``100 * count / total`` for two counts, rounded half up to two decimals."""
    return call_function("div", count * 20000 + total, total * 2) / 100


def to_basis_points(percent: Column) -> Column:
    """Convert a two-decimal percentage to integer basis points, which can be summed exactly."""
    return F.round(percent * 100).cast("bigint")
