"""Monthly time series. A series table has key columns, a month index in ``month``, and counts.

It has one row per key and month, so it stays small enough for an unpartitioned window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lead, rank, sequence, when


def earliest_month() -> Column:
    """Return the earliest month across all series in the table."""
    return F.min("month").over(Window.partitionBy())


def latest_month() -> Column:
    """Return the latest month across all series in the table."""
    return F.max("month").over(Window.partitionBy())


def fill_gaps(
    series: DataFrame, keys: Sequence[str], last: Column, first: Column | None = None
) -> DataFrame:
    """Fill the missing months of each series with zero counts, up to and including ``last``.

    A series starts at ``first``, or at its own earliest month by default. Its rows must lie within
    these bounds.
    """
    count_exprs = [
        f"if(filled = month, {name}, 0) AS {name}"
        for name in series.drop(*keys, "month").columns
    ]
    window = Window.partitionBy(*keys).orderBy("month")
    month = col("month")
    start = (
        month
        if first is None
        else when(rank().over(window) == 1, first).otherwise(month)
    )
    end = coalesce(lead("month").over(window) - 1, last)
    return (
        series.withColumns({"span_start": start, "span_end": end})
        .withColumn("filled", explode(sequence("span_start", "span_end")))
        .selectExpr(*keys, "filled AS month", *count_exprs)
    )
