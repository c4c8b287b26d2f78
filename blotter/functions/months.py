"""Conversions between ``YYYY-MM`` strings and an integer index that simplifies month arithmetic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, floor, lit, lpad, substring, when

from blotter.functions.text import matches_fully

CALENDAR_MONTH = r"[0-9]{4}-(?:0[1-9]|1[0-2])"


def is_month(text: Column | str) -> Column:
    """Check whether the entire string is a valid ``YYYY-MM`` month."""
    return matches_fully(text, CALENDAR_MONTH)


def parse_month_index(text: Column | str) -> Column:
    """Parse ``YYYY-MM`` into months since January of year 0. Return null for invalid input."""
    return when(is_month(text), _parse_month_index_unchecked(text))


def with_calendar_month(df: DataFrame, text: Column | str) -> DataFrame:
    """Filter to rows where ``text`` is a valid month and add its month index as ``month``."""
    return df.filter(is_month(text)).withColumn(
        "month", _parse_month_index_unchecked(text)
    )


def format_month_index(index: Column | str) -> Column:
    """Format a month index as ``YYYY-MM``. This is the inverse of `parse_month_index`."""
    index = col(index) if isinstance(index, str) else index
    year = floor(index / 12).cast("string")
    month = (index % 12 + 1).cast("string")
    return concat(lpad(year, 4, "0"), lit("-"), lpad(month, 2, "0"))


def _parse_month_index_unchecked(text: Column | str) -> Column:
    year = substring(text, 1, 4).try_cast("int")
    month = substring(text, 6, 2).try_cast("int")
    return year * 12 + month - 1
