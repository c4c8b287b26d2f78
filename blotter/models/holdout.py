"""Time-based split of incidents into training and holdout sets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from blotter.functions.months import is_month


def split_by_month(
    df: DataFrame, label_col: str, cutoff: str
) -> tuple[DataFrame, DataFrame]:
    """Split into training rows (labelled, with a valid month before ``cutoff``) and the rest."""
    is_valid = isnotnull(label_col) & isnotnull("crime_month") & is_month("crime_month")
    is_train = is_valid & (col("crime_month") < cutoff)
    return df.filter(is_train), df.filter(~is_train)
