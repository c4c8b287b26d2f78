"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, spark_partition_id, when

from blotter.operators.joins import lookup_join
from blotter.workspace import keeps_only_result, materialize

# True if a bucket of `count` rows with cumulative count `reached` holds a median of `total` rows.
_IS_MEDIAN_BUCKET = "2 * reached >= total AND 2 * (reached - count) <= total"


@keeps_only_result
def exact_medians(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute ``median_<column>`` for each column per group. Keys and values must not be null.

    Spark's built-in median collects a group's values in a single buffer. Instead, this
    range-partitions the distinct values into equal-sized buckets, uses cumulative row counts to
    find the buckets that contain a median position, and sorts only those.
    """
    group_keys = [*keys, "column"]
    value_counts = (
        df.unpivot(keys, columns, "column", "value")
        .groupBy(*group_keys, "value")
        .count()
    )
    partitioned = materialize(
        value_counts.repartitionByRange(*group_keys, "value").withColumn(
            "slice", spark_partition_id()
        )
    )
    row_count = F.sum("count")
    group_window = Window.partitionBy(group_keys)
    median_buckets = (
        partitioned.groupBy(*group_keys, "slice")
        .agg(F.sum("count").alias("count"))
        .withColumn("reached", row_count.over(group_window.orderBy("slice")))
        .withColumn("total", row_count.over(group_window))
        .filter(_IS_MEDIAN_BUCKET)
        .selectExpr(*group_keys, "slice", "total", "reached - count AS skipped")
    )
    bucket_window = Window.partitionBy(*group_keys, "slice").orderBy("value")
    middle_values = (
        lookup_join(partitioned, median_buckets, [*group_keys, "slice"])
        .withColumn("reached", col("skipped") + row_count.over(bucket_window))
        .filter(_IS_MEDIAN_BUCKET)
    )
    return middle_values.groupBy(*keys).agg(
        *(
            avg(when(col("column") == name, col("value"))).alias(f"median_{name}")
            for name in columns
        )
    )
