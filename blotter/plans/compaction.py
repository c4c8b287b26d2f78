"""Compaction of the staged tables, which accumulate a small file with every small delivery."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, lit

from blotter.concurrency import run_concurrently
from blotter.schemas import INCIDENT, OUTCOME
from blotter.sources.stores import OutputLayout, staged_table
from blotter.workspace import materialize

TARGET_FILE_BYTES = 128 << 20


def compact_staged(
    spark: SparkSession, path: str, kind: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a staged table in place without changing its rows. Safe to rerun if interrupted.

    Returns one row per month with ``files_before``, plus the ``files_after``, ``bytes_after``,
    ``row_count`` and distinct ``crimes`` read from the compacted table.
    """
    table = staged_table(spark, path, kind)
    table.recover()
    files_before = materialize(
        table.volumes().selectExpr("source_month", "files AS files_before")
    )
    table.compact_files(target_bytes)
    crime_counts = (
        table.read()
        .groupBy("source_month")
        .agg(count_distinct("crime_id").alias("crimes"))
    )
    monthly_stats = files_before.join(table.volumes(), "source_month").join(
        crime_counts, "source_month"
    )
    return monthly_stats.withColumn("kind", lit(kind)).selectExpr(
        "kind",
        "source_month",
        "files_before",
        "files AS files_after",
        "bytes AS bytes_after",
        "rows AS row_count",
        "crimes",
    )


def compact_output(
    spark: SparkSession, output: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Run `compact_staged` on both staged tables in an output folder."""
    compactions = [
        partial(
            compact_staged, spark, OutputLayout(output).staged(kind), kind, target_bytes
        )
        for kind in (INCIDENT, OUTCOME)
    ]
    return DataFrame.union(*run_concurrently(spark, compactions))
