"""Maintain the latest outcome for each crime from an out-of-order stream of outcomes.

Spark's keyed state holds min/max aggregates per crime, so the result is unaffected by duplicates or
arrival order, and a micro-batch never reads the stored table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, expr, negate
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.months import format_month_index
from blotter.operators.lifecycle import filter_dated_outcomes
from blotter.operators.staging import drop_missing_keys
from blotter.sources.revisions import RevisedTable
from blotter.streaming import runner
from blotter.streaming.state import LARGE_STATE_CONF, get_bucketed_table, with_bucket

_SCHEMA = (
    "crime_id string, latest_outcome string, first_month string, latest_month string"
)


def start_latest(
    raw_outcomes: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the crimes whose latest outcome or month range changed in each micro-batch."""
    crimes_df = (
        filter_dated_outcomes(drop_missing_keys(raw_outcomes))
        .withColumn("seen", current_timestamp())
        .groupBy("crime_id")
        .agg(
            expr("min(struct(-month AS age, outcome_type, seen)) AS latest"),
            expr("min(struct(month, seen)) AS earliest"),
        )
    )
    # current_timestamp() is constant within a micro-batch, so it identifies the rows that the batch
    # changed. If two batches share a timestamp, an unchanged row is harmlessly rewritten.
    batch_time = current_timestamp()
    changed_df = crimes_df.filter(
        (col("latest.seen") == batch_time) | (col("earliest.seen") == batch_time)
    ).select(
        "crime_id",
        col("latest.outcome_type").alias("latest_outcome"),
        format_month_index("earliest.month").alias("first_month"),
        format_month_index(negate("latest.age")).alias("latest_month"),
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table = _table(batch_df.sparkSession, output)
        table.revise(with_bucket(batch_df))
        table.compact_if_due()

    return runner.start(
        changed_df, output, upsert_batch, interval, "update", LARGE_STATE_CONF
    )


def read_latest(spark: SparkSession, output: str) -> DataFrame:
    """Read the table maintained by `start_latest`."""
    return _table(spark, output).read().drop("bucket")


def _table(spark: SparkSession, output: str) -> RevisedTable:
    return get_bucketed_table(spark, f"{output}/latest", _SCHEMA, "crime_id")
