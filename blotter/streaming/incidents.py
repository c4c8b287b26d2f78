"""Stateful incident streams. No watermark is set because rows can arrive years late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, when
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.geo import has_coordinates
from blotter.functions.months import is_month
from blotter.operators.staging import clean
from blotter.schemas import INCIDENT_COLUMNS, INCIDENT_SCHEMA
from blotter.streaming import runner
from blotter.streaming.state import LARGE_STATE_CONF, deduplicate_stream
from blotter.workspace import read_if_present, write_and_reload

# With one state row per district and month, a few state partitions suffice at any cluster size.
_SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}

_QUALITY_SCHEMA = (
    "reported_by string, crime_month string, row_count bigint, unkeyed_rows bigint, "
    "unplaced_rows bigint, untyped_rows bigint"
)


def start_distinct(
    raw_incidents: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Clean and deduplicate incidents, appending each to the output exactly once."""
    deduplicated_df = deduplicate_stream(clean(raw_incidents.select(INCIDENT_COLUMNS)))

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_and_reload(batch_df, f"{output}/incidents/batch={batch_id}")

    return runner.start(
        deduplicated_df, output, append_batch, interval, "append", LARGE_STATE_CONF
    )


def read_distinct(spark: SparkSession, output: str) -> DataFrame:
    """Read the deduplicated incidents written by `start_distinct`."""
    return read_if_present(spark, f"{output}/incidents", INCIDENT_SCHEMA).drop("batch")


def start_quality(
    raw_incidents: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain row and missing-value counts per district and month. Invalid months become null."""
    month = when(is_month("crime_month"), col("crime_month")).alias("crime_month")
    counts = raw_incidents.groupBy("reported_by", month).agg(
        count("*").alias("row_count"),
        count_if(isnull("crime_id")).alias("unkeyed_rows"),
        count_if(~has_coordinates()).alias("unplaced_rows"),
        count_if(isnull("crime_type")).alias("untyped_rows"),
    )

    def overwrite_counts(batch_df: DataFrame, _: int) -> None:
        write_and_reload(batch_df, f"{output}/quality")

    return runner.start(
        counts, output, overwrite_counts, interval, "complete", _SMALL_STATE_CONF
    )


def read_quality(spark: SparkSession, output: str) -> DataFrame:
    """Read the data quality table maintained by `start_quality`."""
    return read_if_present(spark, f"{output}/quality", _QUALITY_SCHEMA)
