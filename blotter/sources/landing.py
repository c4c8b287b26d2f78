"""Shared stream reader settings for landing files."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# Process a backlog in micro-batches of this size to limit the work lost if the stream stops.
BYTES_PER_BATCH = 1 << 40

# By default Spark ignores files over a week older than the newest one, which can skip copied files.
_MAX_FILE_AGE = "36500d"


def create_landing_reader(
    spark: SparkSession, schema: str, bytes_per_batch: int
) -> DataStreamReader:
    """Create a stream reader that reads each file once, regardless of age, in bounded batches."""
    reader = spark.readStream.schema(schema)
    return reader.options(maxBytesPerTrigger=bytes_per_batch, maxFileAge=_MAX_FILE_AGE)
