"""Streaming state: deduplication in Spark's state store, and logs looked up by crime id.

Neither expires, because rows can arrive years late.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from blotter.operators.joins import lookup_join
from blotter.sources.revisions import RevisedTable

# State with one row per incident or crime is large, so keep it on disk and checkpoint only changes.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_NUM_BUCKETS = 16
# Maximum number of ids to push down to the Parquet reader so it can skip non-matching pages.
_MAX_IN_LIST_IDS = 1000


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each row in the micro-batch where it first appears.

    Rows are deduplicated map-side first, so a heavily duplicated row does not skew the shuffle.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    # Adding zero normalizes -0.0 to 0.0.
    df = df.withColumns(
        {name: col(name) + 0.0 for name, dtype in df.dtypes if dtype == "double"}
    )
    return df.mapInArrow(deduplicate_batches, df.schema.toNullable()).dropDuplicates()


def get_bucketed_table(
    spark: SparkSession, path: str, schema: str, key: str
) -> RevisedTable:
    """Return a table that is hash-partitioned and sorted by ``crime_id``."""
    layout = {"partition_by": "bucket", "sort_by": "crime_id", "keys": (key,)}
    return RevisedTable(
        spark, path, f"{schema}, bucket string", starts_empty=True, **layout
    )


def with_bucket(df: DataFrame) -> DataFrame:
    """Add the partition column used by `get_bucketed_table`."""
    return df.withColumn(
        "bucket", pmod(xxhash64("crime_id"), lit(_NUM_BUCKETS)).cast("string")
    )


@dataclass(frozen=True)
class CrimeLog:
    """A log of rows tagged with their ``batch`` id. Replaying a batch replaces its rows."""

    spark: SparkSession
    path: str
    schema: str

    def add(self, batch_df: DataFrame) -> None:
        """Write one micro-batch to the log."""
        self._table.revise(with_bucket(batch_df))
        self._table.compact_if_due()

    def before(self, batch_id: int, lookup_df: DataFrame) -> DataFrame:
        """Return the rows logged before ``batch_id`` for the crime ids in ``lookup_df``.

        Small id sets use partition pruning and predicate pushdown to skip non-matching data.
        """
        self._table.recover()
        keys_df = with_bucket(lookup_df.select("crime_id").distinct())
        key_rows = keys_df.take(_MAX_IN_LIST_IDS + 1)
        if len(key_rows) > _MAX_IN_LIST_IDS:
            matched_df = lookup_join(
                self._table.read(), keys_df, ["crime_id"], "left_semi"
            )
        else:
            matched_df = self._table.read_partitions(
                sorted({row.bucket for row in key_rows})
            )
            matched_df = matched_df.filter(
                col("crime_id").isin([row.crime_id for row in key_rows])
            )
        return matched_df.filter(col("batch") < batch_id).drop("bucket")

    @property
    def _table(self) -> RevisedTable:
        return get_bucketed_table(
            self.spark, self.path, f"{self.schema}, batch bigint", "batch"
        )
