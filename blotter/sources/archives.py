"""Read ZIP archives into DataFrames of member files.

A *members* table has ``archive_id``, ``fetched_at``, ``file_path``, ``file_bytes`` and ``problem``.
Each archive produces either all its members, with a null ``problem``, or one error row with no file
and the reason in ``problem``. Members larger than ``chunk_bytes`` span multiple rows, indexed by
``chunk``. Member names are treated as data and never used as extraction paths.
"""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, when
from pyspark.sql.pandas.types import from_arrow_schema

from blotter.operators.joins import lookup_join
from blotter.operators.sizing import get_shuffle_partitions, repartition_files
from blotter.sources import file_tasks, zip_tasks
from blotter.sources.file_tasks import BATCH_BYTES, CHUNK_BYTES
from blotter.workspace import materialize

cloudpickle.register_pickle_by_value(file_tasks)
cloudpickle.register_pickle_by_value(zip_tasks)

# Smaller downloads are assumed to be error pages or truncated transfers.
MIN_ARCHIVE_BYTES = 1_000_000
UNDERSIZED_ARCHIVE = "undersized_archive"
# Pass as ``chunk_bytes`` to avoid chunking any member that fits in a single binary value.
UNCHUNKED_MEMBER_BYTES = 2_000_000_000

_MEMBER_SCHEMA = from_arrow_schema(zip_tasks.MEMBER_SCHEMA)
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def check_sizes(
    archives_df: DataFrame, min_bytes: int = MIN_ARCHIVE_BYTES
) -> DataFrame:
    """Return each archive's size and whether it is at least ``min_bytes``."""
    size = octet_length("archive_bytes").cast("bigint")
    return archives_df.select(
        "archive_id", size.alias("size_bytes"), (size >= min_bytes).alias("accepted")
    )


def unzip(
    archives_df: DataFrame, min_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Extract the members of the archives in the ``archive_bytes`` column.

    Sets a small Arrow batch size on the session unless one is already configured, so a worker
    holds a few archives in memory at a time rather than its entire partition.
    """
    conf = archives_df.sparkSession.conf
    conf.set(_ARROW_BATCH_BYTES_KEY, conf.get(_ARROW_BATCH_BYTES_KEY, str(BATCH_BYTES)))
    meets_min_size = octet_length("archive_bytes") >= min_bytes
    checked_df = archives_df.select(
        "archive_id",
        "fetched_at",
        when(meets_min_size, col("archive_bytes")).alias("archive_bytes"),
        when(~meets_min_size, UNDERSIZED_ARCHIVE).alias("problem"),
    )
    repartitioned_df = repartition_files(checked_df, "archive_id", "fetched_at")
    return repartitioned_df.mapInArrow(
        partial(zip_tasks.unzip_values, chunk_bytes), _MEMBER_SCHEMA
    )


def list_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """List the archives at a file path, glob pattern or folder without reading their content."""
    listing_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return listing_df.selectExpr(
        "xxhash64(path) AS archive_id",
        "modificationTime AS fetched_at",
        "_metadata.file_path AS uri",
        "length AS size_bytes",
    )


def unzip_files(
    listing_df: DataFrame,
    min_bytes: int = 0,
    range_bytes: int = 32 << 20,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Extract the members of the archives listed by `list_archive_files`.

    Each archive's central directory is read once and split into member ranges, which separate
    tasks read directly from storage. A single archive of any size, even one containing the full
    history, can therefore be extracted in parallel across the cluster.
    """
    meets_min_size = col("size_bytes") >= max(min_bytes, 1)
    num_partitions = get_shuffle_partitions(listing_df)
    range_schema = from_arrow_schema(zip_tasks.RANGE_SCHEMA)
    members_df = materialize(
        listing_df.filter(meets_min_size)
        .mapInArrow(partial(zip_tasks.plan_ranges, range_bytes), range_schema)
        .repartition(num_partitions, "archive_id", "range")
        .mapInArrow(partial(zip_tasks.unzip_ranges, chunk_bytes), _MEMBER_SCHEMA)
    )
    corrupt_df = members_df.filter("problem IS NOT NULL").distinct()
    undersized_df = listing_df.filter(~meets_min_size).select(
        "archive_id", "fetched_at", lit(UNDERSIZED_ARCHIVE).alias("problem")
    )
    valid_df = lookup_join(
        members_df, corrupt_df.select("archive_id"), ["archive_id"], "left_anti"
    )
    return valid_df.unionByName(corrupt_df).unionByName(
        undersized_df, allowMissingColumns=True
    )
