"""Input size estimation and partition sizing from file sizes, without running a Spark job."""

from pyspark.sql import DataFrame

from blotter import settings

_FILE_BYTES_PER_TASK = 16 << 20


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the stored size of the DataFrame's largest source table, without running a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        leaves.apply(index).computeStats().sizeInBytes()
        for index in range(leaves.size())
    )
    return max(int(str(size)) for size in sizes)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_files(files: DataFrame, *keys: str) -> DataFrame:
    """Repartition files that are expensive to decode, unless the input is large enough to skip it.

    A file or archive is a single value and so at most 2 GB. In a large enough input, no one file
    can cause a straggler task, and the input splits balance the work without a shuffle.
    """
    spark = files.sparkSession
    input_bytes = estimate_input_bytes(files)
    if input_bytes > settings.EVEN_INPUT_BYTES.get(spark):
        return files
    cores = spark.sparkContext.defaultParallelism
    num_partitions = cores * (1 + input_bytes // (cores * _FILE_BYTES_PER_TASK))
    # Files that tasks extract or read by path may be far larger than any source table.
    if "chunk" in files.columns:
        num_partitions = max(num_partitions, get_shuffle_partitions(files))
    return files.repartition(num_partitions, *keys)
