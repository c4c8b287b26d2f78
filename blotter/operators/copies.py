"""Operators for tables that store duplicate rows as a single row with a ``copies`` count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from blotter.operators.sizing import get_shuffle_partitions

_COPIES_PER_BLOCK = 1 << 18
_DRAW_RANGE = 1 << 40


def count_copies(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence counts in ``copies``."""
    return df.groupBy(df.columns).agg(count("*").alias("copies"))


def expand_copies(counts_df: DataFrame) -> DataFrame:
    """Explode each row into ``copies`` rows, numbered from 1 in ``copy``.

    Rows with large counts are split into blocks and expanded in separate tasks to avoid skew.
    """
    columns = counts_df.drop("copies").columns
    block_starts = sequence(lit(1), "copies", lit(_COPIES_PER_BLOCK))
    block_end = least("copies", col("first") + (_COPIES_PER_BLOCK - 1))
    return (
        counts_df.withColumn("first", explode(block_starts))
        .repartition(get_shuffle_partitions(counts_df), *columns, "first")
        .select(*columns, explode(sequence("first", block_end)).alias("copy"))
    )


def sample_copies(counts_df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample each copy independently with probability ``fraction``.

    Sampling is deterministic, based on a hash of the seed, the row and the copy number. Unlike with
    ``DataFrame.sample``, the result doesn't depend on partitioning, row order or task retries.
    """
    columns = counts_df.drop("copies").columns

    def is_sampled(copy_number: Column) -> Column:
        sample_hash = xxhash64(lit(seed), copy_number.cast("bigint"), *columns)
        return pmod(sample_hash, lit(_DRAW_RANGE)) < fraction * _DRAW_RANGE

    # Most rows have a single copy and can be filtered before the shuffle.
    candidates = counts_df.filter((col("copies") > 1) | is_sampled(lit(1)))
    return expand_copies(candidates).filter(is_sampled(col("copy"))).drop("copy")
