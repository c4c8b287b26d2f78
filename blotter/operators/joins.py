"""Skew-aware equi-joins for data where a single key accounts for a large share of the rows.

The joins run short Spark jobs to profile their inputs, regardless of size, and write no files.
"""

from collections.abc import Sequence
from functools import cached_property, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from blotter import settings
from blotter.operators.sizing import get_shuffle_partitions

# Hot keys are hashed into this many slots, which bounds the size of the salt table. A non-hot key
# that collides with a hot key is salted too, which is harmless.
_NUM_HASH_SLOTS = 1 << 20
# Expected number of sampled rows for a key that is exactly at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 100
_SAMPLES_PER_SALT_BUCKET = 20
# Salt buckets are hash-partitioned, so several per task are needed to balance the load.
_SALT_BUCKETS_PER_TASK = 8

# A table within both limits is collected by the job that checks its size, so it is computed once.
_MAX_COLLECT_ROWS = 10_000
_MAX_COLLECT_ROW_BYTES = 1024

# With 64-bit words, these give the Bloom filter a false positive rate of about 1 in 200.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def get_sample_fraction(df: DataFrame) -> float:
    """Return the sampling fraction needed to detect hot keys."""
    return min(1.0, _SAMPLES_PER_HOT_KEY / settings.HOT_KEY_ROWS.get(df.sparkSession))


def is_hot_key(df: DataFrame, sample_count: Column) -> Column:
    """Check whether a key's sample count indicates too many rows for a single task."""
    return sample_count >= settings.HOT_KEY_ROWS.get(
        df.sparkSession
    ) * get_sample_fraction(df)


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the salt table (see `build_salt_table`) for keys with too many rows for one task.

    Key frequencies are estimated from a small sample. Estimation errors affect how `salted_join`
    distributes its work, but never its result.
    """
    sampled_keys = df.select(*keys).sample(get_sample_fraction(df), seed=0)
    sample_counts = sampled_keys.groupBy(xxhash64(*keys).alias("key_hash")).count()
    return build_salt_table(sample_counts.filter(is_hot_key(df, col("count"))))


def build_salt_table(sample_counts: DataFrame) -> DataFrame | None:
    """Compute salt bucket counts per hash slot from hot keys' ``key_hash`` and sample ``count``.

    Return None if there are no hot keys.
    """
    num_buckets = ceil(F.max("count") / _SAMPLES_PER_SALT_BUCKET)
    num_buckets = least(
        num_buckets, lit(_SALT_BUCKETS_PER_TASK * get_shuffle_partitions(sample_counts))
    ).cast("int")
    by_slot = sample_counts.groupBy(
        pmod("key_hash", lit(_NUM_HASH_SLOTS)).alias("_slot")
    )
    collected = by_slot.agg(num_buckets.alias("_lanes")).toArrow()
    return (
        sample_counts.sparkSession.createDataFrame(collected)
        if len(collected)
        else None
    )


def with_salt_bucket_count(
    df: DataFrame, keys: Sequence[str], salt_table: DataFrame
) -> DataFrame:
    """Add ``_lanes``, the number of salt buckets for each row's key (1 for non-hot keys)."""
    slot = pmod(xxhash64(*keys), lit(_NUM_HASH_SLOTS))
    joined = df.join(broadcast(salt_table), slot == col("_slot"), "left")
    return joined.drop("_slot").fillna({"_lanes": 1})


def split_by_hot_keys(
    df: DataFrame, keys: Sequence[str], salt_table: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into rows with non-hot keys and rows with hot keys, in that order."""
    with_bucket_counts = with_salt_bucket_count(df, keys, salt_table)
    return with_bucket_counts.filter("_lanes = 1").drop(
        "_lanes"
    ), with_bucket_counts.filter("_lanes > 1").drop("_lanes")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_table: DataFrame | None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, spreading each hot key across salt buckets.

    Only right-side rows with hot keys are replicated, once per bucket, so each pair of rows still
    matches exactly once. The salt is derived from the row and its input partition, which spreads
    duplicate rows too and keeps the salt deterministic across task retries.
    """
    if salt_table is None:
        return left.join(right, list(keys), how)
    row_hash = F.hash(spark_partition_id(), _serialize_row(left))
    salt = when(col("_lanes") > 1, pmod(row_hash, "_lanes")).otherwise(0)
    all_salts = explode(sequence(lit(0), col("_lanes") - 1))
    salted_left = (
        with_salt_bucket_count(left, keys, salt_table)
        .withColumn("_lane", salt)
        .drop("_lanes")
    )
    replicated_right = (
        with_salt_bucket_count(right, keys, salt_table)
        .withColumn("_lane", all_salts)
        .drop("_lanes")
    )
    return salted_left.join(replicated_right, [*keys, "_lane"], how).drop("_lane")


def shuffle_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `salted_join` on the left side's hot keys, for a right side that grows with the left.

    The sort-merge hint keeps the plan the same at every size. Without it, Spark would broadcast a
    right side that is small on disk, no matter how large its arrays become in memory.
    """
    return salted_join(
        left, right.hint("merge"), keys, how, detect_hot_keys(left, keys)
    )


def split_skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_table: DataFrame | None,
) -> DataFrame:
    """Return the same rows as `salted_join`, joining hot and non-hot keys separately.

    Non-hot keys are joined without a salt, so a right side that was just grouped by the join keys
    isn't shuffled again. Both sides are read twice, so they should come directly from a shuffle.
    """
    if salt_table is None:
        return left.join(right, list(keys), how)
    non_hot_rows, hot_rows = split_by_hot_keys(left, keys, salt_table)
    _, hot_right = split_by_hot_keys(right, keys, salt_table)
    hot_rows = salted_join(hot_rows, hot_right, keys, how, salt_table)
    return non_hot_rows.join(right, list(keys), how).unionByName(hot_rows)


def collect_if_small(df: DataFrame) -> DataFrame | None:
    """Collect into a local DataFrame, or return None if the row count or any row is too large."""
    schema = df.schema.toNullable()
    row = when(
        octet_length(_serialize_row(df)) <= _MAX_COLLECT_ROW_BYTES,
        struct("*").cast(schema),
    )
    max_rows = min(_MAX_COLLECT_ROWS, settings.BROADCAST_ROWS.get(df.sparkSession))
    (rows,) = df.select(row.alias("row")).limit(max_rows + 1).toArrow().columns
    if len(rows) > max_rows or rows.null_count:
        return None
    return df.sparkSession.createDataFrame(pa.table(rows.flatten(), df.columns), schema)


class LookupTable:
    """A lookup table that is usually, but not always, small enough to broadcast.

    Its size is checked before the first join. Within the broadcast limits it is broadcast to avoid
    a shuffle; otherwise a salted shuffle join is used. The size check only caches very small
    tables, so a table that is expensive to compute should be materialized first.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self._table, self._keys = table, list(keys)

    def join(self, df: DataFrame, how: str) -> DataFrame:
        """Join ``df``, as the left side, to the lookup table."""
        if self._small is not None:
            return df.join(broadcast(self._small), self._keys, how)
        return shuffle_join(df, self._table, self._keys, how)

    @cached_property
    def _small(self) -> DataFrame | None:
        table = self._table
        spark = self._table.sparkSession
        if (collected := collect_if_small(table)) is not None:
            return collected
        row_count, size_bytes = table.agg(
            count("*"), F.sum(octet_length(_serialize_row(table)))
        ).first()
        within_row_limit = row_count <= settings.BROADCAST_ROWS.get(spark)
        return (
            table
            if within_row_limit and size_bytes <= settings.BROADCAST_BYTES.get(spark)
            else None
        )


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``table`` using a single-use `LookupTable`."""
    return LookupTable(table, keys).join(df, how)


class BloomKeyFilter:
    """Filter large tables by a much smaller set of distinct keys without shuffling them in full.

    The keys are encoded in a Bloom filter that stays within the broadcast limit. Only rows that
    pass it reach the exact join, so a saturated filter is slower but doesn't change the result.
    The keys are read several times and should be materialized first.
    """

    def __init__(self, keys: DataFrame):
        max_words = settings.BROADCAST_ROWS.get(keys.sparkSession)
        num_words = max(1, min(max_words, keys.count() // _KEYS_PER_WORD))
        bits = (
            call_function(
                "shiftleft", lit(1).cast("long"), F.hash(lit(seed), *keys.columns)
            )
            for seed in range(_BITS_PER_KEY)
        )
        self._keys = keys
        self._mask = reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
        self._word = pmod(xxhash64(*keys.columns), lit(num_words))

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that match one of the keys."""
        keys = self._keys
        word_index = self._word
        mask = self._mask
        bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        might_contain = (word_index == col("_word")) & (
            col("_bits").bitwiseAND(mask) == mask
        )
        candidates = df.join(broadcast(bloom_filter), might_contain, "left_semi")
        return shuffle_join(candidates, keys, keys.columns, "left_semi")


def _serialize_row(df: DataFrame) -> Column:
    """Serialize a row to a string so it can be hashed and sized regardless of column types."""
    return struct(*df.columns).cast("string")
