"""Spark helpers shared by the corpus operators: text columns, filters and model broadcasting."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, sha2, struct, substring, unhex
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from blotter.llm.arrays import BLOCK_BYTES, iter_text_blocks
from blotter.settings import configured

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Keep batches small, as several copies of each are held off-heap. Spark's default is 64 MiB.
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH = str(2 * BLOCK_BYTES)


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def text_digest() -> Column:
    """Return 128 bits of the text's SHA-256. Unlike the id, this key is never null or ambiguous."""
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32)).alias("digest")


def with_row_struct(documents_df: DataFrame, *columns: Column) -> DataFrame:
    """Nest each document in a ``row`` struct to avoid name collisions with the new ``columns``."""
    return documents_df.select(struct("*").alias("row"), *columns)


def rename_columns_by_position(df: DataFrame, preserved_col: str) -> DataFrame:
    """Rename all columns but ``preserved_col`` by position, as some names break Arrow transfer."""
    other_cols = set(df.drop(preserved_col).columns)
    return df.toDF(
        *(
            f"_{i}" if name in other_cols else preserved_col
            for i, name in enumerate(df.columns)
        )
    )


def map_texts(
    documents_df: DataFrame,
    map_fn: Callable[[pa.Array], Iterable],
    schema: str,
    passthrough_cols: Iterable[Column | str] = ("doc_id",),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document with ``passthrough_cols`` followed by the outputs of ``map_fn``.

    ``map_fn`` receives one block of texts at a time, with nulls replaced by empty strings, and
    returns one array per field of ``schema``. No shuffle is needed.
    """
    texts_df = documents_df.select(*passthrough_cols, text_or_empty().alias("text"))
    new_fields = StructType.fromDDL(schema).fields
    arrow_types = [to_arrow_type(field.dataType) for field in new_fields]
    output_schema = StructType(texts_df.drop("text").schema.fields + new_fields)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, block_bytes):
            arrays = [
                pa.array(*pair)
                for pair in zip(map_fn(block["text"]), arrow_types, strict=True)
            ]
            yield pa.record_batch(block.columns[:-1] + arrays, output_schema.names)

    return texts_df.mapInArrow(map_batches, output_schema)


def filter_texts(
    documents_df: DataFrame,
    predicate: Callable[[pa.Array], np.ndarray],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Filter rows by ``predicate``, keeping all columns. It receives texts as in `map_texts`."""

    def filter_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, block_bytes):
            yield block.filter(predicate(block["text"].fill_null("")))

    renamed_df = rename_columns_by_position(documents_df, "text").withColumn(
        "text", col("text").cast("string")
    )
    return renamed_df.mapInArrow(filter_batches, renamed_df.schema).toDF(
        *documents_df.columns
    )


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object from this package, including its code, once to each executor."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to a few megabytes, unless a size is already configured."""
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, _SMALL_BATCH)


def low_footprint_scope(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that enables small Arrow batches and eager shuffle file cleanup.

    A step's shuffle files are deleted once it is materialized. Otherwise they accumulate on the
    executors' disks until the JVM happens to run garbage collection.
    """
    batch_bytes = spark.conf.get(_BATCH_BYTES, _SMALL_BATCH)
    return configured(spark, {_SHUFFLE_CLEANUP: "true", _BATCH_BYTES: batch_bytes})
