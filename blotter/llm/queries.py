"""Queries that run each corpus operator, with production settings, on a data directory.

The directory contains ``documents`` (doc_id, text, lang, ...), ``labels`` (doc_id, quality) and
``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from blotter.llm.corpus import text_or_empty
from blotter.llm.language_id import fit_language_model, identify_languages
from blotter.llm.license_templates import COMMON_NAMES
from blotter.llm.licenses import scan_licenses
from blotter.llm.near_duplicates import find_near_duplicate_classes
from blotter.llm.neighbours import nearest_neighbours
from blotter.llm.packing import pack_documents
from blotter.llm.piece_codec import check_round_trip
from blotter.llm.quality_model import fit_quality_model, score_quality
from blotter.llm.quality_rules import assess_quality
from blotter.llm.repeats import cut_repeats
from blotter.llm.sharding import HashRing, assign_shards
from blotter.llm.vocabulary import load_vocabulary


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout of documents packed into training sequences of 512 to 8,192 tokens."""
    return pack_documents(read_documents(spark, data_dir), load_vocabulary()).drop(
        "digest"
    )


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards whose row counts differ by at most one.

    ``size`` is the text's byte length (0 if null) plus one for a separator. Shards are balanced by
    row count, so ``grown_shard``, the assignment after adding a shard, can't be derived from the
    key alone and is null.
    """
    manifest = read_documents(spark, data_dir).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    return assign_shards(manifest, HashRing(shards=16)).selectExpr(
        "row.*", "'rows' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def compression_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, compression ratios and quality rule results."""
    return assess_quality(read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` 25% from training."""
    documents = read_documents(spark, data_dir)
    held_out = _in_fold(2, folds=4)
    model = fit_language_model(documents.filter(~held_out), load_vocabulary())
    return identify_languages(documents, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license ``labels`` and highest similarity ``score``.

    The other columns summarize the *base* spans, which name one of the three common licenses:
    their count, their first and last start positions, and their labels.
    """
    names = [template.name for template in COMMON_NAMES]
    scanned = scan_licenses(read_documents(spark, data_dir))

    def format_labels(spans_column: str) -> Column:
        return array_join(sort_array(array_distinct(f"{spans_column}.label")), ",")

    return scanned.withColumn(
        "base", F.filter("spans", lambda s: s["name"].isin(names))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("spans").alias("labels"),
        coalesce(array_max("spans.similarity"), lit(0.0)).alias("score"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, identifying each cluster by its minimum document id."""
    return find_near_duplicate_classes(read_documents(spark, data_dir)).select(
        "doc_id", "class_id"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the 20 nearest neighbours of every twentieth vector, by inner product."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    neighbours = nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)
    return neighbours.orderBy("query_id", "rank")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of at least 400 bytes and summarize the result per document."""
    return cut_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's piece ids and whether they decode to exactly the original text."""
    return check_round_trip(read_documents(spark, data_dir), load_vocabulary())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding the ``held_out`` 20% from training."""
    documents = read_documents(spark, data_dir)
    held_out = _in_fold(0, folds=5)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = score_quality(
        documents, fit_quality_model(documents, labels.filter(~held_out))
    )
    predicted = (col("score") >= 0.3).cast("int").alias("predicted")
    passage_columns = scored.drop("doc_id", "score").columns
    return scored.select("doc_id", held_out, "score", predicted, *passage_columns)


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to ``fold``. Null ids are in no fold."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % folds).eqNullSafe(fold).alias("held_out")
