"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns. The first stage drops rows without usable text and the
third drops duplicates. The fourth recomputes ``n_chars``; other columns pass through unchanged,
including nulls. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from blotter.llm.corpus import use_small_batches
from blotter.llm.language_id import fit_language_model, filter_by_language
from blotter.llm.near_duplicates import drop_near_duplicates
from blotter.llm.packing import pack_documents
from blotter.llm.quality_rules import drop_low_quality
from blotter.llm.queries import read_documents
from blotter.llm.repeats import RepeatSearchConfig, remove_repeats
from blotter.llm.vocabulary import load_vocabulary
from blotter.workspace import keeps_only_result

# About 50 tokens, and shorter than any typical 50-word passage.
REPEATED_PASSAGE_BYTES = 200


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or too random."""
    use_small_batches(spark)
    return drop_low_quality(docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not confidently classified as one of the labelled languages.

    A corpus without labels provides no training data, so it is returned unfiltered.
    """
    use_small_batches(spark)
    model = fit_language_model(docs, load_vocabulary())
    return filter_by_language(docs, model) if model.languages else docs


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove the remaining duplicate passages and drop any documents left blank."""
    deduplicated_df = remove_repeats(
        docs, RepeatSearchConfig(min_bytes=REPEATED_PASSAGE_BYTES)
    )
    deduplicated_df = deduplicated_df.filter(col("text").rlike(r"\S"))
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the position of each document's tokens in the packed training sequences."""
    use_small_batches(spark)
    return pack_documents(docs, load_vocabulary()).drop("digest")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output of each stage."""
    return _materialize_stages(read_documents(spark, sf_dir), len(STAGES), sf_dir)


@keeps_only_result
def _materialize_stages(docs: DataFrame, num_stages: int, sf_dir: str) -> DataFrame:
    """Materialize the result of the first ``num_stages`` stages, deleting intermediate outputs."""
    if num_stages > 1:
        docs = _materialize_stages(docs, num_stages - 1, sf_dir)
    _, stage = STAGES[num_stages - 1]
    return stage(docs.sparkSession, docs, sf_dir)
