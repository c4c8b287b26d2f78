"""License detection by n-gram matching and diagonal voting, using only DataFrame operations.

Each word n-gram of a document is hashed and joined to an inverted index of template n-grams. A
match votes for the *diagonal* ``text position - template position``. All matches of an exact copy
fall on one diagonal, and each inserted or deleted word shifts later matches to an adjacent one.
Nearby diagonals are therefore merged into a span, which is then verified by how much of the
template its matches cover in order.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    arrays_zip,
    broadcast,
    coalesce,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    from_json,
    greatest,
    isnull,
    lag,
    least,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    sort_array,
    struct,
    when,
    xxhash64,
)

from blotter.llm.corpus import text_or_empty
from blotter.llm.license_templates import TEMPLATES, Template
from blotter.operators.copies import expand_copies

# Matches a word in lowercased text: a run of ASCII letters, digits and non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_DOCUMENT_COLUMNS = ["doc_id", "text_hash", "n_words"]
_TEMPLATE_COLUMNS = ["name", "label", "length"]


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    ngram_size: int = 3,
    max_exact_words: int = 8,
    max_gap: int = 6,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and verified ``spans`` per document, including duplicates.

    A span has zero-based ``first_word`` and ``last_word``, its template's ``name`` and ``label``,
    and a ``similarity``: the matched word count divided by the template or span length, whichever
    is greater. Templates of up to ``max_exact_words`` words must match exactly, and each occurrence
    is a separate span. Longer templates must reach ``min_similarity`` and tolerate insertions or
    deletions of up to ``max_gap`` words at a time. Null and empty texts have no words or spans.

    Texts are scanned in full in a single pass, and only matches are shuffled.
    """
    template_index = _build_template_index(
        documents.sparkSession, templates, ngram_size
    )
    effective_ngram_size = least("length", lit(ngram_size))
    requires_exact_match = F.col("length") <= max_exact_words
    is_sentinel = isnull("name")

    diagonal = (F.col("position") - F.col("offset")).alias("diagonal")
    diagonals = (
        _find_ngram_matches(documents, template_index, ngram_size)
        .groupBy(*_DOCUMENT_COLUMNS, *_TEMPLATE_COLUMNS, diagonal)
        .agg(
            collect_set(struct("position", "offset")).alias("hits"),
            count("*").alias("n"),
        )
    )
    # Treat a single match on a diagonal as noise, unless the template has only one n-gram.
    min_hits = least(lit(2), F.col("length") - effective_ngram_size + 1)
    diagonals = diagonals.filter(is_sentinel | (F.size("hits") >= min_hits))

    doc_window = Window.partitionBy(*_DOCUMENT_COLUMNS).orderBy("name", "diagonal")
    gap = F.col("diagonal") - lag("diagonal").over(doc_window)
    begins_span = ~gap.between(0, when(requires_exact_match, 0).otherwise(max_gap))
    spans = (
        diagonals.withColumn("begins_span", begins_span)
        .withColumn("span", count_if("begins_span").over(doc_window))
        .groupBy(*_DOCUMENT_COLUMNS, *_TEMPLATE_COLUMNS, "span")
        .agg(flatten(collect_list("hits")).alias("hits"), F.sum("n").alias("n"))
        .withColumn("chain", _chain_matches(sort_array("hits"), effective_ngram_size))
    )

    start = array_min("hits")["position"]
    end = F.col("chain.position") + effective_ngram_size - 1
    similarity = F.col("chain.matched") / greatest("length", end - start + 1)
    is_verified = similarity >= when(requires_exact_match, 1.0).otherwise(
        min_similarity
    )
    span = struct(
        start.cast("bigint").alias("first_word"),
        end.cast("bigint").alias("last_word"),
        "name",
        "label",
        similarity.alias("similarity"),
    )
    document_spans = spans.groupBy(*_DOCUMENT_COLUMNS).agg(
        sort_array(collect_list(when(~is_sentinel & is_verified, span))).alias("spans"),
        F.sum(when(is_sentinel, F.col("n"))).alias("copies"),
    )
    return expand_copies(document_spans).select("doc_id", "n_words", "spans")


def _with_words(df: DataFrame, *columns: Column | str) -> DataFrame:
    words = regexp_extract_all(lower(text_or_empty()), lit(_WORD), 0)
    return df.select(*columns, words.alias("words"))


def _explode_word_windows(ngram_size: int) -> Column:
    """Explode words into a sliding ``window`` per ``position``, or one null row if empty."""
    shifted = [
        F.slice("words", n + 1, F.size("words")).alias(f"w{n}")
        for n in range(ngram_size)
    ]
    return posexplode_outer(arrays_zip(*shifted)).alias("position", "window")


def _ngram_columns(size: int) -> list[Column]:
    return [F.col(f"window.w{n}") for n in range(size)]


def _build_template_index(
    spark: SparkSession, templates: Sequence[Template], ngram_size: int
) -> dict[int, DataFrame]:
    """Build an inverted index from n-gram hash to template positions for each n-gram size.

    A template shorter than ``ngram_size`` is indexed as a single n-gram.
    """
    json_col = lit(json.dumps([template._asdict() for template in templates]))
    records = from_json(
        json_col, "array<struct<name: string, label: string, text: string>>"
    )
    templates_df = spark.tvf.inline(records)
    tokenized = _with_words(templates_df, "name", "label").withColumn(
        "length", F.size("words")
    )
    sizes = {min(row.length, ngram_size) for row in tokenized.collect()}
    if (
        not sizes
        or 0 in sizes
        or len({name for name, _, _ in templates}) < len(templates)
    ):
        raise ValueError(
            "A scan needs templates, each with a word and a name of its own"
        )
    windows = tokenized.coalesce(1).select(
        *_TEMPLATE_COLUMNS, _explode_word_windows(ngram_size)
    )

    def build_postings(size: int) -> DataFrame:
        ngram = concat_ws(" ", *_ngram_columns(size)).alias("gram")
        posting = struct(*_TEMPLATE_COLUMNS, F.col("position").alias("offset"), ngram)
        return (
            windows.filter(least("length", lit(ngram_size)) == size)
            .filter(F.col("position") + size <= F.col("length"))
            .groupBy(xxhash64(*_ngram_columns(size)).alias(f"hash{size}"))
            .agg(collect_list(posting).alias(f"places{size}"))
        )

    return {size: build_postings(size) for size in sorted(sizes)}


def _find_ngram_matches(
    documents: DataFrame, index: dict[int, DataFrame], ngram_size: int
) -> DataFrame:
    """Return each pair of text ``position`` and template ``offset`` that start the same n-gram.

    Each document also emits one sentinel row with no template, which carries its word count and
    duplicate count through to the result without a second scan.
    """
    tokenized = _with_words(
        documents, "doc_id", xxhash64(text_or_empty()).alias("text_hash")
    )
    df = tokenized.withColumn("n_words", F.size("words").cast("bigint"))
    df = df.select(*_DOCUMENT_COLUMNS, _explode_word_windows(ngram_size))
    is_first = coalesce("position", lit(0)) == 0
    postings = [when(is_first, array(lit(None)))]
    for size, index_df in index.items():
        is_same_hash = xxhash64(*_ngram_columns(size)) == F.col(f"hash{size}")
        df = df.join(broadcast(index_df), is_same_hash, "left")
        postings.append(F.col(f"places{size}"))
    posting = explode(concat(*(coalesce(col, array()) for col in postings))).alias(
        "place"
    )
    is_same_ngram = F.col("place.gram").isin(
        *(concat_ws(" ", *_ngram_columns(size)) for size in index)
    )
    return (
        df.filter(coalesce(*postings).isNotNull())
        .select(*_DOCUMENT_COLUMNS, "position", "window", posting)
        .filter(isnull("place") | is_same_ngram)
        .select(*_DOCUMENT_COLUMNS, "position", "place.*")
    )


def _chain_matches(hits: Column, ngram_size: Column) -> Column:
    """Greedily chain matches whose text position and template offset both increase.

    Returns the position and offset of the last chained match, and the matched word count.
    """

    def make_state(position: Column, offset: Column, matched: Column) -> Column:
        fields = [
            position.alias("position"),
            offset.alias("offset"),
            matched.alias("matched"),
        ]
        return struct(*fields)

    def extend_chain(acc: Column, hit: Column) -> Column:
        step = least(hit["position"] - acc["position"], hit["offset"] - acc["offset"])
        extended = make_state(
            hit["position"], hit["offset"], acc["matched"] + least(step, ngram_size)
        )
        return when(step > 0, extended).otherwise(acc)

    return aggregate(hits, make_state(-ngram_size, -ngram_size, lit(0)), extend_chain)
