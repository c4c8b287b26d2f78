"""Record linkage for incidents that describe the same crime under different or missing ids.

Rows are blocked on hashes of their location, month and type, which avoids pairwise comparison.
Within a block, the original is the earliest filed id, or the earliest filing if no row has an id.
Another row is a duplicate candidate if it has no id, was filed in a later month, or has the same
remarks. Otherwise, two ids in one delivery are separate crimes. Rows are matched on remarks or
outcome state first, falling back to the whole block because the state may change before a crime
is resent.

High-volume locations produce matches by chance. Each link is therefore scored against the expected
number of chance matches, assuming location, month and record kind are independent, and against the
estimated duplicate rate for its evidence. Links are not followed transitively through ids, since
unrelated crimes may share an id.

A single shuffle co-locates each block for all of its comparisons. Only skewed blocks that are too
large for one task use aggregations and joins, which distribute the work across tasks.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    posexplode,
    product,
    struct,
    when,
    xxhash64,
)

from blotter.functions.months import parse_month_index
from blotter.functions.paths import source_month
from blotter.functions.text import normalize_label
from blotter.operators.joins import (
    detect_hot_keys,
    split_by_hot_keys,
    lookup_join,
    shuffle_join,
)
from blotter.operators.sizing import get_shuffle_partitions
from blotter.schemas import COORDINATES
from blotter.workspace import keeps_only_result, materialize

MIN_CONFIDENCE = 0.5

_DESCRIPTIVE_COLUMNS = [
    "crime_month",
    "reported_by",
    *COORDINATES,
    "street",
    "crime_type",
]
_BLOCKING_KEYS = ["place", "time", "type"]
_RECORD_KEYS = [*_BLOCKING_KEYS, "crime_id", "detail", "unnamed_filing"]
_DESCRIPTION_KEYS = [*_BLOCKING_KEYS, "nature"]
# A separate duplicate rate is estimated for each combination of these columns.
_MATCH_PATTERN_KEYS = ["evidence", "same_state", "delay"]
_CONFIDENCE_EXPR = "copy_rate / (copy_rate * rivals + lookalikes)"
_CANDIDATE_RATES = [2 ** (-step / 2) for step in range(80)]

# Adds a named column holding an aggregate over all rows with the same keys.
_Annotate = Callable[[DataFrame, list[str], str, Column], DataFrame]


@keeps_only_result
def link_copies(
    raw_incidents: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return one row per likely duplicate, with the original's id and source file.

    ``evidence`` is same_remarks, missing_id, filed_later or no_ids. ``same_state`` indicates
    whether the remarks or outcome state also match. ``confidence`` estimates the probability that
    the row duplicates that specific original.
    """
    views = materialize(
        _find_candidates_by_group_size(_hash_descriptions(raw_incidents))
    )
    candidates = (
        views.filter("suspect IS NOT NULL")
        .select("suspect.*", "same_state", "traits")
        .groupBy(_RECORD_KEYS)
        .agg(max_by(struct("*"), "same_state").alias("closest"))
        .select("closest.*")
    )
    num_records = float(views.filter("same_state").count())
    scored_df = _with_duplicate_rate(
        materialize(_with_expected_chance_matches(candidates, views, num_records)),
        num_records,
    )
    links = scored_df.select(
        "crime_id",
        col("original.crime_id").alias("original_id"),
        *_DESCRIPTIVE_COLUMNS,
        "source_file",
        col("original.source_file").alias("original_file"),
        "evidence",
        "same_state",
        expr(_CONFIDENCE_EXPR).alias("confidence"),
    )
    return links.filter(col("confidence") >= min_confidence)


def _hash_descriptions(raw_incidents: DataFrame) -> DataFrame:
    """Return each row's record keys, with descriptive fields hashed, and its ``filing`` struct."""
    # Prefer remarks, which identify a crime better than its outcome state does.
    has_remarks = expr("(trim(remarks) != '') IS TRUE")
    detail = when(has_remarks, col("remarks")).otherwise(col("last_outcome_category"))
    filing_month = source_month("source_file")
    hashed_df = raw_incidents.withColumns(
        {
            "filed": filing_month,
            "unnamed_filing": when(isnull("crime_id"), filing_month),
            "has_remarks": has_remarks,
            "place": xxhash64(
                normalize_label("reported_by"), "longitude", "street", "latitude"
            ),
            "time": xxhash64("crime_month"),
            "type": xxhash64(normalize_label("crime_type")),
            "detail": xxhash64(normalize_label(detail)),
        }
    )
    filing = struct("filed", "source_file", "has_remarks", *_DESCRIPTIVE_COLUMNS)
    return hashed_df.select(*_RECORD_KEYS, filing.alias("filing"))


def _find_candidates_by_group_size(hashed_df: DataFrame) -> DataFrame:
    """Run `_flag_duplicate_candidates`, using joins for hot keys and windows for other blocks."""

    def compare(rows: DataFrame, annotate: _Annotate) -> DataFrame:
        return _flag_duplicate_candidates(
            _build_comparison_views(_get_first_filings(rows), annotate), annotate
        )

    def compare_by_window(rows: DataFrame) -> DataFrame:
        return compare(
            rows.repartition(get_shuffle_partitions(rows), *_BLOCKING_KEYS),
            _annotate_by_window,
        )

    if (hot_keys := detect_hot_keys(hashed_df, _BLOCKING_KEYS)) is None:
        return compare_by_window(hashed_df)
    regular_df, skewed_df = split_by_hot_keys(hashed_df, _BLOCKING_KEYS, hot_keys)
    return compare_by_window(regular_df).unionByName(
        compare(skewed_df, _annotate_by_join)
    )


def _annotate_by_window(
    rows: DataFrame, keys: list[str], name: str, aggregate: Column
) -> DataFrame:
    return rows.withColumn(name, aggregate.over(Window.partitionBy(keys)))


def _annotate_by_join(
    rows: DataFrame, keys: list[str], name: str, aggregate: Column
) -> DataFrame:
    # Wrap the join keys in a struct to make the join null-safe.
    keyed_df = materialize(rows.withColumn("_key", struct(keys)))
    aggregated_df = keyed_df.groupBy("_key").agg(aggregate.alias(name))
    return shuffle_join(keyed_df, aggregated_df, ["_key"]).drop("_key")


def _get_first_filings(hashed_df: DataFrame) -> DataFrame:
    """Keep the earliest filing per description and id, using the filing month if the id is null."""
    delay_months = parse_month_index("filed") - parse_month_index("crime_month")
    return (
        hashed_df.groupBy(_RECORD_KEYS)
        .agg(F.min("filing").alias("first"))
        .select(*_RECORD_KEYS, "first.*")
        .withColumn("delay", least(greatest(delay_months, lit(0)), lit(2)))
    )


def _build_comparison_views(records: DataFrame, annotate: _Annotate) -> DataFrame:
    """Explode each record into views whose ``nature`` hash includes or excludes ``detail``.

    The view without ``detail`` keeps one record per id, so updates aren't mistaken for duplicates.
    """
    first_filing = F.min(struct("filed", "source_file", "detail"))
    flags_expr = (
        "if(crime_id IS NULL OR detail = first.detail, array(true, false), array(true))"
    )
    return (
        annotate(records, [*_BLOCKING_KEYS, "crime_id"], "first", first_filing)
        .selectExpr(*records.columns, f"explode({flags_expr}) AS same_state")
        .withColumn(
            "nature", expr("xxhash64(type, same_state, if(same_state, detail, NULL))")
        )
        .withColumn("unnamed", isnull("crime_id"))
    )


def _flag_duplicate_candidates(views: DataFrame, annotate: _Annotate) -> DataFrame:
    """Return each view's three hashed ``traits``, and a ``suspect`` struct if it is a candidate.

    ``suspect.original`` holds the earliest id with the same description, its filing month, and the
    number of possible originals filed that month (``rivals``).
    """
    views = annotate(
        views, [*_DESCRIPTION_KEYS, "unnamed", "filed"], "rivals", count("*")
    )
    original = F.min(struct("unnamed", "filed", "crime_id", "source_file", "rivals"))
    evidence = expr(
        "CASE WHEN same_state AND has_remarks THEN 'same_remarks'"
        " WHEN original.unnamed THEN 'no_ids' WHEN unnamed THEN 'missing_id'"
        " WHEN filed > original.filed THEN 'filed_later' END"
    )
    # A candidate filed together with the original must not count itself as a possible original.
    filed_with_original = "filed = original.filed AND unnamed = original.unnamed"
    num_possible_originals = expr(f"original.rivals - int({filed_with_original})")
    is_original = f"{filed_with_original} AND crime_id <=> original.crime_id"
    is_candidate = expr(f"evidence IS NOT NULL AND NOT ({is_original})")
    candidate = struct(
        *_RECORD_KEYS,
        *_DESCRIPTIVE_COLUMNS,
        "source_file",
        "has_remarks",
        "delay",
        "original",
        "evidence",
        "rivals",
    )
    features = expr(
        "array(xxhash64('place', place, same_state), xxhash64('time', time, same_state),"
        " xxhash64(nature, unnamed, delay))"
    )
    return (
        annotate(views, _DESCRIPTION_KEYS, "original", original)
        .withColumns({"evidence": evidence, "rivals": num_possible_originals})
        .select(
            "same_state",
            features.alias("traits"),
            when(is_candidate, candidate).alias("suspect"),
        )
    )


def _with_expected_chance_matches(
    candidates: DataFrame, views: DataFrame, num_records: float
) -> DataFrame:
    """Add ``lookalikes``, the expected number of records that match each candidate by chance."""
    frequencies = (
        views.select(explode("traits").alias("trait")).groupBy("trait").count()
    )
    features = candidates.select("*", posexplode("traits").alias("index", "trait"))
    # Discount the pair's own records from the location, month and remarks frequencies.
    adjusted_count = expr(
        "if(index < 2, count - 1, count - 2 * int(has_remarks AND same_state))"
    )
    return (
        lookup_join(features, materialize(frequencies), ["trait"])
        .groupBy(candidates.drop("traits").columns)
        .agg(
            (product(greatest(adjusted_count, lit(0))) / num_records**2).alias(
                "lookalikes"
            )
        )
    )


def _with_duplicate_rate(candidates: DataFrame, num_records: float) -> DataFrame:
    """Add ``copy_rate``, the share of all records that are duplicates with the same match pattern.

    The maximum likelihood rate is the one at which the candidates' probabilities sum to the number
    of duplicates it implies. Candidates whose pattern is no more common than chance are dropped.
    """
    rates = (
        candidates.withColumn("copy_rate", explode(lit(_CANDIDATE_RATES)))
        .groupBy(*_MATCH_PATTERN_KEYS, "copy_rate")
        .agg(expr(f"sum(rivals * {_CONFIDENCE_EXPR}) AS copies"))
        .filter(col("copies") >= col("copy_rate") * num_records)
        .groupBy(_MATCH_PATTERN_KEYS)
        .agg(F.max("copy_rate").alias("copy_rate"))
    )
    return lookup_join(candidates, rates, _MATCH_PATTERN_KEYS)
