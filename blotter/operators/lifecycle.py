"""Track each crime's outcomes over time, using the dates that the merge ignores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    get,
    lag,
    lead,
    lit,
    negate,
    row_number,
    struct,
    when,
)

from blotter.functions.months import (
    parse_month_index,
    format_month_index,
    with_calendar_month,
)
from blotter.schemas import MISSING_TEXT

CRIME_COLUMNS = ["crime_id", "crime_month", "reported_by", "crime_type"]

# Sources of a crime's latest outcome, in descending order of priority.
_ORIGINS = ["outcome", "incident", "none"]


def filter_dated_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return outcomes with a known type and a valid month, with the month index in ``month``."""
    known_outcomes = outcomes.filter(col("outcome_type") != MISSING_TEXT)
    return with_calendar_month(known_outcomes, "outcome_month").select(
        "crime_id", "month", "outcome_type"
    )


def get_latest_outcomes(incidents: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the latest outcome for each crime ID in ``incidents``.

    An outcome with a known type takes precedence over the categories recorded on the incidents.
    Within a source, candidates are ranked by month descending with undated ones last, and ties are
    broken by the lexicographically smallest label.
    """

    def build_candidates(
        df: DataFrame, origin: str, label_column: str, month_column: str
    ) -> DataFrame:
        is_known = col(label_column) != MISSING_TEXT
        source_rank = when(is_known, _ORIGINS.index(origin)).otherwise(
            _ORIGINS.index("none")
        )
        recency_key = coalesce(when(is_known, -parse_month_index(month_column)), lit(1))
        return df.select(
            "crime_id",
            struct(
                source_rank.alias("source"),
                recency_key.alias("age"),
                col(label_column).alias("label"),
            ).alias("candidate"),
            lit(origin == "incident").alias("is_incident"),
        )

    best_candidates = (
        build_candidates(outcomes, "outcome", "outcome_type", "outcome_month")
        .unionByName(
            build_candidates(
                incidents, "incident", "last_outcome_category", "crime_month"
            )
        )
        .groupBy("crime_id")
        .agg(
            F.min("candidate").alias("best"),
            bool_or("is_incident").alias("has_incident"),
        )
        .filter("has_incident")
    )
    return best_candidates.select(
        "crime_id",
        col("best.label").alias("latest_outcome"),
        get(lit(_ORIGINS), "best.source").alias("origin"),
        when(col("best.age") <= 0, format_month_index(negate("best.age"))).alias(
            "as_of"
        ),
    )


def compute_outcome_spells(outcomes: DataFrame) -> DataFrame:
    """Collapse each crime's consecutive outcomes of the same type into one row per spell.

    Each row includes the next spell's type and start month. Outcomes are first deduplicated to one
    per crime and month, keeping the lexicographically smallest type, so the number of months
    bounds the size of each window partition.
    """
    crime_window = Window.partitionBy("crime_id").orderBy("month")
    return (
        filter_dated_outcomes(outcomes)
        .groupBy("crime_id", "month")
        .agg(F.min("outcome_type").alias("outcome_type"))
        .withColumn("previous_type", lag("outcome_type").over(crime_window))
        .filter("previous_type IS DISTINCT FROM outcome_type")
        .select(
            "crime_id",
            row_number().over(crime_window).alias("spell_number"),
            "outcome_type",
            "month",
            lead("outcome_type").over(crime_window).alias("next_type"),
            lead("month").over(crime_window).alias("next_month"),
        )
    )


def history(outcomes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 outcome history per crime. The last spell has a null ``valid_to``."""
    return compute_outcome_spells(outcomes).select(
        "crime_id",
        "spell_number",
        "outcome_type",
        format_month_index("month").alias("valid_from"),
        format_month_index("next_month").alias("valid_to"),
    )


def summarize_transitions(outcomes: DataFrame) -> DataFrame:
    """Compute the count, share and mean elapsed months of each transition between outcomes."""
    transitions = (
        compute_outcome_spells(outcomes)
        .filter("next_type IS NOT NULL")
        .withColumnsRenamed({"outcome_type": "from_outcome", "next_type": "to_outcome"})
        .groupBy("from_outcome", "to_outcome")
        .agg(count("*").alias("moves"), expr("avg(next_month - month) AS mean_months"))
    )
    share = col("moves") / F.sum("moves").over(Window.partitionBy("from_outcome"))
    return transitions.select(
        "from_outcome", "to_outcome", "moves", share.alias("share"), "mean_months"
    )


def compute_first_outcome_delays(
    incidents: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Return each distinct dated crime with its ``month`` and the ``delay`` to its first outcome.

    Outcomes dated before the crime are ignored, and the delay is null if none remain. Even a
    heavily reused ID contributes only one row per combination of month and labels, each joined to
    a single set of outcome months.
    """
    crimes = with_calendar_month(
        incidents.select(CRIME_COLUMNS).distinct(), "crime_month"
    )
    outcomes_by_crime = filter_dated_outcomes(outcomes).groupBy("crime_id")
    return (
        crimes.join(
            outcomes_by_crime.agg(collect_set("month").alias("months")),
            "crime_id",
            "left",
        )
        .withColumn(
            "delay", expr("array_min(filter(months, other -> other >= month)) - month")
        )
        .drop("months")
    )


def summarize_delays(delays: DataFrame) -> DataFrame:
    """Summarize resolved crime counts and time to first outcome by district and crime type.

    The median and 90th percentile are exact and are computed from a histogram of the delays.
    """
    keys = ["reported_by", "crime_type"]
    group_window = Window.partitionBy(keys)
    histogram = (
        delays.groupBy(*keys, "delay")
        .agg(count("*").alias("crimes"), count("delay").alias("with_delay"))
        .withColumn("reached", F.sum("with_delay").over(group_window.orderBy("delay")))
        .withColumn("total", F.sum("with_delay").over(group_window))
    )
    return histogram.groupBy(keys).agg(
        F.sum("crimes").alias("crimes"),
        F.sum("with_delay").alias("resolved"),
        expr("try_divide(sum(delay * with_delay), sum(with_delay)) AS mean_months"),
        expr("min(delay) FILTER (WHERE 2 * reached >= total) AS median_months"),
        expr("min(delay) FILTER (WHERE 10 * reached >= 9 * total) AS p90_months"),
    )
