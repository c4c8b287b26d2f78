"""Crime and outcome trends. Rows are aggregated by month before window functions are applied."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    greatest,
    lit,
    row_number,
)

from blotter.functions.months import format_month_index, with_calendar_month
from blotter.functions.paths import source_month
from blotter.operators.joins import detect_hot_keys, salted_join
from blotter.operators.merge import resolve_last_outcome
from blotter.operators.reports import with_percent
from blotter.operators.series import fill_gaps, latest_month
from blotter.schemas import INCIDENT_COLUMNS, OUTCOME_COLUMNS

SERIES_KEYS = ["reported_by", "crime_type"]


def count_monthly_crimes(incidents: DataFrame) -> DataFrame:
    """Count distinct ids as ``crimes`` per district, crime type and month index."""
    return (
        with_calendar_month(incidents, "crime_month")
        .groupBy(*SERIES_KEYS, "month")
        .agg(count_distinct("crime_id").alias("crimes"))
    )


def compute_crime_trend(incidents: DataFrame) -> DataFrame:
    """Compute monthly crime counts with 1-month and 12-month lags and a rolling 12-month total."""

    def sum_crimes_between(start: int, end: int) -> Column:
        window = (
            Window.partitionBy(SERIES_KEYS).orderBy("month").rangeBetween(start, end)
        )
        return coalesce(F.sum("crimes").over(window), lit(0))

    return count_monthly_crimes(incidents).select(
        *SERIES_KEYS,
        format_month_index("month").alias("crime_month"),
        "crimes",
        sum_crimes_between(-1, -1).alias("previous_month"),
        sum_crimes_between(-12, -12).alias("previous_year"),
        sum_crimes_between(-11, 0).alias("rolling_year"),
    )


def backlog(delays: DataFrame) -> DataFrame:
    """Count crimes opened, closed by a first outcome, and still open per district and month."""
    events = (
        delays.groupBy("reported_by", "month", "delay")
        .count()
        .selectExpr(
            "reported_by",
            "stack(2, month, count, 0L, month + delay, 0L, count) AS (event_month, opened, closed)",
        )
        .filter("event_month IS NOT NULL")
        .groupBy("reported_by", col("event_month").alias("month"))
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    )
    cumulative_window = Window.partitionBy("reported_by").orderBy("month")
    return fill_gaps(events, ["reported_by"], last=latest_month()).select(
        "reported_by",
        format_month_index("month").alias("report_month"),
        "opened",
        "closed",
        expr("sum(opened - closed)").over(cumulative_window).alias("backlog"),
    )


def build_monthly_report_snapshots(
    incidents: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Build a snapshot of the outcome report as of each monthly delivery.

    The tables are merged once, not once per month. Each case counts from the month by which both
    its incident and outcome had arrived, and a running total of these deltas gives each snapshot.
    """
    incidents = with_calendar_month(incidents, source_month("source_file"))
    outcomes = with_calendar_month(outcomes, source_month("source_file"))
    delivery_months = (
        incidents.select("month").union(outcomes.select("month")).distinct()
    )
    # Add the delivery months as a series with a null key, to mark the months that get a snapshot.
    deltas = _compute_monthly_case_deltas(incidents, outcomes).unionByName(
        delivery_months.withColumn("deliveries", lit(1)), allowMissingColumns=True
    )
    cumulative_window = Window.partitionBy("lastOutcome").orderBy("month")
    snapshots = (
        fill_gaps(deltas, ["lastOutcome"], last=latest_month())
        .withColumn("cases", F.sum("change").over(cumulative_window))
        .withColumn("deliveries", F.sum("deliveries").over(Window.partitionBy("month")))
        .filter("cases > 0 AND deliveries > 0")
    )
    return with_percent(snapshots, "month").select(
        format_month_index("month").alias("as_of"), "lastOutcome", "cases", "percent"
    )


def _compute_monthly_case_deltas(
    incidents: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Compute the net change in case count per ``lastOutcome`` and month."""
    distinct_incidents = incidents.groupBy(INCIDENT_COLUMNS).agg(
        F.min("month").alias("reported")
    )
    # Outcomes are deduplicated first, so this window has one row per id and outcome type.
    outcome_window = Window.partitionBy("crime_id").orderBy("decided", "outcome_type")
    ranked_outcomes = (
        outcomes.groupBy(OUTCOME_COLUMNS)
        .agg(F.min("month").alias("decided"))
        .withColumn("step", row_number().over(outcome_window))
    )
    joined = salted_join(
        distinct_incidents,
        ranked_outcomes,
        ["crime_id"],
        "left",
        detect_hot_keys(incidents, ["crime_id"]),
    )
    # An incident is one unmatched case until its first outcome; each outcome then adds a case.
    events_sql = """stack(3,
        last_outcome_category, if(coalesce(step, 1) = 1, reported, NULL), 1,
        last_outcome_category, if(step = 1, matched, NULL), -1,
        resolved, if(step IS NOT NULL, matched, NULL), 1
    ) AS (lastOutcome, month, change)"""
    return (
        joined.withColumn("resolved", resolve_last_outcome())
        .withColumn("matched", greatest("reported", "decided"))
        .selectExpr(events_sql)
        .filter("month IS NOT NULL")
        .groupBy("lastOutcome", "month")
        .agg(F.sum("change").alias("change"))
    )
