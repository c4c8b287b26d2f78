"""Share-of-total reports over the merged table.

Each function scans the merged table once. Totals come from windows over the aggregated rows,
whose count depends on the cardinality of the dimensions and not on the number of cases.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    grouping_id,
    rank,
    when,
)

from blotter.functions.shares import to_basis_points, percent_of

DIMENSIONS = ["crimeType", "lastOutcome", "districtName"]

# The published reports and their grouping keys.
REPORT_KEYS = {
    "crime_types": ["crimeType"],
    "crime_types_by_district": ["crimeType", "districtName"],
    "outcomes_by_district": ["lastOutcome", "districtName"],
    "districts": ["districtName"],
    "outcomes": ["lastOutcome"],
}

# Maximum allowed deviation of a report's percentage total from 100.
PERCENT_TOLERANCE = 0.5


def count_cases(merged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``cases`` for each combination of the keys."""
    return merged.groupBy(*keys).agg(count("*").alias("cases"))


def with_percent(counts: DataFrame, *partition_keys: str) -> DataFrame:
    """Add each row's ``percent`` of total ``cases``, within ``partition_keys`` if given."""
    total = F.sum("cases").over(Window.partitionBy(*partition_keys))
    return counts.withColumn("percent", percent_of(col("cases"), total))


def report_order(keys: Sequence[str]) -> list[Column | str]:
    """Return the sort order: percent descending, with ties broken by case count, then the keys."""
    return [desc("percent"), desc("cases"), *keys]


def compute_share_of_total(merged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the case count and percentage of all cases per key combination, highest first."""
    return with_percent(count_cases(merged, keys)).orderBy(report_order(keys))


def compute_share_from_counts(case_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like `compute_share_of_total`, for pre-aggregated rows with a ``cases`` count."""
    counts = case_counts.groupBy(*keys).agg(F.sum("cases").alias("cases"))
    return with_percent(counts).orderBy(report_order(keys))


def build_all_reports(merged: DataFrame) -> DataFrame:
    """Build all five reports in one table, identified by ``report``. Unused keys are null."""
    report_name = coalesce(
        *(
            when(grouping_id() == _grouping_id(keys), name)
            for name, keys in REPORT_KEYS.items()
        )
    )
    counts = (
        count_cases(merged, DIMENSIONS)
        .groupingSets(list(REPORT_KEYS.values()), *DIMENSIONS)
        .agg(report_name.alias("report"), F.sum("cases").alias("cases"))
    )
    return with_percent(counts.select("report", *DIMENSIONS, "cases"), "report")


def validate_percent_totals(
    reports: DataFrame, tolerance: float = PERCENT_TOLERANCE
) -> DataFrame:
    """Check that the rounded percentages of each report from `build_all_reports` sum to 100."""
    total = F.sum(to_basis_points(col("percent")))
    return reports.groupBy("report").agg(
        count("*").alias("group_count"),
        (total / 100).alias("percent_total"),
        _is_total_within_tolerance(total, tolerance).alias("passed"),
    )


def with_validation_result(
    reports: DataFrame, tolerance: float = PERCENT_TOLERANCE
) -> DataFrame:
    """Add each report's validation result as ``passed`` to the rows of `build_all_reports`."""
    total = F.sum(to_basis_points(col("percent"))).over(Window.partitionBy("report"))
    return reports.withColumn("passed", _is_total_within_tolerance(total, tolerance))


def cube(merged: DataFrame) -> DataFrame:
    """Compute cases and percentages for every subset of dimensions, including the grand total."""
    counts = (
        count_cases(merged, DIMENSIONS)
        .cube(*DIMENSIONS)
        .agg(grouping_id().alias("subset"), F.sum("cases").alias("cases"))
    )
    return with_percent(counts, "subset").drop("subset")


def compute_crime_mix(merged: DataFrame) -> DataFrame:
    """Compute each crime type's share and rank within a district.

    A ``concentration`` above 1 means that the type is more common in the district than nationally.
    """
    district_window = Window.partitionBy("districtName")
    case_sum = F.sum("cases")
    national_share = case_sum.over(Window.partitionBy("crimeType")) / case_sum.over(
        Window.partitionBy()
    )
    return (
        count_cases(merged, ["districtName", "crimeType"])
        .withColumn("national_share", national_share)
        .withColumn("district_share", col("cases") / case_sum.over(district_window))
        .withColumn("concentration", expr("district_share / national_share"))
        .withColumn("type_rank", rank().over(district_window.orderBy(desc("cases"))))
        .drop("national_share")
    )


def _is_total_within_tolerance(total_basis_points: Column, tolerance: float) -> Column:
    return F.abs(total_basis_points - 10_000) / 100 <= tolerance


def _grouping_id(keys: Sequence[str]) -> int:
    return sum(
        1 << bit for bit, name in enumerate(reversed(DIMENSIONS)) if name not in keys
    )
