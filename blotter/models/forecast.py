"""Monthly crime forecasts for every district and crime type.

Most series are too sparse to estimate their own seasonality or trend, so these are pooled: the
expected count is the series level times the national seasonality times the district trend. Outlier
months, where a district's delivery was clearly missing or duplicated, are excluded from the fit.

Only the monthly aggregation scans the incidents. The fit uses one row per series and month.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    array_union,
    col,
    explode,
    expr,
    lit,
    map_keys,
    sequence,
)

from blotter.functions.months import parse_month_index, format_month_index
from blotter.operators.trends import SERIES_KEYS, count_monthly_crimes

HORIZON_MONTHS = 6
# Typical magnitude of a district's monthly growth. Low-volume trends are shrunk towards zero.
_PRIOR_GROWTH = 0.005


def forecast(
    incidents: DataFrame, cutoff: str, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Forecast ``horizon`` months starting at ``cutoff``, fitting on the months before it.

    ``forecast`` is the median count, which minimises the absolute error. ``actual`` is the crime
    count observed in ``incidents`` for that month.
    """
    start_month = parse_month_index(lit(cutoff))
    end_month = start_month + (horizon - 1)
    # Treat a month with no crimes nationwide as missing data rather than a zero count.
    calendar = array_union(
        expr("collect_set(month) OVER ()"), sequence(start_month, end_month)
    )
    series = (
        count_monthly_crimes(incidents)
        .filter(col("month") <= end_month)
        .withColumn("calendar", calendar)
        .groupBy(*SERIES_KEYS, "calendar")
        .agg(expr("map_from_entries(collect_list(struct(month, crimes))) AS counts"))
        .filter(array_min(map_keys("counts")) < start_month)
    )
    monthly_df = series.withColumn("month", explode("calendar")).selectExpr(
        *SERIES_KEYS, "month", "coalesce(counts[month], 0) AS crimes"
    )
    fitted = _with_expected_crimes(
        monthly_df.withColumn("is_past", col("month") < start_month)
    )
    # Standard approximation of the Poisson median.
    median_expr = (
        "double(greatest(floor(expected + 1 / 3 - try_divide(0.02D, expected)), 0))"
    )
    return fitted.filter("NOT is_past").select(
        *SERIES_KEYS,
        format_month_index("month").alias("forecast_month"),
        col("crimes").alias("actual"),
        expr(median_expr).alias("forecast"),
    )


def _with_expected_crimes(monthly_df: DataFrame) -> DataFrame:
    """Add each month's ``expected`` crime count, fitted on the rows where ``is_past`` is true."""
    by_district = "OVER (PARTITION BY reported_by)"
    column_exprs = {
        "known": "if(is_past, crimes, NULL)",
        "season": "coalesce(avg(known) OVER (PARTITION BY month % 12) / avg(known) OVER (), 1)",
        "volume": "sum(known / season) OVER (PARTITION BY reported_by, month)",
        "usual": f"median(volume) {by_district}",
        "sound": "if(abs(volume - usual) <= greatest(usual / 2, 4 * sqrt(usual + 1)), month, NULL)",
        "level": "avg(if(sound IS NULL, NULL, known / season))"
        " OVER (PARTITION BY reported_by, crime_type)",
        "growth": f"regr_sxy(volume, sound) {by_district} / (regr_sxx(volume, sound) {by_district}"
        f" * regr_avgy(volume, sound) {by_district} + {_PRIOR_GROWTH**-2})",
        "expected": f"level * season * greatest(1 + growth * (month - avg(sound) {by_district}), 0)",
    }
    for name, expression in column_exprs.items():
        monthly_df = monthly_df.withColumn(name, expr(expression))
    return monthly_df
