"""Data quality checks for district deliveries, run on the raw rows before any cleaning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    first,
    isnull,
    lit,
    median,
    when,
)

from blotter.functions import geo
from blotter.functions.months import parse_month_index, format_month_index
from blotter.functions.paths import source_month
from blotter.functions.text import normalize_label
from blotter.operators.joins import lookup_join
from blotter.operators.medians import exact_medians
from blotter.operators.series import earliest_month, fill_gaps, latest_month
from blotter.schemas import COORDINATES, INCIDENT, OUTCOME

# A point further than this from its district's median location probably has wrong coordinates.
MAX_DISTANCE_KM = 100.0


def compute_filing_lags(raw_incidents: DataFrame, raw_outcomes: DataFrame) -> DataFrame:
    """Count rows by kind, district and the lag between event month and delivery month."""

    def count_by_month_pair(
        df: DataFrame, kind: str, event_month_column: str
    ) -> DataFrame:
        return df.groupBy(
            lit(kind).alias("kind"),
            "reported_by",
            col(event_month_column).alias("own"),
            source_month("source_file").alias("filed"),
        ).count()

    pair_counts = count_by_month_pair(
        raw_incidents, INCIDENT, "crime_month"
    ).unionByName(count_by_month_pair(raw_outcomes, OUTCOME, "outcome_month"))
    lag = (parse_month_index("filed") - parse_month_index("own")).alias("lag_months")
    return pair_counts.groupBy("kind", "reported_by", lag).agg(
        F.sum("count").alias("row_count")
    )


def check_monthly_volumes(raw_incidents: DataFrame) -> DataFrame:
    """Compare each district's monthly row counts with its median to flag volume anomalies."""
    counts = (
        raw_incidents.groupBy(
            "reported_by", parse_month_index("crime_month").alias("month")
        )
        .agg(count("*").alias("row_count"))
        .dropna()
    )
    filled_counts = fill_gaps(
        counts, ["reported_by"], first=earliest_month(), last=latest_month()
    )
    status = expr(
        "CASE WHEN row_count = 0 THEN 'missing' WHEN row_count < median_rows / 2 THEN 'low'"
        " WHEN row_count > median_rows * 2 THEN 'high' ELSE 'ok' END"
    )
    return filled_counts.select(
        "reported_by",
        format_month_index("month").alias("crime_month"),
        "row_count",
        median("row_count")
        .over(Window.partitionBy("reported_by"))
        .alias("median_rows"),
    ).withColumn("status", status)


def find_spelling_variants(
    raw_incidents: DataFrame, raw_outcomes: DataFrame
) -> DataFrame:
    """Find labels that differ from a more frequent label only in case or whitespace."""

    def count_spellings(df: DataFrame, *columns: str) -> DataFrame:
        return (
            df.groupBy(*columns)
            .count()
            .unpivot("count", columns, "column_name", "spelling")
        )

    counts = (
        count_spellings(
            raw_incidents, "reported_by", "crime_type", "last_outcome_category"
        )
        .unionByName(count_spellings(raw_outcomes, "outcome_type"))
        .filter("spelling IS NOT NULL")
        .groupBy("column_name", "spelling")
        .agg(F.sum("count").alias("row_count"))
    )
    label_window = Window.partitionBy("column_name", normalize_label("spelling"))
    frequency_window = label_window.orderBy(desc("row_count"), "spelling")
    return counts.select(
        "column_name",
        "spelling",
        first("spelling").over(frequency_window).alias("usual_spelling"),
        "row_count",
        first("row_count").over(frequency_window).alias("usual_rows"),
    ).filter("spelling != usual_spelling")


def find_location_outliers(
    raw_incidents: DataFrame, max_km: float = MAX_DISTANCE_KM
) -> DataFrame:
    """Find points with out-of-range coordinates or far from their district's median location."""
    points = (
        raw_incidents.select("crime_id", "reported_by", *COORDINATES)
        .dropna()
        .filter(~geo.is_null_island())
    )
    valid_points = points.filter(geo.has_coordinates_in_range()).distinct()
    district_medians = exact_medians(valid_points, ["reported_by"], COORDINATES)
    distance = when(
        geo.has_coordinates_in_range(),
        geo.distance_km("median_longitude", "median_latitude"),
    )
    return (
        lookup_join(points, district_medians, ["reported_by"], "left")
        .select(
            *points.columns,
            when(geo.has_coordinates_in_range(), "far")
            .otherwise("out_of_range")
            .alias("reason"),
            distance.alias("distance_km"),
        )
        .filter(isnull("distance_km") | (col("distance_km") > max_km))
        .distinct()
    )
