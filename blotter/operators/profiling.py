"""Data profiling for the staged tables, including the row counts that merging would produce.

Joined rows are counted without materializing them: each crime id contributes the product of its
row counts in the two tables.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    isnull,
    lit,
    nullif,
    row_number,
    struct,
    zeroifnull,
)

from blotter.operators.merge import (
    build_cases_with_duplicate_counts,
    build_distinct_cases,
    joined_rows,
    resolve_last_outcome,
)
from blotter.schemas import (
    CASE_COLUMNS,
    COORDINATES,
    INCIDENT_COLUMNS,
    MISSING_COORDINATE,
    MISSING_TEXT,
    OUTCOME_COLUMNS,
)

TOP_CRIMES = 20


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the frequency of each value in the column as ``counted``, most frequent first."""
    counts = df.groupBy(column).agg(count(column).alias("counted"))
    return counts.orderBy(desc("counted"), column)


def count_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of missing-value counts per column. A real zero also counts as missing."""
    return df.agg(*_missing_counts(columns))


def compute_key_multiplicity(incidents: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Count each incident id's rows in both tables, and its joined rows as ``counted``."""
    count_dfs = (
        df.selectExpr("crime_id", "1 AS count") for df in (incidents, outcomes)
    )
    return _sum_counts_per_crime(*count_dfs).filter("incident_rows > 0")


def find_top_repeated_ids(
    incidents: DataFrame, outcomes: DataFrame, top_n: int = TOP_CRIMES
) -> DataFrame:
    """Return the ids with the most joined rows, with their rank as ``place``."""
    sort_order = [desc("counted"), "crime_id"]
    top_ids = (
        compute_key_multiplicity(incidents, outcomes).orderBy(sort_order).limit(top_n)
    )
    return top_ids.select(
        row_number().over(Window.orderBy(sort_order)).alias("place"), "*"
    )


def count_merge_rows(incidents: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return one row with the staged row counts and the join size with and without duplicates."""
    return _sum_row_counts(_count_rows_per_crime(incidents, outcomes))


def find_duplicate_rows(incidents: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the duplicated joined rows with their ``count``, most frequent first."""
    duplicates = build_cases_with_duplicate_counts(incidents, outcomes).filter(
        "copies > 1"
    )
    # Sort by every column so that rows with equal counts can be range-partitioned across tasks.
    return duplicates.withColumnRenamed("copies", "count").orderBy(
        desc("count"), *CASE_COLUMNS
    )


def get_joined_rows_for_crime(
    incidents: DataFrame, outcomes: DataFrame, crime_id: str
) -> DataFrame:
    """Return all joined rows for one crime id. The predicate is pushed down to both scans."""
    id_filter = col("crime_id") == crime_id
    return joined_rows(incidents.filter(id_filter), outcomes.filter(id_filter))


def compare_outcomes(incidents: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return each case's outcome from both sources, alongside the value the merge resolves."""
    columns = ["crime_id", "crime_type", "last_outcome_category", "outcome_type"]
    return build_distinct_cases(incidents, outcomes).select(
        *columns, resolve_last_outcome().alias("lastOutcome")
    )


def build_full_profile(incidents: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Profile row counts, missing values, outcomes and top ids as ``section, item, counted``."""
    crime_counts = _count_rows_per_crime(incidents, outcomes)
    total_columns = {
        "incidents": "staged_incidents",
        "outcomes": "staged_outcomes",
        "joined": "joined_rows",
        "merged": "merged_rows",
    }
    # Sorting by merged_rows too keeps the same columns as the totals, so both share one shuffle.
    top_ids = (
        crime_counts.filter("incident_rows > 0")
        .orderBy(desc("counted"), "crime_id", "merged_rows")
        .limit(TOP_CRIMES)
        .selectExpr("'repeated_ids' AS section", "crime_id AS item", "counted")
    )
    incident_profile = _profile_table(
        incidents, "incidents", INCIDENT_COLUMNS, "last_outcome_category"
    )
    outcome_profile = _profile_table(
        outcomes, "outcomes", OUTCOME_COLUMNS, "outcome_type"
    )
    return (
        _sum_row_counts(crime_counts)
        .select(inline(array(*_build_profile_entries("rows", total_columns))))
        .unionByName(top_ids)
        .unionByName(incident_profile)
        .unionByName(outcome_profile)
    )


def _profile_table(
    df: DataFrame, table_name: str, columns: Sequence[str], label_column: str
) -> DataFrame:
    """Count missing values per column and rows per ``label_column`` value in a single scan."""
    label_counts = df.groupBy(col(label_column).alias("label")).agg(
        count("*").alias("counted"), *_missing_counts(columns)
    )
    # Add a placeholder row with null counts so that an empty table reports zeros.
    placeholder_row = df.sparkSession.range(1, numPartitions=1).select()
    entries = array(
        struct(
            lit(label_column).alias("section"), col("label").alias("item"), "counted"
        ),
        *_build_profile_entries(
            f"missing_{table_name}", {name: name for name in columns}
        ),
    )
    return (
        label_counts.unionByName(placeholder_row, allowMissingColumns=True)
        .select(inline(entries))
        .filter("item IS NOT NULL")
        .groupBy("section", "item")
        .agg(expr("coalesce(sum(counted), 0) AS counted"))
    )


def _build_profile_entries(
    section: str, item_to_column: Mapping[str, str]
) -> list[Column]:
    return [
        expr(f"struct('{section}' AS section, '{item}' AS item, {column} AS counted)")
        for item, column in item_to_column.items()
    ]


def _missing_counts(columns: Sequence[str]) -> list[Column]:
    def is_missing(name: str) -> Column:
        fill_value = MISSING_COORDINATE if name in COORDINATES else MISSING_TEXT
        return isnull(nullif(name, lit(fill_value)))

    return [count_if(is_missing(name)).alias(name) for name in columns]


def _count_rows_per_crime(incidents: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Like `compute_key_multiplicity`, for ids in either table, with cases as ``merged_rows``."""
    incident_counts = incidents.groupBy(INCIDENT_COLUMNS).count()
    outcome_counts = outcomes.groupBy(OUTCOME_COLUMNS).count()
    case_count_sql = (
        "count(incident_rows) * greatest(count(outcome_rows), 1) AS merged_rows"
    )
    return _sum_counts_per_crime(incident_counts, outcome_counts, expr(case_count_sql))


def _sum_counts_per_crime(
    incidents: DataFrame, outcomes: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Sum each id's ``count`` in both tables, using a union and aggregation instead of a join."""
    unioned = incidents.selectExpr("crime_id", "count AS incident_rows").unionByName(
        outcomes.selectExpr("crime_id", "count AS outcome_rows"),
        allowMissingColumns=True,
    )
    sum_exprs = (
        zeroifnull(F.sum(name)).alias(name)
        for name in ("incident_rows", "outcome_rows")
    )
    crime_counts = unioned.groupBy("crime_id").agg(*sum_exprs, *extra_aggs)
    return crime_counts.withColumn(
        "counted", expr("incident_rows * greatest(outcome_rows, 1)")
    )


def _sum_row_counts(crime_counts: DataFrame) -> DataFrame:
    return crime_counts.selectExpr(
        "coalesce(sum(outcome_rows), 0) AS staged_outcomes",
        "coalesce(sum(incident_rows), 0) AS staged_incidents",
        "coalesce(sum(counted), 0) AS joined_rows",
        "coalesce(sum(merged_rows), 0) AS merged_rows",
    )
