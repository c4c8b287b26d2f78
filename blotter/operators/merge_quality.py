"""Data quality checks for rows dropped, duplicated or left in conflict by staging and merging."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    when,
)

from blotter.functions.text import loose_id
from blotter.operators.joins import lookup_join
from blotter.operators.merge import build_distinct_cases
from blotter.operators.staging import (
    MIN_FILE_ROWS,
    drop_missing_keys,
    find_sparse_files,
)
from blotter.schemas import INCIDENT, INCIDENT_COLUMNS, MISSING_TEXT, OUTCOME


def count_staging_losses_per_file(
    raw_incidents: DataFrame, raw_outcomes: DataFrame, min_rows: int = MIN_FILE_ROWS
) -> DataFrame:
    """Count the raw, null-key and staged rows of each source file."""
    incidents, outcomes = (
        df.select(lit(kind).alias("kind"), "source_file", "crime_id")
        for kind, df in ((INCIDENT, raw_incidents), (OUTCOME, raw_outcomes))
    )
    raw_count = count("*")
    keyed_count = count("crime_id")
    return (
        incidents.unionByName(outcomes)
        .groupBy("kind", "source_file")
        .agg(
            raw_count.alias("raw_rows"),
            (raw_count - keyed_count).alias("unkeyed_rows"),
            when(keyed_count < min_rows, 0).otherwise(keyed_count).alias("staged_rows"),
            (keyed_count < min_rows).alias("file_dropped"),
        )
    )


def find_orphan_outcomes(
    raw_incidents: DataFrame, staged_outcomes: DataFrame
) -> DataFrame:
    """Return the outcome ids that match no staged incident, with the likely ``reason``.

    The reason is file_dropped if staging dropped the incident's file, id_spelling if the id matches
    a staged incident after ignoring case and surrounding spaces, and unknown otherwise.
    """
    keyed_incidents = drop_missing_keys(raw_incidents).select("crime_id", "source_file")
    dropped_files = find_sparse_files(keyed_incidents).withColumn("dropped", lit(True))
    incidents = lookup_join(keyed_incidents, dropped_files, ["source_file"], "left")
    unioned = incidents.selectExpr("crime_id", "dropped IS NULL AS staged").unionByName(
        staged_outcomes.selectExpr("crime_id", "1 AS outcome_rows"),
        allowMissingColumns=True,
    )
    orphans = (
        unioned.groupBy("crime_id")
        .agg(
            count("outcome_rows").alias("outcome_rows"),
            bool_or("staged").alias("staged"),
        )
        .filter("outcome_rows > 0 AND staged IS NOT TRUE")
        .withColumn("loose_id", loose_id("crime_id"))
    )
    normalized_ids = (
        incidents.filter("dropped IS NULL")
        .select(loose_id("crime_id").alias("loose_id"))
        .distinct()
        .withColumn("misspelt", lit(True))
    )
    return orphans.join(normalized_ids, "loose_id", "left").selectExpr(
        "crime_id",
        "outcome_rows",
        "CASE WHEN NOT staged THEN 'file_dropped' WHEN misspelt THEN 'id_spelling'"
        " ELSE 'unknown' END AS reason",
    )


def find_conflicting_incidents(incidents: DataFrame) -> DataFrame:
    """Return the ids with multiple distinct incident rows, and the columns that differ."""
    diff_exprs = (
        expr(f"if(min({name}) != max({name}), '{name}', NULL)")
        for name in INCIDENT_COLUMNS
        if name != "crime_id"
    )
    return (
        incidents.select(INCIDENT_COLUMNS)
        .distinct()
        .groupBy("crime_id")
        .agg(
            count("*").alias("variants"),
            array_compact(array(*diff_exprs)).alias("differing_columns"),
        )
        .filter("variants > 1")
    )


def count_cases_by_outcome_source(
    incidents: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Count each district's cases by which sources provide an outcome and whether they agree."""
    has_outcome_type = coalesce("outcome_type", lit(MISSING_TEXT)) != MISSING_TEXT
    has_incident_outcome = col("last_outcome_category") != MISSING_TEXT
    is_match = expr("outcome_type <=> last_outcome_category")
    return (
        build_distinct_cases(incidents, outcomes)
        .groupBy(col("reported_by").alias("districtName"))
        .agg(
            count("*").alias("cases"),
            count_if(has_outcome_type & is_match).alias("agreeing"),
            count_if(has_outcome_type & has_incident_outcome & ~is_match).alias(
                "disagreeing"
            ),
            count_if(has_outcome_type & ~has_incident_outcome).alias("outcome_only"),
            count_if(~has_outcome_type & has_incident_outcome).alias("incident_only"),
            count_if(~has_outcome_type & ~has_incident_outcome).alias("neither"),
        )
    )


def compute_case_inflation(incidents: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Count distinct crimes, distinct incidents and cases per district and crime type."""
    # Aggregate to one row per id, district and crime type, however many incidents share the id.
    crimes = (
        incidents.select(INCIDENT_COLUMNS)
        .distinct()
        .groupBy("crime_id", "reported_by", "crime_type")
        .agg(count("*").alias("variants"))
    )
    outcome_counts = outcomes.groupBy("crime_id").agg(
        count_distinct("outcome_type").alias("steps")
    )
    return (
        crimes.join(outcome_counts, "crime_id", "left")
        .withColumnsRenamed({"reported_by": "districtName", "crime_type": "crimeType"})
        .groupBy("districtName", "crimeType")
        .agg(
            count("*").alias("crimes"),
            F.sum("variants").alias("incidents"),
            expr("sum(variants * coalesce(steps, 1)) AS cases"),
        )
        .withColumn("cases_per_crime", expr("cases / crimes"))
    )
