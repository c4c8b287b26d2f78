"""Join staged incidents to their outcomes.

A *joined row* is a row of the left join of incidents to outcomes on crime ID, including duplicates
on both sides; an unmatched incident produces one joined row with a null ``outcome_type``. A *case*
is a distinct joined row. Both sides are deduplicated before the join, so duplicates never cause
join fan-out.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    count,
    explode_outer,
    lit,
    nullif,
    posexplode_outer,
    size,
)

from blotter.concurrency import run_concurrently
from blotter.functions.ids import pack_id, unpack_id
from blotter.operators.copies import expand_copies
from blotter.operators.joins import (
    detect_hot_keys,
    split_by_hot_keys,
    salted_join,
    split_skew_join,
)
from blotter.operators.staging import stage, stage_and_find_hot_ids
from blotter.schemas import (
    CASE_COLUMNS,
    INCIDENT_COLUMNS,
    MISSING_TEXT,
    OUTCOME_COLUMNS,
)

_JOIN_KEYS = ["crime_id"]


def join_outcomes(incidents: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Left join each incident row, with all its columns, to its ID's distinct outcome types."""
    salt_table = detect_hot_keys(incidents, _JOIN_KEYS)
    joined = split_skew_join(
        incidents, _aggregate_outcome_types(outcomes), _JOIN_KEYS, "left", salt_table
    )
    return joined.select(*incidents.columns, _explode_outcome_types())


def build_distinct_cases(incidents: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return one row per case. Outcomes with no matching incident are dropped."""
    return _build_cases(incidents, outcomes, detect_hot_keys(incidents, _JOIN_KEYS))


def build_cases_with_join_totals(
    incidents: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Return one row per case, with each incident's joined row count in ``joined_rows``.

    The full count is assigned to the incident's first case, and its other cases get 0.
    """
    joined = _join_outcome_types(
        incidents, outcomes, detect_hot_keys(incidents, _JOIN_KEYS)
    )
    cases = joined.select(
        "*", posexplode_outer("types").alias("number", "outcome_type")
    )
    joined_rows_expr = (
        "if(number > 0, 0, incident_rows * coalesce(outcome_rows, 1)) AS joined_rows"
    )
    return cases.selectExpr(*CASE_COLUMNS, joined_rows_expr)


def build_cases_with_duplicate_counts(
    incidents: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Return one row per case, with the number of joined rows it represents in ``copies``."""
    joined = salted_join(
        incidents.groupBy(INCIDENT_COLUMNS).agg(count("*").alias("incident_rows")),
        outcomes.groupBy(OUTCOME_COLUMNS).agg(count("*").alias("outcome_rows")),
        _JOIN_KEYS,
        "left",
        detect_hot_keys(incidents, _JOIN_KEYS),
    )
    return joined.selectExpr(
        *CASE_COLUMNS, "incident_rows * coalesce(outcome_rows, 1) AS copies"
    )


def joined_rows(incidents: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return all joined rows including duplicates, equivalent to a plain left join."""
    return expand_copies(build_cases_with_duplicate_counts(incidents, outcomes)).drop(
        "copy"
    )


def resolve_last_outcome() -> Column:
    """Return a case's outcome type, falling back to the category recorded on the incident."""
    return coalesce(nullif("outcome_type", lit(MISSING_TEXT)), "last_outcome_category")


def project_merged(cases: DataFrame, *extra_columns: str) -> DataFrame:
    """Project cases onto the published schema, followed by ``extra_columns``.

    Cases that differ only in an unpublished column are kept as duplicate rows.
    """
    return cases.withColumn("lastOutcome", resolve_last_outcome()).selectExpr(
        "crime_id AS crimeId",
        "reported_by AS districtName",
        "latitude",
        "longitude",
        "crime_type AS crimeType",
        "lastOutcome",
        *extra_columns,
    )


def merge(incidents: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Build the merged table from staged incidents and outcomes, with one row per case."""
    return project_merged(build_distinct_cases(incidents, outcomes))


def stage_and_merge(raw_incidents: DataFrame, raw_outcomes: DataFrame) -> DataFrame:
    """Stage and `merge` the raw tables, profiling each in a single scan."""
    return project_merged(
        _build_cases(*_stage_join_inputs(raw_incidents, raw_outcomes))
    )


def count_cases_per_incident(
    raw_incidents: DataFrame, raw_outcomes: DataFrame
) -> DataFrame:
    """Return each distinct incident's district, type and number of ``cases`` in `stage_and_merge`.

    Only a count per crime ID is joined, so the cases themselves are never built.
    """
    return _join_outcome_types(
        *_stage_join_inputs(raw_incidents, raw_outcomes)
    ).selectExpr(
        "reported_by AS districtName",
        "crime_type AS crimeType",
        "greatest(type_count, 1) AS cases",
    )


def _stage_join_inputs(
    raw_incidents: DataFrame, raw_outcomes: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Stage both inputs concurrently and return them with the salt table for hot crime IDs."""
    staging_jobs = [
        partial(stage_and_find_hot_ids, raw_incidents),
        partial(stage, raw_outcomes),
    ]
    (incidents, salt_table), outcomes = run_concurrently(
        raw_incidents.sparkSession, staging_jobs
    )
    return incidents, outcomes, salt_table


def _build_cases(
    incidents: DataFrame, outcomes: DataFrame, salt_table: DataFrame | None
) -> DataFrame:
    return _join_outcome_types(incidents, outcomes, salt_table).select(
        *INCIDENT_COLUMNS, _explode_outcome_types()
    )


def _explode_outcome_types() -> Column:
    return explode_outer("types").alias("outcome_type")


def _join_outcome_types(
    incidents: DataFrame, outcomes: DataFrame, salt_table: DataFrame | None
) -> DataFrame:
    """Return each distinct incident with its ``incident_rows`` count and its outcome ``types``.

    Rows with hot crime IDs are pre-aggregated map-side and then go through a salted join.
    """
    incidents = incidents.select(INCIDENT_COLUMNS)
    outcomes = outcomes.select(OUTCOME_COLUMNS)
    if salt_table is None:
        return _deduplicate_and_join_by_id(incidents, outcomes)
    non_hot_incidents, hot_incidents = split_by_hot_keys(
        incidents, _JOIN_KEYS, salt_table
    )
    non_hot_outcomes, hot_outcomes = split_by_hot_keys(outcomes, _JOIN_KEYS, salt_table)
    hot_joined = salted_join(
        _count_incident_rows(hot_incidents),
        _aggregate_outcome_types(hot_outcomes),
        _JOIN_KEYS,
        "left",
        salt_table,
    )
    return _deduplicate_and_join_by_id(non_hot_incidents, non_hot_outcomes).unionByName(
        hot_joined
    )


def _deduplicate_and_join_by_id(incidents: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Deduplicate and join with a single shuffle per side, partitioned by packed crime ID."""
    packed_id = {"crime_id": pack_id("crime_id")}
    distinct_incidents = _count_incident_rows(
        incidents.withColumns(packed_id).repartition("crime_id")
    )
    joined = distinct_incidents.join(
        _aggregate_outcome_types(outcomes.withColumns(packed_id)), _JOIN_KEYS, "left"
    )
    return joined.withColumn("crime_id", unpack_id("crime_id"))


def _count_incident_rows(incidents: DataFrame) -> DataFrame:
    return incidents.groupBy(INCIDENT_COLUMNS).agg(count("*").alias("incident_rows"))


def _aggregate_outcome_types(outcomes: DataFrame) -> DataFrame:
    outcome_types = collect_set("outcome_type")
    return outcomes.groupBy(_JOIN_KEYS).agg(
        outcome_types.alias("types"),
        size(outcome_types).alias("type_count"),
        count("*").alias("outcome_rows"),
    )
