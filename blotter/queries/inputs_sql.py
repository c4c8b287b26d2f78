"""Staging and merge logic as DuckDB CTEs, shared by the other SQL modules.

The SQL favours readability over performance: it joins first and deduplicates afterwards.
"""

INCIDENT_COLUMNS_SQL = "crime_id, crime_month, reported_by, longitude, latitude, crime_type, last_outcome_category"
IS_VALID_POINT = (
    "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
    " AND NOT isnan(longitude + latitude) AND NOT (longitude = 0 AND latitude = 0)"
)


def is_month(expr: str) -> str:
    return f"regexp_full_match({expr}, '[0-9]{{4}}-(0[1-9]|1[0-2])')"


def month_number(expr: str) -> str:
    month_index = (
        f"TRY_CAST({expr}[1:4] AS INTEGER) * 12 + TRY_CAST({expr}[6:7] AS INTEGER) - 1"
    )
    return f"CASE WHEN {is_month(expr)} THEN {month_index} END"


def format_month(month_index: str) -> str:
    return f"printf('%04d-%02d', {month_index} // 12, {month_index} % 12 + 1)"


def source_month(path: str) -> str:
    return f"coalesce(string_split({path}, '/')[-2], '')"


def percent(numerator: str, denominator: str) -> str:
    return f"CAST((20000 * {numerator} + {denominator}) // (2 * {denominator}) AS DOUBLE) / 100"


def with_inputs(raw_incidents: str = "raw_incidents", min_rows: int = 2) -> str:
    """Build the ``incidents``, ``outcomes``, ``joined``, ``cases`` and ``merged`` CTEs."""
    return f"""
WITH incidents AS (
    SELECT source_file, crime_id,
           coalesce(crime_month, 'null') AS crime_month,
           coalesce(reported_by, 'null') AS reported_by,
           CASE WHEN NOT isnan(longitude) THEN longitude ELSE 0 END AS longitude,
           CASE WHEN NOT isnan(latitude) THEN latitude ELSE 0 END AS latitude,
           coalesce(crime_type, 'null') AS crime_type,
           coalesce(last_outcome_category, 'null') AS last_outcome_category
    FROM {raw_incidents}
    WHERE crime_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY source_file) >= {min_rows}
), outcomes AS (
    SELECT source_file, crime_id, outcome_month, coalesce(outcome_type, 'null') AS outcome_type
    FROM raw_outcomes
    WHERE crime_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY source_file) >= {min_rows}
), joined AS (
    SELECT {INCIDENT_COLUMNS_SQL}, outcome_type FROM incidents LEFT JOIN outcomes USING (crime_id)
), cases AS (
    SELECT DISTINCT *, coalesce(nullif(outcome_type, 'null'), last_outcome_category) AS lastOutcome
    FROM joined
), merged AS (
    SELECT crime_id AS crimeId, reported_by AS districtName, latitude, longitude,
           crime_type AS crimeType, lastOutcome
    FROM cases
)"""


WITH_INPUTS = with_inputs()
