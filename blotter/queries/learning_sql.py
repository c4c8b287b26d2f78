"""DuckDB reference queries for the training and test data of `blotter.queries.learning`."""

from blotter.queries.inputs_sql import IS_VALID_POINT, is_month, format_month
from blotter.queries.timelines_sql import WITH_DATES

_IS_BEFORE_CUTOFF = (
    f"coalesce({is_month('crime_month')} AND crime_month < '2023-07', false)"
)

SPELLS_AND_SUCCESSORS = f"{WITH_DATES} SELECT outcome_type, next_type FROM spells"

CRIME_POINTS = f"""
SELECT longitude, latitude FROM (
    SELECT DISTINCT crime_id, longitude, latitude FROM raw_incidents
    WHERE crime_id IS NOT NULL AND {IS_VALID_POINT}
)"""

LABELLED_CRIMES = f"""{WITH_DATES}
SELECT crime_id, {format_month("m")} AS crime_month, reported_by, crime_type,
       coalesce(delay <= 6, false) AS resolved
FROM delays"""

INCIDENTS_TO_LOCATE = f"""
SELECT DISTINCT crime_id, crime_month, longitude, latitude, reported_by FROM raw_incidents
WHERE crime_id IS NOT NULL AND {IS_VALID_POINT} AND (reported_by IS NULL OR NOT {_IS_BEFORE_CUTOFF})"""

INCIDENTS_TO_CLASSIFY = f"""
SELECT DISTINCT crime_id, crime_month, reported_by, street, last_outcome_category, crime_type
FROM raw_incidents WHERE crime_id IS NOT NULL AND (crime_type IS NULL OR NOT {_IS_BEFORE_CUTOFF})"""
