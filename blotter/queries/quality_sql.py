"""DuckDB reference queries for `blotter.queries.quality`."""

from string import ascii_lowercase, ascii_uppercase

from blotter.queries.inputs_sql import (
    INCIDENT_COLUMNS_SQL,
    WITH_INPUTS,
    is_month,
    month_number,
    format_month,
    source_month,
)

LATEST_REISSUES = """(
    SELECT * EXCLUDE (reissued_at) FROM reissued_incidents
    QUALIFY reissued_at = max(reissued_at) OVER (PARTITION BY source_file)
)"""


def _trim_and_lowercase(expr: str) -> str:
    return f"translate(trim({expr}, ' '), '{ascii_uppercase}', '{ascii_lowercase}')"


CLEANING_LOSSES = """
SELECT kind, source_file, count(*) AS raw_rows, count(*) - count(crime_id) AS unkeyed_rows,
       CASE WHEN count(crime_id) < 2 THEN 0 ELSE count(crime_id) END AS staged_rows,
       count(crime_id) < 2 AS file_dropped
FROM (
    SELECT 'incident' AS kind, source_file, crime_id FROM raw_incidents
    UNION ALL SELECT 'outcome', source_file, crime_id FROM raw_outcomes
) GROUP BY kind, source_file"""

ORPHAN_OUTCOMES = f"""{WITH_INPUTS}, lost AS (
    SELECT crime_id, count(*) AS outcome_rows FROM outcomes
    WHERE crime_id NOT IN (SELECT crime_id FROM incidents) GROUP BY ALL
)
SELECT *, CASE
    WHEN crime_id IN (SELECT crime_id FROM raw_incidents) THEN 'file_dropped'
    WHEN {_trim_and_lowercase("crime_id")} IN (SELECT {_trim_and_lowercase("crime_id")} FROM incidents) THEN 'id_spelling'
    ELSE 'unknown' END AS reason
FROM lost"""

OUTCOME_SOURCE_COVERAGE = f"""{WITH_INPUTS}, sources AS (
    SELECT reported_by, coalesce(outcome_type, 'null') AS filed, last_outcome_category AS noted
    FROM cases
)
SELECT reported_by AS districtName, count(*) AS cases,
       count(*) FILTER (filed = noted AND filed != 'null') AS agreeing,
       count(*) FILTER (filed != noted AND filed != 'null' AND noted != 'null') AS disagreeing,
       count(*) FILTER (filed != 'null' AND noted = 'null') AS outcome_only,
       count(*) FILTER (filed = 'null' AND noted != 'null') AS incident_only,
       count(*) FILTER (filed = 'null' AND noted = 'null') AS neither
FROM sources GROUP BY reported_by"""

CONFLICTING_INCIDENTS = f"""{WITH_INPUTS}
SELECT crime_id, count(*) AS variants, [name FOR name IN [
    CASE WHEN count(DISTINCT crime_month) > 1 THEN 'crime_month' END,
    CASE WHEN count(DISTINCT reported_by) > 1 THEN 'reported_by' END,
    CASE WHEN count(DISTINCT longitude) > 1 THEN 'longitude' END,
    CASE WHEN count(DISTINCT latitude) > 1 THEN 'latitude' END,
    CASE WHEN count(DISTINCT crime_type) > 1 THEN 'crime_type' END,
    CASE WHEN count(DISTINCT last_outcome_category) > 1 THEN 'last_outcome_category' END
] IF name IS NOT NULL] AS differing_columns
FROM (SELECT DISTINCT {INCIDENT_COLUMNS_SQL} FROM incidents) GROUP BY crime_id HAVING count(*) > 1"""

CASE_INFLATION = f"""{WITH_INPUTS}
SELECT reported_by AS districtName, crime_type AS crimeType, count(DISTINCT crime_id) AS crimes,
       count(DISTINCT ({INCIDENT_COLUMNS_SQL})) AS incidents, count(*) AS cases,
       count(*) / count(DISTINCT crime_id) AS cases_per_crime
FROM cases GROUP BY reported_by, crime_type"""

LATE_FILINGS = f"""
SELECT kind, reported_by, {month_number("filed")} - {month_number("own")} AS lag_months,
       count(*) AS row_count
FROM (
    SELECT 'incident' AS kind, reported_by, crime_month AS own,
           {source_month("source_file")} AS filed
    FROM raw_incidents
    UNION ALL
    SELECT 'outcome', reported_by, outcome_month, {source_month("source_file")} FROM raw_outcomes
) GROUP BY ALL"""

DELIVERY_VOLUME_CHECK = f"""
WITH counts AS (
    SELECT reported_by, {month_number("crime_month")} AS m, count(*) AS n FROM raw_incidents
    WHERE reported_by IS NOT NULL AND {is_month("crime_month")} GROUP BY ALL
), calendar AS (
    SELECT reported_by,
           unnest(generate_series((SELECT min(m) FROM counts), (SELECT max(m) FROM counts))) AS m
    FROM (SELECT DISTINCT reported_by FROM counts)
), volumes AS (
    SELECT reported_by, {format_month("m")} AS crime_month, coalesce(n, 0) AS row_count,
           median(coalesce(n, 0)) OVER (PARTITION BY reported_by) AS median_rows
    FROM calendar LEFT JOIN counts USING (reported_by, m)
)
SELECT *, CASE WHEN row_count = 0 THEN 'missing' WHEN row_count < median_rows / 2 THEN 'low'
               WHEN row_count > median_rows * 2 THEN 'high' ELSE 'ok' END AS status
FROM volumes"""

MISPLACED_POINTS = """
WITH points AS (
    SELECT DISTINCT crime_id, reported_by, longitude, latitude,
           abs(latitude) <= 90 AND abs(longitude) <= 180 AS in_range
    FROM raw_incidents
    WHERE crime_id IS NOT NULL AND reported_by IS NOT NULL
      AND NOT isnan(longitude) AND NOT isnan(latitude) AND NOT (longitude = 0 AND latitude = 0)
), centred AS (
    SELECT *, median(longitude) OVER district AS x, median(latitude) OVER district AS y
    FROM points WHERE in_range WINDOW district AS (PARTITION BY reported_by)
), measured AS (
    SELECT *, 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(latitude - y) / 2), 2)
        + cos(radians(latitude)) * cos(radians(y)) * pow(sin(radians(longitude - x) / 2), 2)
    ))) AS distance_km
    FROM centred
)
SELECT crime_id, reported_by, longitude, latitude, 'far' AS reason, distance_km
FROM measured WHERE distance_km > 100
UNION ALL
SELECT crime_id, reported_by, longitude, latitude, 'out_of_range', NULL
FROM points WHERE NOT in_range"""

_SINGLE_SPACED = r"regexp_replace(spelling, '[ \t\x{A0}]+', ' ', 'g')"

LABEL_SPELLING_VARIANTS = f"""
WITH spellings AS (
    SELECT column_name, spelling, count(*) AS row_count FROM (
        SELECT 'reported_by' AS column_name, reported_by AS spelling FROM raw_incidents
        UNION ALL SELECT 'crime_type', crime_type FROM raw_incidents
        UNION ALL SELECT 'last_outcome_category', last_outcome_category FROM raw_incidents
        UNION ALL SELECT 'outcome_type', outcome_type FROM raw_outcomes
    ) WHERE spelling IS NOT NULL GROUP BY ALL
)
SELECT column_name, spelling, first_value(spelling) OVER alike AS usual_spelling,
       row_count, first_value(row_count) OVER alike AS usual_rows
FROM spellings
WINDOW alike AS (
    PARTITION BY column_name, {_trim_and_lowercase(_SINGLE_SPACED)} ORDER BY row_count DESC, spelling
)
QUALIFY spelling != usual_spelling"""

REISSUE_CHANGES = f"""
WITH earlier AS (
    SELECT source_file, {INCIDENT_COLUMNS_SQL} FROM raw_incidents
    WHERE crime_id IS NOT NULL AND source_file IN (SELECT source_file FROM reissued_incidents)
), later AS (
    SELECT source_file, {INCIDENT_COLUMNS_SQL} FROM {LATEST_REISSUES} WHERE crime_id IS NOT NULL
), differing AS (
    SELECT DISTINCT source_file, crime_id
    FROM ((FROM earlier EXCEPT FROM later) UNION ALL (FROM later EXCEPT FROM earlier))
)
SELECT source_file, crime_id,
       CASE WHEN a.n IS NULL THEN 'added' WHEN b.n IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       coalesce(a.n, 0) AS old_rows, coalesce(b.n, 0) AS new_rows
FROM differing
LEFT JOIN (SELECT source_file, crime_id, count(*) AS n FROM earlier GROUP BY ALL) a
    USING (source_file, crime_id)
LEFT JOIN (SELECT source_file, crime_id, count(*) AS n FROM later GROUP BY ALL) b
    USING (source_file, crime_id)"""
