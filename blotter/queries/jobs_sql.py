"""DuckDB reference queries for `blotter.queries.jobs`."""

from blotter.queries.inputs_sql import (
    INCIDENT_COLUMNS_SQL,
    WITH_INPUTS,
    source_month,
    with_inputs,
)
from blotter.queries.jobs import EXAMPLE_DISTRICT
from blotter.queries.quality_sql import LATEST_REISSUES
from blotter.queries.reports_sql import WITH_REPORTS

_WITH_REISSUED_INPUTS = with_inputs(f"""(
    SELECT * FROM raw_incidents
    WHERE source_file NOT IN (SELECT source_file FROM reissued_incidents)
    UNION ALL BY NAME SELECT * FROM {LATEST_REISSUES}
)""")

MERGE_INCIDENT_OUTCOMES = f"{WITH_INPUTS} SELECT * FROM merged"

PUBLISH_REPORTS = f"""{WITH_REPORTS}
SELECT reports.*, passed FROM reports JOIN verdicts USING (report)"""

EXPORT_MERGED_TABLE = (
    f"{WITH_INPUTS} SELECT * EXCLUDE (districtName), districtName FROM merged"
)

DISTRICT_EXTRACT = (
    f"{WITH_INPUTS} SELECT * FROM merged WHERE districtName = '{EXAMPLE_DISTRICT}'"
)

REPORT_JSON_PAYLOADS = f"""{WITH_REPORTS}
SELECT *, true AS success, CAST(row_number() OVER (
    PARTITION BY report ORDER BY cases DESC, crimeType, lastOutcome, districtName
) AS INTEGER) AS position
FROM reports"""

RESUME_STOPPED_RUN = f"""{WITH_INPUTS}
SELECT 'staged_incidents' AS output_name, count(*) AS row_count, true AS reused FROM incidents
UNION ALL SELECT 'staged_outcomes', count(*), true FROM outcomes
UNION ALL SELECT 'merged', count(*), false FROM merged
UNION ALL SELECT 'crime_types', count(DISTINCT crimeType), false FROM merged
UNION ALL
SELECT 'crime_types_by_district', count(DISTINCT (crimeType, districtName)), false FROM merged
UNION ALL
SELECT 'outcomes_by_district', count(DISTINCT (lastOutcome, districtName)), false FROM merged
UNION ALL SELECT 'districts', count(DISTINCT districtName), false FROM merged
UNION ALL SELECT 'outcomes', count(DISTINCT lastOutcome), false FROM merged"""

RERUN_AFTER_REISSUES = f"{_WITH_REISSUED_INPUTS} SELECT * FROM merged"

UPSERT_LATE_OUTCOMES = f"""{WITH_INPUTS}, early_cases AS (
    SELECT DISTINCT {INCIDENT_COLUMNS_SQL}, outcome_type FROM incidents
    LEFT JOIN (FROM outcomes WHERE {source_month("source_file")} < '2023-07') USING (crime_id)
), both_states AS (
    SELECT *, true AS is_after FROM merged
    UNION ALL
    SELECT crime_id, reported_by, latitude, longitude, crime_type,
           coalesce(nullif(outcome_type, 'null'), last_outcome_category), false
    FROM early_cases
)
SELECT * EXCLUDE (is_after), count(*) FILTER (NOT is_after) AS copies_before,
       count(*) FILTER (is_after) AS copies_after
FROM both_states GROUP BY ALL HAVING copies_before != copies_after"""

UPSERT_REISSUED_FILES = f"""{_WITH_REISSUED_INPUTS}
SELECT *, source_file IN (SELECT source_file FROM reissued_incidents) AS reissued FROM incidents"""
