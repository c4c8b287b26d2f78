"""DuckDB reference queries for the final results of `blotter.queries.streams`."""

from blotter.queries.inputs_sql import INCIDENT_COLUMNS_SQL, is_month, with_inputs
from blotter.queries.reports_sql import share_of_total_sql

# A row-level stream cannot detect when a file is complete, so single-row files are kept.
_WITH_CLEANED = with_inputs(min_rows=1)

STREAM_DISTINCT_INCIDENTS = (
    f"{_WITH_CLEANED} SELECT DISTINCT {INCIDENT_COLUMNS_SQL} FROM incidents"
)

STREAM_MERGE_OUTCOMES = f"{_WITH_CLEANED} SELECT * FROM merged"

STREAM_OUTCOME_REPORT = _WITH_CLEANED + share_of_total_sql("lastOutcome, districtName")

STREAM_MONTHLY_QUALITY = f"""
SELECT reported_by, CASE WHEN {is_month("crime_month")} THEN crime_month END AS crime_month,
       count(*) AS row_count, count(*) FILTER (crime_id IS NULL) AS unkeyed_rows,
       count(*) FILTER (coalesce(isnan(longitude) OR isnan(latitude), true)) AS unplaced_rows,
       count(*) FILTER (crime_type IS NULL) AS untyped_rows
FROM raw_incidents GROUP BY 1, 2"""

STREAM_LATEST_OUTCOME = f"""{_WITH_CLEANED}
SELECT crime_id, first(outcome_type ORDER BY outcome_month DESC, outcome_type) AS latest_outcome,
       min(outcome_month) AS first_month, max(outcome_month) AS latest_month
FROM outcomes WHERE outcome_type != 'null' AND {is_month("outcome_month")} GROUP BY crime_id"""
