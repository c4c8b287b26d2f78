"""DuckDB reference queries for `blotter.queries.profiling`."""

from blotter.queries.inputs_sql import INCIDENT_COLUMNS_SQL, WITH_INPUTS
from blotter.queries.profiling import EXAMPLE_CRIME_ID

_MISSING_INCIDENTS = """
SELECT count(*) FILTER (crime_id = 'null') AS crime_id,
       count(*) FILTER (crime_month = 'null') AS crime_month,
       count(*) FILTER (reported_by = 'null') AS reported_by,
       count(*) FILTER (longitude = 0) AS longitude,
       count(*) FILTER (latitude = 0) AS latitude,
       count(*) FILTER (crime_type = 'null') AS crime_type,
       count(*) FILTER (last_outcome_category = 'null') AS last_outcome_category
FROM incidents"""

_MISSING_OUTCOMES = """
SELECT count(*) FILTER (crime_id = 'null') AS crime_id,
       count(*) FILTER (outcome_type = 'null') AS outcome_type
FROM outcomes"""

PROFILE_MISSING_INCIDENTS = WITH_INPUTS + _MISSING_INCIDENTS

PROFILE_MISSING_OUTCOMES = WITH_INPUTS + _MISSING_OUTCOMES

PROFILE_STAGED_DATA = f"""{WITH_INPUTS}
SELECT 'rows' AS section, 'incidents' AS item, count(*) AS counted FROM incidents
UNION ALL SELECT 'rows', 'outcomes', count(*) FROM outcomes
UNION ALL SELECT 'rows', 'joined', count(*) FROM joined
UNION ALL SELECT 'rows', 'merged', count(*) FROM merged
UNION ALL SELECT 'missing_incidents', * FROM (UNPIVOT ({_MISSING_INCIDENTS}) ON COLUMNS(*))
UNION ALL SELECT 'missing_outcomes', * FROM (UNPIVOT ({_MISSING_OUTCOMES}) ON COLUMNS(*))
UNION ALL SELECT 'outcome_type', outcome_type, count(*) FROM outcomes GROUP BY ALL
UNION ALL
SELECT 'last_outcome_category', last_outcome_category, count(*) FROM incidents GROUP BY ALL
UNION ALL (
    SELECT 'repeated_ids', crime_id, count(*) FROM joined GROUP BY crime_id
    ORDER BY count(*) DESC, crime_id LIMIT 20
)"""

MERGE_ROW_COUNTS = f"""{WITH_INPUTS}
SELECT (SELECT count(*) FROM outcomes) AS staged_outcomes,
       (SELECT count(*) FROM incidents) AS staged_incidents,
       (SELECT count(*) FROM joined) AS joined_rows,
       (SELECT count(*) FROM merged) AS merged_rows"""

OUTCOME_TYPE_COUNTS = f"""{WITH_INPUTS}
SELECT outcome_type, count(*) AS counted FROM outcomes GROUP BY ALL"""

LAST_OUTCOME_CATEGORY_COUNTS = f"""{WITH_INPUTS}
SELECT last_outcome_category, count(*) AS counted FROM incidents GROUP BY ALL"""

CRIME_ID_MULTIPLICITY = f"""{WITH_INPUTS}
SELECT crime_id, count(*) AS counted FROM joined GROUP BY ALL"""

TOP_REPEATED_CRIMES = f"""{WITH_INPUTS}, leaders AS (
    SELECT crime_id, count(*) AS counted FROM joined GROUP BY ALL
    ORDER BY counted DESC, crime_id LIMIT 20
)
SELECT CAST(row_number() OVER (ORDER BY counted DESC, crime_id) AS INTEGER) AS place, crime_id,
       (SELECT count(*) FROM incidents WHERE crime_id = leaders.crime_id) AS incident_rows,
       (SELECT count(*) FROM outcomes WHERE crime_id = leaders.crime_id) AS outcome_rows,
       counted
FROM leaders"""

DUPLICATE_JOINED_ROWS = f"""{WITH_INPUTS}
SELECT *, count(*) AS "count" FROM joined GROUP BY ALL HAVING count(*) > 1"""

DEDUPLICATE_JOINED_ROWS = f"{WITH_INPUTS} SELECT DISTINCT * FROM joined"

LOOKUP_CRIME = (
    f"{WITH_INPUTS} SELECT * FROM joined WHERE crime_id = '{EXAMPLE_CRIME_ID}'"
)

OUTCOME_COMPARISON = f"""{WITH_INPUTS}
SELECT crime_id, crime_type, last_outcome_category, outcome_type, lastOutcome FROM cases"""

# Source rows for the three sampling queries.
JOINED_ROWS = f"{WITH_INPUTS} SELECT * FROM joined"
STAGED_INCIDENTS = f"{WITH_INPUTS} SELECT {INCIDENT_COLUMNS_SQL} FROM incidents"
STAGED_OUTCOMES = f"{WITH_INPUTS} SELECT crime_id, outcome_type FROM outcomes"
