"""DuckDB SQL for the exact values that `blotter.queries.estimates` approximates."""

from blotter.queries.inputs_sql import IS_VALID_POINT, WITH_INPUTS, is_month

EXACT_DISTINCT_CRIMES = f"""{WITH_INPUTS}
SELECT reported_by, crime_year, count(DISTINCT crime_id) AS crimes
FROM (SELECT *, TRY_CAST(crime_month[1:4] AS INTEGER) AS crime_year FROM incidents)
WHERE {is_month("crime_month")} GROUP BY CUBE (reported_by, crime_year)"""

ROWS_PER_CRIME_ID = """
SELECT crime_id, count(*) AS row_count FROM raw_incidents WHERE crime_id IS NOT NULL GROUP BY ALL"""

EXACT_MATCH_RATES = f"""{WITH_INPUTS}
SELECT reported_by, count(*) AS crimes,
       count(*) FILTER (crime_id IN (SELECT crime_id FROM outcomes)) / count(*) AS match_rate
FROM (SELECT DISTINCT reported_by, crime_id FROM incidents)
GROUP BY reported_by ORDER BY reported_by"""

SORTED_COORDINATES = f"""
SELECT reported_by, list_sort(list(latitude)) AS latitudes, list_sort(list(longitude)) AS longitudes
FROM raw_incidents WHERE reported_by IS NOT NULL AND {IS_VALID_POINT}
GROUP BY reported_by ORDER BY reported_by"""
