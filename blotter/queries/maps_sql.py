"""DuckDB reference queries for `blotter.queries.maps`."""

from blotter.queries.inputs_sql import IS_VALID_POINT, is_month, month_number

_CELL_CTES = f"""placed AS (
    SELECT crime_id, coalesce(crime_type, 'null') AS crime_type,
           CAST(floor(latitude * 100) AS INTEGER) AS cell_y,
           CAST(floor(longitude * 100) AS INTEGER) AS cell_x
    FROM raw_incidents WHERE crime_id IS NOT NULL AND {IS_VALID_POINT}
), cells AS (
    SELECT cell_y, cell_x, count(DISTINCT crime_id) AS crimes FROM placed GROUP BY ALL
)"""

CRIME_GRID = f"""
WITH {_CELL_CTES}, by_type AS (
    SELECT cell_y, cell_x, crime_type AS top_crime_type, count(DISTINCT crime_id) AS top_crimes
    FROM placed GROUP BY ALL
)
SELECT * FROM cells JOIN by_type USING (cell_y, cell_x)
QUALIFY row_number() OVER (PARTITION BY cell_y, cell_x ORDER BY top_crimes DESC, top_crime_type) = 1
"""

HOTSPOT_REGIONS = f"""
WITH RECURSIVE {_CELL_CTES}, dense AS (
    SELECT * FROM cells QUALIFY crimes * count(*) OVER () >= 2 * sum(crimes) OVER ()
), touching AS (
    SELECT a.cell_y AS y, a.cell_x AS x, b.cell_y AS next_y, b.cell_x AS next_x, b.crimes
    FROM dense a JOIN dense b
      ON b.cell_y BETWEEN a.cell_y - 1 AND a.cell_y + 1
     AND b.cell_x BETWEEN a.cell_x - 1 AND a.cell_x + 1
), reachable AS (
    SELECT cell_y, cell_x, cell_y AS y, cell_x AS x, crimes FROM dense
    UNION
    SELECT cell_y, cell_x, next_y, next_x, touching.crimes FROM reachable JOIN touching USING (y, x)
)
SELECT cell_y, cell_x, dense.crimes, min([y, x])[1] AS region_y, min([y, x])[2] AS region_x,
       count(*) AS region_cells, CAST(sum(reachable.crimes) AS BIGINT) AS region_crimes
FROM dense JOIN reachable USING (cell_y, cell_x) GROUP BY cell_y, cell_x, dense.crimes"""

NEAR_REPEAT_CRIMES = f"""
WITH crimes AS (
    SELECT DISTINCT crime_id, crime_type, crime_month, {month_number("crime_month")} AS m,
           longitude, latitude, CAST(floor(latitude * 500) AS INTEGER) AS band
    FROM raw_incidents
    WHERE crime_id IS NOT NULL AND crime_type IS NOT NULL AND {is_month("crime_month")}
      AND {IS_VALID_POINT}
), repeats AS (
    SELECT DISTINCT a.* FROM crimes a
    JOIN (SELECT *, band + unnest([-1, 0, 1]) AS near_band FROM crimes) b
      ON a.crime_type = b.crime_type AND a.m = b.m + 1 AND a.band = b.near_band
    WHERE a.crime_id != b.crime_id AND 2 * 6371000 * asin(sqrt(least(1,
        pow(sin(radians(a.latitude - b.latitude) / 2), 2) + cos(radians(a.latitude))
        * cos(radians(b.latitude)) * pow(sin(radians(a.longitude - b.longitude) / 2), 2)
    ))) <= 200
)
SELECT crime_type, crime_month, count(*) FILTER (NOT is_repeat) AS crimes,
       count(*) FILTER (is_repeat) AS near_repeats
FROM (SELECT *, false AS is_repeat FROM crimes UNION ALL SELECT *, true FROM repeats)
GROUP BY crime_type, crime_month"""
