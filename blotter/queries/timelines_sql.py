"""DuckDB SQL equivalents of the queries in `blotter.queries.timelines`."""

from blotter.queries.inputs_sql import (
    INCIDENT_COLUMNS_SQL,
    WITH_INPUTS,
    is_month,
    month_number,
    format_month,
    percent,
    source_month,
)

WITH_DATES = f"""{WITH_INPUTS}, dated AS (
    SELECT crime_id, {month_number("outcome_month")} AS m, min(outcome_type) AS outcome_type
    FROM outcomes WHERE outcome_type != 'null' AND {is_month("outcome_month")} GROUP BY ALL
), spell_starts AS (
    SELECT * FROM dated
    QUALIFY lag(outcome_type) OVER (PARTITION BY crime_id ORDER BY m) IS DISTINCT FROM outcome_type
), spells AS (
    SELECT *, row_number() OVER course AS spell_number, lead(m) OVER course AS next_m,
           lead(outcome_type) OVER course AS next_type
    FROM spell_starts WINDOW course AS (PARTITION BY crime_id ORDER BY m)
), crimes AS (
    SELECT DISTINCT crime_id, {month_number("crime_month")} AS m, reported_by, crime_type
    FROM incidents WHERE {is_month("crime_month")}
), delays AS (
    SELECT *, (
        SELECT min(dated.m) FROM dated
        WHERE dated.crime_id = crimes.crime_id AND dated.m >= crimes.m
    ) - m AS delay
    FROM crimes
)"""

MONTHLY_CRIME_TREND = f"""{WITH_DATES}, monthly AS (
    SELECT reported_by, crime_type, m, count(*) AS n FROM crimes GROUP BY ALL
)
SELECT reported_by, crime_type, {format_month("a.m")} AS crime_month, a.n AS crimes,
       coalesce(max(b.n) FILTER (b.m = a.m - 1), 0) AS previous_month,
       coalesce(max(b.n) FILTER (b.m = a.m - 12), 0) AS previous_year,
       CAST(sum(b.n) FILTER (b.m BETWEEN a.m - 11 AND a.m) AS BIGINT) AS rolling_year
FROM monthly a JOIN monthly b USING (reported_by, crime_type)
GROUP BY reported_by, crime_type, a.m, a.n"""

LATEST_OUTCOME_PER_CRIME = f"""{WITH_INPUTS}, candidates AS (
    SELECT crime_id, outcome_type AS latest_outcome, 'outcome' AS origin, 1 AS preference,
           CASE WHEN {is_month("outcome_month")} THEN outcome_month END AS as_of
    FROM outcomes WHERE outcome_type != 'null' AND crime_id IN (SELECT crime_id FROM incidents)
    UNION ALL
    SELECT crime_id, last_outcome_category, 'incident', 2,
           CASE WHEN {is_month("crime_month")} THEN crime_month END
    FROM incidents WHERE last_outcome_category != 'null'
    UNION ALL
    SELECT crime_id, 'null', 'none', 3, NULL FROM incidents
)
SELECT crime_id, latest_outcome, origin, as_of FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY crime_id ORDER BY preference, as_of DESC NULLS LAST, latest_outcome
) = 1"""

OUTCOME_HISTORY = f"""{WITH_DATES}
SELECT crime_id, CAST(spell_number AS INTEGER) AS spell_number, outcome_type,
       {format_month("m")} AS valid_from, {format_month("next_m")} AS valid_to
FROM spells"""

OUTCOME_TRANSITIONS = f"""{WITH_DATES}
SELECT outcome_type AS from_outcome, next_type AS to_outcome, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY outcome_type) AS share,
       avg(next_m - m) AS mean_months
FROM spells WHERE next_type IS NOT NULL GROUP BY outcome_type, next_type"""

MONTHS_TO_FIRST_OUTCOME = f"""{WITH_DATES}
SELECT reported_by, crime_type, count(*) AS crimes, count(delay) AS resolved,
       avg(delay) AS mean_months,
       list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS median_months,
       list(delay ORDER BY delay NULLS LAST)[(9 * count(delay) + 9) // 10] AS p90_months
FROM delays GROUP BY reported_by, crime_type"""

OPEN_CRIME_BACKLOG = f"""{WITH_DATES}, calendar AS (
    SELECT reported_by, unnest(
        generate_series(first_m, (SELECT max(m + coalesce(delay, 0)) FROM delays))
    ) AS shown
    FROM (SELECT reported_by, min(m) AS first_m FROM delays GROUP BY ALL)
)
SELECT reported_by, {format_month("shown")} AS report_month,
       count(*) FILTER (m = shown) AS opened, count(*) FILTER (m + delay = shown) AS closed,
       count(*) FILTER (m <= shown) - count(*) FILTER (m + delay <= shown) AS backlog
FROM calendar JOIN delays USING (reported_by) GROUP BY reported_by, shown"""

_SOURCE_MONTH = source_month("source_file")

OUTCOME_REPORT_AS_OF = f"""{WITH_INPUTS}, filed_incidents AS (
    SELECT *, {_SOURCE_MONTH} AS filed FROM incidents WHERE {is_month(_SOURCE_MONTH)}
), filed_outcomes AS (
    SELECT *, {_SOURCE_MONTH} AS filed FROM outcomes WHERE {is_month(_SOURCE_MONTH)}
), deliveries AS (
    SELECT filed AS as_of FROM filed_incidents UNION SELECT filed FROM filed_outcomes
), standings AS (
    SELECT as_of, coalesce(nullif(outcome_type, 'null'), last_outcome_category) AS lastOutcome,
           count(*) AS cases
    FROM (SELECT DISTINCT as_of, {INCIDENT_COLUMNS_SQL} FROM filed_incidents JOIN deliveries ON filed <= as_of)
    LEFT JOIN (
        SELECT DISTINCT as_of, crime_id, outcome_type
        FROM filed_outcomes JOIN deliveries ON filed <= as_of
    ) USING (as_of, crime_id)
    GROUP BY ALL
)
SELECT *, {percent("cases", "sum(cases) OVER (PARTITION BY as_of)")} AS percent FROM standings"""
