"""DuckDB reference queries for `blotter.queries.reports`."""

from blotter.queries.inputs_sql import WITH_INPUTS, percent


def share_of_total_sql(group_keys: str) -> str:
    """Build the SELECT over ``merged`` for a single share-of-total report."""
    return f"""
SELECT {group_keys}, count(*) AS cases, {percent("count(*)", "(SELECT count(*) FROM merged)")} AS percent
FROM merged GROUP BY {group_keys}"""


_CRIME_TYPES = share_of_total_sql("crimeType")
_CRIME_TYPES_BY_DISTRICT = share_of_total_sql("crimeType, districtName")
_OUTCOMES_BY_DISTRICT = share_of_total_sql("lastOutcome, districtName")
_DISTRICTS = share_of_total_sql("districtName")
_OUTCOMES = share_of_total_sql("lastOutcome")

KPI_CRIME_TYPES = WITH_INPUTS + _CRIME_TYPES
KPI_CRIME_TYPES_BY_DISTRICT = WITH_INPUTS + _CRIME_TYPES_BY_DISTRICT
KPI_OUTCOMES_BY_DISTRICT = WITH_INPUTS + _OUTCOMES_BY_DISTRICT
KPI_DISTRICTS = WITH_INPUTS + _DISTRICTS
KPI_OUTCOMES = WITH_INPUTS + _OUTCOMES

WITH_REPORTS = f"""{WITH_INPUTS}, reports AS (
    SELECT report, crimeType, lastOutcome, districtName, cases, percent FROM (
        SELECT 'crime_types' AS report, * FROM ({_CRIME_TYPES})
        UNION ALL BY NAME
        SELECT 'crime_types_by_district' AS report, * FROM ({_CRIME_TYPES_BY_DISTRICT})
        UNION ALL BY NAME
        SELECT 'outcomes_by_district' AS report, * FROM ({_OUTCOMES_BY_DISTRICT})
        UNION ALL BY NAME
        SELECT 'districts' AS report, * FROM ({_DISTRICTS})
        UNION ALL BY NAME
        SELECT 'outcomes' AS report, * FROM ({_OUTCOMES})
    )
), verdicts AS (
    SELECT report, count(*) AS group_count,
           CAST(sum(CAST(percent AS DECIMAL(9, 2))) AS DOUBLE) AS percent_total,
           sum(CAST(percent AS DECIMAL(9, 2))) BETWEEN 99.5 AND 100.5 AS passed
    FROM reports GROUP BY report
)"""

ALL_KPIS = f"{WITH_REPORTS} SELECT * FROM reports"

CHECK_PERCENT_TOTALS = f"{WITH_REPORTS} SELECT * FROM verdicts"

REPORT_CUBE = f"""{WITH_INPUTS}
SELECT crimeType, lastOutcome, districtName, count(*) AS cases,
       {percent("count(*)", "(SELECT count(*) FROM merged)")} AS percent
FROM merged GROUP BY CUBE (crimeType, lastOutcome, districtName) HAVING count(*) > 0"""

DISTRICT_CRIME_MIX = f"""{WITH_INPUTS}, pairs AS (
    SELECT districtName, crimeType, count(*) AS cases FROM merged GROUP BY ALL
)
SELECT districtName, crimeType, cases,
       cases / sum(cases) OVER district AS district_share,
       (cases / sum(cases) OVER district)
           / (sum(cases) OVER (PARTITION BY crimeType) / sum(cases) OVER ()) AS concentration,
       CAST(rank() OVER (PARTITION BY districtName ORDER BY cases DESC) AS INTEGER) AS type_rank
FROM pairs WINDOW district AS (PARTITION BY districtName)"""
