"""Synthetic input files covering two months, and the expected pipeline outputs."""

INCIDENT_HEADER = (
    "Crime ID,Month,Reported by,Longitude,Latitude,Crime type,Last outcome category"
)

TREE = {
    "2021-01/north-street.csv": f"""{INCIDENT_HEADER}
a,2021-01,North,-1.5,52.5,Burglary,Under investigation
a,2021-01,North,-1.5,52.5,Burglary,Under investigation
b,2021-01,North,,,Robbery,Under investigation
c,2021-01,North,0.0,51.5,Burglary,Awaiting court
,2021-01,North,-1.1,52.1,Nuisance,
NA,2021-01,North,-1.1,52.1,Nuisance,
""",
    "2021-01/south-street.csv": """\
Month,Crime ID,Reported by,Note,Longitude,Latitude,Crime type,Last outcome category
2021-01,d,South,"near ""the park"", east",-2.0,50.5,Drugs,
2021-01,e,South,,-2.1,50.6,,Under investigation
""",
    "2021-01/north-outcomes.csv": """Crime ID,Month,Outcome type
a,2021-01,Suspect charged
c,2021-01,
z,2021-01,Local resolution
,2021-01,Local resolution
""",
    "2021-02/north-street (100% final).csv": f"""{INCIDENT_HEADER}
b,2021-02,North,,,Robbery,Under investigation
f,2021-02,,-1.2,52.2,Drugs,Under investigation
""",
    "2021-02/south-street.csv": f"""{INCIDENT_HEADER}
g,2021-02,South,-2.2,50.7,Drugs,Under investigation
""",
    "2021-02/north-outcomes.csv": """Crime ID,Month,Outcome type
a,2021-02,Offender fined
a,2021-02,Suspect charged
""",
    "2021-02/south-outcomes.csv": """Crime ID,Month,Outcome type
e,2021-02,Local resolution
""",
    "2021-02/notes.txt": "not a CSV\n",
}

EXPECTED_ROW_COUNTS = {
    "staged_outcomes": 5,
    "staged_incidents": 8,
    "joined_rows": 12,
    "merged_rows": 8,
}

EXPECTED_MERGED_ROWS = [
    ("a", "North", 52.5, -1.5, "Burglary", "Offender fined"),
    ("a", "North", 52.5, -1.5, "Burglary", "Suspect charged"),
    ("b", "North", 0.0, 0.0, "Robbery", "Under investigation"),
    ("b", "North", 0.0, 0.0, "Robbery", "Under investigation"),
    ("c", "North", 51.5, 0.0, "Burglary", "Awaiting court"),
    ("d", "South", 50.5, -2.0, "Drugs", "null"),
    ("e", "South", 50.6, -2.1, "null", "Under investigation"),
    ("f", "null", 52.2, -1.2, "Drugs", "Under investigation"),
]

EXPECTED_REPORTS = {
    "crime_types": [
        ("Burglary", 3, 37.5),
        ("Drugs", 2, 25.0),
        ("Robbery", 2, 25.0),
        ("null", 1, 12.5),
    ],
    "crime_types_by_district": [
        ("Burglary", "North", 3, 37.5),
        ("Robbery", "North", 2, 25.0),
        ("Drugs", "South", 1, 12.5),
        ("Drugs", "null", 1, 12.5),
        ("null", "South", 1, 12.5),
    ],
    "outcomes_by_district": [
        ("Under investigation", "North", 2, 25.0),
        ("Awaiting court", "North", 1, 12.5),
        ("Offender fined", "North", 1, 12.5),
        ("Suspect charged", "North", 1, 12.5),
        ("Under investigation", "South", 1, 12.5),
        ("Under investigation", "null", 1, 12.5),
        ("null", "South", 1, 12.5),
    ],
    "districts": [("North", 5, 62.5), ("South", 2, 25.0), ("null", 1, 12.5)],
    "outcomes": [
        ("Under investigation", 4, 50.0),
        ("Awaiting court", 1, 12.5),
        ("Offender fined", 1, 12.5),
        ("Suspect charged", 1, 12.5),
        ("null", 1, 12.5),
    ],
}
