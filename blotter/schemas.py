"""The data model: input file formats, table schemas and sentinel values for missing data."""

# The two kinds of input file.
INCIDENT = "incident"
OUTCOME = "outcome"

# Sentinel values that staging substitutes for missing strings and coordinates.
MISSING_TEXT = "null"
MISSING_COORDINATE = -0.0

# Required CSV headers for each kind of file, mapped to their target columns.
REQUIRED_HEADERS = {
    INCIDENT: {
        "Crime ID": "crime_id",
        "Month": "crime_month",
        "Reported by": "reported_by",
        "Longitude": "longitude",
        "Latitude": "latitude",
        "Crime type": "crime_type",
        "Last outcome category": "last_outcome_category",
    },
    OUTCOME: {
        "Crime ID": "crime_id",
        "Outcome type": "outcome_type",
    },
}

# Deduplication keys: rows that match on these columns are duplicates.
INCIDENT_COLUMNS = list(REQUIRED_HEADERS[INCIDENT].values())
OUTCOME_COLUMNS = list(REQUIRED_HEADERS[OUTCOME].values())
CASE_COLUMNS = [*INCIDENT_COLUMNS, "outcome_type"]

COORDINATES = ["longitude", "latitude"]

INCIDENT_SCHEMA = (
    "crime_id string, crime_month string, reported_by string, longitude double, latitude double, "
    "crime_type string, last_outcome_category string"
)
OUTCOME_SCHEMA = "crime_id string, outcome_type string"
MERGED_SCHEMA = (
    "crimeId string, districtName string, latitude double, longitude double, crimeType string, "
    "lastOutcome string"
)
