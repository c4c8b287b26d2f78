"""Small synthetic raw tables that cover edge cases.

The data is skewed: one crime id, one file and one district each cover about a third of the rows.
"""

import math
import random

from blotter.queries.jobs import EXAMPLE_DISTRICT
from blotter.queries.profiling import EXAMPLE_CRIME_ID
from tests.support import (
    archive_rows,
    day_timestamp,
    file_rows,
    incident,
    outcome,
    zipped,
)

IDS = [None, "", "null", "NULL", "007", "7", "Ab", "ab ", *(f"c{n}" for n in range(60))]
MONTHS = [
    None,
    "",
    "null",
    "2021-13",
    "2022-3",
    "2022-03\n",
    "2020-12",
    "2021-12",
    "2022-01",
]
MONTHS += [f"2023-{month:02d}" for month in range(1, 13)] + ["2022-11", "2022-12"]
DISTRICTS = [
    None,
    "",
    "null",
    "01",
    "North",
    "north",
    "North ",
    "A=B%20#?",
    "N\xa0E",
    "N \tE",
]
CRIME_TYPES = [None, "null", "Theft", "THEFT", "Arson", "Ａrson", "\U0001f6b2 theft"]
OUTCOMES = [
    None,
    "",
    "null",
    "Charged",
    "charged",
    "Fined",
    'Closed, "weak"',
    "Ｆ",
    "\U0001f512",
]
POINTS = [(-1.5 + step / 1000, 52.5 + step / 2000) for step in range(0, 24, 2)]
POINTS += [
    (None, 52.5),
    (None, None),
    (math.nan, 52.5),
    (0.0, 0.0),
    (-0.0, 52.5),
    (0.0, 52.5),
]
POINTS += [(52.5, -1.5), (-1.5, 525.0), (math.inf, 1.0), (180.0, 90.0), (-180.0, -90.0)]
FOLDERS = [
    "feed/2022-12/",
    "feed/2023-02/",
    "a/b/2023-07/",
    "2023-10/",
    "feed/misc/",
    "",
]

FILES = {
    "top.csv": "a\n",
    "drop/2021-01/north.csv": "",
    "drop/2021-01/X-OUTCOMES.csv": "a\n",
    "drop/2021-01/x.CSV": "a\n",
    "drop/2021-010/100% outcomes.csv": "a\n",
    "drop/2021-02/beside.csv": "a\n",
    "drop/2021-02/very/deep/2021-99/x.csv": "a\n",
    "outcomes/2024-01/notes.txt": "a\n",
    "drop/2021-03\n/x.csv": "a\n",
    "drop//x.csv": "a\n",
}


def tables(seed=0):
    """Generate the test tables as keyword arguments for `write_tables`."""
    rng = random.Random(seed)

    def skewed_choice(hot_value, other_values):
        return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)

    def random_source_file(suffix):
        folder = rng.choice(FOLDERS)
        return skewed_choice(
            f"feed/2023-02/big{suffix}", [f"{folder}{n}{suffix}" for n in range(16)]
        )

    def random_incident():
        longitude, latitude = rng.choice(POINTS)
        return incident(
            skewed_choice(EXAMPLE_CRIME_ID, IDS),
            crime_month=rng.choice(MONTHS),
            reported_by=skewed_choice(EXAMPLE_DISTRICT, DISTRICTS),
            longitude=longitude,
            latitude=latitude,
            street=rng.choice([None, "", "Mill Lane", "Fish Market"]),
            crime_type=rng.choice(CRIME_TYPES),
            last_outcome_category=rng.choice(OUTCOMES),
            remarks=rng.choice([None, "seen twice"]),
            source_file=random_source_file(".csv"),
        )

    def random_outcome():
        return outcome(
            skewed_choice(
                EXAMPLE_CRIME_ID, [*IDS[:45], "AB", " c50", "unheard of", "alone"]
            ),
            rng.choice(OUTCOMES),
            outcome_month=rng.choice(MONTHS),
            reported_by=rng.choice(DISTRICTS),
            source_file=random_source_file("-outcomes.csv"),
        )

    incidents = [random_incident() for _ in range(300)]
    incidents += rng.choices(incidents, k=60) + [
        incident("alone", source_file="2023-01/one.csv")
    ]
    outcomes = [random_outcome() for _ in range(250)]
    reissued = [
        {**row, "reissued_at": day_timestamp(rng.randrange(2))}
        for row in rng.sample(incidents, 60) + [random_incident() for _ in range(40)]
    ]
    return {
        "incidents": incidents,
        "outcomes": outcomes + rng.choices(outcomes, k=40),
        "reissued": reissued,
        "files": file_rows(FILES),
        "archives": archive_rows(b"", bytes(999_999), bytes(1_000_000), zipped(FILES)),
    }
