"""Standard-library reference implementation of the ingest rules, used to verify the Spark jobs."""

import csv
import io
import re
import zipfile
import zlib
from typing import NamedTuple

from tests.sample_delivery import INCIDENT_HEADER

# Field values treated as missing, and the required headers for each file type.
MISSING_TOKENS = (
    ",#N/A,#N/A N/A,#NA,-1.#IND,-1.#QNAN,-NaN,-nan,1.#IND,1.#QNAN,<NA>,N/A,NA,NULL,NaN,None,n/a,"
    "nan,null"
).split(",")
REQUIRED_HEADERS = {
    "incident": INCIDENT_HEADER.split(","),
    "outcome": ["Crime ID", "Outcome type"],
}
COORDINATES = ("Longitude", "Latitude")
NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


class ValidationResult(NamedTuple):
    kind: str
    month: str
    status: str
    record_count: int | None = None
    keyed_records: int | None = None
    rows: tuple = ()


def parse_csv(content):
    """Parse CSV bytes into a list of records, header first, or return None if unreadable."""
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return None
    csv.field_size_limit(len(text) + 16)
    # Append a sentinel line to detect an unclosed quote, which would make it part of that field.
    *records, last_record = filter(
        None, csv.reader(io.StringIO(text + "\nend", newline=""))
    )
    return records if records and last_record == ["end"] else None


def members(content):
    """Return a ZIP archive's file contents by name, or an empty dict if it is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return {
            name: archive.read(name)
            for name in archive.namelist()
            if not name.endswith("/")
        }
    except (zipfile.BadZipFile, zlib.error):
        return {}


def validate_files(files, leaves_only=True):
    """Validate each file in a path-to-bytes mapping and return the results by path."""
    directories = {path.rpartition("/")[0] for path in files}

    def is_leaf(directory):
        prefix = f"{directory}/" if directory else ""
        return not any(
            other != directory and other.startswith(prefix) for other in directories
        )

    return {
        path: _validate_file(
            path, content, not leaves_only or is_leaf(path.rpartition("/")[0])
        )
        for path, content in files.items()
    }


def _validate_file(path, content, in_leaf_dir):
    *_, month, name = f"/{path}".split("/")
    kind = "outcome" if "outcomes" in name else "incident"
    if not in_leaf_dir:
        return ValidationResult(kind, month, "not_leaf")
    if not re.fullmatch("[0-3]{4}-[0-9]{2}", month):
        return ValidationResult(kind, month, "bad_month")
    if not name.endswith(".csv"):
        return ValidationResult(kind, month, "not_csv")
    parsed = parse_csv(content)
    if parsed is None:
        return ValidationResult(kind, month, "unreadable")
    header, *records = parsed
    if not set(REQUIRED_HEADERS[kind]) <= set(header):
        return ValidationResult(kind, month, "missing_columns")
    try:
        rows = [_parse_record(record, header, kind) for record in records]
    except ValueError:
        return ValidationResult(kind, month, "bad_number")
    keyed_rows = tuple(row for row in rows if row[0] != "null")
    if len(keyed_rows) < 2:
        return ValidationResult(kind, month, "too_few_rows", len(rows), len(keyed_rows))
    return ValidationResult(
        kind, month, "staged", len(rows), len(keyed_rows), keyed_rows
    )


def _parse_record(record, header, kind):
    fields = dict(reversed(list(zip(header, record))))
    return tuple(_value(name, fields.get(name, "")) for name in REQUIRED_HEADERS[kind])


def _value(name, raw_value):
    if raw_value in MISSING_TOKENS:
        return 0.0 if name in COORDINATES else "null"
    if name not in COORDINATES:
        return raw_value
    if not re.fullmatch(NUMBER_PATTERN, raw_value, re.ASCII):
        raise ValueError(raw_value)
    return float(raw_value)
