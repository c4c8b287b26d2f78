"""Column expressions for parsing the CSV dialect used in deliveries.

Spark's CSV reader binds columns by position, can't read archive members, and doesn't report which
file is malformed. All three limitations affect deliveries, so they are parsed with Spark's string
functions instead. Possessive quantifiers keep matching linear for fields of any length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    expr,
    is_valid_utf8,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

from blotter.functions.text import matches_fully

# Values treated as null: the empty string and the usual spreadsheet and NaN markers.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

DECIMAL_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_QUOTED_TEXT = r'(?:[^"]+|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*'
# A quote opens quoted text only at the start of a field; anywhere else it is a literal character.
_RECORD = rf'(?:[^"\r\n]+|(?<![^,\n])"{_QUOTED_TEXT}"?|"|\r(?!\n|\z))++'


def split_records(content: Column) -> Column:
    """Split a file's bytes into non-empty records, header first. Return null for invalid UTF-8."""
    text = content.cast("string")
    body = when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)
    return when(is_valid_utf8(text), regexp_extract_all(body, lit(_RECORD), 0))


def join_records(header: Column, records: Column) -> Column:
    """Serialize a header and records to bytes that round-trip exactly through `split_records`."""
    return concat_ws("\r\n", lit(_BYTE_ORDER_MARK), header, records, lit("")).cast(
        "binary"
    )


def is_complete_record(record: Column) -> Column:
    """Check that all quoted fields are closed. Only the last record of a file can fail this."""
    return matches_fully(record, rf"{_FIELD}(?:,{_FIELD})*+")


def split_fields(record: Column) -> Column:
    """Split a complete record into fields, preserving their quotes."""
    fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(record.contains('"'), fields).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape the doubled quotes inside them."""
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"(.*)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    value = concat(unescaped, regexp_extract(field, pattern, 2))
    return when(field.startswith('"'), value).otherwise(field)


def null_if_missing(name: str) -> Column:
    """Return the named column with any value in `MISSING_TOKENS` replaced by null."""
    return expr(f"if({name} IN {MISSING_TOKENS}, NULL, {name})")


def field_values(record: Column) -> Column:
    """Parse a complete record into an array of unquoted field values."""
    return transform(split_fields(record), unquote)
