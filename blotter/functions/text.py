"""Exact string matching and conservative normalization for detecting misspelt labels and ids."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    octet_length,
    regexp_like,
    regexp_replace,
    translate,
    trim,
    when,
)


def matches_fully(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return regexp_like(text, lit(rf"\A(?:{pattern})\z"))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # For plain ASCII the much faster built-in gives the same result.
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def loose_id(crime_id: Column | str) -> Column:
    """Normalize an id by trimming spaces and lowercasing ASCII letters."""
    return trim(ascii_lower(crime_id))


def normalize_label(label: Column | str) -> Column:
    """Lowercase ASCII letters, then collapse and trim spaces, tabs and non-breaking spaces."""
    return trim(regexp_replace(ascii_lower(label), r"[ \t\xA0]+", " "))
