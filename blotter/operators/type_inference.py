"""Parse CSV files with arbitrary schemas into typed columns, inferring the types per file."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bit_and,
    bit_count,
    bitwise_not,
    coalesce,
    col,
    concat,
    expr,
    forall,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode_outer,
    regexp_extract,
    shiftleft,
    size,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from blotter.functions import csv_text, paths
from blotter.functions.text import matches_fully
from blotter.operators.csv_records import (
    get_chunk_columns,
    is_large_file,
    split_and_repartition_files,
    with_records,
)
from blotter.operators.joins import lookup_join
from blotter.workspace import materialize

# Without a known schema, "<NA>" and "None" could be real values, so don't treat them as null.
_NULL_TOKENS = tuple(
    token for token in csv_text.MISSING_TOKENS if token not in ("<NA>", "None")
)

_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}(?::[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,9})?)?)?"
_TIMEZONE_PATTERN = r"Z|[+-][0-9]{2}(?::?[0-9]{2})?"
_TIMESTAMP_PATTERN = (
    rf"({_DATE_PATTERN})(?:[T ]({_TIME_PATTERN})({_TIMEZONE_PATTERN})?)?"
)

# Candidate types in order of precedence, each with the regex its values must match.
TYPE_PATTERNS = {
    "bigint": r"[+-]?[0-9]+",
    "boolean": r"true|True|TRUE|1|false|False|FALSE|0",
    "date": _DATE_PATTERN,
    "timestamp": _TIMESTAMP_PATTERN,
    "double": csv_text.DECIMAL_NUMBER,
}

# Sets of types are encoded as bitmasks. A type's index in this list is its bit position.
_TYPES = ["void", *TYPE_PATTERNS, "string"]


def parse_typed_columns(files: DataFrame) -> DataFrame:
    """Return ``row_count`` and ``columns``, or a ``problem``, per file ``chunk`` and ``piece``.

    Each column is a struct of ``name``, ``size`` and ``inferred_type``, with its values in the
    field named after that type. The type is "void" if every value is missing and falls back to
    "string" if no other type matches; string columns keep their values verbatim. ``problem`` is
    one of not_csv, unreadable or ragged.

    Most files consist of a single piece and are read once. Large files are read twice so that all
    their pieces get the same types and ``problem``.
    """
    content = when(paths.is_csv("file_path"), col("file_bytes"))
    csv_files = files.select(
        "file_path", *get_chunk_columns(files), content.alias("file_bytes")
    )
    chunk = coalesce(*get_chunk_columns(files), lit(None).cast("int"))
    pieces = _profile_pieces(split_and_repartition_files(csv_files))
    large_files = csv_files.filter(is_large_file() | chunk.isNotNull())
    if not large_files.isEmpty():
        file_profiles = materialize(
            _merge_piece_profiles(
                _profile_pieces(split_and_repartition_files(large_files))
            )
        )
        pieces = lookup_join(pieces, file_profiles, ["file_path"], "left").withColumns(
            {name: coalesce(f"file_{name}", name) for name in ("problem", "fits")}
        )
    columns = zip_with(
        "columns", transform("fits", _first_compatible_type), _build_typed_column
    )
    return pieces.select(
        "file_path",
        zeroifnull(chunk).alias("chunk"),
        "piece",
        "problem",
        size("rows").cast("bigint").alias("row_count"),
        when(isnull("problem"), columns).alias("columns"),
    )


def _profile_pieces(pieces: DataFrame) -> DataFrame:
    """Add each piece's ``problem``, or its ``columns`` and their type bitmasks (``fits``)."""
    problem = (
        when(~paths.is_csv("file_path"), "not_csv")
        .when(isnull("header"), "unreadable")
        .when(expr("exists(rows, row -> size(row) != size(header))"), "ragged")
    )
    columns = expr(
        "if(problem IS NULL, transform(header, (name, index) ->"
        " named_struct('name', name, 'fields', transform(rows, row -> row[index]))), NULL)"
    )
    non_null_values = transform(
        "columns.fields", lambda f: array_except(f, lit(list(_NULL_TOKENS)))
    )
    return (
        with_records(pieces)
        .withColumn("rows", transform("records", csv_text.field_values))
        .withColumn("problem", problem)
        .withColumn("columns", columns)
        .withColumn("fits", transform(non_null_values, _compatible_types_mask))
    )


def _merge_piece_profiles(pieces: DataFrame) -> DataFrame:
    """Return each file's most severe problem and, per column, the types valid in every piece."""
    return (
        pieces.select(
            "file_path", "problem", posexplode_outer("fits").alias("index", "fits")
        )
        .groupBy("file_path", "index")
        .agg(F.max("problem").alias("problem"), bit_and("fits").alias("fits"))
        .groupBy("file_path")
        .agg(
            F.max("problem").alias("file_problem"),
            expr("sort_array(collect_list(struct(index, fits))).fits AS file_fits"),
        )
    )


def _compatible_types_mask(values: Column) -> Column:
    def all_parse_as(type_name: str) -> Column:
        return forall(values, lambda value: isnotnull(_get_parser(type_name)(value)))

    type_flags = [size(values) == 0, *map(all_parse_as, TYPE_PATTERNS), lit(True)]
    return sum(
        shiftleft(flag.cast("int"), position)
        for position, flag in enumerate(type_flags)
    )


def _first_compatible_type(types: Column) -> Column:
    trailing_zeros_mask = bitwise_not(types).bitwiseAND(types - 1)
    return get(lit(_TYPES), bit_count(trailing_zeros_mask))


def _build_typed_column(column: Column, inferred_type: Column) -> Column:
    fields = column["fields"]
    values_by_type = {
        name: transform(fields, _get_parser(name)) for name in TYPE_PATTERNS
    }
    values_by_type["string"] = fields
    return struct(
        column["name"].alias("name"),
        inferred_type.alias("inferred_type"),
        size(fields).alias("size"),
        *(
            when(inferred_type == name, values).alias(name)
            for name, values in values_by_type.items()
        ),
    )


def _get_parser(type_name: str) -> Callable[[Column], Column]:
    """Return a function that casts a field to ``type_name``, giving null for invalid values."""

    def parse(field: Column) -> Column:
        text = _normalize_timestamp(field) if type_name == "timestamp" else field
        return when(
            matches_fully(field, TYPE_PATTERNS[type_name]), text.try_cast(type_name)
        )

    return parse


def _normalize_timestamp(timestamp: Column) -> Column:
    """Pad the time to seconds and default the time zone to UTC, as Spark's cast needs both."""
    date, time, zone = (
        regexp_extract(timestamp, _TIMESTAMP_PATTERN, group) for group in (1, 2, 3)
    )
    time_padding = substr(lit("00:00:00"), length(time) + 1)
    return concat(
        date, lit("T"), time, time_padding, when(zone == "", "Z").otherwise(zone)
    )
