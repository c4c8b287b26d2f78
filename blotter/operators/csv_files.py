"""Parse a DataFrame of CSV files into records and assign a validation status to each file.

Columns are resolved by header name per file, and an invalid file never affects other files.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    isnotnull,
    lit,
    size,
    transform,
    when,
)

from blotter.functions import csv_text, paths
from blotter.functions.text import matches_fully
from blotter.operators.csv_records import (
    get_chunk_columns,
    split_and_repartition_files,
    with_records,
)
from blotter.operators.staging import MIN_FILE_ROWS
from blotter.operators.trees import MONTH_FOLDER_PATTERN, flag_leaf_folders
from blotter.schemas import COORDINATES, INCIDENT, OUTCOME, REQUIRED_HEADERS
from blotter.workspace import materialize

STATUS_STAGED = "staged"
STATUS_SKIPPED = "skipped"

_FILE_KEYS = ["archive_id", "file_path", "kind", "source_month"]
_HEADER_TO_COLUMN = REQUIRED_HEADERS[INCIDENT] | REQUIRED_HEADERS[OUTCOME]


@dataclass(frozen=True)
class IngestRules:
    """Validation rules for staging individual files and for accepting a delivery as a whole.

    With ``strict``, any corrupt archive, invalid month name or malformed CSV rejects the delivery.
    Unless ``allow_empty`` is set, a delivery with no files to stage is rejected.
    """

    month_pattern: str = MONTH_FOLDER_PATTERN
    min_rows: int = MIN_FILE_ROWS
    leaves_only: bool = True
    kinds: tuple[str, ...] = (INCIDENT, OUTCOME)
    strict: bool = False
    allow_empty: bool = True


def audit_headers(files: DataFrame) -> DataFrame:
    """Report the missing required columns and the extra columns in each CSV header."""
    csv_files = files.filter(paths.is_csv("file_path")).withColumn(
        "kind", paths.infer_file_kind("file_path")
    )
    headers = with_records(csv_files).withColumns(
        {"header": coalesce("header", array()), "required": _required_headers()}
    )
    header_diffs = headers.selectExpr(
        "file_path",
        "kind",
        "array_except(required, header) AS missing_columns",
        "filter(header, name -> NOT array_contains(required, name)) AS extra_columns",
    )
    return header_diffs.withColumn("passed", size("missing_columns") == 0)


def decode_records(files: DataFrame, rules: IngestRules = IngestRules()) -> DataFrame:
    """Parse CSV files into one row per record, with typed columns and nulls for missing fields.

    A file that yields no records produces one row with ``is_record`` set to false, where
    ``problem`` reports any path or header error. ``bad_number`` flags records with a non-numeric
    coordinate. Files are repartitioned evenly first, regardless of the source partitioning.
    """
    validated_files = _check_headers(
        split_and_repartition_files(_check_names(files, rules))
    )
    records = validated_files.withColumn("record", explode_outer("records"))
    fields = records.withColumn("fields", csv_text.split_fields(col("record")))
    columns = list(_HEADER_TO_COLUMN.values())
    parsed = (
        fields.selectExpr(
            *_FILE_KEYS,
            "problem",
            "record IS NOT NULL AS is_record",
            *(
                f"get(fields, positions[{index}]) AS {name}"
                for index, name in enumerate(columns)
            ),
        )
        .withColumns({name: csv_text.unquote(col(name)) for name in columns})
        .withColumns({name: csv_text.null_if_missing(name) for name in columns})
    )
    is_lon_numeric, is_lat_numeric = (
        matches_fully(name, csv_text.DECIMAL_NUMBER) for name in COORDINATES
    )
    return parsed.withColumns(
        {
            "bad_number": coalesce(~(is_lon_numeric & is_lat_numeric), lit(False)),
            **{name: col(name).try_cast("double") for name in COORDINATES},
        }
    )


def audit_files(records: DataFrame, rules: IngestRules = IngestRules()) -> DataFrame:
    """Aggregate the output of `decode_records` into one audit row per file.

    ``status`` is "staged" or the first failed check, in this order: not_leaf, bad_month, not_csv,
    skipped (file kind not requested), unreadable, missing_columns, bad_number and too_few_rows.
    A rejected archive has one row with a null path. Record counts are only reported for files
    that were fully parsed.
    """
    files = records.groupBy(_FILE_KEYS).agg(
        # A file's splits only disagree when the last is "unreadable", which sorts highest.
        F.max("problem").alias("problem"),
        count_if("is_record").alias("record_count"),
        count("crime_id").alias("keyed_records"),
        bool_or("bad_number").alias("bad_number"),
    )
    problem = expr("coalesce(problem, if(bad_number, 'bad_number', NULL))")
    if rules.leaves_only:
        files = flag_leaf_folders(materialize(files))
        problem = when(col("in_leaf"), problem).otherwise("not_leaf")
    row_count_status = when(
        col("keyed_records") >= rules.min_rows, STATUS_STAGED
    ).otherwise("too_few_rows")
    return files.withColumn("problem", problem).select(
        *_FILE_KEYS,
        coalesce("problem", row_count_status).alias("status"),
        expr("if(problem IS NULL, record_count, NULL) AS record_count"),
        expr("if(problem IS NULL, keyed_records, NULL) AS keyed_records"),
    )


def get_rejected_files(audit: DataFrame) -> DataFrame:
    """Return the audit rows for files and archives that failed validation."""
    return audit.filter(~col("status").isin(STATUS_STAGED, STATUS_SKIPPED))


def _check_names(files: DataFrame, rules: IngestRules) -> DataFrame:
    """Classify and validate files by path, and null out the content of any with a ``problem``."""
    optional_columns = {"archive_id": "bigint", "problem": "string"}
    classified = files.withColumns(
        {
            "kind": when(isnotnull("file_path"), paths.infer_file_kind("file_path")),
            "source_month": paths.source_month("file_path"),
            **{
                name: lit(None).cast(dtype)
                for name, dtype in optional_columns.items()
                if name not in files.columns
            },
        }
    )
    problem = (
        when(~matches_fully("source_month", rules.month_pattern), "bad_month")
        .when(~paths.is_csv("file_path"), "not_csv")
        .when(~col("kind").isin(*rules.kinds), STATUS_SKIPPED)
    )
    content_expr = "if(problem IS NULL, file_bytes, NULL) AS file_bytes"
    validated = classified.withColumn("problem", coalesce("problem", problem))
    return validated.selectExpr(
        *_FILE_KEYS, *get_chunk_columns(files), "problem", content_expr
    )


def _check_headers(files: DataFrame) -> DataFrame:
    """Validate headers, adding each valid file's ``records`` and required field ``positions``."""
    parsed = with_records(files.withColumn("required", _required_headers()))
    problem = expr(
        "CASE WHEN header IS NULL THEN 'unreadable'"
        " WHEN size(array_except(required, header)) > 0 THEN 'missing_columns' END"
    )
    positions = transform(
        lit(list(_HEADER_TO_COLUMN)),
        lambda name: when(
            array_contains("required", name),
            array_position("header", name).cast("int") - 1,
        ),
    )
    return parsed.withColumns(
        {"problem": coalesce("problem", problem), "positions": positions}
    ).withColumn("records", expr("if(problem IS NULL, records, NULL)"))


def _required_headers() -> Column:
    incident_headers, outcome_headers = (
        lit(list(REQUIRED_HEADERS[kind])) for kind in (INCIDENT, OUTCOME)
    )
    return when(col("kind") == OUTCOME, outcome_headers).otherwise(incident_headers)
