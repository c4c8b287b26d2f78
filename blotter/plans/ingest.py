"""Ingestion jobs that stage or audit delivered files, or store extracted archive members."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from blotter.concurrency import run_concurrently
from blotter.operators.csv_files import (
    STATUS_STAGED,
    IngestRules,
    audit_files,
    decode_records,
    get_rejected_files,
)
from blotter.operators.joins import lookup_join
from blotter.operators.members import with_checksum
from blotter.operators.staging import clean
from blotter.schemas import REQUIRED_HEADERS
from blotter.sources.partitioned import PartitionedTable
from blotter.sources.stores import OutputLayout, audit_table, staged_table
from blotter.workspace import exists, materialize, scratch_space, write_and_reload

# Files with these statuses are skipped without raising an error, even in strict mode.
_NON_ERROR_STATUSES = ("not_leaf", "not_csv", "too_few_rows")


class DeliveryRefused(ValueError):
    """The delivery violates the ingest rules. Its audit is written; the staged tables are not."""


def ingest(
    files: DataFrame, output: str, rules: IngestRules = IngestRules()
) -> DataFrame:
    """Overwrite the staged tables with the valid files from a folder tree or from archives.

    Each file is decoded once. The audit, which records the reason for each rejection, is written
    alongside the staged tables and returned.
    """
    spark = files.sparkSession
    layout = OutputLayout(output)
    with scratch_space(spark):
        records = _decode_records(files, rules)
        audit_store = audit_table(spark, layout.file_audit)
        audit_store.overwrite(audit_files(records, rules))
        audit = audit_store.read()
        _validate_delivery(audit, rules)
        _write_staged_tables(records, audit, layout, rules, PartitionedTable.overwrite)
    return audit


def append_delivery(
    files: DataFrame, output: str, rules: IngestRules, token: str
) -> None:
    """Append files to the tables written by `ingest`. Idempotent for a given ``token``.

    Files in non-leaf folders are accepted too, since a subfolder could arrive at any later time.
    """
    spark = files.sparkSession
    layout = OutputLayout(output)
    rules = replace(rules, leaves_only=False)

    def append(table: PartitionedTable, df: DataFrame) -> None:
        replace(table, starts_empty=not exists(spark, table.path)).append(df, token)

    with scratch_space(spark):
        records = _decode_records(files, rules)
        audit = materialize(audit_files(records, rules))
        _validate_delivery(audit, rules)
        _write_staged_tables(records, audit, layout, rules, append)
        audit_table(spark, layout.file_audit).append(audit, token)


def audit_delivery(
    files: DataFrame, output: str, rules: IngestRules = IngestRules()
) -> DataFrame:
    """Write and return the audit that `ingest` would produce, and quarantine the rejected files."""
    layout = OutputLayout(output)
    with scratch_space(files.sparkSession):
        audit = write_and_reload(
            audit_files(decode_records(files, rules), rules), layout.file_audit
        )
        quarantine(files, audit, layout.quarantine)
    return audit


def quarantine(files: DataFrame, audit: DataFrame, path: str) -> DataFrame:
    """Store each rejected file's content and ``reason`` so it can be fixed and resubmitted."""
    reasons = _with_file_key(get_rejected_files(audit)).selectExpr(
        "file_key", "status AS reason"
    )
    return write_and_reload(
        lookup_join(_with_file_key(files), reasons, ["file_key"]).drop("file_key"), path
    )


def store_members(members: DataFrame, output: str) -> DataFrame:
    """Write the content of archive members to the ``members`` table and return it.

    The table is Parquet keyed by archive and path, which prevents path traversal outside
    ``output`` and avoids creating millions of small files. Archives that yielded no members are
    listed in ``rejected_archives``.
    """
    stored_members = write_and_reload(with_checksum(members), f"{output}/members")
    rejected_archives = stored_members.filter("problem IS NOT NULL").select(
        "archive_id", "fetched_at", "problem"
    )
    write_and_reload(rejected_archives, f"{output}/rejected_archives")
    return stored_members.filter("problem IS NULL").drop("problem")


def _decode_records(files: DataFrame, rules: IngestRules) -> DataFrame:
    """Decode and materialize the records.

    When staging multiple kinds, partition by kind so that each table scans only its own records.
    """
    partition_col = "kind" if len(rules.kinds) > 1 else None
    return materialize(decode_records(files, rules), partition_by=partition_col)


def _write_staged_tables(
    records: DataFrame,
    audit: DataFrame,
    layout: OutputLayout,
    rules: IngestRules,
    write: Callable[[PartitionedTable, DataFrame], None],
) -> None:
    spark = records.sparkSession
    rejected_keys = _with_file_key(get_rejected_files(audit)).select("file_key")
    accepted_records = lookup_join(
        _with_file_key(records), rejected_keys, ["file_key"], "left_anti"
    )

    def write_table(kind: str) -> None:
        lineage_columns = [
            "archive_id",
            col("file_path").alias("source_file"),
            "source_month",
        ]
        columns = [*REQUIRED_HEADERS[kind].values(), *lineage_columns]
        df = accepted_records.filter(col("kind") == kind).select(columns)
        write(staged_table(spark, layout.staged(kind), kind), clean(df))

    run_concurrently(spark, [partial(write_table, kind) for kind in rules.kinds])


def _validate_delivery(audit: DataFrame, rules: IngestRules) -> None:
    errors = get_rejected_files(audit).filter(~col("status").isin(*_NON_ERROR_STATUSES))
    if rules.strict and (error := errors.first()):
        error_source = error.file_path or f"Archive {error.archive_id}"
        raise DeliveryRefused(f"{error_source}: {error.status}")
    if not rules.allow_empty and audit.filter(col("status") == STATUS_STAGED).isEmpty():
        raise DeliveryRefused("The delivery has no file that can be staged")


def _with_file_key(df: DataFrame) -> DataFrame:
    archive_expr = "archive_id" if "archive_id" in df.columns else "NULL"
    return df.selectExpr(
        "*", f"concat_ws(':', string({archive_expr}), file_path) AS file_key"
    )
