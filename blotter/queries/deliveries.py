"""Queries that validate, extract, convert and stage raw delivery files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from blotter.operators import trees
from blotter.operators.csv_files import (
    IngestRules,
    audit_files,
    decode_records,
    audit_headers,
)
from blotter.operators.members import repeated_members
from blotter.plans.convert import convert_to_parquet, list_converted_columns
from blotter.plans.ingest import audit_delivery, ingest, store_members
from blotter.schemas import INCIDENT, OUTCOME, REQUIRED_HEADERS
from blotter.sources import archives
from blotter.sources.stores import OutputLayout, read_staged
from blotter.sources.tables import RAW_ARCHIVES, RAW_FILES
from blotter.workspace import new_temp_path


def check_archive_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each archive meets the minimum size for extraction."""
    return archives.check_sizes(RAW_ARCHIVES.read(spark, data_dir))


def unpack_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the members of all readable archives, and list their sizes and checksums."""
    members = store_members(
        _read_unchunked_members(spark, data_dir), new_temp_path(spark, "unpacked")
    )
    return members.select("archive_id", "file_path", "size_bytes", "sha256")


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archive members with duplicate content, along with the first occurrence of each."""
    return repeated_members(_read_unchunked_members(spark, data_dir))


def discover_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in leaf folders and classify each as an incident or outcome file."""
    return trees.find_source_files(RAW_FILES.read(spark, data_dir))


def check_month_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each leaf folder name matches the ingest pattern and is a calendar month."""
    return trees.validate_month_folders(RAW_FILES.read(spark, data_dir))


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each CSV's missing and extra columns relative to those required for its kind."""
    return audit_headers(RAW_FILES.read(spark, data_dir))


def file_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file would be staged or why not, and quarantine the rejected files."""
    audit = audit_delivery(
        RAW_FILES.read(spark, data_dir), new_temp_path(spark, "audit")
    )
    return audit.drop("archive_id", "source_month")


def archive_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a full run would stage each archive and member, with any rejection reason."""
    members = archives.unzip(
        RAW_ARCHIVES.read(spark, data_dir), archives.MIN_ARCHIVE_BYTES
    )
    return audit_files(decode_records(members)).drop("source_month")


def convert_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every well-formed CSV to Parquet, and list the column types inferred for each."""
    files = RAW_FILES.read(spark, data_dir)
    return list_converted_columns(
        convert_to_parquet(files, new_temp_path(spark, "converted"))
    )


def stage_incident_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged incident table from the CSVs in the folder tree and read it back."""
    return _stage_tree(spark, data_dir, INCIDENT)


def stage_outcome_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged outcome table from the CSVs in the folder tree and read it back."""
    return _stage_tree(spark, data_dir, OUTCOME)


def ingest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both staged tables from the CSVs in all readable archives and read them back."""
    output = new_temp_path(spark, "ingest")
    ingest(archives.unzip(RAW_ARCHIVES.read(spark, data_dir)), output)
    incidents, outcomes = (
        _read_staged_output(spark, output, kind) for kind in (INCIDENT, OUTCOME)
    )
    return incidents.unionByName(outcomes, allowMissingColumns=True)


def _read_unchunked_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return archives.unzip(
        RAW_ARCHIVES.read(spark, data_dir), chunk_bytes=archives.UNCHUNKED_MEMBER_BYTES
    )


def _stage_tree(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    output = new_temp_path(spark, "ingest")
    ingest(RAW_FILES.read(spark, data_dir), output, IngestRules(kinds=(kind,)))
    return _read_staged_output(spark, output, kind).drop("archive_id", "kind")


def _read_staged_output(spark: SparkSession, output: str, kind: str) -> DataFrame:
    return read_staged(spark, OutputLayout(output).staged(kind), kind).select(
        "archive_id",
        col("source_file").alias("file_path"),
        lit(kind).alias("kind"),
        "source_month",
        *REQUIRED_HEADERS[kind].values(),
    )
