"""Tables shared between jobs and their paths within an output folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from blotter.schemas import (
    INCIDENT,
    INCIDENT_SCHEMA,
    MERGED_SCHEMA,
    OUTCOME,
    OUTCOME_SCHEMA,
)
from blotter.sources.partitioned import PartitionedTable
from blotter.sources.revisions import RevisedTable

# Lineage columns for staged rows. archive_id and reissued_at are null where they don't apply.
_VERSION_SCHEMA = "source_file string, reissued_at timestamp, source_month string"
_LINEAGE_SCHEMA = f"archive_id bigint, {_VERSION_SCHEMA}"
_STAGED_SCHEMAS = {INCIDENT: INCIDENT_SCHEMA, OUTCOME: OUTCOME_SCHEMA}
_AUDIT_SCHEMA = (
    "archive_id bigint, file_path string, kind string, source_month string, status string, "
    "record_count bigint, keyed_records bigint"
)


@dataclass(frozen=True)
class OutputLayout:
    """Paths within an output folder."""

    root: str

    def staged(self, kind: str) -> str:
        return f"{self.root}/staged_{kind}s"

    @property
    def file_audit(self) -> str:
        return f"{self.root}/file_audit"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def merged(self) -> str:
        return f"{self.root}/merged"

    @property
    def reports(self) -> str:
        return f"{self.root}/reports"


def staged_table(spark: SparkSession, path: str, kind: str) -> PartitionedTable:
    """Return the table of cleaned incidents or outcomes, partitioned by source month."""
    schema = f"{_STAGED_SCHEMAS[kind]}, {_LINEAGE_SCHEMA}"
    return PartitionedTable(spark, path, schema, "source_month", id_column="crime_id")


def read_staged(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read the staged rows for all months."""
    return staged_table(spark, path, kind).read()


def versions_table(spark: SparkSession, staged_path: str) -> PartitionedTable:
    """Return the log of reissues applied to a staged table. Overwriting that table clears it."""
    path = f"{staged_path}/_versions/rows"
    return PartitionedTable(spark, path, _VERSION_SCHEMA, starts_empty=True)


def audit_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the audit table, which records the ingestion status of each input file."""
    return PartitionedTable(spark, path, _AUDIT_SCHEMA, starts_empty=True)


def merged_table(spark: SparkSession, path: str) -> RevisedTable:
    """Return the merged table: one row per case, partitioned by district, upserted by crime ID."""
    return RevisedTable(
        spark,
        path,
        MERGED_SCHEMA,
        "districtName",
        keys=("crimeId",),
        id_column="crimeId",
    )
