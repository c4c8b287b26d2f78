"""Raw Parquet tables in a data folder, read with explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from blotter.sources.landing import BYTES_PER_BATCH, create_landing_reader


@dataclass(frozen=True)
class RawTable:
    """A table stored as ``<name>.parquet``, which may be one file or a folder of files."""

    name: str
    schema: str

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")

    def stream(
        self, spark: SparkSession, data_dir: str, bytes_per_batch: int = BYTES_PER_BATCH
    ) -> DataFrame:
        """Read the table as a stream that picks up new files."""
        reader = create_landing_reader(spark, self.schema, bytes_per_batch)
        # The streaming file source accepts a single file only if the path is a glob pattern.
        return reader.parquet(f"{data_dir}/{{{self.name}.parquet}}")


RAW_INCIDENTS = RawTable(
    "raw_incidents",
    "crime_id string, crime_month string, reported_by string, longitude double, latitude double, "
    "street string, crime_type string, last_outcome_category string, remarks string, "
    "source_file string",
)
RAW_OUTCOMES = RawTable(
    "raw_outcomes",
    "crime_id string, outcome_month string, reported_by string, outcome_type string, "
    "source_file string",
)
REISSUED_INCIDENTS = RawTable(
    "reissued_incidents", f"{RAW_INCIDENTS.schema}, reissued_at timestamp"
)
RAW_FILES = RawTable(
    "raw_files", "file_path string, modified_at timestamp, file_bytes binary"
)
RAW_ARCHIVES = RawTable(
    "raw_archives", "archive_id bigint, fetched_at timestamp, archive_bytes binary"
)
