"""Incrementally ingest CSV files as they land, into the same tables that a full ingest writes."""

import math
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from blotter import workspace
from blotter.operators.csv_files import IngestRules
from blotter.plans.ingest import append_delivery
from blotter.schemas import INCIDENT, OUTCOME
from blotter.sources.folders import list_tree, read_listed_files
from blotter.sources.landing import BYTES_PER_BATCH
from blotter.sources.stores import OutputLayout, audit_table, staged_table
from blotter.streaming import runner


def start_ingest(
    files: DataFrame,
    output: str,
    rules: IngestRules = IngestRules(),
    interval: str | None = None,
) -> StreamingQuery:
    """Append the stream's valid files to the staged tables and record every file in the audit."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_delivery(batch_df, output, rules, f"batch-{batch_id}")

    return runner.start(files, output, append_batch, interval)


def ingest_new_files(
    spark: SparkSession,
    source_dir: str,
    output: str,
    rules: IngestRules = IngestRules(),
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> None:
    """Like `start_ingest`, but for paths under ``source_dir`` that are not yet in the audit table.

    Spark's file stream source would miss some of these files; see `blotter.sources.folders`. Each
    batch's manifest is written before it starts, so a restart first completes the same batch.
    """
    manifest_path = f"{output}/_watch/files"
    status_path = f"{output}/_watch/status"

    def process_pending_batch() -> None:
        if batch_token := workspace.read_marker(spark, status_path):
            append_delivery(
                read_listed_files(spark.read.parquet(manifest_path), source_dir),
                output,
                rules,
                batch_token,
            )
            workspace.write_marker(spark, status_path, "")

    process_pending_batch()
    with workspace.scratch_space(spark):
        audited_files = (
            audit_table(spark, OutputLayout(output).file_audit)
            .read()
            .filter("archive_id IS NULL")
        )
        new_files = workspace.materialize(
            list_tree(spark, source_dir).join(audited_files, "file_path", "left_anti")
        )
        num_files, total_bytes = new_files.selectExpr(
            "count(*)", "greatest(1, sum(size_bytes))"
        ).first()
        num_batches = min(num_files, math.ceil(total_bytes / bytes_per_batch))
        for batch_id in range(num_batches):
            workspace.write_and_reload(
                new_files.filter(
                    pmod(F.hash("file_path"), lit(num_batches)) == batch_id
                ),
                manifest_path,
            )
            workspace.write_marker(spark, status_path, uuid.uuid4().hex)
            process_pending_batch()


def get_staged_volumes(spark: SparkSession, output: str) -> DataFrame:
    """Count the staged files, rows and distinct crime ids per kind and source month."""

    def read_staged(kind: str) -> DataFrame:
        table = replace(
            staged_table(spark, OutputLayout(output).staged(kind), kind),
            starts_empty=True,
        )
        return table.read().withColumn("kind", lit(kind))

    return (
        read_staged(INCIDENT)
        .unionByName(read_staged(OUTCOME), allowMissingColumns=True)
        .groupBy("kind", "source_month")
        .agg(
            count_distinct("source_file").alias("file_count"),
            count("*").alias("staged_rows"),
            count_distinct("crime_id").alias("crimes"),
        )
    )
