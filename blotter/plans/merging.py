"""Jobs that write the staged and merged tables, and read or export the merged table."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr

from blotter.concurrency import run_concurrently
from blotter.functions.paths import source_month
from blotter.operators.merge import project_merged, build_cases_with_join_totals
from blotter.operators.staging import stage
from blotter.schemas import INCIDENT, OUTCOME, REQUIRED_HEADERS
from blotter.sources.stores import OutputLayout, merged_table, read_staged, staged_table
from blotter.workspace import write_and_reload

logger = logging.getLogger(__name__)


class MergeCounts(NamedTuple):
    """Row counts of both merge inputs, and of the join result before and after deduplication."""

    staged_outcomes: int
    staged_incidents: int
    joined_rows: int
    merged_rows: int


def write_staged(raw: DataFrame, path: str, kind: str) -> None:
    """Clean a raw table and overwrite the staged table for ``kind``."""
    staged_df = stage(raw.select(*REQUIRED_HEADERS[kind].values(), "source_file"))
    table = staged_table(raw.sparkSession, path, kind)
    table.overwrite(staged_df.withColumn("source_month", source_month("source_file")))


def stage_tables(
    raw_incidents: DataFrame, raw_outcomes: DataFrame, output: str
) -> None:
    """Overwrite both staged tables in an output folder."""
    layout = OutputLayout(output)
    raw_by_kind = {INCIDENT: raw_incidents, OUTCOME: raw_outcomes}
    write_tasks = [
        partial(write_staged, df, layout.staged(kind), kind)
        for kind, df in raw_by_kind.items()
    ]
    run_concurrently(raw_incidents.sparkSession, write_tasks)


def merge_staged(
    spark: SparkSession, outcomes_path: str, incidents_path: str, merged_path: str
) -> MergeCounts:
    """Merge the two staged tables and overwrite the merged table.

    The join runs only once: an ``Observation`` collects its row counts during the write.
    """
    incidents = read_staged(spark, incidents_path, INCIDENT)
    outcomes = read_staged(spark, outcomes_path, OUTCOME)
    table = merged_table(spark, merged_path)
    join_metrics = Observation()
    joined_count = expr("coalesce(sum(joined_rows), 0) AS joined_rows")
    cases = table.cluster(
        project_merged(build_cases_with_join_totals(incidents, outcomes), "joined_rows")
    )
    observed_df = cases.observe(
        join_metrics, joined_count, count("*").alias("merged_rows")
    ).drop("joined_rows")
    write_task = partial(table.overwrite, observed_df, clustered=True)
    _, outcome_count, incident_count = run_concurrently(
        spark, [write_task, outcomes.count, incidents.count]
    )
    counts = MergeCounts(outcome_count, incident_count, **join_metrics.get)
    logger.info("Merged into %s: %s", merged_path, counts)
    return counts


def merge_output(spark: SparkSession, output: str) -> MergeCounts:
    """Run `merge_staged` on the standard paths in an output folder."""
    layout = OutputLayout(output)
    return merge_staged(
        spark, layout.staged(OUTCOME), layout.staged(INCIDENT), layout.merged
    )


def read_district(spark: SparkSession, merged_path: str, district: str) -> DataFrame:
    """Read one district's cases, scanning only its partition."""
    return merged_table(spark, merged_path).read_partitions([district])


def export_merged(
    spark: SparkSession, merged_path: str, target_path: str, single_file: bool = False
) -> DataFrame:
    """Export the merged table as unpartitioned Parquet, with the district as the last column.

    Use ``single_file`` only for modestly sized exports, since one task then writes all the data.
    """
    df = merged_table(spark, merged_path).read()
    df = df.select(*df.drop("districtName").columns, "districtName")
    return write_and_reload(df.repartition(1) if single_file else df, target_path)
