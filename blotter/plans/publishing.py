"""The job that computes, validates and writes the five reports."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from blotter.concurrency import run_concurrently
from blotter.operators.reports import (
    PERCENT_TOLERANCE,
    REPORT_KEYS,
    build_all_reports,
    with_validation_result,
)
from blotter.sources.report_store import write_report
from blotter.sources.stores import merged_table
from blotter.workspace import materialize

logger = logging.getLogger(__name__)


class PublishResult(NamedTuple):
    """All report rows with their validation results, and the names of the reports that failed."""

    rows: DataFrame
    failed: list[str]


def publish(
    spark: SparkSession,
    merged_path: str,
    reports_dir: str,
    tolerance: float = PERCENT_TOLERANCE,
) -> PublishResult:
    """Compute all reports in one scan of the merged table and write those that sum to 100%.

    All reports are validated before any is written. A report that fails is skipped, so its last
    valid version stays in place. An infinite tolerance disables validation.
    """
    merged_df = merged_table(spark, merged_path).read()
    reports_df = materialize(
        with_validation_result(build_all_reports(merged_df), tolerance)
    )
    failed_df = reports_df.filter("NOT passed").select("report").distinct()
    failed_names = sorted(name for (name,) in failed_df.collect())
    if failed_names:
        logger.warning(
            "Percents don't add up to 100, not written: %s", ", ".join(failed_names)
        )
    write_tasks = [
        partial(
            write_report, reports_df.filter(col("report") == name), reports_dir, name
        )
        for name in REPORT_KEYS
        if name not in failed_names
    ]
    run_concurrently(spark, write_tasks)
    return PublishResult(reports_df, failed_names)
