"""Shared query inputs: the staged and merged versions of a data folder's raw tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from blotter.concurrency import run_concurrently
from blotter.operators.merge import stage_and_merge
from blotter.operators.staging import stage
from blotter.sources.tables import RAW_INCIDENTS, RAW_OUTCOMES


def read_raw_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the raw incident and outcome tables."""
    return [RAW_INCIDENTS.read(spark, data_dir), RAW_OUTCOMES.read(spark, data_dir)]


def staged_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(RAW_INCIDENTS.read(spark, data_dir))


def staged_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(RAW_OUTCOMES.read(spark, data_dir))


def load_staged_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read and clean the incident and outcome tables."""
    return run_concurrently(
        spark, [partial(stage, df) for df in read_raw_tables(spark, data_dir)]
    )


def merged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_and_merge(*read_raw_tables(spark, data_dir))
