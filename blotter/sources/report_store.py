"""Read and write reports as single Parquet files and as JSON documents for clients.

A report has one row per combination of dimension values, regardless of the number of cases, so a
single task writes it.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_list,
    lit,
    negate,
    posexplode,
    sort_array,
    struct,
)

from blotter.operators.reports import DIMENSIONS, REPORT_KEYS, report_order
from blotter.workspace import is_complete, mark_complete

_MEASURES = ["cases", "percent"]


def write_report(rows: DataFrame, folder: str, name: str) -> None:
    """Overwrite the named report as one Parquet file, sorted by percent descending."""
    keys = REPORT_KEYS[name]
    sorted_df = (
        rows.select(*keys, *_MEASURES)
        .repartition(1)
        .sortWithinPartitions(report_order(keys))
    )
    sorted_df.write.mode("overwrite").parquet(f"{folder}/{name}")
    mark_complete(rows.sparkSession, f"{folder}/{name}")


def read_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named report's key columns, ``cases`` and ``percent``."""
    return spark.read.schema(_record_schema(REPORT_KEYS[name])).parquet(
        f"{folder}/{name}"
    )


def list_published_reports(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the reports published to ``folder``."""
    return [name for name in REPORT_KEYS if is_complete(spark, f"{folder}/{name}")]


def write_documents(spark: SparkSession, folder: str, json_dir: str) -> None:
    """Write each stored report as ``{"success": true, "results": [...]}``.

    Each document is written to ``<json_dir>/report=<name>/`` and has one record per report row,
    sorted by percent descending.
    """
    names = list_published_reports(spark, folder)
    if not names:
        raise FileNotFoundError(f"No report has been published to {folder}")
    document_dfs = (
        _build_document(read_report(spark, folder, name), name) for name in names
    )
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), document_dfs
    )
    writer = combined_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy("report").json(json_dir, ignoreNullFields=True)


def read_documents(spark: SparkSession, json_dir: str) -> DataFrame:
    """Read the JSON documents as one row per record, with its 1-based ``position``."""
    schema = f"success boolean, results array<struct<{_record_schema(DIMENSIONS)}>>, report string"
    records_df = (
        spark.read.schema(schema).json(json_dir).select("*", posexplode("results"))
    )
    return records_df.selectExpr("report", "col.*", "success", "pos + 1 AS position")


def _build_document(report: DataFrame, name: str) -> DataFrame:
    sortable_record = struct(negate("cases"), struct(*report.columns).alias("record"))
    return report.agg(
        lit(name).alias("report"),
        lit(True).alias("success"),
        sort_array(collect_list(sortable_record))["record"].alias("results"),
    )


def _record_schema(keys: list[str]) -> str:
    return ", ".join(
        [*(f"{key} string" for key in keys), "cases bigint", "percent double"]
    )
