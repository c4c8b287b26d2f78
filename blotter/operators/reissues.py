"""Reissued incident files. A version is identified by ``source_file`` and ``reissued_at``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr

from blotter.operators.joins import lookup_join
from blotter.operators.staging import drop_missing_keys
from blotter.schemas import INCIDENT_COLUMNS

VERSION_COLUMNS = ["source_file", "reissued_at"]


def get_latest_versions(df: DataFrame) -> DataFrame:
    """Return the latest ``reissued_at`` for each ``source_file``."""
    return df.groupBy("source_file").agg(F.max("reissued_at").alias("reissued_at"))


def get_latest_version_rows(reissued: DataFrame) -> DataFrame:
    """Return the rows of each file's latest version."""
    return lookup_join(
        reissued, get_latest_versions(reissued), VERSION_COLUMNS, "left_semi"
    )


def get_current_incidents(raw: DataFrame, reissued: DataFrame) -> DataFrame:
    """Return the raw incidents with each reissued file fully replaced by its latest version."""
    not_reissued = lookup_join(
        raw, _distinct_source_files(reissued), ["source_file"], "left_anti"
    )
    return not_reissued.unionByName(
        get_latest_version_rows(reissued).drop("reissued_at")
    )


def find_changed_crimes(raw: DataFrame, reissued: DataFrame) -> DataFrame:
    """Return the crimes added, removed or changed between a file's original and latest versions.

    A crime has changed if any of its rows appears in only one version. Duplicates are ignored.
    """
    original = lookup_join(
        raw, _distinct_source_files(reissued), ["source_file"], "left_semi"
    )
    columns = ["source_file", *INCIDENT_COLUMNS]
    unioned = original.selectExpr(
        *columns, "1 AS old_rows", "0 AS new_rows"
    ).unionByName(
        get_latest_version_rows(reissued).selectExpr(
            *columns, "0 AS old_rows", "1 AS new_rows"
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("old_rows", "new_rows")]
    crimes = (
        drop_missing_keys(unioned)
        .groupBy(columns)
        .agg(*sum_exprs)
        .withColumn("one_sided", expr("old_rows = 0 OR new_rows = 0"))
        .groupBy("source_file", "crime_id")
        .agg(*sum_exprs, bool_or("one_sided").alias("differs"))
    )
    return crimes.filter("differs").selectExpr(
        "source_file",
        "crime_id",
        "CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END"
        " AS change_type",
        "old_rows",
        "new_rows",
    )


def _distinct_source_files(df: DataFrame) -> DataFrame:
    return df.select("source_file").distinct()
