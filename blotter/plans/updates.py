"""Idempotent jobs that update stored tables incrementally, without a full rebuild."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from blotter.concurrency import run_concurrently
from blotter.functions.paths import source_month
from blotter.operators.joins import BloomKeyFilter, lookup_join
from blotter.operators.merge import merge
from blotter.operators.reissues import VERSION_COLUMNS, get_latest_versions
from blotter.operators.staging import stage
from blotter.schemas import INCIDENT, INCIDENT_COLUMNS, OUTCOME, OUTCOME_COLUMNS
from blotter.sources.stores import (
    OutputLayout,
    merged_table,
    read_staged,
    staged_table,
    versions_table,
)
from blotter.workspace import keeps_only_result, materialize, scratch_space


def apply_reissues(reissued: DataFrame, staged_path: str) -> None:
    """Upsert reissued files into the staged incident table if newer than the stored version.

    Only the affected month partitions are rewritten. Applied versions are tracked in a separate
    table, so even a version with no rows to stage prevents older ones from being reapplied.
    """
    spark = reissued.sparkSession
    table = staged_table(spark, staged_path, INCIDENT)
    version_store = versions_table(spark, staged_path)
    table.recover()
    version_store.recover()
    incoming_versions = get_latest_versions(reissued).withColumn(
        "source_month", source_month("source_file")
    )
    current_versions = get_latest_versions(version_store.read()).withColumnRenamed(
        "reissued_at", "held"
    )
    newer_versions = incoming_versions.join(
        current_versions, "source_file", "left"
    ).filter("held IS NULL OR held < reissued_at")
    with scratch_space(spark):
        newer_versions = materialize(newer_versions.drop("held"))
        if newer_versions.isEmpty():
            return
        updates = lookup_join(
            reissued.select(*INCIDENT_COLUMNS, *VERSION_COLUMNS),
            newer_versions,
            VERSION_COLUMNS,
        )
        table.upsert(
            stage(updates), newer_versions.select("source_month", "source_file")
        )
        version_store.append(newer_versions, uuid.uuid4().hex)


@keeps_only_result
def apply_late_outcomes(late_outcomes: DataFrame, output: str) -> DataFrame:
    """Add complete, late-arriving outcome files to the staged and merged tables in ``output``.

    Only the crimes referenced in the files are re-merged, and only the rows of crimes that changed
    are written, as a revision of the merged table. Returns the merged rows whose occurrence count
    changed.
    """
    spark = late_outcomes.sparkSession
    layout = OutputLayout(output)
    outcome_store = staged_table(spark, layout.staged(OUTCOME), OUTCOME)
    merged_store = merged_table(spark, layout.merged)
    outcome_store.recover()
    merged_store.recover()

    new_outcomes = stage(late_outcomes.select(*OUTCOME_COLUMNS, "source_file"))
    new_outcomes = materialize(
        new_outcomes.withColumn("source_month", source_month("source_file"))
    )
    crime_filter = BloomKeyFilter(
        materialize(new_outcomes.select("crime_id").distinct())
    )
    incidents = crime_filter.matching(
        read_staged(spark, layout.staged(INCIDENT), INCIDENT)
    )
    existing_outcomes = materialize(
        crime_filter.matching(outcome_store.read()).select(new_outcomes.columns)
    )
    before_df = crime_filter.matching(
        merged_store.read().withColumn("crime_id", col("crimeId"))
    )
    after_df = materialize(
        merge(
            materialize(incidents.select(INCIDENT_COLUMNS)),
            existing_outcomes.union(new_outcomes),
        )
    )
    changes = materialize(_diff_row_counts(before_df.drop("crime_id"), after_df))

    def revise_merged() -> None:
        if not changes.isEmpty():
            changed_ids = changes.select("crimeId").distinct()
            merged_store.revise(
                lookup_join(after_df, changed_ids, ["crimeId"], "left_semi")
            )

    def stage_new_files() -> None:
        staged_files = existing_outcomes.select("source_file").distinct()
        outcome_store.append(
            lookup_join(new_outcomes, staged_files, ["source_file"], "left_anti"),
            uuid.uuid4().hex,
        )

    run_concurrently(spark, [revise_merged, stage_new_files])
    return changes


def _diff_row_counts(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    combined_df = before_df.selectExpr("*", "false AS is_after").unionByName(
        after_df.selectExpr("*", "true AS is_after")
    )
    row_counts = combined_df.groupBy(after_df.columns).agg(
        expr("count_if(NOT is_after) AS copies_before"),
        expr("count_if(is_after) AS copies_after"),
    )
    return row_counts.filter("copies_before != copies_after")
