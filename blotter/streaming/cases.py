"""Incrementally update the merged table, or a report on it, from incident and outcome streams.

An incident and its outcome can arrive in either order with unbounded delay, and an outcome retracts
the unmatched case previously emitted for its incident. A stream-stream join supports neither
without expiring rows. Instead, rows are deduplicated in keyed state and logged by crime id, and
each micro-batch looks up and re-merges only the incidents it affects.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, negate
from pyspark.sql.streaming import StreamingQuery

from blotter.concurrency import run_concurrently
from blotter.operators.merge import join_outcomes, project_merged
from blotter.operators.reports import REPORT_KEYS, count_cases, with_percent
from blotter.operators.staging import clean
from blotter.schemas import (
    INCIDENT_COLUMNS,
    INCIDENT_SCHEMA,
    MERGED_SCHEMA,
    OUTCOME_COLUMNS,
    OUTCOME_SCHEMA,
)
from blotter.sources.report_store import write_report
from blotter.sources.revisions import RevisedTable
from blotter.streaming import runner
from blotter.streaming.state import LARGE_STATE_CONF, CrimeLog, deduplicate_stream
from blotter.workspace import materialize, read_if_present, write_and_reload


class _Affected(NamedTuple):
    """The distinct incidents affected by a micro-batch, and all outcomes for their crime ids."""

    incidents: DataFrame
    outcomes: DataFrame

    def merged(self) -> DataFrame:
        """Return the merged cases, each tagged with the ``batch`` in which its incident arrived."""
        return project_merged(
            join_outcomes(self.incidents, self.outcomes.drop("batch")), "batch"
        )

    def before(self, batch_id: int) -> "_Affected":
        return _Affected(*(df.filter(col("batch") < batch_id) for df in self))


def start_merge(
    raw_incidents: DataFrame,
    raw_outcomes: DataFrame,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts into the merged table.

    Each micro-batch writes a revision containing only the cases for new incidents and for crimes
    with a new outcome. The upsert key includes the incident's batch id, so adding an incident to a
    hot crime id does not rewrite that id's other cases.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = _merged_table(batch_df.sparkSession, output)
        table.revise(_log_batch(batch_df, batch_id, output).merged())
        table.compact_if_due()

    stream_df = _union_streams(raw_incidents, raw_outcomes)
    return runner.start(
        stream_df, output, upsert_batch, interval, "append", LARGE_STATE_CONF
    )


def read_merged(spark: SparkSession, output: str) -> DataFrame:
    """Read the table maintained by `start_merge`."""
    return _merged_table(spark, output).read().drop("batch")


def start_report(
    raw_incidents: DataFrame,
    raw_outcomes: DataFrame,
    output: str,
    report: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that incrementally updates the named report in the output directory.

    Each micro-batch applies its added and retracted cases to the previous batch's counts. The
    counts alternate between two directories, so a replayed batch can still read its input counts.
    """
    keys = REPORT_KEYS[report]

    def update_report(batch_df: DataFrame, batch_id: int) -> None:
        affected = _log_batch(batch_df, batch_id, output)
        added = count_cases(affected.merged(), keys)
        retracted = count_cases(affected.before(batch_id).merged(), keys)
        previous = read_if_present(
            batch_df.sparkSession,
            f"{output}/counts/{(batch_id - 1) % 2}",
            added.schema.toDDL(),
        )
        combined = previous.union(added).union(
            retracted.withColumn("cases", negate("cases"))
        )
        counts = (
            combined.groupBy(keys)
            .agg(F.sum("cases").alias("cases"))
            .filter("cases > 0")
        )
        write_report(
            with_percent(write_and_reload(counts, f"{output}/counts/{batch_id % 2}")),
            output,
            report,
        )

    stream_df = _union_streams(raw_incidents, raw_outcomes)
    return runner.start(
        stream_df, output, update_report, interval, "append", LARGE_STATE_CONF
    )


def _union_streams(raw_incidents: DataFrame, raw_outcomes: DataFrame) -> DataFrame:
    """Clean, union and deduplicate both streams. Only outcomes have a non-null ``outcome_type``."""
    incidents = clean(raw_incidents.select(INCIDENT_COLUMNS))
    outcomes = clean(raw_outcomes.select(OUTCOME_COLUMNS))
    return deduplicate_stream(incidents.unionByName(outcomes, allowMissingColumns=True))


def _log_batch(batch_df: DataFrame, batch_id: int, output: str) -> _Affected:
    """Write the micro-batch to the crime logs and return the affected incidents and outcomes."""
    spark = batch_df.sparkSession
    incident_log = CrimeLog(spark, f"{output}/incidents", INCIDENT_SCHEMA)
    outcome_log = CrimeLog(spark, f"{output}/outcomes", OUTCOME_SCHEMA)
    batch_df = materialize(batch_df.withColumn("batch", lit(batch_id).cast("bigint")))
    incidents = batch_df.filter("outcome_type IS NULL").select(
        *INCIDENT_COLUMNS, "batch"
    )
    outcomes = batch_df.filter("outcome_type IS NOT NULL").select(
        *OUTCOME_COLUMNS, "batch"
    )
    run_concurrently(
        spark,
        [partial(incident_log.add, incidents), partial(outcome_log.add, outcomes)],
    )
    if batch_id == 0:
        return _Affected(incidents, outcomes)
    affected_incidents = materialize(
        incident_log.before(batch_id, outcomes)
    ).unionByName(incidents)
    related_outcomes = materialize(
        outcome_log.before(batch_id, affected_incidents)
    ).unionByName(outcomes)
    return _Affected(affected_incidents, related_outcomes)


def _merged_table(spark: SparkSession, output: str) -> RevisedTable:
    path = f"{output}/merged"
    schema = f"{MERGED_SCHEMA}, batch bigint"
    return RevisedTable(
        spark,
        path,
        schema,
        "districtName",
        starts_empty=True,
        keys=("crimeId", "batch"),
    )
