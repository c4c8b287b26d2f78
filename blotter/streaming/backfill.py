"""Backfill historical files in one batch, then stream new files as they land."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from blotter import workspace
from blotter.operators.csv_files import IngestRules
from blotter.plans.ingest import ingest
from blotter.streaming.files import start_ingest


def start_after_backfill(
    history_df: DataFrame,
    stream_df: DataFrame,
    output: str,
    rules: IngestRules = IngestRules(),
    interval: str | None = None,
) -> StreamingQuery:
    """Stage the files in ``history_df``, then append the stream's files to the same tables.

    The audit table records the status of every file from both sources. A restart skips a completed
    backfill, because rerunning it would overwrite rows that the stream will not replay.
    """
    spark = history_df.sparkSession
    marker_path = f"{output}/_backfilled"
    if not workspace.exists(spark, marker_path):
        if workspace.exists(spark, f"{output}/checkpoint"):
            raise ValueError(
                f"A stream has written to {output}; a backfill must come first"
            )
        ingest(history_df, output, rules)
        workspace.write_marker(spark, marker_path, "")
    return start_ingest(stream_df, output, rules, interval)
