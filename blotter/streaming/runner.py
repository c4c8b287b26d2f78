"""Start streaming queries that write through ``foreachBatch`` handlers.

On restart, Spark replays the uncommitted micro-batch with the same batch id. Every handler in this
package is idempotent, which gives the streams exactly-once semantics.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from blotter.settings import configured
from blotter.workspace import scratch_space

BatchHandler = Callable[[DataFrame, int], None]


def start(
    stream: DataFrame,
    output: str,
    handler: BatchHandler,
    interval: str | None = None,
    mode: str = "append",
    spark_conf: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a streaming query, or resume it from the checkpoint in the output directory.

    With a trigger ``interval`` such as "5 minutes" the query keeps running; without one it
    processes the available data and stops. ``spark_conf`` applies to this query only.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_space(batch_df.sparkSession):
            handler(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with configured(stream.sparkSession, spark_conf or {}):
        return writer.option("checkpointLocation", f"{output}/checkpoint").start()
