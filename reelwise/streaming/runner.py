"""Run streams through ``foreachBatch`` handlers with exactly-once writes.

Spark replays a batch if the job stopped before the batch was committed to the checkpoint. The
handler receives a write ID that is stable across replays and passes it to its table writes, which
skip an ID they have already committed.
"""

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelwise.sources.workspace import Workspace

LIVE_INTERVAL = "3 seconds"

BatchHandler = Callable[[DataFrame, str], object]


def start_stream(
    ws: Workspace,
    name: str,
    stream_df: DataFrame,
    handler: BatchHandler,
    interval: str | None,
) -> StreamingQuery:
    """Start the named stream from its checkpoint. Without ``interval``, stop once caught up."""
    sc = ws.spark.sparkContext

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = sc.getLocalProperty("sql.streaming.queryId")
        handler(batch_df, f"{query_id}.{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", f"{ws.out_dir}/streams/{name}")
        .trigger(**trigger)
        .start()
    )


def run_stream(
    ws: Workspace,
    name: str,
    stream_df: DataFrame,
    handler: BatchHandler,
    live: bool = False,
) -> None:
    """Process all available data and, if ``live``, keep triggering every ``LIVE_INTERVAL``."""
    query = start_stream(ws, name, stream_df, handler, LIVE_INTERVAL if live else None)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_with_injected_failure(
    ws: Workspace, name: str, stream_df: DataFrame, handler: BatchHandler
) -> None:
    """Fail the stream between a batch's write and its checkpoint commit, to test recovery."""
    interrupted = False

    def handle_then_fail(batch_df: DataFrame, write_id: str) -> None:
        nonlocal interrupted
        handler(batch_df, write_id)
        interrupted = True
        raise InterruptedError("recovery drill: this stop is intended")

    try:
        run_stream(ws, name, stream_df, handle_then_fail)
    except StreamingQueryException:
        if not interrupted:
            raise
