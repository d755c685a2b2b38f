"""Helpers for running streams with ``foreachBatch`` and labelling micro-batches for idempotent writes."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meterflow.sources.inputs import Pace


def start_foreach_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    checkpoint: str,
    trigger_config: Pace,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``write_batch(batch_df, label)`` for every micro-batch.

    After a restart, Spark replays the unfinished batch with the same label, and tables skip labels they have already
    committed. The label includes the query ID stored in the checkpoint, so multiple streams can write to one table.
    """

    def write_with_label(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, f"{query_id}.{batch_id}")

    writer = stream_df.writeStream.foreachBatch(write_with_label).outputMode(
        output_mode
    )
    return (
        writer.option("checkpointLocation", checkpoint)
        .trigger(**trigger_config.trigger())
        .start()
    )


def await_all_streams(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all streaming queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
