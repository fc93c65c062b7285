"""Micro-batch execution and deduplication helpers for exactly-once processing."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from advertmill.sources.stores import LogTable


def run_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    job_dir: str,
    interval: str | None,
) -> None:
    """Run `handler(batch_df, batch_number)` over all available input, or until stopped if `interval` is set.

    Batches are numbered from 1, and progress is checkpointed in `job_dir`. After an interruption, Spark replays the
    last batch with the same number. A handler that passes this number to each of its writes therefore stores every
    batch exactly once.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        stream.writeStream.foreachBatch(
            lambda batch_df, batch_id: handler(batch_df, batch_id + 1)
        )
        .option("checkpointLocation", f"{job_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_against_log(
    batch_df: DataFrame, log_table: LogTable, key: str
) -> DataFrame:
    """Return the distinct rows of a batch whose key is not already in the log.

    Without a watermark, Spark's streaming deduplication would keep every id in state indefinitely and send all
    duplicates of a row to one task. Here duplicates are combined map-side and the log serves as the state.
    Duplicates share a timestamp, so only the log's partitions for the days in the batch are scanned.
    """
    return log_table.without_stored(batch_df.distinct(), [key])
