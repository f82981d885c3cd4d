"""Write a stream to a table store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from rosterdock.sources.files import limit_listing_parallelism
from rosterdock.sources.store import TableStore, Transaction, new_run_id


def run_stream(
    name: str,
    stream_df: DataFrame,
    store: TableStore,
    checkpoint: str,
    process_batch: Callable[[Transaction, DataFrame], object],
    run_id: str | None = None,
    every: str | None = None,
) -> None:
    """Run ``process_batch`` on each micro-batch in its own transaction.

    The query stops once all available data is processed, or runs indefinitely if ``every`` sets a trigger interval.

    Spark replays a batch whose completion it could not record. For idempotency, each commit stores the batch ID, and
    already committed IDs are skipped. IDs are tracked per checkpoint because a new checkpoint restarts from zero.
    """
    run_id = run_id or new_run_id()
    failures: list[Exception] = []

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        progress_key = f"last batch of stream {store.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        if batch_id <= store.snapshot().marks.get(progress_key, -1):
            return
        try:
            with store.transaction(name, run_id) as transaction:
                process_batch(transaction, batch_df)
                transaction.marks[progress_key] = batch_id
        except Exception as error:
            failures.append(error)
            raise

    writer = stream_df.writeStream.queryName(f"{name} {run_id}").option(
        "checkpointLocation", checkpoint
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    try:
        with limit_listing_parallelism(store.spark):
            writer.foreachBatch(commit_batch).start().awaitTermination()
    except StreamingQueryException as query_error:
        # Spark keeps only the text of a batch error. Re-raise the original so callers can catch it by type.
        if failures:
            raise failures[-1] from query_error
        raise
