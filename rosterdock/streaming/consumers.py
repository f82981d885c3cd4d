"""Streaming consumer for the serving table's change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rosterdock.jobs.followers import ChangeFeedConsumer
from rosterdock.streaming.runner import run_stream


def consume_change_stream(
    consumer: ChangeFeedConsumer,
    changes: DataFrame,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Apply each micro-batch of a change stream to a replica or gold table.

    The stream may split commits across micro-batches and deliver them out of order. Progress is therefore tracked by
    the checkpoint rather than the consumer's last version, so the table must not be refreshed in any other way.
    """
    run_stream(
        f"refresh {consumer.table}",
        changes,
        consumer.store,
        checkpoint,
        consumer.apply,
        every=every,
    )
