"""Main ingestion job: stream delivered files into the serving, quarantine and audit tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from threading import Event

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, timestamp_micros

from rosterdock.jobs.load import (
    STANDARD_LOAD,
    LoadSettings,
    get_extra_columns,
    load_batch,
)
from rosterdock.sources.csv_text import read_rows, stream_lines
from rosterdock.sources.files import HadoopFolder, pack_small_files
from rosterdock.sources.landing import run_with_sanitized_file_names
from rosterdock.sources.store import Transaction, new_run_id
from rosterdock.sources.warehouse import Warehouse
from rosterdock.streaming.runner import run_stream

_BACKLOG_START_KEY = "start of the latest backlog in microseconds"


def ingest_folder(
    warehouse: Warehouse,
    landing: str,
    checkpoint: str,
    settings: LoadSettings = STANDARD_LOAD,
    files_per_batch: int | None = None,
    run_id: str | None = None,
    every: str | None = None,
    stop: Event | None = None,
    to_rows: Callable[[DataFrame, Sequence[str]], DataFrame] = read_rows,
) -> None:
    """Load all files in the landing directory that are not yet recorded in the checkpoint, then stop.

    Files pending at the same time form a backlog and are merged as one batch. ``files_per_batch`` splits the backlog
    into micro-batches to limit reprocessing after a crash. Each micro-batch commits all three tables. All rows in a
    backlog share one ``landed_at``, so the final serving table does not depend on batch boundaries or restarts.

    If ``every`` is given (e.g. "5 minutes"), the job waits that long between backlogs and runs until ``stop`` is set.
    ``to_rows`` takes the files' lines and the names of the required extra columns, and returns raw rows.
    """
    spark, run_id, stop = warehouse.spark, run_id or new_run_id(), stop or Event()
    poll_seconds = pd.Timedelta(every).total_seconds() if every else None
    completion_markers = HadoopFolder(spark, f"{warehouse.root}/_backlogs")

    def get_open_backlog_start(marks: dict[str, int]) -> int | None:
        return (
            marks[_BACKLOG_START_KEY]
            if _BACKLOG_START_KEY in marks
            and not completion_markers.exists(str(marks[_BACKLOG_START_KEY]))
            else None
        )

    def load_micro_batch(transaction: Transaction, lines_df: DataFrame) -> None:
        start_micros = get_open_backlog_start(transaction.marks) or round(
            transaction.time.timestamp() * 10**6
        )
        transaction.marks[_BACKLOG_START_KEY] = start_micros
        raw_df = to_rows(lines_df, get_extra_columns(warehouse, settings))
        raw_df = raw_df.withColumn("landed_at", timestamp_micros(lit(start_micros)))
        load_batch(transaction, raw_df, settings.by_arrival())

    def process_backlog() -> None:
        with pack_small_files(spark):
            run_stream(
                "ingest",
                stream_lines(spark, landing, files_per_batch),
                warehouse,
                checkpoint,
                load_micro_batch,
                run_id,
            )
        if start_micros := get_open_backlog_start(warehouse.snapshot().marks):
            completion_markers.publish(str(start_micros), run_id)

    run_with_sanitized_file_names(spark, landing, process_backlog)
    while every and not stop.wait(poll_seconds):
        run_with_sanitized_file_names(spark, landing, process_backlog)


def ingest_rows(
    warehouse: Warehouse,
    stream_df: DataFrame,
    checkpoint: str,
    settings: LoadSettings = STANDARD_LOAD,
    every: str | None = None,
) -> None:
    """Load a stream of raw rows, merging each micro-batch as one batch."""
    run_stream(
        "ingest",
        stream_df,
        warehouse,
        checkpoint,
        partial(load_batch, settings=settings),
        every=every,
    )


def ingest_in_arrival_order(
    warehouse: Warehouse,
    stream_df: DataFrame,
    checkpoint: str,
    settings: LoadSettings = STANDARD_LOAD,
    time_column: str = "landed_at",
) -> None:
    """Load a stream of raw rows as if ordered by ``time_column``, regardless of batch boundaries or delivery order."""
    ingest_rows(warehouse, stream_df, checkpoint, settings.by_arrival(time_column))
