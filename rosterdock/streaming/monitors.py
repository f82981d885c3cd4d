"""Streaming monitors that track incoming deliveries and write their results to tables.

No watermarks are set because files can arrive days or months late and every row must be counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

from rosterdock.functions.lineage import daily_file_name
from rosterdock.jobs.tallies import AggregateTable
from rosterdock.operators.monitoring import (
    DEFAULT_ERROR_PCT,
    active_stretches,
    get_freshness_thresholds,
    silences,
)
from rosterdock.operators.validation import validate, with_lineage
from rosterdock.sources.store import TableStore, Transaction
from rosterdock.streaming.runner import run_stream

QUALITY_WINDOWS = "quality_windows"
DELIVERY_PAIRS = "delivery_pairs"
SILENCES = "silences"

_ACTIVE_INTERVALS = "active_stretches"
_LATEST_AUDIT_ENTRY_KEY = "latest audit entry in microseconds"


def monitor_quality(
    store: TableStore,
    stream_df: DataFrame,
    checkpoint: str,
    window_duration: str = "4 hours",
    threshold_pct: int = DEFAULT_ERROR_PCT,
    every: str | None = None,
) -> None:
    """Count total and rejected rows per client and landing-time window, flagging error rates above the threshold."""
    quality_table = AggregateTable(
        QUALITY_WINDOWS,
        ("client_id", "window_start"),
        {"total_rows": "sum", "rejected_rows": "sum"},
        derived={"alert": f"100 * rejected_rows > {threshold_pct} * total_rows"},
    )
    metrics_df = validate(stream_df).select(
        "client_id",
        window("landed_at", window_duration)["start"].alias("window_start"),
        lit(1).alias("total_rows"),
        expr("int(NOT is_accepted)").alias("rejected_rows"),
    )
    run_stream(
        "watch quality", metrics_df, store, checkpoint, quality_table.add, every=every
    )


def monitor_delivery_pairs(
    store: TableStore, stream_df: DataFrame, checkpoint: str, every: str | None = None
) -> None:
    """Record when each of a client's two daily files landed, and when the day's delivery was complete."""
    both_landed = "first_landed_at IS NOT NULL AND second_landed_at IS NOT NULL"
    pairs_table = AggregateTable(
        DELIVERY_PAIRS,
        ("client_id", "creation_date"),
        {"first_landed_at": "min", "second_landed_at": "min", "total_rows": "sum"},
        derived={
            "complete_at": f"if({both_landed}, greatest(first_landed_at, second_landed_at), NULL)"
        },
    )
    is_first, is_second = (
        col("file_name")
        == daily_file_name(col("client_id"), col("creation_date"), number)
        for number in (1, 2)
    )
    arrival_columns = {
        "first_landed_at": when(is_first, col("landed_at")),
        "second_landed_at": when(is_second, col("landed_at")),
    }

    def update_delivery_pairs(transaction: Transaction, df: DataFrame) -> None:
        files_df = df.groupBy("file_path").agg(
            F.min("landed_at").alias("landed_at"), count("*").alias("total_rows")
        )
        pairs_table.add(
            transaction,
            with_lineage(files_df)
            .filter(is_first | is_second)
            .withColumns(arrival_columns),
        )

    arrivals_df = stream_df.select("file_path", "landed_at")
    run_stream(
        "watch delivery pairs",
        arrivals_df,
        store,
        checkpoint,
        update_delivery_pairs,
        every=every,
    )


def monitor_silences(
    store: TableStore,
    audit_df: DataFrame,
    sources_df: DataFrame,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Record every gap in audit entries that exceeds an active client's freshness threshold.

    A late entry can split or close a recorded gap. Only the active intervals between gaps are stored to handle this,
    so state grows with the number of alerts rather than the size of the audit table.
    """
    thresholds = get_freshness_thresholds(sources_df)

    def update_gaps(transaction: Transaction, batch_df: DataFrame) -> None:
        batch_max_micros = batch_df.agg(F.max(unix_micros("ingestion_time"))).first()[0]
        latest_micros = max(
            (
                ts
                for ts in (
                    batch_max_micros,
                    transaction.marks.get(_LATEST_AUDIT_ENTRY_KEY),
                )
                if ts is not None
            ),
            default=None,
        )
        transaction.marks[_LATEST_AUDIT_ENTRY_KEY] = latest_micros
        state_df = (
            transaction.read(_ACTIVE_INTERVALS)
            if transaction.has_rows(_ACTIVE_INTERVALS)
            else None
        )
        transaction.replace(
            _ACTIVE_INTERVALS, active_stretches(batch_df, thresholds, state_df)
        )
        as_of = timestamp_micros(lit(latest_micros).cast("bigint"))
        transaction.replace(
            SILENCES, silences(transaction.read(_ACTIVE_INTERVALS), as_of)
        )

    entries_df = audit_df.select("client_id", "ingestion_time")
    run_stream(
        "watch silences", entries_df, store, checkpoint, update_gaps, every=every
    )
