"""Data quality, freshness and completeness alerts, based on the audit table and the client configuration."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    expr,
    lead,
    length,
    lit,
    pmod,
    struct,
    substring,
    unix_micros,
    when,
)

from rosterdock.functions.lineage import daily_file_name
from rosterdock.functions.text import to_iso_date
from rosterdock.functions.times import (
    MICROS_PER_HOUR,
    explode_date_range,
    gap_exceeds_hours,
)
from rosterdock.operators.joins import join_lookup

DEFAULT_ERROR_PCT = 5
DEFAULT_DELAY_HOURS = 24


def get_freshness_thresholds(sources: DataFrame) -> DataFrame:
    """Return each active client's maximum time between ingestions as ``allowed_hours``."""
    allowed_hours = coalesce("max_delay_hours", lit(DEFAULT_DELAY_HOURS))
    return sources.filter("is_active").select(
        "client_id", allowed_hours.alias("allowed_hours")
    )


def quality_alerts(
    audit: DataFrame, sources: DataFrame, default_pct: int = DEFAULT_ERROR_PCT
) -> DataFrame:
    """Return the files whose latest audit entry exceeds the client's error rate threshold."""
    latest_entries = (
        audit.groupBy("client_id", "file_name")
        .agg(
            F.max(struct("ingestion_time", "total_rows", "invalid_count")).alias(
                "entry"
            )
        )
        .select("client_id", "file_name", "entry.total_rows", "entry.invalid_count")
    )
    return (
        join_lookup(
            latest_entries,
            sources.selectExpr("client_id", "max_error_pct AS limit_pct"),
            ["client_id"],
        )
        .fillna({"limit_pct": default_pct})
        .filter(
            "total_rows > 0 AND 100BD * invalid_count > decimal(limit_pct) * total_rows"
        )
        .withColumn("error_pct", expr("100D * invalid_count / total_rows"))
    )


def freshness_alerts(
    audit: DataFrame, sources: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the active clients with no ingestion within their freshness threshold at time ``as_of``."""
    latest_ingestions = (
        audit.filter(col("ingestion_time") <= as_of)
        .groupBy("client_id")
        .agg(F.max("ingestion_time").alias("last_ingestion_time"))
    )
    last_ingested_at = col("last_ingestion_time")
    return (
        get_freshness_thresholds(sources)
        .join(latest_ingestions, "client_id", "left")
        .filter(
            last_ingested_at.isNull()
            | gap_exceeds_hours(last_ingested_at, lit(as_of), col("allowed_hours"))
        )
        .select("client_id", "last_ingestion_time", "allowed_hours")
    )


def active_stretches(
    audit: DataFrame, thresholds: DataFrame, previous_sessions: DataFrame | None = None
) -> DataFrame:
    """Sessionize each client's audit entries, returning each session's bounds and the start of the next session.

    A gap longer than the client's freshness threshold starts a new session. For incremental processing, pass the result
    back as ``previous_sessions`` in place of the entries it covers. Such a gap cannot fit within one hour when the
    threshold is positive, so entries are pre-aggregated by hour, which bounds each window partition by elapsed time.
    """
    micros = unix_micros("ingestion_time")
    allowed_hours = col("allowed_hours")
    time_bucket = when(
        allowed_hours > 0, micros - pmod(micros, lit(MICROS_PER_HOUR))
    ).otherwise(micros)
    intervals = (
        join_lookup(audit, thresholds, ["client_id"], "inner")
        .groupBy("client_id", allowed_hours, time_bucket.alias("slot"))
        .agg(
            F.min("ingestion_time").alias("first_seen"),
            F.max("ingestion_time").alias("last_seen"),
        )
        .drop("slot")
    )
    if previous_sessions is not None:
        previous_intervals = previous_sessions.select(
            "client_id", "first_seen", "last_seen"
        )
        intervals = intervals.unionByName(
            join_lookup(previous_intervals, thresholds, ["client_id"], "inner")
        )
    client_window = Window.partitionBy("client_id").orderBy("first_seen")
    start = col("first_seen")
    prev_end = F.max("last_seen").over(
        client_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_pause",
            (start > prev_end) & gap_exceeds_hours(prev_end, start, allowed_hours),
        )
        .withColumn("stretch", count_if("after_pause").over(client_window))
        .groupBy("client_id", allowed_hours, "stretch")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("next_seen", lead("first_seen").over(client_window))
        .drop("stretch")
    )


def silences(sessions: DataFrame, now: Column) -> DataFrame:
    """Return the gaps between sessions. ``silent_until`` is null for an ongoing gap over the threshold at ``now``."""
    exceeds_threshold = gap_exceeds_hours(
        col("last_seen"), coalesce("next_seen", now), col("allowed_hours")
    )
    return sessions.filter(exceeds_threshold).selectExpr(
        "client_id", "last_seen AS silent_from", "next_seen AS silent_until"
    )


def delivery_gaps(
    audit: DataFrame, sources: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the dates in the inclusive range on which an active client is missing either of its two daily files."""
    client_id = col("client_id")
    file_name = col("file_name")
    file_date = col("file_date")
    is_first, is_second = (
        file_name == daily_file_name(client_id, file_date, file_number)
        for file_number in (1, 2)
    )
    deliveries = (
        audit.filter(file_name.startswith(concat(client_id, lit("_"))))
        .withColumn(
            "file_date", to_iso_date(substring(file_name, length(client_id) + 2, 10))
        )
        .filter(file_date.between(start_date, end_date))
        .groupBy("client_id", "file_date")
        .agg(
            F.max(is_first).alias("has_first"),
            F.max(is_second).alias("has_second"),
            count_distinct(when(~is_first & ~is_second, file_name)).alias(
                "other_files"
            ),
        )
    )
    return (
        sources.filter("is_active")
        .select(
            "client_id", explode_date_range(start_date, end_date).alias("file_date")
        )
        .join(deliveries, ["client_id", "file_date"], "left")
        .fillna({"has_first": False, "has_second": False, "other_files": 0})
        .filter("NOT (has_first AND has_second)")
    )
