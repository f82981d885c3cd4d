"""Streaming jobs over tables replayed in batches. Each job stops and resumes from its checkpoint between batches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterdock.functions.times import utc_midnight
from rosterdock.jobs.followers import MemberTotals, Replica
from rosterdock.operators.reports import rank_top_zips
from rosterdock.plans.inputs import (
    create_store,
    read_roster_and_changes,
    create_roster_warehouse,
)
from rosterdock.schema import RECORD_COLUMNS
from rosterdock.session import new_scratch_path
from rosterdock.sources.tables import read_table, replay
from rosterdock.sources.warehouse import MEMBERS
from rosterdock.streaming import monitors
from rosterdock.streaming.consumers import consume_change_stream
from rosterdock.streaming.ingest import ingest_in_arrival_order

# Batch boundaries for replaying each table. Results do not depend on these values.
FEED_BATCH_CUTOFFS = (utc_midnight(date(2026, 3, 10)), utc_midnight(date(2026, 3, 20)))
AUDIT_BATCH_CUTOFFS = (utc_midnight(date(2026, 2, 1)),)
CHANGE_FEED_BATCH_CUTOFFS = (120, 240)


def stream_upsert_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of files that arrive out of order into the roster, and return the roster."""
    warehouse = create_roster_warehouse(spark, data_dir)
    checkpoint = new_scratch_path(spark, "checkpoint")
    for feed in replay(
        read_table(spark, data_dir, "member_feed"), "landed_at", FEED_BATCH_CUTOFFS
    ):
        ingest_in_arrival_order(warehouse, feed, checkpoint)
    return warehouse.read(MEMBERS).select(*RECORD_COLUMNS)


def stream_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the serving table from its streamed change feed, and return the replica."""
    snapshot, changes = read_roster_and_changes(spark, data_dir)
    replica = Replica(create_store(spark, "replica"))
    checkpoint = new_scratch_path(spark, "checkpoint")
    replica.start_from(snapshot)
    for stream in replay(changes, "commit_version", CHANGE_FEED_BATCH_CUTOFFS):
        consume_change_stream(replica, stream, checkpoint)
    return replica.read()


def stream_gold_top_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a gold table of member counts per zip code from the streamed change feed, and return the top five."""
    snapshot, changes = read_roster_and_changes(spark, data_dir)
    totals = MemberTotals(create_store(spark, "gold"), by="zip5")
    checkpoint = new_scratch_path(spark, "checkpoint")
    totals.start_from(snapshot)
    zip_changes = changes.select("commit_version", "change_type", "member_id", "zip5")
    for stream in replay(zip_changes, "commit_version", CHANGE_FEED_BATCH_CUTOFFS):
        consume_change_stream(totals, stream, checkpoint)
    return rank_top_zips(totals.read())


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's rejection rate over four-hour tumbling windows of the streamed feed."""
    store = create_store(spark, "monitor")
    checkpoint = new_scratch_path(spark, "checkpoint")
    for feed in replay(
        read_table(spark, data_dir, "member_feed"), "landed_at", FEED_BATCH_CUTOFFS
    ):
        monitors.monitor_quality(store, feed, checkpoint)
    return store.read(monitors.QUALITY_WINDOWS)


def stream_silence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the audit table and detect ingestion gaps that exceed each client's allowed delay."""
    store = create_store(spark, "monitor")
    checkpoint = new_scratch_path(spark, "checkpoint")
    sources = read_table(spark, data_dir, "feed_sources")
    audit_entries = read_table(spark, data_dir, "ingest_audit").select(
        "client_id", "ingestion_time"
    )
    for audit in replay(audit_entries, "ingestion_time", AUDIT_BATCH_CUTOFFS):
        monitors.monitor_silences(store, audit, sources, checkpoint)
    return store.read(monitors.SILENCES)


def stream_delivery_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and track the arrival times of each client's two daily files."""
    store = create_store(spark, "monitor")
    checkpoint = new_scratch_path(spark, "checkpoint")
    arrivals = read_table(spark, data_dir, "member_feed").select(
        "file_path", "landed_at"
    )
    for feed in replay(arrivals, "landed_at", FEED_BATCH_CUTOFFS):
        monitors.monitor_delivery_pairs(store, feed, checkpoint)
    return store.read(monitors.DELIVERY_PAIRS).select(
        "client_id",
        "creation_date",
        "first_landed_at",
        "second_landed_at",
        "complete_at",
        "total_rows",
    )
