"""Replicas, gold tables and monitors converge to the same state regardless of input batching or order."""

import random
from datetime import UTC, date, datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pytest

from rosterdock.jobs.erasure import erase_members
from rosterdock.jobs.followers import MemberTotals, Replica
from rosterdock.jobs.load import run_merge
from rosterdock.jobs.tallies import AggregateTable
from rosterdock.schema import ERASURE_REQUEST_SCHEMA, SOURCE_SCHEMA
from rosterdock.sources.tables import replay
from rosterdock.sources.warehouse import MEMBERS, Warehouse
from rosterdock.streaming import monitors
from rosterdock.streaming.consumers import consume_change_stream
from tests.helpers import (
    row_multiset,
    with_read_counter,
    make_df,
    raw_rows,
    stored_rows,
    values,
)

NOON = datetime(2026, 3, 2, 12, tzinfo=UTC)
CHANGE_METADATA_SCHEMA = "commit_version bigint, change_type string"


def change(version, change_type, **overrides):
    return {**overrides, "commit_version": version, "change_type": change_type}


def test_member_is_counted_until_its_last_row_is_deleted(spark, store):
    totals = MemberTotals(store, by="client_id")
    changes_df = stored_rows(
        spark,
        change(1, "delete"),
        change(2, "delete", first_name="Adah"),
        extra=CHANGE_METADATA_SCHEMA,
    )
    with pytest.raises(ValueError, match="snapshot"):
        totals.refresh(changes_df)
    totals.start_from(stored_rows(spark, {}, {"first_name": "Adah"}))
    totals.refresh(changes_df, up_to=1)
    assert list(row_multiset(totals.read())) == [("acme", 1)]
    totals.refresh(changes_df)
    store_version = store.latest_version()
    totals.refresh(changes_df)
    assert totals.read().isEmpty() and (
        totals.last_version(),
        store.latest_version(),
    ) == (2, store_version)


def test_replica_catches_up_with_imports_merges_and_erasures(spark, store, warehouse):
    replica = Replica(store)
    replica.catch_up(warehouse)
    warehouse.import_tables(members=stored_rows(spark, {}, {}, {"member_id": 502}))
    replica.catch_up(warehouse)
    run_merge(
        warehouse,
        stored_rows(
            spark,
            {"creation_date": date(2026, 3, 3), "phone": None},
            {"member_id": 503},
        ),
    )
    erase_members(
        warehouse, make_df(spark, ERASURE_REQUEST_SCHEMA, [(1, 502, None, NOON)])
    )
    replica.catch_up(warehouse)
    assert values(replica.read(), "member_id") == [501, 501, 503]
    assert row_multiset(replica.read()) == row_multiset(warehouse.read(MEMBERS))
    with pytest.raises(ValueError, match="another warehouse"):
        replica.catch_up(Warehouse(spark, f"{warehouse.root}-other"))


def test_refresh_scans_input_once_and_prunes_unaffected_partitions(
    spark, store, monkeypatch
):
    monkeypatch.setattr("rosterdock.sources.store.LARGE_TABLE_BYTES", 0)
    aggregate_table = AggregateTable("sums", ("key",), {"amount": "sum"})
    read_counter = spark.sparkContext.accumulator(0)

    def add_batch(keys):
        batch_df = make_df(spark, "key int, amount int", [(key, 1) for key in keys])
        with store.transaction("add") as transaction:
            aggregate_table.add(transaction, with_read_counter(batch_df, read_counter))
        return set(store.read("sums").inputFiles())

    add_batch(range(50))
    unchanged_files = add_batch(range(50)) & add_batch([7])
    for path in unchanged_files:
        # Corrupt the file so that any attempt to read it fails.
        Path(path.removeprefix("file://")).write_text("no Parquet")
    (rewritten_file,) = add_batch([7, 7]) - unchanged_files
    assert read_counter.value == 103 and values(
        spark.read.parquet(rewritten_file).filter("key = 7"), "amount"
    ) == [5]


def test_replica_handles_delete_arriving_before_insert(spark, store, checkpoint):
    replica = Replica(store)
    replica.start_from(stored_rows(spark, {}))
    changes = [
        change(1, "delete", member_id=502),
        change(2, "insert", member_id=502),
        change(2, "insert", member_id=503),
    ]
    for change_stream in replay(
        stored_rows(spark, *changes, extra=CHANGE_METADATA_SCHEMA),
        "commit_version",
        [2],
    ):
        consume_change_stream(replica, change_stream, checkpoint)
    assert values(replica.read(), "member_id") == [501, 503]


def test_very_late_rows_can_clear_quality_alert(spark, store, checkpoint):
    initial_rows = [
        {"landed_at": NOON, "turn": 0, "dob": None},
        {"landed_at": NOON + timedelta(days=400), "turn": 0},
    ]
    late_rows = [
        {"landed_at": NOON + timedelta(hours=4, microseconds=-1), "turn": 1}
    ] * 19
    window_states = []
    for feed_stream in replay(
        raw_rows(
            spark, *initial_rows, *late_rows, extra="landed_at timestamp, turn int"
        ),
        "turn",
        [1],
    ):
        monitors.monitor_quality(store, feed_stream, checkpoint)
        window_states.append(
            values(
                store.read(monitors.QUALITY_WINDOWS),
                "window_start",
                "total_rows",
                "alert",
            )[0]
        )
    assert window_states == [(NOON, 1, True), (NOON, 20, False)]


def test_late_audit_entries_split_and_close_delivery_gaps(spark, store, checkpoint):
    rng = random.Random(3)
    max_delay_hours = {"acme": 1, "birch": 5, "cedar": 0, "dale": -1}
    entries = [
        (
            rng.choice([*max_delay_hours, "unlisted"]),
            NOON + timedelta(minutes=20 * rng.randrange(300)),
            i % 3,
        )
        for i in range(200)
    ]
    source_configs = [
        (client, True, None, None, hours, None, None)
        for client, hours in max_delay_hours.items()
    ]
    for audit_stream in replay(
        make_df(spark, "client_id string, ingestion_time timestamp, turn int", entries),
        "turn",
        [1, 2],
    ):
        monitors.monitor_silences(
            store,
            audit_stream,
            make_df(spark, SOURCE_SCHEMA, source_configs),
            checkpoint,
        )
    max_event_time = max(timestamp for _, timestamp, _ in entries)
    expected = {
        (client, start, end): 1
        for client, hours in max_delay_hours.items()
        for start, end in pairwise(
            [
                *sorted(
                    {
                        timestamp
                        for entry_client, timestamp, _ in entries
                        if entry_client == client
                    }
                ),
                None,
            ]
        )
        if (end or max_event_time) - start > timedelta(hours=hours)
    }
    assert row_multiset(store.read(monitors.SILENCES)) == expected
