"""Tests that compare the merge with a row-by-row reference implementation."""

import random
from collections import Counter
from dataclasses import replace
from datetime import UTC, date, datetime

from rosterdock.jobs.load import run_merge
from rosterdock.jobs.repairs import repair_duplicate_keys
from rosterdock.operators.history import get_table_at_version
from rosterdock.operators.merge import STANDARD_RULE
from rosterdock.schema import MEMBER_KEY, RECORD_COLUMNS
from rosterdock.sources import store
from rosterdock.sources.warehouse import MEMBERS
from tests.helpers import (
    STORED_ROW,
    row_multiset,
    with_read_counter,
    stored_rows,
    values,
)

ROW_ORDER = (
    "creation_date",
    "file_name",
    "dob",
    "gender",
    "phone",
    "email",
    "zip5",
    "plan_id",
)
REFRESHED = ("phone", "email", "zip5", "plan_id", "creation_date")
CHOICES = {
    "member_id": range(500, 520),
    "first_name": ["Ada", "ada", None],
    "last_name": ["Quill", None],
    "dob": [date(1984, 7, 23), date(1990, 1, 1), None],
    "phone": ["1005550101", "", None],
    "email": ["😀", "￮", None],
    "file_name": ["acme_1.csv", "acme_2.csv"],
    "creation_date": [date(2026, 3, day) for day in (1, 2, 3)],
}


def random_rows(seed, count, **extra_choices):
    rng = random.Random(seed)
    choices = {**CHOICES, **extra_choices}
    return [
        {**STORED_ROW, **{name: rng.choice(choices[name]) for name in choices}}
        for _ in range(count)
    ]


def reference_merge(table, batch):
    table = [dict(row) for row in table]
    for row in sorted(
        batch,
        key=lambda row: [(row[name] is not None, row[name]) for name in ROW_ORDER],
    ):
        matches = [
            target_row
            for target_row in table
            if all(target_row[name] == row[name] for name in MEMBER_KEY)
        ]
        if not matches:
            table.append(dict(row))
        for target_row in matches:
            if row["creation_date"] > target_row["creation_date"]:
                target_row.update({name: row[name] for name in REFRESHED})
    return table


def record_multiset(rows):
    return Counter(tuple(row[name] for name in RECORD_COLUMNS) for row in rows)


def read_serving_records(warehouse, version=None):
    return row_multiset(warehouse.read(MEMBERS, version).select(*RECORD_COLUMNS))


def test_each_version_matches_reference_and_change_feed_rebuilds_table(
    spark, warehouse
):
    expected = {1: random_rows(0, 60)}
    warehouse.import_tables(members=stored_rows(spark, *expected[1]))
    for version in (2, 3):
        batch = random_rows(version, 200)
        assert run_merge(warehouse, stored_rows(spark, *batch)) == version
        expected[version] = reference_merge(expected[version - 1], batch)
    for version, table in expected.items():
        assert read_serving_records(warehouse, version) == record_multiset(table)
    replayed_df = get_table_at_version(
        warehouse.read(MEMBERS, 0), warehouse.changes(MEMBERS), 3
    )
    assert row_multiset(replayed_df) == row_multiset(warehouse.read(MEMBERS))


def test_large_table_merge_matches_reference(spark, warehouse, monkeypatch):
    monkeypatch.setattr(store, "LARGE_TABLE_BYTES", 0)
    table = random_rows(0, 150)
    warehouse.import_tables(members=stored_rows(spark, *table))
    for seed in (1, 2):
        batch = random_rows(seed, 40)
        run_merge(warehouse, stored_rows(spark, *batch))
        table = reference_merge(table, batch)
    assert read_serving_records(warehouse) == record_multiset(table)


def test_merge_scans_batch_and_target_once(spark, warehouse, monkeypatch):
    warehouse.import_tables(members=stored_rows(spark, *random_rows(0, 150)))
    target_reads, batch_reads = (spark.sparkContext.accumulator(0) for _ in range(2))
    original_read = store.Snapshot.read_for_update
    monkeypatch.setattr(
        store.Snapshot,
        "read_for_update",
        lambda *args: with_read_counter(original_read(*args), target_reads),
    )
    run_merge(
        warehouse,
        with_read_counter(stored_rows(spark, *random_rows(1, 40)), batch_reads),
    )
    assert (target_reads.value, batch_reads.value) == (150, 40)


def test_merge_by_arrival_time_is_independent_of_row_order_and_batching(
    spark, warehouse
):
    arrival_times = [datetime(2026, 3, day, tzinfo=UTC) for day in (4, 5, 6)]
    table = random_rows(0, 30)
    rows = random_rows(1, 400, landed_at=arrival_times)
    warehouse.import_tables(members=stored_rows(spark, *table))
    arrival_rule = replace(STANDARD_RULE, arrival="landed_at")
    for batch in (rows[:150], rows[150:]):
        run_merge(
            warehouse,
            stored_rows(spark, *batch, extra="landed_at timestamp"),
            arrival_rule,
        )
    for arrival_time in arrival_times:
        table = reference_merge(
            table, [row for row in rows if row["landed_at"] == arrival_time]
        )
    assert read_serving_records(warehouse) == record_multiset(table)


def test_only_changed_rows_are_written_with_new_ingestion_time(spark, warehouse):
    warehouse.import_tables(
        members=stored_rows(spark, {"member_id": 1}, {"member_id": 2})
    )
    newer_row = {"member_id": 2, "creation_date": date(2026, 3, 3)}
    batch_df = stored_rows(
        spark, {"member_id": 1, "phone": "same day"}, newer_row, {"member_id": 3}
    )
    first_version = run_merge(warehouse, batch_df)
    second_version = run_merge(warehouse, batch_df)
    ingestion_times = dict(
        values(warehouse.read(MEMBERS), "member_id", "ingestion_time")
    )
    assert (
        ingestion_times[1]
        == STORED_ROW["ingestion_time"]
        != ingestion_times[2]
        == ingestion_times[3]
    )
    changes = values(
        warehouse.changes(MEMBERS, first_version, second_version),
        "commit_version",
        "member_id",
        "change_type",
    )
    assert changes == [
        (first_version, 2, "update_postimage"),
        (first_version, 2, "update_preimage"),
        (first_version, 3, "insert"),
    ]


def test_duplicate_key_repair_matches_reference_merge(spark, warehouse):
    rows = random_rows(0, 150)
    warehouse.import_tables(members=stored_rows(spark, *rows))
    repair_duplicate_keys(warehouse)
    assert read_serving_records(warehouse) == record_multiset(reference_merge([], rows))
