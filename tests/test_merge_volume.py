"""Tests for merge shuffle counts and for consistent results across merge strategies."""

from datetime import date

import pytest

from rosterdock.jobs import load
from rosterdock.operators import merge
from rosterdock.operators.audit import audit_files
from rosterdock.operators.validation import validate
from rosterdock.sources import store
from rosterdock.sources.tables import write_table
from rosterdock.sources.warehouse import MEMBERS
from tests.helpers import (
    STORED_ROW,
    executed_plan,
    raw_rows,
    stored_rows,
    values,
    capture_write_plans,
)
from tests.test_merge import (
    reference_merge,
    random_rows,
    record_multiset,
    read_serving_records,
)


def test_batch_and_table_are_shuffled_once_each(
    spark, warehouse, tmp_path, monkeypatch
):
    warehouse.import_tables(members=stored_rows(spark, *random_rows(0, 60)))
    batch_df = write_table(stored_rows(spark, *random_rows(1, 60)), f"{tmp_path}/batch")
    deduplicated_df = merge.deduplicate_batch(batch_df, packed=True)
    merged_df = merge.merge_whole(
        warehouse.read(MEMBERS), deduplicated_df, STORED_ROW["ingestion_time"]
    )
    assert executed_plan(merged_df).count("Exchange") == 2
    plans = capture_write_plans(monkeypatch, MEMBERS)
    load.run_merge(warehouse, batch_df)
    assert len(plans) == 2 and "LeftAnti" not in "".join(plans)


def test_merge_preserves_rows_of_clients_not_in_batch(spark, warehouse):
    warehouse.import_tables(
        members=stored_rows(
            spark, *[{"member_id": n, "client_id": f"c{n}"} for n in range(30)]
        )
    )
    for member_id in (1, 30, 2):
        incoming_row = {
            "member_id": member_id,
            "client_id": f"c{member_id}",
            "creation_date": date(2026, 3, 3),
        }
        load.run_merge(warehouse, stored_rows(spark, incoming_row))
    assert values(warehouse.read(MEMBERS), "member_id") == list(range(31))
    assert values(
        warehouse.read(MEMBERS).filter("creation_date = '2026-03-03'"), "member_id"
    ) == [1, 2, 30]


@pytest.mark.parametrize("obstacle", ["crowded key", "small batch"])
def test_merge_avoids_full_table_join_for_skewed_key_or_small_batch(
    spark, warehouse, monkeypatch, obstacle
):
    if obstacle == "crowded key":
        monkeypatch.setattr(merge, "MAX_KEY_ROWS", 20)
    else:
        monkeypatch.setattr(store, "LARGE_TABLE_BYTES", 0)
        monkeypatch.setattr(store, "LARGE_BATCH_SHARE", float("inf"))
    monkeypatch.delattr(load, "merge_whole")
    table = random_rows(0, 60) + 21 * random_rows(3, 1)
    warehouse.import_tables(members=stored_rows(spark, *table))
    for seed in (1, 2):
        load.run_merge(warehouse, stored_rows(spark, *random_rows(seed, 40)))
        table = reference_merge(table, random_rows(seed, 40))
    assert read_serving_records(warehouse) == record_multiset(table)


def test_audit_distinguishes_rows_that_collide_when_concatenated(spark):
    names = [
        ("a:1", "b"),
        ("a", "1:b"),
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("-1", "a"),
        ("a", None),
    ]
    raw_df = raw_rows(
        spark, *[{"first_name": first, "last_name": last} for first, last in names]
    )
    assert values(audit_files(validate(raw_df)), "valid_count", "duplicate_count") == [
        (6, 1)
    ]
