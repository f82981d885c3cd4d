"""Commits are all or nothing, and earlier versions stay as they were."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from rosterdock.jobs.maintenance import compact_small_files, restore_table
from rosterdock.jobs.publishing import PUBLISHED_TABLE, publish_members, read_published
from rosterdock.sources.store import TableStore
from rosterdock.sources.warehouse import AUDIT, MEMBERS, QUARANTINE
from tests.helpers import row_multiset, executed_plan, make_df, stored_rows, values


def make_numbers_df(spark, *numbers):
    return make_df(spark, "n bigint", [(number,) for number in numbers])


def delete_where(store, condition):
    with store.transaction("delete") as transaction:
        matched_df = transaction.read("left").filter(condition)
        transaction.change(
            "left",
            matched_df.withColumn("change_type", lit("delete")),
            partition_by="n",
        )


def test_new_warehouse_has_three_empty_tables(warehouse):
    assert warehouse.latest_version() == 0
    assert all(
        warehouse.read(table).isEmpty() for table in (MEMBERS, QUARANTINE, AUDIT)
    )
    assert warehouse.changes(MEMBERS).isEmpty()


def test_commits_are_atomic(spark, store):
    store.import_tables(left=make_numbers_df(spark, 1), right=make_numbers_df(spark, 1))
    with pytest.raises(ZeroDivisionError), store.transaction("fails") as transaction:
        transaction.append("left", make_numbers_df(spark, 2))
        raise ZeroDivisionError
    with store.transaction("works", "run 7") as transaction:
        transaction.append("left", make_numbers_df(spark, 3))
        assert (
            values(store.read("left"), "n"),
            values(transaction.read("left"), "n"),
        ) == ([1], [1, 3])
        transaction.append("right", make_numbers_df(spark, 3, 3))
    assert (values(store.read("left"), "n"), values(store.read("right"), "n")) == (
        [1, 3],
        [1, 3, 3],
    )
    history_df = store.history().filter("commit_version = 2")
    user = spark.sparkContext.sparkUser()
    assert values(history_df, "table_name", "inserted", "run_id", "run_user") == [
        ("left", 1, "run 7", user),
        ("right", 2, "run 7", user),
    ]


def test_concurrent_write_conflict_fails_later_commit(spark, store):
    with pytest.raises(FileExistsError), store.transaction("slow") as transaction:
        transaction.append("left", make_numbers_df(spark, 1))
        TableStore(spark, store.root).import_tables(left=make_numbers_df(spark, 2))
    assert values(store.read("left"), "n") == [2]


def test_rejects_unknown_version_reimport_and_schema_drift(spark, store):
    store.import_tables(left=make_numbers_df(spark, 1))
    with pytest.raises(ValueError, match="no version 2"):
        store.read("left", 2)
    with pytest.raises(ValueError, match="already have rows"):
        store.import_tables(left=make_numbers_df(spark, 2))
    for columns in (["string(n) AS n"], ["n", "1 AS extra"]):
        with pytest.raises(ValueError, match="has no columns"), store.transaction(
            "drift"
        ) as transaction:
            transaction.append("left", make_numbers_df(spark, 2).selectExpr(*columns))
    assert store.latest_version() == 1


def test_compaction_and_restore_preserve_history(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "odd [name] {a,b} 100%"))
    store.import_tables(left=make_numbers_df(spark, 1, 1, 2))
    with store.transaction("append") as transaction:
        transaction.append("left", make_numbers_df(spark, 3, None))
    assert compact_small_files(store) == []
    assert (
        compact_small_files(store, max_folders=1) == ["left"]
        and len(store.read("left").inputFiles()) == 1
    )
    delete_where(store, "n = 1")
    delete_where(store, "n IS NULL")
    restore_version = restore_table(store, "left", 2)
    snapshots = [
        values(store.read("left", version), "n")
        for version in range(2, restore_version + 1)
    ]
    assert snapshots == [
        [None, 1, 1, 2, 3],
        [None, 1, 1, 2, 3],
        [None, 2, 3],
        [2, 3],
        [None, 1, 1, 2, 3],
    ]
    assert row_multiset(
        store.changes("left", 3).select("commit_version", "change_type", "n")
    ) == {
        (4, "delete", 1): 2,
        (5, "delete", None): 1,
        (6, "insert", 1): 2,
        (6, "insert", None): 1,
    }


def test_change_rewrites_only_affected_partitions_and_read_is_scan_only(spark, store):
    store.import_tables(left=make_numbers_df(spark, *range(200)))
    delete_where(store, "n % 2 = 0")
    files_before = set(store.read("left").inputFiles())
    with store.transaction("append") as transaction:
        transaction.append("left", make_numbers_df(spark, 500))
    delete_where(store, "n = 7")
    files_after = set(store.read("left").inputFiles())
    assert (
        len(files_before) == len(files_after) == 8
        and 1 <= len(files_after - files_before) <= 2
    )
    assert values(store.read("left"), "n") == [1, 3, 5, *range(9, 200, 2), 500]
    assert not re.search("Exchange|Join|Union", executed_plan(store.read("left")))


def test_adopting_external_tables_widens_types_and_adds_missing_columns(
    spark, warehouse
):
    members_df = stored_rows(spark, {})
    external_df = members_df.withColumns(
        {"member_id": col("member_id").cast("int"), "total_rows": lit(1)}
    )
    warehouse.adopt(
        members=external_df,
        audit=make_df(spark, "total_rows int, file_name string", [(3, "acme.csv")]),
    )
    assert warehouse.read(MEMBERS).dtypes == members_df.dtypes
    assert row_multiset(warehouse.read(MEMBERS)) == row_multiset(members_df)
    assert values(warehouse.read(AUDIT), "file_name", "total_rows", "checksum") == [
        ("acme.csv", 3, None)
    ]


def test_publish_is_idempotent_and_read_prunes_date_partitions(spark, store):
    clients = ["acme", "007", "a/b=c %41", "", " "]
    days = [date(2026, 3, 1), date(2026, 3, 2)]
    members_df = stored_rows(
        spark,
        *[
            {"client_id": client, "creation_date": day}
            for client in clients
            for day in days
        ]
    )
    publish_members(store, members_df.filter("member_id IS NULL"))
    assert store.read(PUBLISHED_TABLE).isEmpty()
    publish_members(store, members_df)
    publish_members(store, members_df, by_client=True)
    assert row_multiset(read_published(store, *days)) == row_multiset(members_df)
    assert len(store.read(PUBLISHED_TABLE).inputFiles()) == len(clients) * len(days)
    assert "PartitionFilters: [isnotnull(creation_date" in executed_plan(
        read_published(store, days[0], days[0])
    )
