"""Tests for the row-level diff between table versions during a restore."""

from rosterdock.jobs.maintenance import restore_table
from tests.helpers import row_multiset, make_df, values, capture_write_plans


def test_restore_computes_changes_without_join_and_counts_duplicates(
    spark, store, monkeypatch
):
    store.import_tables(
        left=make_df(spark, "client_id string", [("a",), ("a",), ("b",), (None,)])
    )
    with store.transaction("append") as transaction:
        transaction.append(
            "left", make_df(spark, "client_id string", [("a",), (None,), ("c",)])
        )
    plans = capture_write_plans(monkeypatch, "left")
    restore_version = restore_table(store, "left", 1)
    assert "Join" not in plans[0]
    assert values(store.read("left"), "client_id") == [None, "a", "a", "b"]
    assert row_multiset(
        store.changes("left", restore_version).select("change_type", "client_id")
    ) == {
        ("delete", "a"): 3,
        ("insert", "a"): 2,
        ("delete", None): 2,
        ("insert", None): 1,
        ("delete", "c"): 1,
    }
