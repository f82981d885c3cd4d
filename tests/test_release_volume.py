"""Tests that releases and erasures avoid unnecessary shuffles."""

from rosterdock.jobs.erasure import erase_members
from rosterdock.jobs.release import VIEWS, Release, release_warehouse
from rosterdock.operators import dummy_identities
from rosterdock.schema import ERASURE_REQUEST_SCHEMA, POLICY_SCHEMA
from rosterdock.sources.store import TableStore
from rosterdock.sources.warehouse import MEMBERS
from tests.helpers import make_df, raw_rows, stored_rows, values, capture_write_plans


def test_release_does_not_shuffle_after_role_fan_out(
    spark, warehouse, store, tmp_path, monkeypatch
):
    warehouse.import_tables(members=stored_rows(spark, {}))
    policies_df = make_df(
        spark, POLICY_SCHEMA, [("care", "phone", "show"), ("study", "phone", "hash")]
    )
    plans = capture_write_plans(monkeypatch, VIEWS)
    release_warehouse(
        warehouse,
        policies_df,
        "made-up salt",
        Release(store, TableStore(spark, f"{tmp_path}/vault")),
    )
    assert len(plans) == 1 and "Rebalance" not in plans[0]
    assert {path.name for path in tmp_path.rglob("role=*")} == {
        "role=care",
        "role=study",
    }


def test_erasure_does_not_join_table_with_deleted_rows(spark, warehouse, monkeypatch):
    warehouse.import_tables(members=stored_rows(spark, {}, {}, {"member_id": 502}))
    plans = capture_write_plans(monkeypatch, MEMBERS)
    erase_members(
        warehouse, make_df(spark, ERASURE_REQUEST_SCHEMA, [(1, 502, None, None)])
    )
    assert len(plans) == 2 and "_removed" not in plans[1]
    assert values(warehouse.read(MEMBERS), "member_id") == [501, 501]


def test_tie_candidates_include_only_members_duplicated_within_a_file(spark):
    tied = [
        {"first_name": None},
        {
            "first_name": None,
            "member_id": " 0501",
            "file_path": "/b/acme_2026-03-02_1.csv",
        },
    ]
    raw_df = raw_rows(
        spark,
        *tied,
        {"member_id": "502"},
        {"member_id": "502", "file_path": "acme_2026-03-03.csv"},
    )
    assert values(dummy_identities._find_tie_candidates(raw_df), "member_id") == [
        " 0501",
        "501",
    ]
