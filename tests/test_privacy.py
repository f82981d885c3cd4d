"""Tests that copies, views, logs and erasures do not leak PII. All people, salts and secrets are synthetic."""

import re
import subprocess
import sys
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.errors import NumberFormatException
from pyspark.sql.functions import col

from rosterdock.functions.invented_names import LAST_NAME_SUFFIXES, NAME_PREFIXES
from rosterdock.jobs import erasure, surrogates
from rosterdock.jobs.failures import FailureLog
from rosterdock.jobs.load import run_load
from rosterdock.jobs.maintenance import restore_table
from rosterdock.jobs.migrations import add_member_columns
from rosterdock.jobs.release import Release, release_warehouse
from rosterdock.jobs.tokenized import TOKENS_TABLE, TokenizedWarehouse
from rosterdock.operators.access import register_role_views
from rosterdock.operators.audit import identifiers_in_file_names
from rosterdock.operators.dummy_identities import with_dummy_identities
from rosterdock.plans import ingestion, privacy
from rosterdock.plans.inputs_sql import (
    ACCEPTED_FEED,
    VALIDATED_FEED,
    LATEST_DELIVERIES,
    file_counts_sql,
    deduplicate_sql,
)
from rosterdock.plans.privacy_sql import RELEASED_ROWS
from rosterdock.schema import ERASURE_REQUEST_SCHEMA, MEMBER_FIELDS, POLICY_SCHEMA
from rosterdock.sources.store import TableStore
from rosterdock.sources.warehouse import AUDIT, ERASED, MEMBERS, QUARANTINE, Warehouse
from tests.helpers import (
    VALID_ROW,
    row_multiset,
    make_df,
    raw_rows,
    run_sql,
    stored_rows,
    read_stored_text,
    values,
)

LOAD_OUTCOME_QUERIES = (
    f"SELECT * FROM {file_counts_sql(VALIDATED_FEED)}",
    f"SELECT file_path, quarantine_reason, zip5 IS NULL, member_id = 999999 FROM {VALIDATED_FEED}",
    f"SELECT file_name, creation_date, plan_id, gender FROM {deduplicate_sql(ACCEPTED_FEED)}",
    f"SELECT file_path FROM {VALIDATED_FEED} WHERE phone = '0000000000' OR email = 'none@nomail.invalid'",
)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_dummy_feed_preserves_load_outcomes(request, spark, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    privacy.dummy_identity_copy(spark, data_dir).toArrow().to_pandas().to_parquet(
        tmp_path / "member_feed.parquet"
    )
    for query in LOAD_OUTCOME_QUERIES:
        assert row_multiset(run_sql(tmp_path, query)) == row_multiset(
            run_sql(data_dir, query)
        )
    pii_query = "SELECT first_name, last_name, dob, email FROM member_feed WHERE length(first_name || last_name) > 8"
    assert not row_multiset(run_sql(tmp_path, pii_query)) & row_multiset(
        run_sql(data_dir, pii_query)
    )


def test_dummy_identities_preserve_formats_and_are_deterministic_per_secret(spark):
    raw_df = raw_rows(
        spark, {"member_id": " 0123456", "dob": "23 JUL 1984", "zip5": "04101-1234"}
    )
    dummy, repeated, other = (
        with_dummy_identities(raw_df, secret).first()
        for secret in ("one", "one", "other")
    )
    assert dummy == repeated != other
    patterns = {
        "member_id": r" 01\d{5}",
        "last_name": f"({'|'.join(map(str.title, NAME_PREFIXES))})[a-z]*({'|'.join(LAST_NAME_SUFFIXES)})",
        "dob": r"\d\d [A-Z]{3} 198[34]",
        "phone": r"\(\d{3}\) \d{3}-\d{4}",
        "email": r"[a-z]{3}@[a-z]{4}\.example",
        "zip5": r"04\d{3}-\d{4}",
    }
    original = raw_df.first()
    assert all(
        re.fullmatch(regex, dummy[field]) and dummy[field] != original[field]
        for field, regex in patterns.items()
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_each_member_id_gets_unique_surrogate_key_on_first_load(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    loads_query = "SELECT member_id, 1 AS load_no FROM member_roster UNION SELECT member_id, 2 FROM roster_changes"
    mapping_df = privacy.surrogate_keys(spark, data_dir)
    expected = run_sql(
        data_dir, f"SELECT member_id, min(load_no) FROM ({loads_query}) GROUP BY 1"
    )
    assert row_multiset(mapping_df.select("member_id", "load_no")) == row_multiset(
        expected
    )
    assert (
        len(
            set(values(mapping_df.where("surrogate_key != member_id"), "surrogate_key"))
        )
        == expected.num_rows
    )


def test_surrogate_keys_are_stable_and_uncorrelated_with_member_ids(spark, store):
    ids_df = spark.range(3000).toDF("member_id")
    surrogates.extend_mapping(store, ids_df.where("member_id < 2000"))
    surrogates.extend_mapping(store, ids_df)
    surrogates.extend_mapping(store, ids_df)
    v1_df, v2_df, latest_df = (
        store.read(surrogates.MAPPING_TABLE, version) for version in (1, 2, None)
    )
    assert row_multiset(v1_df) < row_multiset(v2_df) == row_multiset(latest_df)
    assert abs(v1_df.corr("member_id", "surrogate_key")) < 0.15
    assert (
        surrogates.with_surrogate_keys(ids_df, v2_df).dropna().distinct().count()
        == 3000
    )


def test_role_view_excludes_hidden_columns(spark):
    policies = [
        *[
            ("care", "phone", "show"),
            ("care", "phone", "mask"),
            ("care", "zip5", "show"),
        ],
        *[("care", "dob", "show"), ("care", "dob", "blur"), ("Care", "badge", "show")],
    ]
    policies_df = make_df(
        spark, "role_name string, field_name string, treatment string", policies
    )
    views = register_role_views(stored_rows(spark, {}), policies_df, "salt")
    assert spark.table(views["care"]).first().asDict() == {
        "client_id": "acme",
        "phone": "********01",
        "zip5": "4101",
    }
    assert spark.table(views["Care"]).columns == ["client_id"]


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_release_reflects_merges_and_erasures(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    released = privacy.warehouse_release(spark, data_dir).toArrow()
    assert row_multiset(released.drop_columns("surrogate_key")) == row_multiset(
        run_sql(data_dir, RELEASED_ROWS)
    )
    assert released["surrogate_key"].null_count == 0


def test_releases_keep_surrogate_keys_stable_and_omit_erased_ids(
    spark, warehouse, tmp_path
):
    policies_df = make_df(
        spark, POLICY_SCHEMA, [("care", "member_id", "show"), ("", "email", "hash")]
    )

    def run_release(name, previous_vault=None):
        stores = Release(
            *[
                TableStore(spark, f"{tmp_path}/{name}/{subdir}")
                for subdir in ("tables", "vault")
            ]
        )
        views = release_warehouse(
            warehouse, policies_df, "made-up salt", stores, previous_vault
        )
        assert spark.table(views[""]).columns == ["surrogate_key", "client_id", "email"]
        assert values(spark.table(views[""]), "surrogate_key") == values(
            spark.table(views["care"]), "surrogate_key"
        )
        return stores.vault, dict(
            values(spark.table(views["care"]), "member_id", "surrogate_key")
        )

    warehouse.import_tables(
        members=stored_rows(spark, {}, {"first_name": "Adah"}, {"member_id": 987654321})
    )
    first_vault, old_keys = run_release("first")
    run_load(warehouse, raw_rows(spark, {"member_id": "503"}))
    erasure.erase_members(
        warehouse, make_df(spark, ERASURE_REQUEST_SCHEMA, [(1, 987654321, None, None)])
    )
    second_vault, keys = run_release("second", first_vault)
    assert (
        keys.keys() == {"501", "503"}
        and keys["501"] == old_keys["501"]
        and keys["503"] not in old_keys.values()
    )
    assert run_release("third", second_vault)[1] == keys
    assert not re.search(
        "987654321|made-up salt", read_stored_text(tmp_path / "second")
    )


def test_tokenized_table_has_no_plaintext_and_vault_holds_only_stored_values(
    spark, tmp_path
):
    warehouse = TokenizedWarehouse(spark, f"{tmp_path}/tables", f"{tmp_path}/vault")
    late_row = {"email": "late@mail.example", "file_path": "acme_2026-03-01.csv"}
    newer_row = {
        "member_id": "502",
        "email": None,
        "phone": "()",
        "file_path": "acme_2026-03-03.csv",
    }
    warehouse.load(
        raw_rows(spark, {}, {"member_id": "502"}, {"dob": None}), "made-up salt"
    )
    for _ in range(2):
        warehouse.load(raw_rows(spark, late_row, newer_row), "made-up salt")
    assert row_multiset(warehouse.read(MEMBERS)) == row_multiset(
        warehouse.read(MEMBERS, 2)
    )
    vault_values = values(warehouse.vault.read(TOKENS_TABLE), "value")
    assert vault_values == [
        "",
        "1005550101",
        "501",
        "502",
        "Ada",
        "Quill",
        VALID_ROW["email"],
    ]
    detokenized = values(
        warehouse.reveal(warehouse.read(MEMBERS)), "member_id", "phone", "email"
    )
    assert detokenized == [(501, "1005550101", VALID_ROW["email"]), (502, "", None)]
    assert not re.search(
        "Quill|1005550101|@mail", read_stored_text(f"{warehouse.root}/{MEMBERS}")
    )
    assert warehouse.read(
        QUARANTINE
    ).count() == 1 and "made-up salt" not in read_stored_text(tmp_path)


def test_rejects_audit_table_with_member_field(spark):
    audit_df = make_df(spark, "client_id string, file_name string, EMAIL string", [])
    with pytest.raises(ValueError, match="EMAIL"):
        identifiers_in_file_names(audit_df, stored_rows(spark))


def test_erasure_survives_restore_and_reload_and_purge_removes_erased_data(
    spark, warehouse, tmp_path
):
    member_row = {"member_id": "502", "last_name": "Gone"}
    client_row = {
        "member_id": "503",
        "last_name": "Gone",
        "file_path": "birch_2026-03-02.csv",
    }
    add_member_columns(warehouse, {"dependents": "int"})
    raw_df = raw_rows(
        spark,
        {},
        member_row,
        {**member_row, "dob": None},
        client_row,
        {**client_row, "member_id": None},
    )
    run_load(warehouse, raw_df)
    requested_at = datetime(2026, 3, 3, tzinfo=UTC)
    request_rows = [
        (1, 502, "cedar", requested_at),
        (2, None, "birch", requested_at),
        (3, None, None, requested_at),
    ]
    requests_df = make_df(spark, ERASURE_REQUEST_SCHEMA, request_rows)

    version = erasure.erase_members(warehouse, requests_df)
    erasure.erase_members(warehouse, requests_df)
    restore_table(warehouse, MEMBERS, version - 1)
    assert values(warehouse.changes(MEMBERS, version), "member_id", "change_type") == [
        (502, "delete"),
        (503, "delete"),
    ]
    assert warehouse.read(QUARANTINE).isEmpty() and row_multiset(
        warehouse.read(ERASED)
    ) == row_multiset(requests_df)

    purged = Warehouse(spark, str(tmp_path / "purged"))
    erasure.purge_warehouse(warehouse, purged)
    assert row_multiset(purged.read(AUDIT)) == row_multiset(warehouse.read(AUDIT))
    run_load(purged, raw_df)
    assert row_multiset(purged.read(MEMBERS)) == row_multiset(warehouse.read(MEMBERS))
    assert "Gone" in read_stored_text(
        warehouse.root
    ) and "Gone" not in read_stored_text(purged.root)
    with pytest.raises(ValueError, match="earlier versions"):
        erasure.purge_warehouse(warehouse, purged)


def test_purged_files_exclude_rows_matching_erasure_requests(spark, store):
    requests_df = make_df(
        spark, ERASURE_REQUEST_SCHEMA, [(1, 502, None, None), (2, None, "birch", None)]
    )
    rejected_rows = [
        (None, "Gone", "/drop/birch_1.csv"),
        (502, "Gone", "acme_1.csv"),
        (None, "Quill", "acme_1.csv"),
    ]
    tables = {
        "members": stored_rows(spark, {}, {"member_id": 502, "last_name": "Gone"}),
        "rejected": make_df(
            spark, "member_id bigint, last_name string, file_path string", rejected_rows
        ),
    }
    erasure.purge_tables(tables, requests_df, store)
    assert (
        "Gone" not in read_stored_text(store.root)
        and read_stored_text(store.root).count("Quill") == 2
    )


def test_failure_log_omits_data_values_from_error_messages(spark, tmp_path):
    log = FailureLog(spark, str(tmp_path / "failures"))
    with log.watching("works"):
        assert log.read().isEmpty()
    with pytest.raises(NumberFormatException, match="Quill"), log.watching(
        "cast"
    ) as cast_run_id:
        raw_rows(spark, {}).select(col("last_name").cast("int")).collect()
    with pytest.raises(ValueError, match="Quill"), log.watching(
        "python"
    ) as python_run_id:
        date.fromisoformat(VALID_ROW["last_name"])
    errors = {row.run_id: row.error_text for row in log.read().collect()}
    assert (
        len(errors) == 2
        and "CAST_INVALID_INPUT" in errors[cast_run_id]
        and "test_privacy" in errors[python_run_id]
    )
    assert "Quill" not in read_stored_text(log.path)


SESSION_LOSS_SCRIPT = """
import sys
from contextlib import suppress
from rosterdock.jobs.failures import FailureLog
from rosterdock.session import build_session

spark = build_session("local[1]")
log, jvm = FailureLog(spark, sys.argv[1]), spark.sparkContext._gateway.proc
for job, lose in {"stopped": spark.stop, "killed": lambda: (jvm.kill(), jvm.wait())}.items():
    with suppress(ZeroDivisionError), log.watching(job):
        lose()
        raise ZeroDivisionError
"""


def test_failure_is_logged_after_session_loss(spark, tmp_path):
    command = [sys.executable, "-c", SESSION_LOSS_SCRIPT, str(tmp_path)]
    subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        check=True,
        capture_output=True,
        timeout=300,
    )
    failures = values(
        FailureLog(spark, str(tmp_path)).read().dropna(), "job", "error_type"
    )
    assert failures == [
        ("killed", "ZeroDivisionError"),
        ("stopped", "ZeroDivisionError"),
    ]


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_failure_alerts_report_cause_without_pii(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    failures_df = ingestion.failure_alerts(spark, data_dir)
    errors = dict(values(failures_df, "job", "error_text"))
    mismatch_query = f"SELECT * FROM {LATEST_DELIVERIES} WHERE lower(trim(sent_md5, ' ')) NOT IN ('', md5(csv_text))"
    mismatch_count = run_sql(data_dir, mismatch_query).num_rows
    assert errors.get("ingest verified files", "0 file").startswith(
        f"{mismatch_count} file"
    )
    assert "impossible birth dates" in errors["ingest with strict birth dates"]
    assert len(set(values(failures_df, "run_id"))) == len(errors) and not set(
        failures_df.columns
    ) & set(MEMBER_FIELDS)
    assert not re.search(r"@|\d{6}", "".join(errors.values()))
