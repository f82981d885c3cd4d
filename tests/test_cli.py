"""End-to-end CLI tests covering operator workflows. The salt is a dummy value."""

import json

import pytest
from pyspark.errors import AnalysisException

from rosterdock import cli
from rosterdock.jobs.gates import DeliveryRejectedError
from rosterdock.jobs.publishing import PUBLISHED_TABLE, ROUTED_TABLE
from rosterdock.jobs.release import DUMMY_FEED, VIEWS
from rosterdock.jobs.tokenized import TokenizedWarehouse
from rosterdock.sources.warehouse import MEMBERS, QUARANTINE, Warehouse
from tests.helpers import csv_text, stored_rows, values


@pytest.fixture
def run(spark, tmp_path_factory):
    """Provide a function that runs a CLI command and returns the output table named by ``read``, if given."""

    def run_command(*args, read=None):
        output_dir = tmp_path_factory.mktemp("out")
        cli.main(
            [str(arg) for arg in (*args, *(["--out", output_dir] if read else []))]
        )
        return spark.read.parquet(f"{output_dir}/{read}.parquet") if read else None

    return run_command


@pytest.fixture
def settings(tmp_path):
    """Provide a function that writes a config table as JSON and returns its path."""

    def write_config(name, *rows):
        path = tmp_path / f"{name}.json"
        path.write_text(json.dumps(rows))
        return path

    return write_config


def test_pipeline_from_landing_files_to_reports_and_alerts(
    run, settings, warehouse, store, landing, capsys
):
    warehouse_args = ("--warehouse", warehouse.root)
    (landing / "acme_2026-03-02_1.csv").write_text(csv_text({}, {"member_id": "502.0"}))
    run("ingest", *warehouse_args, "--landing", landing)
    run("gold", *warehouse_args, "--to", store.root)
    assert "acme" in capsys.readouterr().out
    assert values(
        run("report", *warehouse_args, read="file_error_rates"), "ingestion_error_rate"
    ) == [50.0]

    (landing / "acme_2026-03-02_2.csv").write_text(csv_text({"dob": "02/30/1984"}))
    with pytest.raises(DeliveryRejectedError):
        run("batch", *warehouse_args, "--landing", landing, "--strict-dob")
    sources_path = settings("sources", {"client_id": "acme", "is_active": True})
    assert values(
        run("monitor", *warehouse_args, "--sources", sources_path, read="failed_runs"),
        "job",
    ) == ["batch"]

    run("replay", *warehouse_args)
    assert values(
        run("changes", *warehouse_args, "--since-version", 2, read="changes"),
        "member_id",
    ) == [502]
    assert values(
        run("gold", *warehouse_args, "--to", store.root, read="members_by_client_id"),
        "total_members",
    ) == [2]
    snapshot_df = run(
        "sql",
        "SELECT member_id FROM members",
        *warehouse_args,
        "--version",
        1,
        read="result",
    )
    assert values(snapshot_df, "member_id") == [501]


def test_onboards_client_with_custom_schema_and_rules(
    run, settings, warehouse, landing
):
    header, row = csv_text({"plan_id": "pln1"}).splitlines()
    (landing / "two_part_2026-03-02.csv").write_text(f"{header},dependents\n{row},3\n")
    schema = {
        "schema_id": 1,
        "field_list": [{"field_name": "dependents", "field_type": "int"}],
    }
    client = {"client_id": "two_part", "is_active": True, "schema_id": 1}
    rule = {
        "rule_id": 1,
        "client_id": "two_part",
        "field_name": "plan_id",
        "rule_kind": "upper",
        "is_enabled": True,
    }
    config_args = (
        "--sources",
        settings("sources", client),
        "--registry",
        settings("registry", schema),
    )

    proposed_df = run(
        "inspect", "--landing", landing, *config_args, read="proposed_columns"
    )
    assert values(proposed_df, "field_name", "inferred_type") == [("dependents", "int")]
    run("evolve", "--warehouse", warehouse.root, *config_args)
    ingest_args = ("--recover-names", "--rules", settings("rules", rule))
    run("ingest", "--warehouse", warehouse.root, "--landing", landing, *ingest_args)
    assert values(warehouse.read(MEMBERS), "client_id", "plan_id", "dependents") == [
        ("two_part", "PLN1", 3)
    ]


def test_onboards_second_client_with_config_only(
    run, settings, warehouse, store, landing, tmp_path
):
    def write_landing_file(path, text):
        (landing / path).parent.mkdir(parents=True, exist_ok=True)
        (landing / path).write_text(text)

    write_landing_file("in/acme/2026/acme_2026-03-02.csv", csv_text({}))
    write_landing_file("in/acme 2/acme_2026-03-02.csv", csv_text({"member_id": "666"}))
    write_landing_file(
        "birch/birch_2026-03-02.csv",
        "dependents,ID,dob,plan_id\n3,502,1990-01-01,pln7\nmany,503,1990-01-01,pln7",
    )
    schema_fields = [
        {"field_name": name, "field_type": "int"}
        for name in ("plan_id", "member_id", "dob", "dependents")
    ]
    settings("sources-acme", {"client_id": "acme", "is_active": True})
    settings("paths-acme", {"client_id": "acme", "source_path": "in/acme"})
    settings("rules-acme")
    command = [
        "run",
        "--warehouse",
        warehouse.root,
        "--landing",
        landing,
        "--to",
        store.root,
    ]
    command += [
        "--registry",
        settings("registry", {"schema_id": 1, "field_list": schema_fields}),
    ]
    command += [
        arg
        for option in ("sources", "paths", "rules")
        for arg in (f"--{option}", tmp_path / f"{option}-*.json")
    ]
    run(*command)
    run(*command)
    assert store.latest_version() == 1 and values(
        store.read(ROUTED_TABLE), "member_id"
    ) == [501]

    routing = {"target_table": "birch_members", "partition_key": "plan_id"}
    settings(
        "sources-birch",
        {"client_id": "birch", "is_active": True, "schema_id": 1, **routing},
    )
    settings("paths-birch", {"client_id": "birch", "source_path": "birch"})
    uppercase_rule = {
        "rule_id": 1,
        "field_name": "plan_id",
        "rule_kind": "upper",
        "is_enabled": True,
    }
    settings("rules-birch", {"client_id": "birch", **uppercase_rule})
    write_landing_file(
        "birch/birch_2026-03-03.csv",
        (landing / "birch/birch_2026-03-02.csv").read_text(),
    )
    run(*command, "--replay")
    routed_rows = values(
        store.read(ROUTED_TABLE), "member_id", "dependents", "target", "partition"
    )
    assert routed_rows == [
        (501, None, "members_main", "2026-03-02"),
        (502, 3, "birch_members", "PLN7"),
    ]
    assert values(
        warehouse.read(QUARANTINE).filter("member_id > 500"),
        "member_id",
        "quarantine_reason",
    ) == [
        (503, ("Value does not fit its registered type",)),
        (666, ("Not in a source path of an active client",)),
    ]


def test_missing_rules_file_is_recorded_as_failed_run(
    run, settings, warehouse, landing, tmp_path
):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run(
            "ingest",
            "--warehouse",
            warehouse.root,
            "--landing",
            landing,
            "--rules",
            tmp_path / "absent.json",
        )
    failed_runs_df = run(
        "monitor",
        "--warehouse",
        warehouse.root,
        "--sources",
        settings("sources"),
        read="failed_runs",
    )
    assert values(failed_runs_df, "job", "error_type") == [
        ("ingest", "AnalysisException")
    ]


def test_release_and_tokenize_commands(
    run, settings, spark, warehouse, store, landing, tmp_path, monkeypatch
):
    monkeypatch.setenv(cli.SALT_ENV_VAR, "pepper")
    (landing / "acme_2026-03-02.csv").write_text(csv_text({}))
    warehouse.import_tables(members=stored_rows(spark, {}))
    policies_path = settings(
        "policies",
        {"role_name": "care", "field_name": "last_name", "treatment": "mask"},
    )
    path_args = (
        "--to",
        store.root,
        "--vault",
        tmp_path / "keys",
        "--dummies-of",
        landing,
    )
    run(
        "release",
        "--warehouse",
        warehouse.root,
        "--policies",
        policies_path,
        *path_args,
    )
    assert values(store.read(VIEWS), "role_name", "member_id", "last_name") == [
        ("care", None, "***ll")
    ]
    assert values(store.read(DUMMY_FEED).filter("last_name != 'Quill'"), "plan_id") == [
        "PLN1"
    ]

    tokenized = TokenizedWarehouse(spark, f"{tmp_path}/tokenized", f"{tmp_path}/tokens")
    run(
        "tokenize",
        "--warehouse",
        tokenized.root,
        "--vault",
        tokenized.vault.root,
        "--landing",
        landing,
    )
    assert values(tokenized.reveal(tokenized.read(MEMBERS)), "last_name") == ["Quill"]


def test_maintenance_and_privacy_commands_on_imported_table(
    run, settings, spark, warehouse, store, tmp_path, monkeypatch
):
    warehouse_args = ("--warehouse", warehouse.root)
    stored_rows(spark, {}, {}, {"member_id": 502}).write.orc(str(tmp_path / "old"))
    requests_path = settings("requests", {"request_id": 1, "member_id": 502})
    run("adopt", *warehouse_args, "--members", tmp_path / "old", "--format", "orc")
    run("deduplicate", *warehouse_args)
    assert values(
        run(
            "erase",
            *warehouse_args,
            "--requests",
            requests_path,
            "--dry-run",
            read="requests",
        ),
        "covered_rows",
    ) == [1]
    run("erase", *warehouse_args, "--requests", requests_path)
    assert values(warehouse.read(MEMBERS), "member_id") == [501]

    run("restore", *warehouse_args, "--to-version", 1)
    run("compact", *warehouse_args)
    run("publish", *warehouse_args, "--to", store.root)
    assert values(store.read(PUBLISHED_TABLE), "member_id") == [501, 501]
    run("purge", *warehouse_args, "--to", tmp_path / "purged")
    assert values(
        Warehouse(spark, str(tmp_path / "purged")).changes(MEMBERS), "member_id"
    ) == [501, 501]
    assert values(
        run("history", *warehouse_args, read="history"), "commit_version"
    ) == [1, 2, 3, 3, 4]

    monkeypatch.delenv(cli.SALT_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match=cli.SALT_ENV_VAR):
        run("pseudonymize", *warehouse_args)
    monkeypatch.setenv(cli.SALT_ENV_VAR, "pepper")
    assert (
        run("pseudonymize", *warehouse_args, read="pseudonymized_members").count() == 2
    )
    assert values(
        run("anonymize", *warehouse_args, read="anonymized_members"), "suppressed"
    ) == [True, True]


def test_erase_fails_on_uninitialized_warehouse(run, settings, warehouse):
    with pytest.raises(SystemExit, match="Nothing has been loaded"):
        run(
            "erase",
            "--warehouse",
            warehouse.root,
            "--requests",
            settings("requests", {"member_id": 501}),
        )


def test_plans_are_listed_and_run_by_name(run, small_dir, capsys):
    with pytest.raises(SystemExit):
        run("plan", "--help")
    assert "top_zip_codes" in capsys.readouterr().out
    assert values(
        run("plan", "top_zip_codes", "--data", small_dir, read="top_zip_codes"), "place"
    ) == [1, 2, 3, 4, 5]
