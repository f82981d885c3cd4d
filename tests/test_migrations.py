"""Tests for schema migrations that add columns or change column types in existing tables."""

import pytest

from rosterdock.functions.cleaning import zip_text
from rosterdock.jobs import migrations
from rosterdock.plans import layout
from rosterdock.plans.inputs_sql import (
    BATCH_SORT_ORDER,
    LATEST_DELIVERIES,
    RECORD,
    UPDATABLE_COLUMNS,
    accepted_rows_sql,
    integer,
    iso_date,
    landed_rows_sql,
    deduplicate_sql,
)
from rosterdock.schema import RECORD_COLUMNS, REGISTRY_SCHEMA, SOURCE_SCHEMA
from rosterdock.sources.csv_text import read_chunks
from rosterdock.sources.warehouse import MEMBERS, added_columns
from tests.helpers import row_multiset, make_df, run_sql, stored_rows, values

SQL_PARSERS_BY_TYPE = {
    "string": str,
    "int": integer,
    "date": iso_date,
    "boolean": "CASE lower({}) WHEN 'true' THEN true WHEN 'false' THEN false END".format,
    "double": "TRY_CAST(regexp_extract({}, '^-?[0-9]+([.][0-9]+)?$') AS DOUBLE)".format,
}


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
@pytest.mark.parametrize(
    "plan", [layout.registry_driven_ingest, layout.auto_evolving_ingest]
)
def test_added_columns_are_populated_by_header_name(request, spark, plan, tables):
    data_dir = request.getfixturevalue(tables)
    members_df = plan(spark, data_dir)
    added_dtypes = dict(members_df.dtypes[len(RECORD_COLUMNS) :])
    assert added_dtypes
    columns_sql = ", ".join(added_dtypes)
    raw_exprs = {
        name: f"fields[list_position(names, '{name}')]" for name in added_dtypes
    }
    cast_exprs = [
        f"{SQL_PARSERS_BY_TYPE[dtype](raw_exprs[name])} AS {name}"
        for name, dtype in added_dtypes.items()
    ]
    rows_sql = f"(SELECT *, {', '.join(cast_exprs)} FROM {accepted_rows_sql(landed_rows_sql(LATEST_DELIVERIES))})"
    if plan is layout.registry_driven_ingest:
        type_checks = [
            f"({name} IS NULL) = ({raw_expr} IS NULL)"
            for name, raw_expr in raw_exprs.items()
        ]
        rows_sql = f"(SELECT * FROM {rows_sql} WHERE {' AND '.join(type_checks)})"
    merged_sql = deduplicate_sql(
        rows_sql,
        order=f"{BATCH_SORT_ORDER}, {columns_sql}",
        refreshed=f"{UPDATABLE_COLUMNS}, {columns_sql}",
    )
    assert row_multiset(members_df) == row_multiset(
        run_sql(data_dir, f"SELECT {RECORD}, {columns_sql} FROM {merged_sql}")
    )


def test_adding_column_does_not_rewrite_data_files(spark, warehouse):
    warehouse.import_tables(members=stored_rows(spark, {}))
    for _ in range(2):
        migrations.add_member_columns(warehouse, {"dependents": "int"})
    before_df = warehouse.read(MEMBERS, 1)
    after_df = warehouse.read(MEMBERS)
    assert (
        warehouse.latest_version() == 2
        and after_df.inputFiles() == before_df.inputFiles()
    )
    assert "dependents" not in before_df.columns and values(
        after_df, "member_id", "dependents"
    ) == [(501, None)]
    for invalid_columns in (
        {"dependents": "date"},
        {"raw": "string"},
        {"a b": "int"},
        {"copay": "money"},
    ):
        with pytest.raises(ValueError, match="Cannot add column"):
            migrations.add_member_columns(warehouse, invalid_columns)


def test_registered_columns_use_common_type_across_active_clients(spark, warehouse):
    client_schemas = {
        "acme": [("copay", "int"), ("paperless", "boolean"), ("dob", "date")],
        "birch": [(" Copay", "double"), ("paperless", "int"), ("file_name", "string")],
        "inactive": [("shoe_size", "int")],
    }
    registry = [
        (schema_id, client, 1, fields)
        for schema_id, (client, fields) in enumerate(client_schemas.items())
    ]
    sources = [
        (client, client != "inactive", schema_id, *[None] * 4)
        for schema_id, client in enumerate(client_schemas)
    ]
    tables = make_df(spark, SOURCE_SCHEMA, sources), make_df(
        spark, REGISTRY_SCHEMA, registry
    )
    assert list(migrations.reconcile_with_registry(warehouse, *tables)) == ["file_name"]
    assert added_columns(warehouse.snapshot()) == {
        "copay": "double",
        "paperless": "string",
    }


def test_infers_column_types_from_values_and_skips_invalid_headers(
    spark, warehouse, landing
):
    (landing / "acme_1.csv").write_text("member_id,copay,since\n1,2,\n")
    (landing / "birch_1.csv").write_text("since,copay,member_id\n2026-03-02,2.5,1\n")
    (landing / "headless_1.csv").write_text("501,ada,quill\n")
    (landing / "junk_1.csv").write_text(
        ",".join(["member_id", *(f"c{i}" for i in range(2000))])
    )
    (rejected_path,) = migrations.add_inferred_columns(
        warehouse, read_chunks(spark, str(landing))
    )
    assert rejected_path.endswith("junk_1.csv")
    assert added_columns(warehouse.snapshot()) == {"copay": "double", "since": "date"}


def test_type_migration_drops_old_column_only_after_backfill(spark, store):
    store.import_tables(members=stored_rows(spark, {}).select("zip5"))
    migrations.migrate_column_type(store, [MEMBERS], "zip5", zip_text, "zip5_text")
    states = [store.read(MEMBERS, version).first().asDict() for version in (2, 3, 4)]
    assert states == [
        {"zip5": 4101, "zip5_text": None},
        {"zip5": 4101, "zip5_text": "04101"},
        {"zip5": "04101"},
    ]
    assert values(store.changes(MEMBERS, last=2), "change_type", "zip5") == [
        ("insert", 4101)
    ]
    with pytest.raises(ValueError, match="replaced in version 3"):
        store.changes(MEMBERS)
    assert store.read(MEMBERS).inputFiles() == store.read(MEMBERS, 3).inputFiles()
    with store.transaction("append") as transaction:
        transaction.append(MEMBERS, make_df(spark, "zip5 string", [("00501",)]))
    assert values(store.read(MEMBERS), "zip5") == ["00501", "04101"]
