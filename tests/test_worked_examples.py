"""Test plans on small synthetic datasets against hand-computed results, including boundary cases."""

from collections import Counter
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterdock import schema
from rosterdock.jobs import screening
from rosterdock.plans import catalog
from tests.helpers import (
    HEADER,
    STORED_ROW,
    VALID_ROW,
    row_multiset,
    make_df,
    raw_rows,
    values,
)

ONE_MICROSECOND = timedelta(microseconds=1)
PRE, POST = schema.PREIMAGE, schema.POSTIMAGE


def at(month, day, hour=0):
    return datetime(2026, month, day, hour, tzinfo=UTC)


LANDING_METADATA = {"landed_at": at(3, 5)}
# Maps each table name to its DDL schema and default row values.
TABLES = {
    "member_feed": (
        f"{schema.RAW_SCHEMA}, file_path string, landed_at timestamp",
        VALID_ROW | LANDING_METADATA,
    ),
    "member_roster": (schema.SERVING_SCHEMA, STORED_ROW),
    "roster_changes": (
        f"commit_version bigint, commit_time timestamp, change_type string, {schema.SERVING_SCHEMA}",
        {**STORED_ROW, "commit_time": at(1, 2)},
    ),
    "ingest_audit": (
        schema.AUDIT_SCHEMA,
        {
            "client_id": "acme",
            "file_name": "a",
            "total_rows": 100,
            "invalid_count": 0,
            "ingestion_time": at(2, 20),
        },
    ),
    "quarantine_log": (
        schema.QUARANTINE_SCHEMA,
        {"quarantine_reason": ["bad"], "ingestion_time": at(2, 20)},
    ),
    "feed_sources": (schema.SOURCE_SCHEMA, {"client_id": "acme", "is_active": True}),
    "schema_versions": (schema.REGISTRY_SCHEMA, {"schema_id": 1}),
    "landing_files": (
        "drop_id bigint, file_name string, landed_at timestamp, csv_text string",
        LANDING_METADATA,
    ),
    "erasure_requests": (schema.ERASURE_REQUEST_SCHEMA, {"request_id": 1}),
}


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a plan on the given rows and returns the selected columns as a row multiset."""

    def run_plan(plan_name, columns="*", *plan_args, **tables):
        for table_name, row_overrides in tables.items():
            ddl, defaults = TABLES[table_name]
            arrow_schema = to_arrow_schema(StructType.fromDDL(ddl))
            arrow_table = pa.Table.from_pylist(
                [defaults | row for row in row_overrides], arrow_schema
            )
            pq.write_table(arrow_table, tmp_path / f"{table_name}.parquet")
        return row_multiset(
            catalog()[plan_name](spark, str(tmp_path), *plan_args).select(
                *columns.split()
            )
        )

    return run_plan


def expected_rows(*rows):
    return Counter(rows)


def sent(file_stem, landed_day=5, **overrides):
    return {
        "file_path": f"{file_stem}.csv",
        "landed_at": at(3, landed_day),
        **overrides,
    }


def change(version, change_type, **overrides):
    return {"commit_version": version, "change_type": change_type, **overrides}


def make_file_drops(**csv_texts):
    return [
        {"drop_id": i, "file_name": name, "csv_text": text}
        for i, (name, text) in enumerate(csv_texts.items())
    ]


def layout(**field_types):
    return [
        {
            "field_list": [
                {"field_name": name, "field_type": dtype}
                for name, dtype in field_types.items()
            ]
        }
    ]


def test_merge_outcomes(run):
    feed = [
        *[
            sent("acme_2026-03-02"),
            sent("acme_2026-03-02", first_name=None),
            sent("acme_2026-03-02", first_name=None),
        ],
        *[
            sent("acme_2026-03-04", 6),
            sent("acme_2026-03-03", 7),
            sent("acme_2026-03-09", 8, dob=None),
        ],
    ]
    assert run("merge_outcomes", member_feed=feed, member_roster=[{}]) == expected_rows(
        ("acme_2026-03-02.csv", 1, 0, 2, 0),
        ("acme_2026-03-04.csv", 0, 1, 0, 0),
        ("acme_2026-03-03.csv", 0, 0, 0, 1),
    )


def test_merge_key_conflicts(run):
    normalized_duplicates = [
        {"member_id": "502"},
        {"member_id": "502", "phone": "100-555-0101", "gender": "M"},
    ]
    feed = [
        {},
        {},
        sent("birch_2026-03-02", email=None),
        sent("acme_2026-03-03", zip5="1"),
        *normalized_duplicates,
    ]
    assert run("merge_key_conflicts", member_feed=feed) == expected_rows(
        (501, "Ada", "Quill", date(2026, 3, 2), 2, 3, 2, 2)
    )


def test_frozen_field_conflicts(run):
    feed = [
        sent("birch_2026-01-01", gender="M"),
        sent("acme_2026-01-02", dob="1984-07-24"),
        {"member_id": "502"},
    ]
    columns = "field_name stored_value sent_value"
    actual = run(
        "frozen_field_conflicts",
        columns,
        member_feed=feed,
        member_roster=[{}, {"gender": None}],
    )
    assert actual == expected_rows(
        ("dob", "1984-07-23", "1984-07-24"), ("gender", None, "FEMALE")
    )


def test_net_changes(run):
    changes = [
        *[change(100, "insert", member_id=1), change(101, "delete", member_id=1)],
        *[change(150, "insert", member_id=2), change(160, "delete", member_id=2)],
        *[
            change(250, PRE),
            change(250, POST, plan_id="PLN2"),
            change(250, "insert", member_id=3),
        ],
        change(251, "insert", member_id=4),
    ]
    assert run(
        "net_changes",
        "change_type member_id plan_id",
        member_roster=[{}, {}],
        roster_changes=changes,
    ) == expected_rows(
        ("delete", 1, "PLN1"),
        (PRE, 501, "PLN1"),
        (POST, 501, "PLN2"),
        ("insert", 3, "PLN1"),
    )


def test_member_history(run):
    changes = [
        *[
            change(1, "delete"),
            change(2, PRE),
            change(2, POST),
            change(4, "delete"),
            change(7, "insert"),
        ],
        *[change(5, "insert", member_id=2), change(5, "delete", member_id=2)],
    ]
    columns = "member_id valid_from_version valid_to_version"
    actual = run(
        "member_history", columns, member_roster=[{}, {}], roster_changes=changes
    )
    assert actual == expected_rows((501, 0, 4), (501, 7, None))


def test_commit_history(run):
    changes = [
        change(1, "insert"),
        change(1, "insert", commit_time=at(1, 1)),
        change(1, "other", client_id="birch"),
    ]
    changes += [change(5, PRE), change(5, POST), change(5, "delete")]
    actual = run("commit_history", member_roster=[{}], roster_changes=changes)
    assert actual == expected_rows(
        (1, at(1, 1), 2, 0, 0, 2, 3), (5, at(1, 2), 0, 1, 1, 1, 2)
    )


def test_members_as_of_dates(run):
    changes = [
        change(3, "insert", first_name="Adah", commit_time=at(1, 15)),
        change(4, "delete", commit_time=at(2, 1) + ONE_MICROSECOND),
        change(9, "delete", first_name="Adah", commit_time=at(2, 20)),
    ]
    assert run(
        "members_as_of_dates", member_roster=[{}], roster_changes=changes
    ) == expected_rows(
        (date(2026, 1, 1), "acme", 0, 1, 1),
        (date(2026, 1, 15), "acme", 3, 1, 2),
        (date(2026, 2, 1), "acme", 3, 1, 2),
        (date(2026, 2, 15), "acme", 4, 1, 1),
    )


def test_plan_switches(run):
    images = [(PRE, "PLN1"), (POST, "PLN2")]
    changes = [
        change(version, change_type, plan_id=plan, last_name=None)
        for version in (1, 1, 2)
        for change_type, plan in images
    ]
    changes += [
        change(3, PRE),
        change(3, POST),
        change(4, PRE),
        change(4, "insert", plan_id="PLN3"),
    ]
    assert run("plan_switches", roster_changes=changes) == expected_rows(
        ("PLN1", "PLN2", 2, 1)
    )


def test_change_feed_faults(run):
    changes = [
        change(1, PRE),
        change(1, POST),
        change(2, "other"),
        change(3, PRE),
        change(4, "delete"),
    ]
    assert run(
        "change_feed_faults", member_roster=[{}], roster_changes=changes
    ) == expected_rows(
        (1, 2, 0, 0, 0, True),
        (2, 1, 1, 0, 0, False),
        (3, 1, 0, 1, 0, False),
        (4, 1, 0, 0, 1, False),
    )


def test_gold_plan_enrollment_daily(run):
    changes = [
        change(1, PRE, commit_time=at(1, 2) - ONE_MICROSECOND),
        change(1, POST, plan_id="PLN2"),
        change(2, "other"),
    ]
    jan_1, jan_2, jan_3 = (date(2026, 1, day) for day in (1, 2, 3))
    actual = run(
        "gold_plan_enrollment_daily",
        "*",
        (jan_1, jan_3),
        member_roster=[{}, {}],
        roster_changes=changes,
    )
    assert actual == expected_rows(
        *[("PLN1", jan_1, -1, 1), ("PLN1", jan_2, 0, 1), ("PLN1", jan_3, 0, 1)],
        *[("PLN2", jan_1, 0, 0), ("PLN2", jan_2, 1, 1), ("PLN2", jan_3, 0, 1)],
    )


def test_quality_alerts(run):
    audit = [
        {"file_name": "at the limit", "invalid_count": 5},
        *[{"file_name": "twice", "invalid_count": 6}] * 2,
        *[
            {"file_name": "mended", "invalid_count": 50, "ingestion_time": at(2, 1)},
            {"file_name": "mended"},
        ],
        {"file_name": "empty", "total_rows": 0, "invalid_count": 1},
        {"client_id": "strict", "total_rows": 8, "invalid_count": 1},
    ]
    sources = [{"client_id": "strict", "max_error_pct": 0, "is_active": False}]
    actual = run("quality_alerts", ingest_audit=audit, feed_sources=sources)
    assert actual == expected_rows(
        ("acme", "twice", 100, 6, 5, 6.0), ("strict", "a", 8, 1, 0, 12.5)
    )


def test_freshness_alerts(run):
    last_ingested = {
        "on time": at(2, 28),
        "late": at(2, 28, 22) - ONE_MICROSECOND,
        "ahead": at(3, 1) + ONE_MICROSECOND,
        "unlisted": at(1, 1),
    }
    audit = [
        {"client_id": client, "ingestion_time": timestamp}
        for client, timestamp in last_ingested.items()
    ]
    sources = [
        {"client_id": "on time"},
        {"client_id": "late", "max_delay_hours": 2},
        {"client_id": "ahead"},
    ]
    actual = run(
        "freshness_alerts",
        ingest_audit=audit,
        feed_sources=[*sources, {"is_active": False}],
    )
    assert actual == expected_rows(
        ("late", last_ingested["late"], 2), ("ahead", None, 24)
    )


def test_delivery_gaps(run):
    suffixes = ["01_1.csv", "01_2.csv", "02_2.csv", "02_1.CSV", "02.csv", "02.csv"]
    audit = [{"file_name": f"acme_2026-01-{suffix}"} for suffix in suffixes]
    sources = [{}, {"client_id": "idle", "is_active": False}]
    date_range = (date(2026, 1, 1), date(2026, 1, 3))
    assert run(
        "delivery_gaps", "*", date_range, ingest_audit=audit, feed_sources=sources
    ) == expected_rows(
        ("acme", date(2026, 1, 2), False, True, 2),
        ("acme", date(2026, 1, 3), False, False, 0),
    )


def test_audit_reconciliation(run):
    audit = [
        {"file_name": name, "invalid_count": 1, "ingestion_time": at(2, 15)}
        for name in "aabcdd"
    ]
    audit += [
        {"file_name": "e", "checksum": "0f"},
        {"file_name": "f", "ingestion_time": at(2, 15) - ONE_MICROSECOND},
    ]
    quarantined = [{"file_path": f"/drop/{name}"} for name in "aaccde"]
    assert run(
        "audit_reconciliation", ingest_audit=audit, quarantine_log=quarantined
    ) == expected_rows(
        ("a", 2, 2, 2, "balanced"),
        ("b", 1, 1, 0, "no_quarantine"),
        ("c", 1, 1, 2, "surplus"),
        ("d", 2, 2, 1, "shortfall"),
        ("e", 0, 0, 1, "no_audit"),
    )


def test_error_sample(run):
    quarantined = [
        {"file_path": "a", "member_id": member_id}
        for member_id in (9, 3, 3, None, 7, 8)
    ]
    quarantined += [{"file_path": "a", "member_id": 99, "ingestion_time": at(2, 1)}]
    quarantined += [{"file_path": "b", "quarantine_reason": ["z", None, "y"]}]
    assert run(
        "error_sample",
        "file_path sample_no member_id reasons file_errors",
        quarantine_log=quarantined,
    ) == expected_rows(
        *[
            ("a", sample_no, member_id, "bad", 7)
            for sample_no, member_id in enumerate((99, None, 3, 3, 7), 1)
        ],
        ("b", 1, None, "z; y", 1),
    )


def test_schema_drift(run):
    files = make_file_drops(
        acme_1="﻿ B ,a,,c,c,e\n", acme_2="a,b,c,d", birch_1=HEADER, birch_2=""
    )
    registry = layout(a="int", b="int", c="int", d="int")
    assert run(
        "schema_drift",
        landing_files=files,
        feed_sources=[{"schema_id": 1}],
        schema_versions=registry,
    ) == expected_rows(
        ("acme_1", "a", "moved", 2, 1),
        ("acme_1", "b", "moved", 1, 2),
        ("acme_1", "c", "repeated", 4, 3),
        ("acme_1", "d", "missing", None, 4),
        ("acme_1", "e", "added", 6, None),
    )


def test_registered_type_violations(run):
    files = make_file_drops(
        acme_1="n,day,dob,x\n-7,2026-02-30,?,?\ntwo,2026-02-28\n1234567890,\n",
        acme_2="n",
        birch_1="n\n?",
    )
    tables = {
        "feed_sources": [{"schema_id": 1}],
        "schema_versions": layout(n="int", day="date", dob="date"),
    }
    assert run(
        "registered_type_violations", landing_files=files, **tables
    ) == expected_rows(
        ("acme_1", "n", "int", 3, 2, "1234567890"),
        ("acme_1", "day", "date", 2, 1, "2026-02-30"),
        ("acme_2", "n", "int", 0, 0, None),
    )


def test_route_to_targets(run):
    roster = [
        {},
        {},
        {"member_id": 502, "plan_id": "PLN1 "},
        {"client_id": "birch"},
        {"client_id": "unlisted"},
    ]
    sources = [
        {"target_table": "own", "partition_key": "plan_id"},
        {"client_id": "birch", "partition_key": "PLAN_ID"},
    ]
    assert run(
        "route_to_targets", member_roster=roster, feed_sources=sources
    ) == expected_rows(
        ("own", "plan_id", "PLN1", 2, 1),
        ("own", "plan_id", "PLN1 ", 1, 1),
        ("members_main", "creation_date", "2026-03-02", 2, 1),
    )


def test_resent_files(run):
    files = {
        ("z", 1): "12",
        ("reordered", 2): "21",
        ("longer", 3): "122",
        ("part", 4): "1",
    }
    feed = [
        sent(name, day, member_id=member_id)
        for (name, day), ids in files.items()
        for member_id in ids
    ]
    assert run("resent_files", member_feed=feed) == expected_rows(
        ("reordered.csv", "z.csv", 2)
    )


def test_stream_delivery_pairs(run):
    feed = [
        sent("acme_2026-03-02_2", 3),
        sent("acme_2026-03-02_2", 12),
        sent("acme_2026-03-02_1", 25, dob=None),
    ]
    feed += [
        sent("acme_2026-03-03_1", 4),
        sent("acme_2026-03-03_3"),
        sent("acme_2026-03-03_2 copy"),
    ]
    assert run("stream_delivery_pairs", member_feed=feed) == expected_rows(
        ("acme", date(2026, 3, 2), at(3, 25), at(3, 3), at(3, 25), 3),
        ("acme", date(2026, 3, 3), at(3, 4), None, None, 1),
    )


def test_erasure_suppression_writes_only_unsuppressed_rows(run, spark, tmp_path):
    feed = [
        sent("acme_2026-03-02", 4),
        sent("acme_2026-03-02", 5),
        sent("acme_2026-03-02", 5, member_id="502"),
    ]
    requests = [{"member_id": 501, "requested_at": at(3, 5)}]
    output_path = str(tmp_path / "passed")
    actual = run(
        "erasure_suppression",
        "*",
        output_path,
        member_feed=feed,
        erasure_requests=requests,
    )
    assert actual == expected_rows(("acme_2026-03-02.csv", 2, 1, 1))
    assert values(spark.read.parquet(output_path), "member_id", "landed_at") == [
        (501, at(3, 4)),
        (502, at(3, 5)),
    ]


def test_writes_roster_with_surrogate_keys(run, spark, tmp_path):
    output_path = str(tmp_path / "keyed")
    changes = [change(1, "delete", member_id=502)]
    mapping = run(
        "surrogate_keys",
        "member_id surrogate_key",
        output_path,
        member_roster=[{}, {}],
        roster_changes=changes,
    )
    keys_by_member = dict(mapping.keys())
    output_df = spark.read.parquet(output_path)
    assert (
        "member_id" not in output_df.columns
        and values(output_df, "surrogate_key") == [keys_by_member[501]] * 2
    )


def test_split_by_client_rules_writes_passed_and_failed_tables(spark, store):
    rules_df = make_df(
        spark, schema.RULE_SCHEMA, [(4, "acme", "email", "required", None, True)]
    )
    row_without_rules = {"member_id": "503", "email": None, "file_path": "birch_1.csv"}
    raw_df = raw_rows(spark, {}, {"member_id": "502", "email": " "}, row_without_rules)
    screening.split_by_client_rules(store, raw_df, rules_df)
    assert values(store.read(screening.PASSED_TABLE), "member_id") == ["501", "503"]
    assert values(store.read(screening.FAILED_TABLE), "member_id", "failed_rules") == [
        ("502", (4,))
    ]
