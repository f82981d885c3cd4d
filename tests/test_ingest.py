"""Tests for streaming and batch ingestion of synthetic landing files: restarts, crashes, late and rewritten files."""

import gzip
import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path
from threading import Event

import pytest

from rosterdock.jobs import gates
from rosterdock.jobs.batch import BATCH_LOAD, run_batch
from rosterdock.jobs.load import LoadSettings, run_load
from rosterdock.jobs.migrations import add_member_columns
from rosterdock.jobs.repairs import replay_quarantine
from rosterdock.schema import ERASURE_REQUEST_SCHEMA, RULE_SCHEMA
from rosterdock.sources import tables
from rosterdock.sources.warehouse import AUDIT, MEMBERS, QUARANTINE, RELEASED
from rosterdock.streaming.drills import CrashingWarehouse, InjectedFailure, crashing
from rosterdock.streaming.ingest import ingest_folder
from tests.helpers import (
    HEADER,
    with_read_counter,
    csv_text,
    make_df,
    raw_rows,
    read_stored_text,
    values,
)

INVALID_FIELDS = {"member_id": "abc"}


@pytest.fixture(params=["cached", "written down"])
def any_batch_size(request, monkeypatch):
    if request.param == "written down":
        monkeypatch.setattr(tables, "MAX_CACHED_INPUT_BYTES", -1)


def test_load_reads_batch_once_and_cleans_up_temp_files(
    spark, warehouse, any_batch_size, tmp_path
):
    read_counter = spark.sparkContext.accumulator(0)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    raw_df = tables.write_table(
        raw_rows(spark, {}, {}, INVALID_FIELDS), f"{tmp_path}/raw"
    )
    paths_before = set(checkpoint_dir.iterdir())
    run_load(warehouse, with_read_counter(raw_df, read_counter))
    assert read_counter.value == 3 and set(checkpoint_dir.iterdir()) == paths_before
    assert [
        warehouse.read(table).count() for table in (MEMBERS, QUARANTINE, AUDIT)
    ] == [1, 1, 1]


def test_stream_ingests_each_path_once_and_late_files_do_not_overwrite(
    warehouse, landing, checkpoint
):
    (landing / "acme_2026-03-02.csv").write_text(csv_text({}, {}, INVALID_FIELDS))
    (landing / "header_2026-03-02.csv").write_text(csv_text())
    (landing / "empty_2026-03-02.csv").touch()
    ingest_folder(warehouse, str(landing), checkpoint, run_id="first")

    (landing / "acme_2026-03-02.csv").write_text(csv_text({"member_id": "777"}))
    late_file = landing / "acme_2020-01-01 [copy].csv"
    late_file.write_text(csv_text({"plan_id": "PLN0"}, {"member_id": "502"}))
    os.utime(late_file, (0, 0))
    ingest_folder(warehouse, str(landing), checkpoint, run_id="second")
    ingest_folder(warehouse, str(landing), checkpoint, run_id="third")

    assert warehouse.latest_version() == 2
    assert values(warehouse.read(MEMBERS), "member_id", "plan_id") == [
        (501, "PLN1"),
        (502, "PLN1"),
    ]
    assert values(warehouse.read(QUARANTINE), "raw.member_id", "run_id") == [
        ("abc", "first")
    ]
    assert values(warehouse.read(AUDIT), "run_id", "total_rows", "valid_count") == [
        ("first", 3, 1),
        ("second", 2, 2),
    ]


def test_batch_is_applied_exactly_once_on_crash_before_or_after_commit(
    spark, warehouse, landing, checkpoint
):
    (landing / "acme_2026-03-02.csv").write_text(csv_text({}, INVALID_FIELDS))
    with pytest.raises(InjectedFailure):
        ingest_folder(
            CrashingWarehouse(spark, warehouse.root), str(landing), checkpoint
        )
    assert (
        "abc" in read_stored_text(warehouse.root)
        and warehouse.read(QUARANTINE).isEmpty()
    )

    ingest_folder(warehouse, str(landing), checkpoint)
    # Clearing the checkpoint's commit log makes Spark replay the micro-batch.
    for commit_file in Path(checkpoint, "commits").iterdir():
        commit_file.unlink()
    ingest_folder(warehouse, str(landing), checkpoint)
    assert warehouse.latest_version() == 1
    assert [
        warehouse.read(table).count() for table in (MEMBERS, QUARANTINE, AUDIT)
    ] == [1, 1, 1]


def write_backlog_files(landing):
    """Write files that the stream reads in reverse delivery order. As one batch, they yield gender M and plan PLN3."""
    for mtime, (suffix, gender, plan_id) in enumerate(
        [("03_2", "F", "PLN1"), ("03_1", "X", "PLN3"), ("01", "M", "PLN0")]
    ):
        path = landing / f"acme_2026-03-{suffix}.csv"
        path.write_text(csv_text({"gender": gender, "plan_id": plan_id}))
        os.utime(path, (mtime, mtime))


@pytest.mark.parametrize("files", [1, 2, None])
def test_backlog_merge_is_independent_of_batch_size(
    warehouse, landing, checkpoint, files
):
    write_backlog_files(landing)
    ingest_folder(warehouse, str(landing), checkpoint, files_per_batch=files)
    assert values(warehouse.read(MEMBERS), "gender", "plan_id") == [("MALE", "PLN3")]
    assert warehouse.snapshot(1).has_rows(MEMBERS) and warehouse.read(
        AUDIT, 1
    ).count() == (files or 3)


def test_batch_job_supports_files_per_batch(warehouse, landing):
    write_backlog_files(landing)
    assert run_batch(warehouse, str(landing), files_per_batch=1) == 3
    assert values(warehouse.read(MEMBERS), "gender", "plan_id") == [("MALE", "PLN3")]


def test_backlog_resumes_after_crash_and_closes_when_run_completes(
    warehouse, landing, checkpoint
):
    def reject_second_batch(_):
        if warehouse.latest_version():
            raise gates.DeliveryRejectedError

    write_backlog_files(landing)
    with pytest.raises(gates.DeliveryRejectedError):
        ingest_folder(
            warehouse,
            str(landing),
            checkpoint,
            LoadSettings(gates=[reject_second_batch]),
            files_per_batch=1,
        )
    add_member_columns(warehouse, {"dependents": "int"})
    ingest_folder(warehouse, str(landing), checkpoint)
    (landing / "acme_2026-02-01.csv").write_text(csv_text({"gender": "late"}))
    ingest_folder(warehouse, str(landing), checkpoint)
    assert values(warehouse.read(MEMBERS), "gender", "plan_id") == [("MALE", "PLN3")]


def test_running_stream_ingests_backlog_in_batches_then_new_files(
    warehouse, landing, checkpoint, tmp_path
):
    def wait_for_version(version):
        deadline = time.monotonic() + 300
        while (
            warehouse.latest_version() < version
            and not future.done()
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)

    write_backlog_files(landing)
    (tmp_path / "draft").write_text(csv_text({"plan_id": "PLN4"}))
    stop_event = Event()
    with ThreadPoolExecutor(1) as pool:
        options = {
            "files_per_batch": 2,
            "every": "200 milliseconds",
            "stop": stop_event,
        }
        future = pool.submit(
            ingest_folder, warehouse, str(landing), checkpoint, **options
        )
        wait_for_version(2)
        (tmp_path / "draft").rename(landing / "acme_2026-03-04T10:00.csv")
        wait_for_version(3)
        stop_event.set()
    future.result()
    snapshots = [
        values(warehouse.read(MEMBERS, version), "gender", "plan_id")
        for version in (2, None)
    ]
    assert snapshots == [[("MALE", "PLN3")], [("MALE", "PLN4")]]


def test_crash_drill_raises_if_no_crash_occurs(spark, warehouse):
    with pytest.raises(RuntimeError, match="without crashing"), crashing(warehouse):
        run_load(warehouse, raw_rows(spark, {}))


@pytest.mark.parametrize("job", ["stream", "batch"])
def test_jobs_tolerate_malformed_lines_and_unusual_file_names(
    warehouse, landing, checkpoint, job
):
    # Synthetic edge cases for file names and contents.
    text = csv_text({})
    files = {
        "wide_2026-03-02.csv": f"{text.strip()}{',' * 25_000}\n\x1a".encode(),
        "acme_2026-03-02T10:00.csv": text.encode(),
        "_2026-03-02.csv": text.encode(),
        "false_2026-03-02.csv.gz": text.encode(),
        "true_2026-03-02T10:00.csv.gz": gzip.compress(text.encode()),
        "dev/.deep~+_2026-03-02.CSV": text.encode(),
    }
    (landing / "dev").mkdir()
    for name, content in {**files, "_SUCCESS": b"done\nat noon"}.items():
        (landing / name).write_bytes(content)
    for _ in range(2):
        (
            ingest_folder(warehouse, str(landing), checkpoint)
            if job == "stream"
            else run_batch(warehouse, str(landing))
        )
    expected = sorted(
        (Path(name).name, 1 + name.startswith("wide"), 1) for name in files
    )
    assert (
        values(warehouse.read(AUDIT), "file_name", "total_rows", "valid_count")
        == expected
    )


def test_added_columns_are_type_checked_and_preserved_on_replay(
    warehouse, landing, checkpoint, any_batch_size
):
    add_member_columns(warehouse, {"dependents": "int"})
    _, valid_line, repairable_line = csv_text({}, {"member_id": "502.0"}).splitlines()
    (landing / "acme_2026-03-01.csv").write_text(
        f"{HEADER},dependents\n{valid_line},2\n{repairable_line},3"
    )
    (landing / "acme_2026-03-02.csv").write_text(
        f"{HEADER},dependents\n{valid_line},two"
    )
    ingest_folder(warehouse, str(landing), checkpoint, LoadSettings(enforce_types=True))
    replay_quarantine(warehouse)
    assert values(warehouse.read(MEMBERS), "member_id", "dependents") == [
        (501, 2),
        (502, 3),
    ]
    quarantined_rows = values(
        warehouse.read(QUARANTINE), "raw_added.value", "quarantine_reason"
    )
    assert quarantined_rows == [(("two",), ("Value does not fit its registered type",))]


def test_batch_job_reloads_only_files_with_changed_content(warehouse, landing):
    assert run_batch(warehouse, str(landing)) is None
    (landing / "acme_2026-03-02.csv").write_text(csv_text({"dob": "02/30/1984"}))
    (landing / "birch_2026-03-02.csv").write_text(csv_text(INVALID_FIELDS))
    assert run_batch(warehouse, str(landing), run_id="first") == 1
    (landing / "acme_2026-03-02.csv").write_text(csv_text({"member_id": "502"}))
    assert run_batch(warehouse, str(landing), run_id="second") == 2
    assert run_batch(warehouse, str(landing)) is None

    assert values(warehouse.read(MEMBERS), "member_id", "dob") == [
        (501, None),
        (502, date(1984, 7, 23)),
    ]
    audit_rows = values(
        warehouse.read(AUDIT).filter("checksum IS NOT NULL"),
        "run_id",
        "client_id",
        "valid_count",
    )
    assert audit_rows == [
        ("first", "acme", 1),
        ("first", "birch", 0),
        ("second", "acme", 1),
    ]
    assert warehouse.read(QUARANTINE).isEmpty()


def test_historical_rows_use_configured_date_column(warehouse, landing):
    header, old_line, current_line = csv_text(
        {"plan_id": "PLN0", "gender": "M"}, {}
    ).splitlines()
    (landing / "acme_2026-03-02.csv").write_text(
        f"{header},Record_Date\n{current_line},\n{old_line},2019-05-01\n"
    )
    run_batch(warehouse, str(landing), replace(BATCH_LOAD, date_column="record_date"))
    assert values(warehouse.read(MEMBERS), "gender", "plan_id", "creation_date") == [
        ("MALE", "PLN1", date(2026, 3, 2))
    ]


def test_quality_gate_rejects_entire_delivery_until_corrected(
    warehouse, landing, checkpoint
):
    strict_settings = LoadSettings(gates=[gates.require_parsable_dobs])
    path = landing / "acme_2026-03-02.csv"
    path.write_text(csv_text({}, {"member_id": "502", "dob": "02/30/1984"}))
    with pytest.raises(gates.DeliveryRejectedError, match="acme_2026-03-02.csv"):
        ingest_folder(warehouse, str(landing), checkpoint, strict_settings)
    assert warehouse.latest_version() == 0
    path.write_text(csv_text({}, {"member_id": "502", "dob": "02/20/1984"}))
    ingest_folder(warehouse, str(landing), checkpoint, strict_settings)
    assert values(warehouse.read(MEMBERS), "member_id") == [501, 502]


def test_erased_members_are_counted_in_audit_but_not_stored(
    spark, warehouse, any_batch_size
):
    requests_df = make_df(
        spark,
        ERASURE_REQUEST_SCHEMA,
        [(1, 502, None, datetime(2026, 1, 1, tzinfo=UTC))],
    )
    rules = [
        (1, "acme", "plan_id", "upper", None, True),
        (2, "acme", "email", "required", None, True),
    ]
    erased_row = {"member_id": "502", "last_name": "Gone"}
    raw_df = raw_rows(
        spark,
        {"plan_id": "pln2"},
        {"email": " ", "plan_id": "pln3"},
        erased_row,
        {**erased_row, "dob": None},
    )
    run_load(
        warehouse,
        raw_df,
        LoadSettings(
            client_rules=make_df(spark, RULE_SCHEMA, rules),
            erasure_requests=requests_df,
        ),
    )
    assert values(warehouse.read(MEMBERS), "member_id", "plan_id") == [(501, "PLN2")]
    quarantined_rows = values(
        warehouse.read(QUARANTINE), "raw.plan_id", "quarantine_reason"
    )
    assert quarantined_rows == [("pln3", ("Failed client rules",))]
    assert values(warehouse.read(AUDIT), "total_rows") == [4]
    assert "Gone" not in read_stored_text(warehouse.root)


def test_quarantine_replay_releases_repairable_rows_once(spark, warehouse):
    run_load(
        warehouse,
        raw_rows(
            spark,
            {"member_id": "502.0", "dob": " 1984-07-23 ", "plan_id": " pln2"},
            INVALID_FIELDS,
        ),
    )
    replay_quarantine(warehouse)
    replay_quarantine(warehouse)
    assert values(warehouse.read(MEMBERS), "member_id", "plan_id") == [(502, "PLN2")]
    assert values(warehouse.read(RELEASED), "member_id") == [502]
    assert values(warehouse.read(QUARANTINE), "raw.member_id") == ["abc"]
