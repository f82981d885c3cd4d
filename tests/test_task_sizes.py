"""Tests that the input size per load task stays bounded as data grows. All member data is synthetic."""

import re

import pytest

from rosterdock import session
from rosterdock.jobs import load
from rosterdock.jobs.repairs import replay_quarantine
from rosterdock.operators import merge
from rosterdock.sources import store, tables
from rosterdock.sources.warehouse import AUDIT, MEMBERS, QUARANTINE, RELEASED
from rosterdock.streaming.ingest import ingest_rows
from tests.helpers import configured, raw_rows, stored_rows, values
from tests.test_merge import (
    reference_merge,
    random_rows,
    record_multiset,
    read_serving_records,
)

INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
PARTITION_BYTES = 200


@pytest.fixture
def plans(spark, monkeypatch):
    """Treat small inputs as large and return a list that captures the physical plan of each subsequent write."""
    monkeypatch.setattr(tables, "MAX_CACHED_INPUT_BYTES", -1)
    monkeypatch.setattr(session, "FILE_BYTES_PER_PARTITION", PARTITION_BYTES)
    captured_plans = []
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def capture_write(df):
        captured_plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(capture_write))
    return captured_plans


def min_shuffle_partitions(plans, key):
    """Return the lowest partition count among hash shuffles whose first partitioning column is ``key``."""
    return min(
        map(
            int,
            re.findall(
                rf"Exchange hashpartitioning\({key}#.*?, (\d+)\), ", "\n".join(plans)
            ),
        )
    )


def expected_partition_count(df):
    return session.input_bytes(df) // PARTITION_BYTES


def write_feed_file(spark, path, n_members):
    raw_df = raw_rows(
        spark, *[{"member_id": str(member_id)} for member_id in range(1, n_members + 1)]
    )
    return tables.write_table(raw_df, str(path), session.PARQUET_CODEC)


def test_merge_and_audit_partitions_scale_with_batch_size(
    spark, warehouse, plans, tmp_path
):
    feed_df = write_feed_file(spark, tmp_path / "feed", 500)
    load.run_load(warehouse, feed_df)
    assert (
        min_shuffle_partitions(plans, "_key_number")
        >= expected_partition_count(feed_df)
        > 8
    )
    assert min_shuffle_partitions(plans, "file_path") >= expected_partition_count(
        feed_df
    )
    assert values(warehouse.read(MEMBERS), "member_id") == list(range(1, 501))
    assert values(warehouse.read(AUDIT), "valid_count") == [500]
    assert spark.conf.get(INITIAL_PARTITIONS, None) is None


def test_unknown_input_size_uses_session_shuffle_partitions(spark):
    with session.sized_shuffles(
        spark.createDataFrame(spark.sparkContext.parallelize([(1,)]), "id int")
    ):
        assert spark.conf.get(INITIAL_PARTITIONS) == spark.conf.get(
            "spark.sql.shuffle.partitions"
        )


def test_configured_initial_partition_count_is_preserved(spark):
    with configured(spark, {INITIAL_PARTITIONS: "3"}), session.sized_shuffles(
        spark.range(1)
    ):
        assert spark.conf.get(INITIAL_PARTITIONS) == "3"


@pytest.mark.parametrize(
    ("run", "batch"), [(load.run_load, raw_rows), (load.run_merge, stored_rows)]
)
def test_join_partitions_scale_with_target_size(spark, warehouse, plans, run, batch):
    warehouse.import_tables(
        members=stored_rows(spark, *[{"member_id": i**3} for i in range(5000)])
    )
    expected_partitions = expected_partition_count(warehouse.read(MEMBERS))
    run(warehouse, batch(spark, {}))
    assert min_shuffle_partitions(plans, "_key_number") >= expected_partitions > 8
    assert values(warehouse.read(MEMBERS), "member_id") == sorted(
        [501, *(i**3 for i in range(5000))]
    )


def test_large_quarantine_replay_skips_cache_and_scales_partitions(
    spark, warehouse, plans
):
    raw_ids = ["1", "2.0", "2.0", "3.0", "x"]
    load.run_load(
        warehouse,
        raw_rows(spark, *[{"member_id": raw_id, "email": None} for raw_id in raw_ids]),
    )
    expected_partitions = expected_partition_count(warehouse.read(QUARANTINE))
    plans.clear()
    replay_quarantine(warehouse)
    assert "InMemoryTableScan" not in "".join(plans)
    assert min_shuffle_partitions(plans, "_key_number") >= expected_partitions > 8
    assert values(warehouse.read(RELEASED), "member_id") == [2, 2, 3]
    assert values(warehouse.read(MEMBERS), "member_id") == [1, 2, 3]
    assert values(warehouse.read(QUARANTINE), "raw.member_id") == ["x"]


def test_redelivered_stream_scales_join_partitions(spark, warehouse, plans, tmp_path):
    feed_df = write_feed_file(spark, tmp_path / "feed.parquet", 500)
    for checkpoint in ("lost", "new"):
        ingest_rows(
            warehouse,
            tables.stream_table(spark, str(tmp_path), "feed"),
            str(tmp_path / checkpoint),
        )
    assert "FullOuter" in "".join(plans)
    assert (
        min_shuffle_partitions(plans, "_key_number")
        >= expected_partition_count(feed_df)
        > 8
    )
    assert values(warehouse.read(MEMBERS), "member_id") == list(range(1, 501))
    assert values(warehouse.read(AUDIT), "total_rows") == [500, 500]
    assert spark.conf.get(INITIAL_PARTITIONS, None) is None


@pytest.mark.parametrize("table_is", ["lopsided", "far larger"])
def test_lookup_merge_does_not_cache_large_batch(
    spark, warehouse, plans, monkeypatch, table_is
):
    if table_is == "lopsided":
        monkeypatch.setattr(merge, "MAX_KEY_ROWS", 20)
    else:
        monkeypatch.setattr(store, "LARGE_TABLE_BYTES", 0)
        monkeypatch.setattr(store, "LARGE_BATCH_SHARE", float("inf"))
    target_rows = random_rows(0, 60) + 21 * random_rows(3, 1)
    batch_rows = random_rows(1, 40)
    warehouse.import_tables(members=stored_rows(spark, *target_rows))
    load.run_merge(warehouse, stored_rows(spark, *batch_rows))
    assert not re.search("FullOuter|InMemoryTableScan", "".join(plans))
    assert read_serving_records(warehouse) == record_multiset(
        reference_merge(target_rows, batch_rows)
    )
