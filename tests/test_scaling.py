"""Tests for physical plans on large and skewed inputs: scan pruning, shuffles, broadcasts and skew handling."""

import re

import pytest
from pyspark.sql.functions import date_add, expr, lit, spark_partition_id

from rosterdock.operators import client_rules, joins, merge
from rosterdock.operators.deliveries import get_latest_deliveries
from rosterdock.operators.validation import get_valid_members
from rosterdock.plans import history, reports, validation
from rosterdock.schema import RULE_SCHEMA
from rosterdock.session import new_scratch_path
from rosterdock.sources.tables import read_table
from tests.helpers import (
    STORED_ROW,
    VALID_ROW,
    row_multiset,
    configured,
    executed_plan,
    make_df,
)

ROW_COUNT = 30_000
# Simulate large tables: disable automatic broadcast joins and treat partitions of a few kilobytes as large.
LARGE_SCALE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def large(spark):
    with configured(spark, LARGE_SCALE_CONFIG):
        yield


def lopsided(spark, template, skewed_column, value_expr):
    """Build a skewed DataFrame from ``template``, with a unique email per row.

    ``value_expr`` populates ``skewed_column``. It is a SQL expression over ``key``, which is 0 for a third of the rows.
    """
    df = spark.range(0, ROW_COUNT, 1, 8).withColumn(
        "key", expr("if(id % 3 = 0, 0, id)")
    )
    overrides = {
        "email": expr("sha2(string(id), 256)"),
        skewed_column: expr(value_expr),
    }
    return df.select(
        *[
            overrides.get(name, lit(default)).alias(name)
            for name, default in template.items()
        ]
    )


def largest_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    sizes = row_multiset(
        df.withColumn("task", spark_partition_id()).toArrow().select(["task"])
    )
    return max(sizes.values()) / sizes.total()


def test_reports_prune_unused_columns(spark, small_dir):
    plan = executed_plan(reports.top_zip_codes(spark, small_dir))
    assert (
        "PushedFilters: [IsNotNull(zip5)], ReadSchema: struct<member_id:bigint,zip5:int>"
        in plan
    )
    assert "TakeOrderedAndProject" in plan


def test_time_travel_pushes_down_version_filter(spark, small_dir):
    assert "LessThanOrEqual(commit_version,7)" in executed_plan(
        history.roster_as_of_version(spark, small_dir, 7)
    )


def test_standardization_avoids_shuffles_and_python_udfs(spark, small_dir):
    assert not re.search(
        "Exchange|Python",
        executed_plan(validation.standardize_members(spark, small_dir)),
    )


def test_small_aggregates_of_large_tables_are_broadcast(spark, small_dir, large):
    assert "hashpartitioning" not in executed_plan(
        get_latest_deliveries(read_table(spark, small_dir, "landing_files"))
    )
    assert (
        executed_plan(
            get_valid_members(read_table(spark, small_dir, "member_feed"))
        ).count("hashpartitioning")
        == 1
    )


def test_broadcast_uses_measured_size_above_auto_broadcast_threshold(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        joined_df = spark.range(ROW_COUNT).join(
            joins.broadcast_if_small(spark.range(1000)), "id", "left_anti"
        )
        assert "hashpartitioning" not in executed_plan(joined_df)


def test_aggregate_above_broadcast_limit_falls_back_to_shuffle(
    spark, small_dir, large, monkeypatch
):
    deliveries_df = read_table(spark, small_dir, "landing_files")
    broadcast_df = get_latest_deliveries(deliveries_df)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1)
    shuffled_df = get_latest_deliveries(deliveries_df)
    assert "Broadcast" not in executed_plan(shuffled_df) and row_multiset(
        shuffled_df
    ) == row_multiset(broadcast_df)


def test_key_filter_is_skipped_when_keys_exceed_broadcast_limit(spark):
    df = spark.range(100)
    keys_df = spark.range(3).selectExpr("int(id) AS id")
    assert [joins.build_key_filter(keys_df, limit)(df).count() for limit in (3, 2)] == [
        3,
        100,
    ]


def test_skewed_client_is_split_across_tasks(spark, large, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1)
    raw_df = lopsided(spark, VALID_ROW, "file_path", "concat(key, '_2026-03-02.csv')")
    rules_df = make_df(
        spark,
        RULE_SCHEMA,
        [
            (1, "0", "email", "upper", None, True),
            (2, "0", "zip5", "digits", None, True),
        ],
    )
    assert (
        largest_partition_share(client_rules.transform_and_check(raw_df, rules_df))
        < 0.1
    )


def test_skewed_merge_key_is_split_across_tasks(spark, large):
    target = lopsided(spark, STORED_ROW, "member_id", "key")
    batch = merge.deduplicate_batch(
        target.withColumn("creation_date", date_add("creation_date", 1))
    )
    ts = STORED_ROW["ingestion_time"]
    assert (
        largest_partition_share(
            merge.compute_merge_changes(
                merge.match_target_rows(target, batch, ts), batch, ts
            )
        )
        < 0.1
    )


def test_row_replication_is_distributed_across_tasks(spark):
    counts_df = make_df(
        spark,
        "name string, copies bigint",
        [("many", 1001), ("ten", 10), ("none", 0), ("owed", -1)],
    )
    replicated_df = joins.replicate_rows(counts_df, "copies", piece=10)
    assert row_multiset(replicated_df) == {("many",): 1001, ("ten",): 10}
    assert (
        largest_partition_share(replicated_df)
        < 0.2 + 1 / spark.sparkContext.defaultParallelism
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "a").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/a-"
    )
    assert new_scratch_path(spark, "a") != new_scratch_path(spark, "a")
