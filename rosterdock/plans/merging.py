"""Plans for upserts into the serving table, their change feeds, and merge conflict reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rosterdock.functions.times import utc_midnight
from rosterdock.jobs.followers import MemberTotals
from rosterdock.jobs.load import LoadSettings, run_load, run_merge
from rosterdock.jobs.maintenance import compact_small_files, restore_table
from rosterdock.jobs.repairs import replay_quarantine
from rosterdock.operators import conflicts
from rosterdock.operators.merge import STANDARD_RULE, deduplicate_by_key
from rosterdock.plans.inputs import (
    read_accepted_feed,
    create_store,
    create_warehouse,
    create_roster_warehouse,
)
from rosterdock.schema import MEMBER_FIELDS, RECORD_COLUMNS
from rosterdock.sources.tables import materialize, split_by_time, read_table
from rosterdock.sources.warehouse import MEMBERS, RELEASED

WEEKLY_CUTOFFS = tuple(utc_midnight(date(2026, 3, day)) for day in (8, 15, 22))
TIME_TRAVEL_VERSIONS = (2, 4)
ROSTER_CUTOFFS = (date(2025, 11, 15), date(2025, 12, 1), date(2025, 12, 15))


def merge_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into the roster as one batch, with quarantine and audit, and return the serving table."""
    warehouse = create_roster_warehouse(spark, data_dir)
    run_load(warehouse, read_table(spark, data_dir, "member_feed"))
    return warehouse.read(MEMBERS).select(*RECORD_COLUMNS)


def configured_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed with per-client rules, excluding erased members, and return the serving table."""
    rules_df = read_table(spark, data_dir, "feed_rules")
    requests_df = read_table(spark, data_dir, "erasure_requests")
    warehouse = create_warehouse(spark)
    settings = LoadSettings(client_rules=rules_df, erasure_requests=requests_df)
    run_load(warehouse, read_table(spark, data_dir, "member_feed"), settings)
    return warehouse.read(MEMBERS).select(*RECORD_COLUMNS)


def merge_time_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed in weekly batches as versions 1 to 4, then read versions 2 and 4 using time travel."""
    warehouse = create_warehouse(spark)
    for batch_df in split_by_time(
        read_accepted_feed(spark, data_dir), "landed_at", WEEKLY_CUTOFFS
    ):
        run_merge(warehouse, batch_df)
    earlier_df, later_df = (
        warehouse.read(MEMBERS, version).select(
            lit(version).alias("version_no"), *RECORD_COLUMNS
        )
        for version in TIME_TRAVEL_VERSIONS
    )
    return earlier_df.union(later_df)


def upsert_by_member_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into an empty table on ``member_id`` alone, so name variants do not create duplicates."""
    warehouse = create_warehouse(spark)
    run_merge(
        warehouse,
        read_accepted_feed(spark, data_dir),
        STANDARD_RULE.keyed_by("member_id"),
    )
    return warehouse.read(MEMBERS).select(*RECORD_COLUMNS)


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the roster and return the change feed for that commit."""
    warehouse = create_roster_warehouse(spark, data_dir)
    version = run_merge(warehouse, read_accepted_feed(spark, data_dir))
    return warehouse.changes(MEMBERS, version, version).select(
        "change_type", *RECORD_COLUMNS
    )


def merge_to_gold(
    spark: SparkSession, data_dir: str, group_column: str = "plan_id"
) -> DataFrame:
    """Build a gold table of member counts per group, merge the feed, and refresh the counts from that commit alone."""
    warehouse = create_roster_warehouse(spark, data_dir)
    totals = MemberTotals(create_store(spark, "gold"), group_column)
    totals.catch_up(warehouse)
    run_merge(warehouse, read_accepted_feed(spark, data_dir))
    totals.catch_up(warehouse)
    return totals.read()


def undo_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the roster, restore the previous version, and return the change feed for the rollback."""
    warehouse = create_roster_warehouse(spark, data_dir)
    merge_version = run_merge(warehouse, read_accepted_feed(spark, data_dir))
    restore_version = restore_table(warehouse, MEMBERS, merge_version - 1)
    return warehouse.changes(MEMBERS, restore_version).select(
        "change_type", *RECORD_COLUMNS
    )


def compact_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the roster in batches, compact the small files, merge the feed, and return the serving table."""
    warehouse = create_warehouse(spark)
    for batch_df in split_by_time(
        read_table(spark, data_dir, "member_roster"), "creation_date", ROSTER_CUTOFFS
    ):
        with warehouse.transaction("import") as transaction:
            transaction.append(MEMBERS, batch_df)
    compact_small_files(warehouse, max_folders=1)
    run_merge(warehouse, read_accepted_feed(spark, data_dir))
    return warehouse.read(MEMBERS).select(*RECORD_COLUMNS)


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the regular rows, backfill historical rows using their ``record_date``, and return the serving table."""
    warehouse = create_roster_warehouse(spark, data_dir)
    feed_df = read_table(spark, data_dir, "member_feed")
    run_load(warehouse, feed_df.filter("record_date IS NULL"))
    run_load(
        warehouse,
        feed_df.filter("record_date IS NOT NULL"),
        LoadSettings(date_column="record_date"),
    )
    return warehouse.read(MEMBERS).select(*RECORD_COLUMNS)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, repair common errors in its quarantined rows, and return the rows released from quarantine."""
    warehouse = create_warehouse(spark)
    run_load(warehouse, read_table(spark, data_dir, "member_feed"))
    replay_quarantine(warehouse)
    return warehouse.read(RELEASED).select(*MEMBER_FIELDS, "file_path", "former_reason")


def repair_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the roster deduplicated by key, using the same precedence as a merge."""
    return materialize(
        deduplicate_by_key(read_table(spark, data_dir, "member_roster")),
        "repaired-members",
    )


def merge_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's rows by merge outcome: new member, newer record, same date or late arrival."""
    return conflicts.merge_outcomes(
        read_accepted_feed(spark, data_dir),
        read_table(spark, data_dir, "member_roster"),
    )


def merge_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members with conflicting feed records for the same date."""
    return conflicts.find_same_date_conflicts(read_accepted_feed(spark, data_dir))


def frozen_field_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes to immutable fields (birth date, gender and client), which the merge ignores."""
    roster_df = read_table(spark, data_dir, "member_roster")
    return conflicts.frozen_field_conflicts(
        read_accepted_feed(spark, data_dir), roster_df
    )
