"""Time travel and gold table plans built on the roster snapshot and its change feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterdock.jobs.followers import MemberTotals
from rosterdock.operators import history
from rosterdock.plans.inputs import create_store, read_roster_and_changes
from rosterdock.sources.tables import materialize, read_table

MIDWAY_VERSION = 180
COMPARED_VERSIONS = (100, 250)
REPORT_DAYS = (
    date(2026, 1, 1),
    date(2026, 1, 15),
    date(2026, 2, 1),
    date(2026, 2, 15),
    date(2026, 3, 1),
)
ENROLLMENT_PERIOD = (date(2026, 1, 1), date(2026, 2, 28))


def roster_as_of_version(
    spark: SparkSession, data_dir: str, version: int = MIDWAY_VERSION
) -> DataFrame:
    """Return the serving table as of the given version."""
    return history.get_table_at_version(
        *read_roster_and_changes(spark, data_dir), version
    )


def members_as_of_dates(
    spark: SparkSession, data_dir: str, as_of_dates: Sequence[date] = REPORT_DAYS
) -> DataFrame:
    """Return member counts per client as of the start of each given date."""
    return history.count_members_as_of(
        *read_roster_and_changes(spark, data_dir), as_of_dates
    )


def net_changes(
    spark: SparkSession, data_dir: str, versions: tuple[int, int] = COMPARED_VERSIONS
) -> DataFrame:
    """Return the net difference between two versions as change rows for downstream consumers."""
    return history.net_changes(*read_roster_and_changes(spark, data_dir), *versions)


def member_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 history table with the version range in which each member record was valid."""
    return materialize(
        history.compute_validity_periods(*read_roster_and_changes(spark, data_dir)),
        "member-history",
    )


def commit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commit to the serving table with its change counts and the resulting row count."""
    return history.commit_history(*read_roster_and_changes(spark, data_dir))


def change_feed_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each commit's change rows are consistent and safe to apply to a replica or gold table."""
    return history.change_feed_faults(*read_roster_and_changes(spark, data_dir))


def plan_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count switches between health plans using the change feed's update preimages and postimages."""
    return history.plan_switches(read_table(spark, data_dir, "roster_changes"))


def gold_members_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gold table of members per client from the snapshot, and refresh it twice from the change feed."""
    snapshot_df, changes_df = read_roster_and_changes(spark, data_dir)
    totals = MemberTotals(create_store(spark, "gold"), by="client_id")
    totals.start_from(snapshot_df)
    totals.refresh(changes_df, up_to=MIDWAY_VERSION)
    totals.refresh(changes_df)
    return totals.read()


def gold_plan_enrollment_daily(
    spark: SparkSession,
    data_dir: str,
    date_range: tuple[date, date] = ENROLLMENT_PERIOD,
) -> DataFrame:
    """Write a gold table of daily enrollment per health plan over the date range."""
    enrollment_df = history.compute_daily_plan_enrollment(
        *read_roster_and_changes(spark, data_dir), *date_range
    )
    return materialize(enrollment_df, "plan-enrollment")
