"""Plans that compute approximate aggregates of the member feed using sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterdock.operators import sketches
from rosterdock.operators.validation import standardize, with_lineage
from rosterdock.plans.inputs import read_accepted_feed
from rosterdock.sources.tables import materialize, read_table


def approx_members_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one sketch per client and landing date, then estimate distinct members from the stored sketches."""
    sketches_df = materialize(
        sketches.build_daily_member_sketches(read_accepted_feed(spark, data_dir)),
        "member-sketches",
    )
    return sketches.estimate_distinct_members(sketches_df)


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-client percentiles of the lag between a record's file date and its landing time."""
    return sketches.compute_delivery_lag(
        with_lineage(read_table(spark, data_dir, "member_feed"))
    )


def approx_hot_member_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholder member IDs that are frequent enough to skew counts and merges."""
    return sketches.find_frequent_member_ids(
        standardize(read_table(spark, data_dir, "member_feed"))
    )
