"""Reconstruct earlier versions of the serving table from a snapshot (version 0) and its subsequent change feed.

A version is a count per distinct row: +1 for each snapshot row and added row image, and -1 for each removed image.
Sums are order-independent and partially aggregated before the shuffle, so commits never need to be replayed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    lead,
    least,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from rosterdock.functions.changes import change_sign
from rosterdock.functions.times import explode_date_range, utc_midnight, utc_date
from rosterdock.operators.joins import build_key_filter, join_lookup, replicate_rows
from rosterdock.schema import DELETE, INSERT, MEMBER_KEY, POSTIMAGE, PREIMAGE


def _build_row_deltas(snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return every row image with its ``commit_version`` and the signed number of ``copies`` it adds or removes."""
    initial_df = snapshot_df.selectExpr("*", "0L AS commit_version", "1 AS copies")
    return initial_df.union(
        changes_df.select(
            *snapshot_df.columns, "commit_version", change_sign().alias("copies")
        )
    )


def _count_rows_at_versions(
    snapshot_df: DataFrame, changes_df: DataFrame, versions: Mapping[str, int]
) -> DataFrame:
    """Count the occurrences of each distinct row at each version, with one column per entry in ``versions``."""
    relevant_changes_df = changes_df.filter(
        col("commit_version") <= max(versions.values())
    )
    count_exprs = [
        expr(f"greatest(sum(if(commit_version <= {version}, copies, 0)), 0)").alias(
            name
        )
        for name, version in versions.items()
    ]
    return (
        _build_row_deltas(snapshot_df, relevant_changes_df)
        .groupBy(*snapshot_df.columns)
        .agg(*count_exprs)
    )


def get_table_at_version(
    snapshot_df: DataFrame, changes_df: DataFrame, version: int
) -> DataFrame:
    """Return the table as of commit ``version``, including duplicate rows."""
    return replicate_rows(
        _count_rows_at_versions(snapshot_df, changes_df, {"copies": version}), "copies"
    )


def net_changes(
    snapshot_df: DataFrame, changes_df: DataFrame, start: int, end: int
) -> DataFrame:
    """Return the net change rows from version ``start`` to version ``end``, omitting changes that cancel out."""
    filter_changed_keys = build_key_filter(
        changes_df.filter(col("commit_version").between(*sorted((start, end)))).select(
            *MEMBER_KEY
        )
    )
    counts_df = _count_rows_at_versions(
        filter_changed_keys(snapshot_df),
        filter_changed_keys(changes_df),
        {"before": start, "after": end},
    )
    key_presence_df = counts_df.groupBy(*MEMBER_KEY).agg(
        expr("max(before) > 0").alias("key_before"),
        expr("max(after) > 0").alias("key_after"),
    )
    change_type = f"""
        CASE WHEN after > before THEN if(key_before, '{POSTIMAGE}', '{INSERT}')
             ELSE if(key_after, '{PREIMAGE}', '{DELETE}') END AS change_type
    """
    diff_df = join_lookup(
        counts_df.filter("before != after"), key_presence_df, MEMBER_KEY
    )
    return replicate_rows(
        diff_df.selectExpr(
            change_type, *snapshot_df.columns, "abs(after - before) AS copies"
        ),
        "copies",
    )


def get_versions_as_of(changes_df: DataFrame, days: Sequence[date]) -> list[int]:
    """Return the version that was current at the start of each day (UTC)."""
    version_exprs = [
        F.max(when(col("commit_time") <= utc_midnight(day), col("commit_version")))
        for day in days
    ]
    return [version or 0 for version in changes_df.agg(*version_exprs).first()]


def count_members_as_of(
    snapshot_df: DataFrame, changes_df: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Count distinct members and rows per client as of the start of each day, computing all days in one pass."""
    versions = {
        f"at_{index}": version
        for index, version in enumerate(get_versions_as_of(changes_df, days))
    }
    member_counts_df = (
        _count_rows_at_versions(snapshot_df, changes_df, versions)
        .groupBy("client_id", "member_id")
        .agg(*[F.sum(name).alias(name) for name in versions])
    )
    stack_args = ", ".join(
        f"DATE '{day}', {versions[name]}L, {name}"
        for day, name in zip(days, versions, strict=True)
    )
    return (
        member_counts_df.selectExpr(
            "client_id",
            f"stack({len(days)}, {stack_args}) AS (as_of_date, commit_version, copies)",
        )
        .filter("copies > 0")
        .groupBy("as_of_date", "client_id", "commit_version")
        .agg(count("*").alias("total_members"), F.sum("copies").alias("stored_rows"))
    )


def _compute_running_counts(snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Compute the net change (``added``) and running count (``held``) per distinct row and commit that affects it.

    Deltas are aggregated first, so each window partition has at most one row per commit.
    """
    deltas_df = (
        _build_row_deltas(snapshot_df, changes_df)
        .groupBy(*snapshot_df.columns, "commit_version")
        .agg(F.sum("copies").alias("added"))
    )
    return deltas_df.withColumn(
        "held",
        F.sum("added").over(
            Window.partitionBy(snapshot_df.columns).orderBy("commit_version")
        ),
    )


def compute_validity_periods(
    snapshot_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Return each member state with its contiguous version range (SCD Type 2); the end is null for current rows."""
    next_version = lead("commit_version").over(
        Window.partitionBy(snapshot_df.columns).orderBy("commit_version")
    )
    return (
        _compute_running_counts(snapshot_df, changes_df)
        .filter("(held > 0) != (held - added > 0)")
        .withColumn("valid_to_version", next_version)
        .filter("held > 0")
        .selectExpr(
            *snapshot_df.columns,
            "commit_version AS valid_from_version",
            "valid_to_version",
        )
    )


def commit_history(snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return one row per commit with its timestamp, change counts and the resulting table row count."""
    change_types = {"inserted": INSERT, "updated": POSTIMAGE, "deleted": DELETE}
    commits_df = changes_df.groupBy("commit_version").agg(
        F.min("commit_time").alias("commit_time"),
        *[
            count_if(col("change_type") == change_type).alias(name)
            for name, change_type in change_types.items()
        ],
        count_distinct("client_id").alias("clients_touched"),
    )
    # This unpartitioned window has only one row per commit, regardless of how many rows the commits changed.
    cumulative_delta = F.sum(col("inserted") - col("deleted")).over(
        Window.orderBy("commit_version")
    )
    return commits_df.withColumn(
        "rows_after", snapshot_df.agg(count("*")).scalar() + cumulative_delta
    )


def change_feed_faults(snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Count the inconsistent change rows in each commit, which would give downstream consumers incorrect results.

    ``unknown_types`` counts unrecognized change types. ``unpaired_images`` counts a key's preimages or postimages that
    have no counterpart. ``absent_removals`` counts removals of rows that were not in the table.
    """
    change_type = col("change_type")
    image_imbalance = count_if(change_type == PREIMAGE) - count_if(
        change_type == POSTIMAGE
    )
    key_checks_df = changes_df.groupBy("commit_version", *MEMBER_KEY).agg(
        count("*").alias("change_rows"),
        count_if(change_sign() == 0).alias("unknown_types"),
        F.abs(image_imbalance).alias("unpaired_images"),
    )
    invalid_removals_df = _compute_running_counts(snapshot_df, changes_df).filter(
        "held < 0 AND added < 0"
    )
    invalid_removals_df = invalid_removals_df.selectExpr(
        "commit_version", "-greatest(held, added) AS absent_removals"
    )
    count_columns = (
        "change_rows",
        "unknown_types",
        "unpaired_images",
        "absent_removals",
    )
    return (
        key_checks_df.unionByName(invalid_removals_df, allowMissingColumns=True)
        .groupBy("commit_version")
        .agg(*[zeroifnull(F.sum(name)).alias(name) for name in count_columns])
        .withColumn(
            "is_sound", expr("unknown_types + unpaired_images + absent_removals = 0")
        )
    )


def plan_switches(changes_df: DataFrame) -> DataFrame:
    """Count plan changes and distinct affected members for each pair of old and new plans."""
    join_keys = ["commit_version", *MEMBER_KEY]

    def select_plans(change_type: str, alias: str) -> DataFrame:
        return (
            changes_df.filter(col("change_type") == change_type)
            .selectExpr(*join_keys, f"plan_id AS {alias}")
            .distinct()
        )

    return (
        join_lookup(
            select_plans(PREIMAGE, "from_plan"),
            select_plans(POSTIMAGE, "to_plan"),
            join_keys,
            "inner",
        )
        .filter("from_plan != to_plan")
        .groupBy("from_plan", "to_plan")
        .agg(
            count("*").alias("switches"),
            count_distinct("member_id").alias("total_members"),
        )
    )


def compute_daily_plan_enrollment(
    snapshot_df: DataFrame, changes_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute each plan's daily net change and end-of-day enrolled row count from ``start_date`` to ``end_date``."""
    commit_date = utc_date(col("commit_time"))
    # Changes before the range count towards the opening balance; those after it only ensure their plan is listed.
    deltas_df = changes_df.select(
        "plan_id",
        least(greatest(commit_date, lit(start_date)), lit(end_date)).alias(
            "report_date"
        ),
        when(commit_date.between(start_date, end_date), change_sign())
        .otherwise(0)
        .alias("flow"),
        when(commit_date <= end_date, change_sign()).otherwise(0).alias("stock"),
    ).union(snapshot_df.select("plan_id", lit(start_date), lit(0), lit(1)))
    daily_totals_df = deltas_df.groupBy("plan_id", "report_date").agg(
        struct(F.sum("flow").alias("flow"), F.sum("stock").alias("stock")).alias("sums")
    )
    date_spine_df = (
        daily_totals_df.groupBy("plan_id")
        .agg(
            map_from_entries(collect_list(struct("report_date", "sums"))).alias(
                "by_day"
            )
        )
        .select(
            "plan_id",
            "by_day",
            explode_date_range(start_date, end_date).alias("report_date"),
        )
        .withColumn("sums", try_element_at("by_day", "report_date"))
    )
    cumulative_window = Window.partitionBy("plan_id").orderBy("report_date")
    return date_spine_df.select(
        "plan_id",
        "report_date",
        zeroifnull("sums.flow").alias("net_change"),
        F.sum(zeroifnull("sums.stock")).over(cumulative_window).alias("enrolled_rows"),
    )
