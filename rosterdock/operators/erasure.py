"""Match rows to erasure requests.

A request with a ``member_id`` covers that person under any name and client. One without covers its entire client.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    expr,
    least,
    lit,
    struct,
    timestamp_seconds,
)

from rosterdock.operators.joins import broadcast_if_small, join_lookup


def with_erasure_time(df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Add ``erased_at``: the timestamp of the earliest request covering the row, or null if there is none.

    A request without a timestamp is treated as having always been in effect.
    """
    first_requested_at = F.min(coalesce("requested_at", timestamp_seconds(lit(0))))
    scope_filters = {
        "member_id": "member_id IS NOT NULL",
        "client_id": "member_id IS NULL AND client_id IS NOT NULL",
    }
    time_columns = [f"_erased_by_{key}" for key in scope_filters]
    for (key, condition), time_column in zip(
        scope_filters.items(), time_columns, strict=True
    ):
        df = join_lookup(
            df,
            broadcast_if_small(
                requests_df.filter(condition)
                .groupBy(key)
                .agg(first_requested_at.alias(time_column))
            ),
            [key],
        )
    return df.withColumn("erased_at", least(*time_columns)).drop(*time_columns)


def filter_erasure_targets(df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return the rows covered by an erasure request."""
    return (
        with_erasure_time(df, requests_df)
        .filter("erased_at IS NOT NULL")
        .drop("erased_at")
    )


def exclude_erasure_targets(df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return the rows not covered by any erasure request."""
    return (
        with_erasure_time(df, requests_df).filter("erased_at IS NULL").drop("erased_at")
    )


def summarize_erasure_impact(df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return each distinct request with its ``scope`` and the number of rows, distinct names and clients it covers.

    Many names under one id indicate a placeholder id; erasing it would also delete other people's records.
    """
    scope_expr = "CASE WHEN member_id IS NOT NULL THEN 'person' WHEN client_id IS NOT NULL THEN 'client' ELSE 'nothing' END"
    subjects_df = requests_df.selectExpr(
        "request_id",
        f"{scope_expr} AS scope",
        "coalesce(string(member_id), client_id) AS subject",
    )
    subjects_df = subjects_df.distinct()
    join_keys = ["scope", "subject"]
    unpivoted_df = df.selectExpr(
        "*",
        "stack(2, 'person', string(member_id), 'client', client_id) AS (scope, subject)",
    )
    counts_df = (
        join_lookup(
            unpivoted_df,
            broadcast_if_small(subjects_df.select(*join_keys).distinct()),
            join_keys,
            "left_semi",
        )
        .groupBy(*join_keys)
        .agg(
            count("*").alias("covered_rows"),
            count_distinct(struct("first_name", "last_name")).alias("name_count"),
            count_distinct("client_id").alias("client_count"),
        )
    )
    return (
        join_lookup(subjects_df, counts_df, join_keys)
        .drop("subject")
        .fillna(0, counts_df.columns[len(join_keys) :])
    )


def with_blocked_flag(
    df: DataFrame, requests_df: DataFrame, time_column: str = "landed_at"
) -> DataFrame:
    """Add ``is_blocked``: whether the row arrived at or after a request covering it, and would undo the erasure."""
    is_blocked = expr(f"(erased_at <= {time_column}) IS TRUE")
    return (
        with_erasure_time(df, requests_df)
        .withColumn("is_blocked", is_blocked)
        .drop("erased_at")
    )


def summarize_blocked_rows(flagged_df: DataFrame) -> DataFrame:
    """Count passed rows, blocked rows and distinct blocked members per file."""
    return flagged_df.groupBy("file_path").agg(
        expr("count_if(NOT is_blocked)").alias("passed_rows"),
        expr("count_if(is_blocked)").alias("blocked_rows"),
        expr("count(DISTINCT if(is_blocked, member_id, NULL))").alias(
            "blocked_members"
        ),
    )
