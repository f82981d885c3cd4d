"""Merge outcomes for a feed's accepted rows, and conflicting values that the merge silently discards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    struct,
    unix_micros,
    when,
)

from rosterdock.operators.joins import broadcast_if_small, join_lookup
from rosterdock.operators.merge import STANDARD_RULE
from rosterdock.schema import MEMBER_KEY
from rosterdock.sources.tables import materialize

IMMUTABLE_FIELDS = ("dob", "gender", "client_id")

_KEY_AND_DATE = (*MEMBER_KEY, "creation_date")
_MIN_ARRIVAL_ORDER = -(2**63)


def merge_outcomes(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Count each file's rows as new, newer, same-day or late, relative to the dates already seen for their key.

    Rows are not ranked individually, as that would send a hot key through a single task. A row is late if a newer date
    for its key landed before it. Otherwise it is a same-day row, unless it is the first with that key and date.
    """
    arrivals_df = source_df.withColumn("landed", unix_micros("landed_at"))
    # Only the few dates with late rows get their own group; the rest are aggregated by the file they first arrived in.
    late_date_key = when(
        expr("overtaken_at < last_landed"), struct(*_KEY_AND_DATE, "overtaken_at")
    )
    is_on_time = expr("(overtaken_at < first_landed) IS NOT TRUE")
    is_first_date = col("is_first_date")
    date_counts_df = materialize(
        _summarize_arrivals_by_date(arrivals_df, target_df)
        .groupBy(col("first_path").alias("file_path"), late_date_key.alias("overtaken"))
        .agg(
            count_if(is_first_date).alias("new_rows"),
            count_if(is_on_time & ~is_first_date).alias("newer_rows"),
        ),
        "date-arrivals",
    )
    file_counts_df = date_counts_df.groupBy("file_path").agg(
        *[F.sum(name).alias(name) for name in ("new_rows", "newer_rows")]
    )
    return (
        join_lookup(
            arrivals_df,
            broadcast_if_small(
                date_counts_df.filter("overtaken IS NOT NULL").select("overtaken.*")
            ),
            _KEY_AND_DATE,
        )
        .groupBy("file_path")
        .agg(
            count("*").alias("all_rows"),
            expr("count_if(overtaken_at < landed)").alias("late_rows"),
        )
        .join(file_counts_df, "file_path", "left")
        .fillna(0)
        .withColumn(
            "same_day_rows", expr("all_rows - new_rows - newer_rows - late_rows")
        )
        .select("file_path", "new_rows", "newer_rows", "same_day_rows", "late_rows")
    )


def _summarize_arrivals_by_date(
    arrivals_df: DataFrame, target_df: DataFrame
) -> DataFrame:
    """Summarize arrivals per member key and creation date.

    Each row has the first and last arrival times, the first file, the earliest arrival of a newer date, and whether
    this date was the key's first to arrive. Window partitions hold one row per date, which bounds their size.
    """
    existing_df = target_df.select(
        *_KEY_AND_DATE, lit(_MIN_ARRIVAL_ORDER).alias("landed")
    )
    sort_key = struct("landed", *STANDARD_RULE.order, "file_path")
    dates_df = (
        arrivals_df.unionByName(existing_df, allowMissingColumns=True)
        .groupBy(*_KEY_AND_DATE)
        .agg(F.min(sort_key).alias("first"), F.max("landed").alias("last_landed"))
        .selectExpr(
            *_KEY_AND_DATE,
            "first.landed AS first_landed",
            "last_landed",
            "first.file_path AS first_path",
        )
    )
    key_window = Window.partitionBy(*MEMBER_KEY).orderBy(desc("creation_date"))
    newer_dates_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    all_dates_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_arrival = F.min(struct("first_landed", "creation_date")).over(
        all_dates_window
    )
    return dates_df.withColumns(
        {
            "overtaken_at": F.min("first_landed").over(newer_dates_window),
            "is_first_date": first_arrival["creation_date"] == col("creation_date"),
        }
    )


def find_same_date_conflicts(source_df: DataFrame) -> DataFrame:
    """Find keys with conflicting values for the same date, where only the tie-breaker decides what is stored."""
    duplicate_keys_df = (
        source_df.groupBy(*_KEY_AND_DATE).count().filter("count > 1").drop("count")
    )
    # Three distinct counts triple every row, so restrict them to the few groups that have duplicates.
    return (
        join_lookup(
            source_df, broadcast_if_small(duplicate_keys_df), _KEY_AND_DATE, "left_semi"
        )
        .groupBy(*_KEY_AND_DATE)
        .agg(
            count_distinct(struct(*STANDARD_RULE.refreshed)).alias("variants"),
            count("*").alias("source_rows"),
            count_distinct("file_path").alias("file_count"),
            count_distinct("client_id").alias("client_count"),
        )
        .filter("variants > 1")
    )


def frozen_field_conflicts(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Find stored birth dates, genders and clients that differ from the latest source row; merges never update them."""
    latest_df = source_df.groupBy(*MEMBER_KEY).agg(
        F.max(struct("creation_date", *STANDARD_RULE.frozen)).alias("sent")
    )
    stack_args = ", ".join(
        f"'{field}', string({field}), string(sent.{field})"
        for field in IMMUTABLE_FIELDS
    )
    return (
        join_lookup(target_df, latest_df, MEMBER_KEY, "inner")
        .selectExpr(
            *MEMBER_KEY,
            f"stack({len(IMMUTABLE_FIELDS)}, {stack_args}) AS (field_name, stored_value, sent_value)",
        )
        .filter("stored_value IS DISTINCT FROM sent_value")
        .distinct()
    )
