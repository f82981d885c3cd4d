"""Reports on rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    col,
    count,
    count_if,
    explode,
    row_number,
    size,
)

from rosterdock.functions.lineage import client_of_path
from rosterdock.functions.times import utc_date
from rosterdock.schema import ADDITION_CHANGE_TYPES


def error_sample(quarantine: DataFrame, sample_size: int = 5) -> DataFrame:
    """Return each file's first rejected rows and its total error count, for reporting to the sender.

    Spark also applies the limit before the shuffle, so a fully invalid file shuffles only ``sample_size`` rows per task.
    """
    sample_columns = ["ingestion_time", "member_id", "dob", "plan_id", "reasons"]
    error_counts = quarantine.groupBy("file_path").agg(count("*").alias("file_errors"))
    return (
        quarantine.withColumn("reasons", array_join("quarantine_reason", "; "))
        .withColumn(
            "sample_no",
            row_number().over(Window.partitionBy("file_path").orderBy(*sample_columns)),
        )
        .filter(col("sample_no") <= sample_size)
        .join(error_counts, "file_path")
        .select("file_path", "sample_no", *sample_columns, "file_errors")
    )


def count_daily_rejections(quarantine: DataFrame) -> DataFrame:
    """Count rejected rows by day, client and reason. ``sole_reason_rows`` counts those with no other reason."""
    reasons = quarantine.select(
        utc_date(col("ingestion_time")).alias("report_date"),
        "file_path",
        array_distinct(array_compact("quarantine_reason")).alias("reasons"),
    )
    counts_per_file = (
        reasons.withColumn("reason", explode("reasons"))
        .groupBy("report_date", "file_path", "reason")
        .agg(count("*").alias("rejected"), count_if(size("reasons") == 1).alias("sole"))
    )
    return counts_per_file.groupBy(
        "report_date", client_of_path(col("file_path")).alias("client_id"), "reason"
    ).agg(
        F.sum("rejected").alias("rejected_rows"),
        F.sum("sole").alias("sole_reason_rows"),
        count("*").alias("file_count"),
    )


def find_unresolved_members(
    quarantine: DataFrame, snapshot: DataFrame, changes: DataFrame
) -> DataFrame:
    """Members whose latest record was rejected, and of whom nothing has been loaded since."""
    rejections = (
        quarantine.filter("member_id IS NOT NULL")
        .groupBy("member_id")
        .agg(
            count("*").alias("rejected_rows"),
            F.max("ingestion_time").alias("last_rejected_at"),
        )
    )
    latest_loads = (
        changes.filter(col("change_type").isin(*ADDITION_CHANGE_TYPES))
        .select("member_id", "ingestion_time")
        .union(snapshot.select("member_id", "ingestion_time"))
        .groupBy("member_id")
        .agg(F.max("ingestion_time").alias("last_loaded_at"))
    )
    return rejections.join(latest_loads, "member_id", "left").filter(
        "(last_loaded_at >= last_rejected_at) IS NOT TRUE"
    )
