"""Approximate aggregations using bounded-size sketches, where exact results would require keeping every value."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    unix_date,
    unix_seconds,
    zeroifnull,
)

from rosterdock.functions.times import SECONDS_PER_DAY, utc_date

# 2**14 registers: at most 16 KB per sketch, with a standard error below one percent.
SKETCH_PRECISION = 14
LAG_PERCENTILES = {"p50_lag": 0.5, "p90_lag": 0.9, "p99_lag": 0.99}
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

_MERGE_GROUPS = 512


def build_daily_member_sketches(df: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of member ids, per client and landing day."""
    return df.groupBy("client_id", utc_date(col("landed_at")).alias("landing_day")).agg(
        count("*").alias("accepted_rows"),
        hll_sketch_agg("member_id", SKETCH_PRECISION).alias("member_sketch"),
    )


def estimate_distinct_members(sketches: DataFrame) -> DataFrame:
    """Return row counts and estimated distinct members per client, plus a grand total with a null ``client_id``."""
    merge_aggs = (
        F.sum("accepted_rows").alias("accepted_rows"),
        hll_union_agg("member_sketch").alias("member_sketch"),
    )
    per_client = sketches.groupBy("client_id").agg(*merge_aggs)
    overall = per_client.agg(lit(None).cast("string").alias("client_id"), *merge_aggs)
    return per_client.union(overall).select(
        "client_id",
        zeroifnull("accepted_rows").alias("accepted_rows"),
        hll_sketch_estimate("member_sketch").alias("approx_members"),
    )


def compute_delivery_lag(df: DataFrame) -> DataFrame:
    """Compute each client's percentile and maximum lag, in seconds from the start of the file date to landing time."""
    lag = (
        unix_seconds("landed_at")
        - unix_date("creation_date").cast("bigint") * SECONDS_PER_DAY
    )
    return (
        df.filter("creation_date IS NOT NULL")
        .select("client_id", lag.alias("lag"))
        .groupBy("client_id")
        .agg(
            count("*").alias("total_rows"),
            percentile_approx(
                "lag", list(LAG_PERCENTILES.values()), PERCENTILE_ACCURACY
            ).alias("lags"),
            F.max("lag").alias("max_lag"),
        )
        .selectExpr(
            "client_id",
            "total_rows",
            *[f"lags[{index}] AS {name}" for index, name in enumerate(LAG_PERCENTILES)],
            "max_lag",
        )
    )


def find_frequent_member_ids(df: DataFrame, min_frequency: float = 0.005) -> DataFrame:
    """Find heavy hitters: all ids that make up at least ``min_frequency`` of the rows with a non-null id.

    Less frequent ids may be included, but none below half the threshold. Each task keeps a frequent-items sketch with
    an error below a tenth of ``min_frequency``. The sketches are merged in two stages so that no single task receives
    one from every other task.
    """
    max_items_tracked = math.ceil(40 / min_frequency)
    top_k = math.ceil(2 / min_frequency)
    partial_sketches = (
        df.filter("member_id IS NOT NULL")
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(member_id, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("id_rows"),
        )
    )
    combined_sketch = expr(f"approx_top_k_combine(sketch, {max_items_tracked})")
    # Group by a constant: on empty input, a global aggregation would fail trying to combine zero sketches.
    return (
        partial_sketches.groupBy(lit("all"))
        .agg(combined_sketch.alias("sketch"), F.sum("id_rows").alias("id_rows"))
        .selectExpr(
            "id_rows",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (member_id, approx_rows)",
        )
        .filter(col("approx_rows") >= col("id_rows") * (0.75 * min_frequency))
        .drop("id_rows")
    )
