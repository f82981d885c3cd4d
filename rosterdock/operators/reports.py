"""Reports on the serving and audit tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    flatten,
    get,
    grouping_id,
    lit,
    posexplode,
    row_number,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    try_divide,
)

TOP_ZIPS = 5

_ID_BLOCK_BITS = 16


def count_distinct_members(members: DataFrame, *group_columns: str) -> DataFrame:
    """Count the distinct member ids in each group as ``total_members``."""
    return members.groupBy(*group_columns).agg(
        count_distinct("member_id").alias("total_members")
    )


def member_id_blocks(members: DataFrame) -> DataFrame:
    """Collect each client's distinct ids into sorted arrays of at most 65,536, for clients too large for one row."""
    block_start = shiftleft(
        shiftright("member_id", _ID_BLOCK_BITS), _ID_BLOCK_BITS
    ).alias("block_start")
    return members.groupBy("client_id", block_start).agg(
        sort_array(collect_set("member_id")).alias("member_ids")
    )


def members_by_client(members: DataFrame) -> DataFrame:
    """Return each client's distinct member count and its member ids in ascending order.

    A large client's ids are deduplicated and sorted across many tasks; the final task only concatenates the blocks.
    """
    blocks = sort_array(collect_list(struct("block_start", "member_ids")))
    return (
        member_id_blocks(members)
        .groupBy("client_id")
        .agg(
            F.sum(size("member_ids")).alias("total_members"),
            flatten(blocks["member_ids"]).alias("unique_members"),
        )
    )


def rank_top_zips(zip_totals: DataFrame, top_n: int = TOP_ZIPS) -> DataFrame:
    """Return the top zip codes by ``total_members``, with their rank in ``place``. Ties go to the lower zip code."""
    top_zips = zip_totals.orderBy(desc("total_members"), "zip5").limit(top_n)
    sorted_zips = sort_array(
        collect_list(struct(-col("total_members"), "zip5", "total_members"))
    )
    ranked = top_zips.agg(sorted_zips.alias("leaders")).select(posexplode("leaders"))
    return ranked.selectExpr("pos + 1 AS place", "col.zip5", "col.total_members")


def top_zip_codes(members: DataFrame, top_n: int = TOP_ZIPS) -> DataFrame:
    """Return the zip codes with the most distinct members."""
    return rank_top_zips(
        count_distinct_members(members.filter("zip5 IS NOT NULL"), "zip5"), top_n
    )


def get_top_zips_per_client(members: DataFrame, top_n: int = TOP_ZIPS) -> DataFrame:
    """Return the zip codes with the most distinct members for each client."""
    rank_window = Window.partitionBy("client_id").orderBy(desc("total_members"), "zip5")
    return (
        count_distinct_members(members.filter("zip5 IS NOT NULL"), "client_id", "zip5")
        .select(
            "client_id",
            row_number().over(rank_window).alias("place"),
            "zip5",
            "total_members",
        )
        .filter(col("place") <= top_n)
    )


def file_error_rates(audit: DataFrame) -> DataFrame:
    """Return each audit entry's percentage of invalid rows, rounded half up to two decimals, or null for empty files."""
    # Use decimal arithmetic because floating-point error can round an exact half the wrong way.
    rate = F.round(
        try_divide(col("invalid_count").cast("decimal(20)") * 100, col("total_rows")), 2
    )
    return audit.select(
        "file_name", "client_id", rate.cast("double").alias("ingestion_error_rate")
    )


def build_combined_report(members: DataFrame, audit: DataFrame) -> DataFrame:
    """Union members per client, top zip codes and error rates into one table of ``report``, ``item``, ``figure``."""

    def build_section(
        report: str, df: DataFrame, item_column: str, metric_column: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{report}' AS report",
            f"string({item_column}) AS item",
            f"double({metric_column}) AS figure",
        )

    return (
        build_section(
            "members_by_client",
            count_distinct_members(members, "client_id"),
            "client_id",
            "total_members",
        )
        .union(
            build_section(
                "top_zip_codes", top_zip_codes(members), "zip5", "total_members"
            )
        )
        .union(
            build_section(
                "file_error_rates",
                file_error_rates(audit),
                "file_name",
                "ingestion_error_rate",
            )
        )
    )


def enrollment_rollup(members: DataFrame) -> DataFrame:
    """Aggregate distinct members, row count and latest date by client and plan, by client, by plan, and overall."""
    grain = get(
        lit(["client_plan", "client", "plan", "all"]), grouping_id().cast("int")
    )
    return (
        members.cube("client_id", "plan_id")
        .agg(
            grain.alias("grain"),
            count_distinct("member_id").alias("total_members"),
            count("*").alias("stored_rows"),
            F.max("creation_date").alias("latest_date"),
        )
        .select(
            "grain",
            "client_id",
            "plan_id",
            "total_members",
            "stored_rows",
            "latest_date",
        )
    )
