"""Reports on the roster and the audit table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterdock.operators import reports
from rosterdock.sources.tables import materialize, read_table


def members_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and list of distinct members for each client."""
    return reports.members_by_client(read_table(spark, data_dir, "member_roster"))


def member_id_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each client's distinct member IDs into bounded-size arrays, for clients too large to list in one row."""
    return reports.member_id_blocks(read_table(spark, data_dir, "member_roster"))


def top_zip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five zip codes with the most distinct members."""
    return reports.top_zip_codes(read_table(spark, data_dir, "member_roster"))


def top_zips_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five zip codes with the most distinct members for each client."""
    return reports.get_top_zips_per_client(read_table(spark, data_dir, "member_roster"))


def file_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of invalid rows in each audited file."""
    return reports.file_error_rates(read_table(spark, data_dir, "ingest_audit"))


def enrollment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a gold table of distinct member counts by client and plan, with subtotals and a grand total."""
    return materialize(
        reports.enrollment_rollup(read_table(spark, data_dir, "member_roster")),
        "enrollment-rollup",
    )
