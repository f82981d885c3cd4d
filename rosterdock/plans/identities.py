"""Identity resolution and household clustering plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterdock.operators import identities
from rosterdock.sources.tables import read_table


def probable_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find member ID pairs with the same birth date and ZIP code and a fuzzy name match."""
    return identities.find_probable_duplicates(
        read_table(spark, data_dir, "member_roster")
    )


def resolve_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each member ID to a person ID using probable duplicates and matches confirmed by review."""
    roster_df = read_table(spark, data_dir, "member_roster")
    reviews_df = read_table(spark, data_dir, "match_reviews")
    return identities.resolve_identities(roster_df, reviews_df)


def household_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster members connected by shared phone numbers or email addresses."""
    return identities.cluster_households(read_table(spark, data_dir, "member_roster"))
