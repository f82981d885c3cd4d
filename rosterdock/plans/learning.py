"""Plans that train models on historical data and score the remaining rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterdock.functions.times import utc_midnight
from rosterdock.learning.file_anomalies import rank_anomalous_files
from rosterdock.learning.file_volume import flag_short_files
from rosterdock.learning.member_match import score_reviews
from rosterdock.sources.tables import read_table

TRAIN_BEFORE = date(2026, 2, 10)


def learn_member_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier data steward decisions and predict the match probability of each later or pending ID pair."""
    reviews_df = read_table(spark, data_dir, "match_reviews")
    roster_df = read_table(spark, data_dir, "member_roster")
    return score_reviews(reviews_df, roster_df, utc_midnight(TRAIN_BEFORE))


def learn_file_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier files, predict each later file's size, and flag files that appear truncated."""
    return flag_short_files(read_table(spark, data_dir, "ingest_audit"), TRAIN_BEFORE)


def learn_file_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each client's files by how far their accepted rows deviate from that client's baseline."""
    return rank_anomalous_files(read_table(spark, data_dir, "member_feed"))
