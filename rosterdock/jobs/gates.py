"""Quality gates that an entire delivery must pass before a strict run loads any of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from rosterdock.functions import cleaning, lineage
from rosterdock.operators.deliveries import checksum_status, with_checksums
from rosterdock.operators.joins import join_lookup


class DeliveryRejectedError(Exception):
    """Raised when a delivery fails a quality gate. The message includes file names and counts, never row data."""


def _reject_invalid_files(invalid_df: DataFrame, reason: str) -> None:
    file_count, first_file = invalid_df.agg(
        count_distinct("file_name"), F.min("file_name")
    ).first()
    if file_count:
        raise DeliveryRejectedError(
            f"{file_count:,} file(s) {reason}; the first is {first_file}"
        )


def require_matching_checksums(files_df: DataFrame) -> None:
    """Reject the delivery if any file's content does not match the sender's checksum."""
    _reject_invalid_files(
        with_checksums(files_df).filter(checksum_status() == "mismatch"),
        "do not match the sender's checksum",
    )


def require_active_clients(raw: DataFrame, sources: DataFrame) -> None:
    """Reject the delivery if any row comes from an unconfigured or inactive client."""
    files_df = raw.select(
        lineage.file_name(col("file_path")).alias("file_name")
    ).distinct()
    files_df = files_df.withColumn("client_id", lineage.client_id(col("file_name")))
    unmatched_df = join_lookup(
        files_df,
        sources.filter("is_active").select("client_id"),
        ["client_id"],
        "left_anti",
    )
    _reject_invalid_files(
        unmatched_df, "come from a client without an active configuration"
    )


def require_parsable_dobs(raw: DataFrame) -> None:
    """Reject the delivery if any date of birth matches a known format but is not a valid date."""
    invalid_df = raw.filter(cleaning.is_fatal_dob(col("dob")))
    _reject_invalid_files(
        invalid_df.withColumn("file_name", lineage.file_name(col("file_path"))),
        "hold impossible birth dates",
    )
