"""File-level operators: latest delivery selection, checksum verification and duplicate file detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    count,
    lit,
    lower,
    md5,
    octet_length,
    sha2,
    struct,
    to_json,
    trim,
    when,
)

from rosterdock.functions.text import is_blank
from rosterdock.operators.joins import broadcast_if_small, join_lookup
from rosterdock.schema import MEMBER_FIELDS
from rosterdock.sources.tables import materialize


def get_latest_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Return the latest delivery per ``file_name``, and per ``folder`` if that column is present.

    The result is what a landing folder would contain. Superseded deliveries are identified from metadata alone, to
    avoid shuffling file contents.
    """
    path_columns = [
        column for column in ("folder", "file_name") if column in deliveries_df.columns
    ]
    latest_df = deliveries_df.groupBy(*path_columns).agg(
        F.max(struct("landed_at", "drop_id"))["drop_id"].alias("drop_id")
    )
    superseded_df = deliveries_df.select("drop_id").join(
        latest_df, "drop_id", "left_anti"
    )
    return deliveries_df.join(broadcast_if_small(superseded_df), "drop_id", "left_anti")


def with_misrouted_flag(df: DataFrame, folders_df: DataFrame) -> DataFrame:
    """Add ``is_astray``: whether a row's file is outside all of the full ``folder`` paths for its ``client_id``."""
    client_folders_df = folders_df.groupBy("client_id").agg(
        collect_set(concat("folder", lit("/"))).alias("_folders")
    )
    is_misrouted = F.expr(
        "exists(_folders, _folder -> startswith(file_path, _folder)) IS NOT TRUE"
    )
    return (
        join_lookup(df, broadcast_if_small(client_folders_df), ["client_id"])
        .withColumn("is_astray", is_misrouted)
        .drop("_folders")
    )


def with_checksums(deliveries_df: DataFrame) -> DataFrame:
    """Replace each delivery's content with its MD5 ``checksum`` and ``size_bytes``."""
    metadata_columns = {
        "checksum": md5("csv_text"),
        "size_bytes": octet_length("csv_text").cast("bigint"),
    }
    return deliveries_df.withColumns(metadata_columns).drop("csv_text")


def find_unprocessed_files(manifest_df: DataFrame, audit_df: DataFrame) -> DataFrame:
    """Return new or modified manifest files: those whose name and checksum pair is not in the audit table."""
    loaded_df = (
        audit_df.filter(col("checksum").isNotNull())
        .select("file_name", "checksum")
        .distinct()
    )
    return manifest_df.join(loaded_df, ["file_name", "checksum"], "left_anti")


def with_known_name_flag(files_df: DataFrame, audit_df: DataFrame) -> DataFrame:
    """Add ``known_name``: whether the file name appears in the audit table, regardless of content."""
    known_names_df = (
        audit_df.select("file_name").distinct().withColumn("known_name", lit(True))
    )
    return files_df.join(known_names_df, "file_name", "left").fillna(
        {"known_name": False}
    )


def checksum_status() -> Column:
    """Compare ``checksum`` with the sender's ``sent_md5``, returning "absent", "match" or "mismatch"."""
    expected_md5 = col("sent_md5")
    is_match = lower(trim(expected_md5)) == col("checksum")
    return (
        when(is_blank(expected_md5), "absent")
        .when(is_match, "match")
        .otherwise("mismatch")
    )


def verify_checksums(deliveries_df: DataFrame) -> DataFrame:
    """Return each delivery's checksum, its verification status, and the earliest delivery with the same content."""
    # The checksums are used twice, and materializing them is far cheaper than rereading all file contents.
    checksums_df = materialize(with_checksums(deliveries_df), "checksums")
    earliest_df = checksums_df.groupBy("checksum").agg(
        F.min(struct("landed_at", "drop_id"))["drop_id"].alias("first_drop_id")
    )
    return join_lookup(checksums_df, earliest_df, ["checksum"]).select(
        "drop_id",
        "file_name",
        "checksum",
        checksum_status().alias("status"),
        "first_drop_id",
    )


def resent_files(raw_df: DataFrame) -> DataFrame:
    """Find files with the same rows, in any order, as a file that landed earlier under another path.

    A byte-level checksum misses copies with reordered rows or different line endings. This sums per-row SHA-256 hashes
    instead, which can be parallelized within a file and does not shuffle the raw rows.
    """
    digest = sha2(to_json(struct(*MEMBER_FIELDS)), 256).alias("digest")
    # With seven hex digits per chunk, each sum supports 2**35 rows without overflowing.
    chunk_sums = [
        F.expr(f"sum(bigint(conv(substr(digest, {start}, 7), 16, 10)))")
        for start in range(1, 36, 7)
    ]
    fingerprint = {"sums": array(*chunk_sums), "total_rows": count("*")}
    files_df = materialize(
        raw_df.select("file_path", "landed_at", digest)
        .groupBy("file_path")
        .agg(
            *[expr.alias(name) for name, expr in fingerprint.items()],
            F.min("landed_at").alias("landed_at"),
        ),
        "file-contents",
    )
    earliest_df = files_df.groupBy(*fingerprint).agg(
        F.min(struct("landed_at", "file_path"))["file_path"].alias("first_path")
    )
    duplicates_df = join_lookup(files_df, earliest_df, list(fingerprint)).filter(
        "file_path != first_path"
    )
    return duplicates_df.select("file_path", "first_path", "total_rows")
