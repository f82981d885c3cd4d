"""Plans that read and inspect the landing files delivered by clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rosterdock.functions import lineage
from rosterdock.operators import deliveries, layouts
from rosterdock.operators.joins import broadcast_if_small, join_lookup
from rosterdock.operators.validation import LENIENT_CHECKS, get_valid_members
from rosterdock.plans.inputs import create_landing_folder
from rosterdock.schema import MEMBER_FIELDS
from rosterdock.sources.csv_text import (
    chunks_from_files,
    read_columns,
    read_csv,
    read_chunks,
)
from rosterdock.sources.landing import build_file_manifest
from rosterdock.sources.tables import read_table


def _read_landing_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return chunks_from_files(
        deliveries.get_latest_deliveries(read_table(spark, data_dir, "landing_files")),
        "file_name",
    )


def _select_with_file_name(df: DataFrame) -> DataFrame:
    return df.select(
        lineage.file_name(col("file_path")).alias("file_name"), *MEMBER_FIELDS
    )


def _read_registry(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "feed_sources"), read_table(
        spark, data_dir, "schema_versions"
    )


def read_landing_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing files by column position with the fixed nine-field schema, adding the source file name."""
    return _select_with_file_name(
        read_csv(spark, [create_landing_folder(spark, data_dir)])
    )


def read_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing files, resolving the nine member fields by name from each file's header."""
    return _select_with_file_name(
        read_columns(
            read_chunks(spark, create_landing_folder(spark, data_dir)),
            by_name=MEMBER_FIELDS,
        )
    )


def ragged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the malformed lines in each file that permissive parsing silently pads or truncates."""
    return layouts.ragged_lines(_read_landing_chunks(spark, data_dir))


def unprocessed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landing files whose (file name, checksum) pair is not in the audit table."""
    manifest_df = deliveries.get_latest_deliveries(
        deliveries.with_checksums(read_table(spark, data_dir, "landing_files"))
    )
    audit_df = read_table(spark, data_dir, "ingest_audit")
    unprocessed_df = deliveries.find_unprocessed_files(
        manifest_df.select("file_name", "checksum", "size_bytes"), audit_df
    )
    return deliveries.with_known_name_flag(unprocessed_df, audit_df)


def verify_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each delivery against the sender's checksum and identify the first delivery with the same content."""
    return deliveries.verify_checksums(read_table(spark, data_dir, "landing_files"))


def batch_valid_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct rows that pass the batch job's lenient checks, with their file's row count and checksum."""
    landing_dir = create_landing_folder(spark, data_dir)
    members_df = get_valid_members(read_csv(spark, [landing_dir]), LENIENT_CHECKS)
    checksums_df = build_file_manifest(spark, landing_dir).select(
        "file_name", "checksum"
    )
    return join_lookup(members_df, broadcast_if_small(checksums_df), ["file_name"])


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's header with its client's registered schema, without loading or modifying any data."""
    return layouts.schema_drift(
        _read_landing_chunks(spark, data_dir), *_read_registry(spark, data_dir)
    )


def infer_added_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a data type for each column a client sends beyond the nine standard fields."""
    return layouts.infer_added_columns(_read_landing_chunks(spark, data_dir))


def registered_type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values that do not match their registered type, per file and registered extra column."""
    return layouts.type_violations(
        _read_landing_chunks(spark, data_dir), *_read_registry(spark, data_dir)
    )
