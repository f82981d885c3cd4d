"""Row counts per ingested file, and checks on the audit table that stores them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    when,
)

from rosterdock.functions import lineage
from rosterdock.operators.joins import join_lookup
from rosterdock.schema import MEMBER_FIELDS

# Member ids have at least six digits, while date components have at most four.
_LONG_NUMBER = r"\d{6,}"


def _row_digest() -> Column:
    """Hash the member fields, length-prefixing each so that different rows never produce the same hash input."""
    field_exprs = [
        f"string(coalesce(octet_length(string({field})), -1)), string({field})"
        for field in MEMBER_FIELDS
    ]
    return expr(f"unhex(left(sha2(concat_ws(':', {', '.join(field_exprs)}), 256), 32))")


def audit_files(validated_df: DataFrame) -> DataFrame:
    """Aggregate validated rows into one audit row per file, including files with no accepted rows.

    ``valid_count`` is the number of distinct accepted rows. Quarantined rows and duplicates of accepted rows count as
    invalid. Rows are deduplicated per file on a SHA-256 truncated to 128 bits, which avoids shuffling full rows.
    """
    file_keys = ["file_path", "client_id"]
    # Rejected rows need no deduplication, so they collapse into one group per file before the shuffle.
    row_hash = when(col("is_accepted"), _row_digest()).alias("identity")
    row_counts = validated_df.groupBy(*file_keys, "is_accepted", row_hash).agg(
        count("*").alias("copies")
    )
    file_counts = row_counts.groupBy(*file_keys).agg(
        F.sum("copies").alias("total_rows"),
        count_if("is_accepted").alias("valid_count"),
        expr("sum(if(is_accepted, 0, copies))").alias("quarantined_count"),
    )
    return file_counts.withColumn(
        "file_name", lineage.file_name(col("file_path"))
    ).selectExpr(
        "file_path",
        "file_name",
        "client_id",
        "total_rows",
        "valid_count",
        "total_rows - valid_count AS invalid_count",
        "quarantined_count",
        "total_rows - valid_count - quarantined_count AS duplicate_count",
    )


def require_no_member_fields(audit_df: DataFrame) -> DataFrame:
    """Return ``audit_df`` unchanged, or raise ``ValueError`` if any column name matches a member field."""
    if member_cols := [
        column for column in audit_df.columns if column.lower() in MEMBER_FIELDS
    ]:
        raise ValueError(
            f"The audit table must hold no member data, but has the columns {member_cols}."
        )
    return audit_df


def identifiers_in_file_names(audit_df: DataFrame, members: DataFrame) -> DataFrame:
    """Report audited files whose names contain a stored member id or phone number, with the identifiers redacted."""
    files = (
        require_no_member_fields(audit_df)
        .filter(col("file_name").rlike(_LONG_NUMBER))
        .groupBy("client_id", "file_name")
        .agg(count("*").alias("audit_entries"))
    )
    numbers = array_distinct(regexp_extract_all("file_name", lit(_LONG_NUMBER), 0))
    identifiers = members.selectExpr(
        "explode(array(string(member_id), phone)) AS number"
    ).distinct()
    leaks = join_lookup(
        files.withColumn("number", explode(numbers)), identifiers, ["number"], "inner"
    )
    return (
        leaks.groupBy("client_id", "file_name", "audit_entries")
        .agg(count("*").alias("leaking_runs"))
        .withColumn("redacted_name", regexp_replace("file_name", _LONG_NUMBER, "#"))
        .select("client_id", "redacted_name", "leaking_runs", "audit_entries")
    )


def reconcile(
    audit_df: DataFrame, quarantine_df: DataFrame, since: datetime
) -> DataFrame:
    """Reconcile the invalid row counts logged by streaming runs with the quarantine row counts, per file name.

    A surplus suggests a batch was appended twice; a shortfall or a missing side suggests a lost write. Entries with a
    checksum are excluded because they come from batch runs, which do not quarantine rows.
    """
    is_recent = col("ingestion_time") >= since
    audit_counts = (
        audit_df.filter(is_recent & col("checksum").isNull())
        .groupBy("file_name")
        .agg(
            count("*").alias("audit_entries"),
            F.sum("invalid_count").alias("logged_invalid"),
        )
    )
    quarantine_counts = (
        quarantine_df.filter(is_recent)
        .groupBy(lineage.file_name(col("file_path")).alias("file_name"))
        .agg(count("*").alias("quarantined_rows"))
    )
    status_expr = """
        CASE WHEN audit_entries = 0 THEN 'no_audit'
             WHEN quarantined_rows = logged_invalid THEN 'balanced'
             WHEN quarantined_rows = 0 THEN 'no_quarantine'
             WHEN quarantined_rows > logged_invalid THEN 'surplus'
             ELSE 'shortfall' END
    """
    return (
        audit_counts.join(quarantine_counts, "file_name", "full")
        .fillna(0)
        .withColumn("status", expr(status_expr))
    )
