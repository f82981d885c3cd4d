"""Standardize and validate raw rows, and split them into accepted and rejected records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    coalesce,
    col,
    count,
    expr,
    lit,
    regexp_replace,
    struct,
    trim,
    upper,
    when,
)

from rosterdock.functions import cleaning, lineage
from rosterdock.functions.evaluation import with_pushdown_barrier
from rosterdock.functions.text import to_iso_date, to_type
from rosterdock.operators.joins import broadcast_if_small, join_lookup
from rosterdock.schema import MEMBER_FIELDS, RECORD_COLUMNS


@dataclass(frozen=True)
class Check:
    """A validation rule. ``fails`` is a SQL predicate on the cleaned row: true rejects it, false or null passes."""

    reason: str
    fails: str


# Standard checks. Consumers of the quarantine table match on these exact reason strings.
ID_AND_PLAN_CHECK = Check(
    "Missing or invalid member_id/plan_id",
    "member_id IS NULL OR plan_id IS NULL OR NOT startswith(plan_id, 'PLN')",
)
ID_FORMAT_CHECK = Check(
    "Invalid member_id format (cannot cast to int)", "member_id IS NULL"
)
DOB_FORMAT_CHECK = Check("Invalid or unparsable dob", "dob IS NULL")
FILE_DATE_CHECK = Check("Invalid file name", "creation_date IS NULL")

STANDARD_CHECKS = (
    ID_AND_PLAN_CHECK,
    ID_FORMAT_CHECK,
    DOB_FORMAT_CHECK,
    FILE_DATE_CHECK,
)
LENIENT_CHECKS = (ID_AND_PLAN_CHECK, ID_FORMAT_CHECK, FILE_DATE_CHECK)
# Excluded from the standard checks because health plans enroll children before they are born.
DOB_NOT_FUTURE_CHECK = Check(
    "Birth date lies after the file's date", "dob > creation_date"
)
# Requires the ``breaks_type`` column added by ``cast_added_columns``.
REGISTERED_TYPES_CHECK = Check("Value does not fit its registered type", "breaks_type")


@cache
def _standardization_exprs() -> dict[str, Column]:
    """Return the standardization expressions, cached because streams reuse them in every micro-batch."""
    return {
        "member_id": cleaning.member_id(col("member_id")),
        "dob": cleaning.dob(col("dob")),
        "gender": cleaning.gender(col("gender")),
        "phone": cleaning.phone(col("phone")),
        "zip5": cleaning.zip5(col("zip5")),
    }


def standardize(raw: DataFrame) -> DataFrame:
    """Standardize member ID, birth date, gender, phone and ZIP code. Unparsable values become null."""
    return raw.withColumns(_standardization_exprs())


def with_lineage(
    df: DataFrame, date_column: str | None = None, recover_names: bool = False
) -> DataFrame:
    """Add ``file_name``, ``client_id`` and ``creation_date`` columns derived from ``file_path``.

    A valid date in ``date_column`` takes precedence over the date in the file name. Historical files need this
    because they are named for their delivery date. With ``recover_names``, a file name with no date after its first
    underscore is split at its last date instead, which supports client IDs that contain underscores.
    """
    file_name = col("file_name")
    client_id = lineage.client_id(file_name)
    creation_date = lineage.creation_date(file_name)
    if recover_names:
        client_id = coalesce(
            when(creation_date.isNull(), lineage.guessed_client(file_name)), client_id
        )
        creation_date = coalesce(creation_date, lineage.guessed_date(file_name))
    if date_column:
        creation_date = coalesce(to_iso_date(col(date_column)), creation_date)
    with_file_name_df = df.withColumn("file_name", lineage.file_name(col("file_path")))
    return with_file_name_df.withColumns(
        {"client_id": client_id, "creation_date": creation_date}
    )


def with_raw_text(df: DataFrame) -> DataFrame:
    """Copy the nine member fields into a ``raw`` struct, unless an earlier step already saved the originals there."""
    return df if "raw" in df.columns else df.withColumn("raw", struct(*MEMBER_FIELDS))


def cast_added_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast string columns outside the standard schema to the given types, saving the originals in ``raw_added``.

    ``column_types`` must not be empty. A value that cannot be cast becomes null and sets ``breaks_type`` on its row.
    """
    cast_exprs = {
        name: to_type(col(name), data_type) for name, data_type in column_types.items()
    }
    raw_values = array(
        *[
            struct(lit(name).alias("name"), col(name).alias("value"))
            for name in column_types
        ]
    )
    cast_failures = array(
        *[col(name).isNotNull() & value.isNull() for name, value in cast_exprs.items()]
    )
    return df.withColumns(
        {"raw_added": raw_values, "breaks_type": array_contains(cast_failures, True)}
    ).withColumns(cast_exprs)


def validate(raw: DataFrame, checks: Sequence[Check] = STANDARD_CHECKS) -> DataFrame:
    """Standardize and validate raw rows, adding lineage columns if they are missing.

    Adds ``quarantine_reason`` (the failure reasons, in check order), ``is_accepted`` and ``raw`` (the original
    values of the nine member fields, populated for rejected rows only).
    """
    df = with_raw_text(raw if "creation_date" in raw.columns else with_lineage(raw))
    accept_condition = (
        " AND ".join(f"({check.fails}) IS NOT TRUE" for check in checks) or "true"
    )
    reasons = [when(expr(check.fails), check.reason).otherwise("") for check in checks]
    return (
        standardize(df)
        .withColumn("is_accepted", with_pushdown_barrier(expr(accept_condition)))
        .withColumns(
            {
                "quarantine_reason": array_remove(array(*reasons), ""),
                "raw": expr("if(is_accepted, NULL, raw)"),
            }
        )
    )


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed every check, including duplicates."""
    return validated_df.filter("is_accepted").drop(
        "is_accepted", "quarantine_reason", "raw"
    )


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed a check, with their quarantine reasons and raw values."""
    raw_columns = [
        column for column in ("raw", "raw_added") if column in validated_df.columns
    ]
    return validated_df.filter("NOT is_accepted").select(
        *RECORD_COLUMNS, "file_path", "quarantine_reason", *raw_columns
    )


def count_rows_per_file(df: DataFrame) -> DataFrame:
    """Return the row count for each ``file_path`` as ``total_rows``."""
    return df.groupBy("file_path").agg(count("*").alias("total_rows"))


def get_valid_members(
    raw: DataFrame, checks: Sequence[Check] = STANDARD_CHECKS
) -> DataFrame:
    """Return the distinct accepted rows, each with the total row count of its source file.

    The counts are joined because a window partitioned by file would process each file in a single task.
    """
    with_counts_df = join_lookup(
        filter_accepted(validate(raw, checks)),
        broadcast_if_small(count_rows_per_file(raw)),
        ["file_path"],
    )
    return with_counts_df.select(*RECORD_COLUMNS, "total_rows").distinct()


def repair_common_faults(raw: DataFrame) -> DataFrame:
    """Fix spreadsheet and padding artifacts: IDs like "123.0", padded dates, and padded or lowercase plan IDs."""
    return raw.withColumns(
        {
            "member_id": regexp_replace("member_id", r"\.0\z", ""),
            "dob": trim("dob"),
            "plan_id": upper(trim("plan_id")),
        }
    )
