"""Profile a raw feed to assess its data quality before choosing validation rules."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length, when

from rosterdock.functions import cleaning, lineage
from rosterdock.operators.joins import join_lookup
from rosterdock.operators.validation import count_rows_per_file, with_lineage
from rosterdock.schema import LINEAGE_COLUMNS, MEMBER_FIELDS
from rosterdock.session import input_bytes

MAX_AGE_YEARS = 120
# Input bytes per task when counting distinct values, which take about 30 times their on-disk size in a hash table.
PROFILED_BYTES_PER_TASK = 4 * 2**20
# Size estimates at or above this value are Spark's placeholder for an unknown size.
_UNKNOWN_BYTES = 2**60


def summarize_file_lineage(raw: DataFrame) -> DataFrame:
    """Return each source path with its row count and the file name, client and date parsed from it."""
    return with_lineage(count_rows_per_file(raw)).select(
        "file_path", *LINEAGE_COLUMNS, "total_rows"
    )


def find_misnamed_files(raw: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the files that violate the naming convention, with a best guess at their client and date."""
    name = col("file_name")
    files = raw.groupBy(lineage.file_name(col("file_path")).alias("file_name")).agg(
        count("*").alias("total_rows")
    )
    misnamed_files = files.filter(~lineage.is_proper_name(name)).withColumns(
        {
            "guessed_client": lineage.guessed_client(name),
            "guessed_date": lineage.guessed_date(name),
        }
    )
    known_clients = sources.selectExpr(
        "client_id AS guessed_client", "true AS is_listed"
    )
    return (
        join_lookup(misnamed_files, known_clients, ["guessed_client"])
        .fillna({"is_listed": False})
        .select(
            "file_name", "guessed_client", "guessed_date", "is_listed", "total_rows"
        )
    )


def _value_counts(raw: DataFrame) -> DataFrame:
    """Count the occurrences (``copies``) of each ``value`` per client and field, keeping task size bounded.

    Spark's partial aggregation would hold all values from a task's files in one hash table before the shuffle.
    Pre-aggregating per Arrow batch avoids that and is enough to prevent skew from frequent values.
    """
    fields = MEMBER_FIELDS
    group_key = ["client_id", "field_name", "value"]

    def count_values_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for field in fields:
                values = pa.table(
                    {"client_id": batch["client_id"], "value": batch[field]}
                )
                counts = values.group_by(
                    values.column_names, use_threads=False
                ).aggregate([([], "count_all")])
                field_names = pa.repeat(
                    pa.scalar(field, batch[field].type), len(counts)
                )
                columns = [
                    counts["client_id"],
                    field_names,
                    counts["value"],
                    counts["count_all"],
                ]
                yield from pa.table(columns, [*group_key, "copies"]).to_batches()

    size_bytes = input_bytes(raw)
    parallelism = raw.sparkSession.sparkContext.defaultParallelism
    counts = raw.select(
        lineage.client_of_path(col("file_path")).alias("client_id"), *fields
    ).mapInArrow(
        count_values_per_batch,
        "client_id string, field_name string, value string, copies bigint",
    )
    partition_args = (
        [max(parallelism, size_bytes // PROFILED_BYTES_PER_TASK)]
        if size_bytes < _UNKNOWN_BYTES
        else []
    )
    return (
        counts.repartition(*partition_args, *group_key)
        .groupBy(*group_key)
        .agg(F.sum("copies").alias("copies"))
    )


def profile_fields(raw: DataFrame) -> DataFrame:
    """Compute row, null, blank and exact distinct counts and the maximum length, per client and raw field."""
    value_counts = _value_counts(raw)
    return value_counts.groupBy("client_id", "field_name").agg(
        F.sum("copies").alias("total_rows"),
        expr("sum(if(value IS NULL, copies, 0))").alias("null_rows"),
        expr("sum(if(trim(value) = '', copies, 0))").alias("blank_rows"),
        count("value").alias("distinct_values"),
        F.max(length("value")).alias("max_length"),
    )


def profile_birth_dates(raw: DataFrame) -> DataFrame:
    """Count total, ambiguous, future and implausibly old birth dates per client and date format.

    A slash-separated date is ambiguous if swapping its day and month gives a different valid date.
    """
    dates = with_lineage(raw).select(
        "client_id",
        "creation_date",
        cleaning.dob(col("dob")).alias("born"),
        cleaning.dob_format(col("dob")).alias("shape"),
    )
    return dates.groupBy(
        "client_id", expr("if(born IS NULL, 'unreadable', shape) AS dob_format")
    ).agg(
        count("*").alias("total_rows"),
        expr(
            "count_if(shape LIKE '%/%' AND day(born) <= 12 AND day(born) != month(born))"
        ).alias("ambiguous_rows"),
        expr("count_if(born > creation_date)").alias("future_rows"),
        expr(f"count_if(year(creation_date) - year(born) > {MAX_AGE_YEARS})").alias(
            "too_old_rows"
        ),
    )


def check_strict_dob_parsing(raw: DataFrame) -> DataFrame:
    """Count the birth dates in each file that a strict parser would fail on, and those it would leave null."""
    dob = col("dob")
    classified = raw.select(
        "file_path",
        when(cleaning.is_fatal_dob(dob), dob).alias("fatal"),
        cleaning.resembles_dob_format(dob).alias("claims_format"),
    )
    # Count by value first so that the full scan uses a hash aggregation; min() on strings requires a sort.
    value_counts = classified.groupBy("file_path", "fatal", "claims_format").agg(
        count("*").alias("copies")
    )
    return (
        value_counts.groupBy("file_path")
        .agg(
            expr("sum(if(fatal IS NULL, 0, copies))").alias("fatal_rows"),
            expr("sum(if(claims_format, 0, copies))").alias("missing_rows"),
            F.min("fatal").alias("first_fatal"),
        )
        .withColumn("loadable", col("fatal_rows") == 0)
    )
