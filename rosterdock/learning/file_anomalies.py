"""Detect files that pass validation but deviate from their client's usual formats, null rates and values.

Swapped columns, a new export format or a newly empty field violate no validation rule, but they do shift the value
distribution of a feature (the ``trait`` column). Each file is compared with all other files from the same client using
a likelihood-ratio test (G-test) per feature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cbrt,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    ln,
    regexp_replace,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from rosterdock.functions import cleaning
from rosterdock.operators.joins import join_lookup
from rosterdock.operators.validation import filter_accepted, validate
from rosterdock.session import repartition_small_input
from rosterdock.sources.tables import materialize

# Scores are z-scores: standard deviations above the value expected by chance.
ANOMALY_THRESHOLD = 5.0
# A client's distributions vary between files by about the sampling error of this many rows. Without this correction,
# every very large file would be flagged for a negligible difference.
OVERDISPERSION_ROWS = 500

_FILE_COLUMNS = ("client_id", "file_path", "accepted_rows")


def _format_pattern(field: str) -> Column:
    """Collapse each run of letters to "a" and each run of digits to "9", e.g. "(9) 9-9" for a phone number."""
    return regexp_replace(regexp_replace(field, r"\p{L}+", "a"), r"\d+", "9")


def _letter_case(field: str) -> Column:
    text = col(field)
    has_lower = text.rlike(r"\p{Ll}")
    has_upper = text.rlike(r"\p{Lu}")
    return (
        when(has_upper & ~has_lower, "upper")
        .when(has_lower & ~has_upper, "lower")
        .when(text.isNotNull(), "mixed")
    )


def trait_counts(raw_df: DataFrame) -> DataFrame:
    """Count accepted rows by file, ``trait`` and ``value``."""
    raw_features = {
        "member_id_shape": _format_pattern("member_id"),
        "first_name_case": _letter_case("first_name"),
        "last_name_case": _letter_case("last_name"),
        "dob_format": cleaning.dob_format(col("dob")),
        "gender_code": col("gender"),
        "phone_shape": _format_pattern("phone"),
        "email_has_at_sign": col("email").contains("@").cast("string"),
        "zip_shape": _format_pattern("zip5"),
        "plan": col("plan_id"),
    }
    cleaned_features = {
        "born_in_future": expr("string(dob > creation_date)"),
        "born_on_first_of_month": expr("string(day(dob) = 1)"),
    }
    return (
        filter_accepted(validate(raw_df.withColumns(raw_features)))
        .withColumns(cleaned_features)
        .unpivot(
            ["client_id", "file_path"],
            [*raw_features, *cleaned_features],
            "trait",
            "value",
        )
        .groupBy(
            "client_id",
            "file_path",
            "trait",
            coalesce("value", lit("(missing)")).alias("value"),
        )
        .agg(count("*").alias("in_file"))
    )


def _with_totals(counts_df: DataFrame) -> DataFrame:
    """Add row totals per file, per client and per client value, plus the client's distinct value count (``choices``)."""
    client_counts_df = counts_df.groupBy("client_id", "trait", "value").agg(
        F.sum("in_file").alias("in_client")
    )
    totals = {
        ("file_path", "trait"): counts_df.groupBy("file_path", "trait").agg(
            F.sum("in_file").alias("accepted_rows")
        ),
        ("client_id", "trait", "value"): client_counts_df,
        ("client_id", "trait"): client_counts_df.groupBy("client_id", "trait").agg(
            F.sum("in_client").alias("client_rows"), count("*").alias("choices")
        ),
    }
    for join_keys, total_df in totals.items():
        counts_df = join_lookup(counts_df, total_df, join_keys)
    return counts_df


def _deviance(observed: Column, expected: Column) -> Column:
    return when(
        observed > 0, 2 * observed * ln(try_divide(observed, expected))
    ).otherwise(0.0)


def _score_features(counts_df: DataFrame) -> DataFrame:
    """Score each file and feature against the client's other files. ``most`` holds the top contributing value."""
    in_file, in_client, file_rows, client_rows = map(
        col, ("in_file", "in_client", "accepted_rows", "client_rows")
    )
    in_other_files = in_client - in_file
    file_weight = file_rows / client_rows
    deviance = _deviance(in_file, in_client * file_weight) + _deviance(
        in_other_files, in_client * (1 - file_weight)
    )
    shares = (in_file / file_rows).alias("file_share"), try_divide(
        in_other_files, client_rows - file_rows
    ).alias("usual_share")
    features_df = (
        _with_totals(counts_df)
        .groupBy(*_FILE_COLUMNS, "trait", "client_rows", "choices")
        .agg(
            F.sum(deviance).alias("surprise"),
            F.sum(in_client).alias("rows_with_its_values"),
            F.max(struct(F.round(deviance, 6), "value", *shares)).alias("most"),
        )
    )
    # Values absent from the file have no count row, so their deviance is added as a single term.
    absent_value_rows = client_rows - col("rows_with_its_values")
    g_statistic = col("surprise") + _deviance(
        absent_value_rows, absent_value_rows * (1 - file_weight)
    )
    dispersion = 1 + file_rows * (1 - file_weight) / OVERDISPERSION_ROWS
    dof = greatest(col("choices") - 1, lit(1))
    # The Wilson-Hilferty cube root transformation converts a chi-squared statistic to a z-score.
    variance = 2 / (9 * dof)
    z_score = (cbrt(g_statistic / dispersion / dof) - 1 + variance) / sqrt(variance)
    return features_df.withColumn("score", F.round(z_score, 2))


def _with_ranks(files_df: DataFrame) -> DataFrame:
    """Add each file's rank within its client as ``place``. Tied scores share a rank.

    The window runs over a client's distinct rounded scores, so its partitions stay small regardless of file count.
    """
    window = (
        Window.partitionBy("client_id")
        .orderBy(desc("score"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = (zeroifnull(F.sum("count").over(window)) + 1).alias("place")
    ranks_df = (
        files_df.groupBy("client_id", "score")
        .count()
        .select("client_id", "score", rank)
    )
    return join_lookup(files_df, ranks_df, ["client_id", "score"])


def rank_anomalous_files(raw_df: DataFrame) -> DataFrame:
    """Rank files with accepted rows within each client, reporting each file's most anomalous feature and value."""
    scores_df = _score_features(
        materialize(trait_counts(repartition_small_input(raw_df)), "trait-counts")
    )
    top_finding = F.max(
        struct("score", "trait", "most.value", "most.file_share", "most.usual_share")
    ).alias("finding")
    files_df = materialize(
        scores_df.groupBy(*_FILE_COLUMNS)
        .agg(top_finding)
        .select(*_FILE_COLUMNS, "finding.*"),
        "file-scores",
    )
    return _with_ranks(files_df).withColumn(
        "is_anomalous", col("score") > ANOMALY_THRESHOLD
    )
