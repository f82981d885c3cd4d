"""Model each file's expected row count to detect truncated deliveries.

The log row count is modelled as a client baseline plus a weekday effect plus a file kind effect. The terms are
backfitted using medians, so truncated files in the training data do not bias them downwards.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dayname,
    expm1,
    expr,
    greatest,
    instr,
    lit,
    log1p,
    percentile_approx,
    substr,
    when,
)

from rosterdock.functions.lineage import creation_date
from rosterdock.operators.joins import join_lookup
from rosterdock.sources.tables import materialize

SHORT_FILE_RATIO = 0.5
MIN_EXPECTED_ROWS = 0.5

# Factors are fitted in this order. Kind is refitted because it has the most influence on the initial client baselines.
_BACKFIT_ORDER = ("kind", "weekday", "kind")

Effects = Mapping[str, Mapping[str, float]]


def dated_files(audit_df: DataFrame) -> DataFrame:
    """Return one row per dated file in the audit table, with its maximum logged row count and the model features."""
    file_name = col("file_name")
    file_date = col("file_date")
    suffix = substr(file_name, instr(file_name, "_") + 11)
    kind = (
        when(suffix.rlike(r"\d{4}"), "correction")
        .when(suffix.rlike(r"^_2(?!\d)"), "second")
        .when(suffix.rlike(r"^_(?!1(?!\d))\d"), "further")
        .otherwise("first")
    )
    return (
        audit_df.groupBy("client_id", "file_name")
        .agg(greatest(F.max("total_rows"), lit(0)).alias("total_rows"))
        .withColumn("file_date", creation_date(file_name))
        .filter(file_date.isNotNull())
        .withColumns(
            {
                "log_size": log1p("total_rows"),
                "kind": kind,
                "weekday": dayname(file_date),
            }
        )
    )


def _median(value: Column) -> Column:
    return percentile_approx(value, 0.5)


def _sum_effects(effects: Effects) -> Column:
    """Sum the effects that apply to a file. Categories unseen in training contribute zero."""
    terms = [
        f"if({factor} = '{category}', {effect}D, 0)"
        for factor in effects
        for category, effect in effects[factor].items()
    ]
    return expr(" + ".join(sorted(terms)) or "0D")


def _fit_client_baselines(train_df: DataFrame, effects: Effects) -> DataFrame:
    return train_df.groupBy("client_id").agg(
        _median(col("log_size") - _sum_effects(effects)).alias("level")
    )


def fit_effects(train_df: DataFrame) -> Effects:
    """Fit the effects of the four file kinds and seven weekdays, shared across all clients."""
    effects: dict[str, dict[str, float]] = {}
    for factor in _BACKFIT_ORDER:
        with_baselines_df = join_lookup(
            train_df, _fit_client_baselines(train_df, effects), ["client_id"]
        )
        other_effects = {
            name: fitted for name, fitted in effects.items() if name != factor
        }
        residual = col("log_size") - col("level") - _sum_effects(other_effects)
        effects[factor] = dict(
            with_baselines_df.groupBy(factor).agg(_median(residual)).collect()
        )
    return effects


def flag_short_files(audit_df: DataFrame, train_before: date) -> DataFrame:
    """Train on files dated before ``train_before`` and return the rest with ``expected_rows`` and ``is_short``."""
    files_df = materialize(dated_files(audit_df), "dated-files")
    train_df = files_df.filter(col("file_date") < train_before)
    effects = fit_effects(train_df)
    baselines_df = _fit_client_baselines(train_df, effects)
    baseline = coalesce(
        "level", baselines_df.agg(_median(col("level"))).scalar(), lit(0.0)
    )
    expected_rows = greatest(
        expm1(baseline + _sum_effects(effects)), lit(MIN_EXPECTED_ROWS)
    )
    return (
        join_lookup(
            files_df.filter(col("file_date") >= train_before),
            baselines_df,
            ["client_id"],
        )
        .select(
            "client_id", "file_name", "total_rows", expected_rows.alias("expected_rows")
        )
        .withColumn(
            "is_short", col("total_rows") < SHORT_FILE_RATIO * col("expected_rows")
        )
    )
