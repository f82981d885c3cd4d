"""Table-driven checks and transformations per client, so that onboarding a client needs no code changes.

Rules are treated as data: they are aggregated into one row per client, joined to the feed and evaluated per row, so
the query plan is the same regardless of the number of clients.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_list,
    elt,
    expr,
    flatten,
    length,
    lit,
    lower,
    sort_array,
    split,
    struct,
    trim,
    upper,
    when,
)

from rosterdock.functions.lineage import client_of_path
from rosterdock.functions.text import is_blank, matches
from rosterdock.operators.joins import broadcast_if_small, join_lookup
from rosterdock.schema import MEMBER_FIELDS

_STEP_COLUMNS = {field: f"_steps_{field}" for field in MEMBER_FIELDS}


def _filter_enabled_rules(rules: DataFrame) -> DataFrame:
    return rules.filter(col("is_enabled") & col("field_name").isin(*MEMBER_FIELDS))


def _join_on_client(raw_df: DataFrame, client_rules: DataFrame) -> DataFrame:
    if "client_id" in raw_df.columns:
        return join_lookup(raw_df, broadcast_if_small(client_rules), ["client_id"])
    return _join_on_client(
        raw_df.withColumn("client_id", client_of_path(col("file_path"))), client_rules
    ).drop("client_id")


def _build_client_checks(rules: DataFrame) -> DataFrame:
    """Collect each client's valid checks, deduplicated so that a check with several rule ids is evaluated once."""
    kind = col("rule_kind")
    argument = col("rule_arg")
    needs_no_argument = kind.isin("required", "digits")
    is_valid_check = (
        needs_no_argument
        | (kind.isin("prefix", "one_of") & argument.isNotNull())
        | ((kind == "max_length") & matches(argument, r"\d{1,9}"))
    )
    check = struct(
        array_position(lit(list(MEMBER_FIELDS)), col("field_name"))
        .cast("int")
        .alias("field"),
        kind.alias("kind"),
        argument.alias("argument"),
        when(kind == "one_of", split(argument, r"\|")).alias("choices"),
        "rule_ids",
    )
    return (
        _filter_enabled_rules(rules)
        .filter(is_valid_check)
        .withColumn("rule_arg", when(~needs_no_argument, argument))
        .groupBy("client_id", "field_name", "rule_kind", "rule_arg")
        .agg(collect_list("rule_id").alias("rule_ids"))
        .groupBy("client_id")
        .agg(collect_list(check).alias("_checks"))
    )


def _fails_check(check: Column) -> Column:
    """Return whether the row fails the check. Except for ``required``, a null value yields null, which passes."""
    value = elt(check["field"], *MEMBER_FIELDS)
    kind = check["kind"]
    return (
        when(kind == "required", is_blank(value))
        .when(kind == "prefix", ~value.startswith(check["argument"]))
        .when(kind == "one_of", ~array_contains(check["choices"], value))
        .when(kind == "max_length", length(value) > check["argument"].cast("int"))
        .when(kind == "digits", ~matches(value, r"\d++"))
    )


def _evaluate_checks(df: DataFrame) -> DataFrame:
    failed_rule_ids = coalesce(
        sort_array(flatten(F.filter("_checks", _fails_check)["rule_ids"])), array()
    )
    return df.withColumn("failed_rules", failed_rule_ids).drop("_checks")


def _build_client_steps(rules: DataFrame) -> DataFrame:
    """Reduce the configured transformations to an equivalent sequence of at most 13 steps per client and field.

    Only the first fill can see a null. Trimming is idempotent, and alternating case conversions converge after three
    steps. It is therefore enough to keep the first and last rule of each kind on either side of that fill.
    """
    field_keys = ["client_id", "field_name"]
    step = struct("rule_id", "rule_kind", "rule_arg").alias("step")
    fill_rules = _filter_enabled_rules(rules).filter(
        "rule_kind = 'fill' AND rule_arg IS NOT NULL"
    )
    first_fills = fill_rules.groupBy(*field_keys).agg(F.min(step).alias("step"))
    normalization_rules = (
        join_lookup(
            _filter_enabled_rules(rules).filter(
                "rule_kind IN ('trim', 'upper', 'lower')"
            ),
            first_fills,
            field_keys,
        )
        .groupBy(*field_keys, "rule_kind", expr("rule_id > step.rule_id AS after_fill"))
        .agg(
            array_distinct(array(F.min("rule_id"), F.max("rule_id"))).alias("rule_ids")
        )
        .selectExpr(
            *field_keys,
            "explode(rule_ids) AS rule_id",
            "rule_kind",
            "string(NULL) AS rule_arg",
        )
    )
    sorted_step_exprs = [
        expr(
            f"sort_array(collect_list(step) FILTER (WHERE field_name = '{name}')) AS {column}"
        )
        for name, column in _STEP_COLUMNS.items()
    ]
    return (
        first_fills.union(normalization_rules.select(*field_keys, step))
        .groupBy("client_id")
        .agg(*sorted_step_exprs)
    )


def _apply_step(value: Column, step: Column) -> Column:
    kind = step["rule_kind"]
    return (
        when(kind == "trim", trim(value))
        .when(kind == "upper", upper(value))
        .when(kind == "lower", lower(value))
        .otherwise(coalesce(value, step["rule_arg"]))
    )


def _apply_steps(df: DataFrame) -> DataFrame:
    # Clients without rules yield null. No step turns a string into null, so falling back to the input value is safe.
    transformed_cols = {
        field: coalesce(aggregate(column, field, _apply_step), field)
        for field, column in _STEP_COLUMNS.items()
    }
    return df.withColumns(transformed_cols).drop(*_STEP_COLUMNS.values())


def with_failed_rules(raw_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``failed_rules``: the ids of the client's checks that the row's raw values fail, in ascending order."""
    return _evaluate_checks(_join_on_client(raw_df, _build_client_checks(rules)))


def apply_transforms(raw_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply each client's transformations to its raw rows, in rule id order for each field."""
    return _apply_steps(_join_on_client(raw_df, _build_client_steps(rules)))


def transform_and_check(raw_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply transformations, then checks, using one join. A second join on the client would reintroduce data skew."""
    return _evaluate_checks(
        _apply_steps(
            _join_on_client(
                raw_df,
                _build_client_steps(rules).join(
                    _build_client_checks(rules), "client_id", "full"
                ),
            )
        )
    )
