"""Detect schema drift from the nine standard columns by checking files against their headers and the schema registry.

All operators that read files take them as the chunks produced by ``sources.csv_text``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_size,
    array_union,
    bool_and,
    coalesce,
    col,
    count_if,
    element_at,
    explode,
    expr,
    lit,
    posexplode_outer,
    struct,
    when,
    zeroifnull,
)

from rosterdock.functions import csv_lines, lineage
from rosterdock.functions.text import TYPE_VALIDATORS
from rosterdock.operators.joins import broadcast_if_small, join_lookup
from rosterdock.operators.validation import with_lineage
from rosterdock.schema import MEMBER_FIELDS


def _file_name() -> Column:
    return lineage.file_name(col("file_path")).alias("file_name")


def _parse_lines(chunks: DataFrame) -> DataFrame:
    """Explode chunks into one row per ``line`` with its parsed ``fields``.

    An empty chunk yields one null line so that its file is not dropped. ``opens_file`` is true for one row per file.
    """
    lines = chunks.select("*", posexplode_outer("body").alias("line_no", "line"))
    is_first_row = col("is_first") & (zeroifnull("line_no") == 0)
    return lines.withColumns(
        {"fields": csv_lines.fields(col("line")), "opens_file": is_first_row}
    )


def ragged_lines(chunks: DataFrame) -> DataFrame:
    """Count the rows in each file that have fewer or more fields than the header, or that repeat the header."""
    field_count = array_size("fields")
    counts = {
        "total_rows": F.count("line"),
        "short_rows": count_if(field_count < col("header_fields")),
        "long_rows": count_if(field_count > col("header_fields")),
        "header_repeats": count_if(col("line") == col("header")),
    }
    return (
        _parse_lines(
            chunks.withColumn("header_fields", zeroifnull(array_size("names")))
        )
        .groupBy("file_path", "header_fields")
        .agg(*[count.alias(name) for name, count in counts.items()])
        .select(_file_name(), "header_fields", *counts)
    )


def get_registered_layouts(sources: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the ``registered`` column names and ``registered_types`` of each client with a layout in the registry."""
    layouts = registry.select(
        "schema_id",
        csv_lines.column_names(col("field_list.field_name")).alias("registered"),
        col("field_list.field_type").alias("registered_types"),
    )
    return (
        sources.select("client_id", "schema_id")
        .join(layouts, "schema_id")
        .drop("schema_id")
    )


def _with_registered_layout(
    df: DataFrame, sources: DataFrame, registry: DataFrame
) -> DataFrame:
    """Add the registered layout of each file's client, defaulting to the standard column names."""
    files = df.withColumn("client_id", lineage.client_of_path(col("file_path")))
    return join_lookup(
        files, get_registered_layouts(sources, registry), ["client_id"]
    ).withColumn("registered", coalesce("registered", lit(list(MEMBER_FIELDS))))


def with_registered_names(
    chunks: DataFrame, sources: DataFrame, registry: DataFrame
) -> DataFrame:
    """Map renamed header columns back to their registered names.

    A column counts as renamed if it is not in the client's layout and the column registered at its position is missing
    from the file. Names are left unchanged for clients without a layout.
    """
    is_renamed = "NOT array_contains(registered, name) AND NOT array_contains(names, get(registered, place))"
    names = expr(
        f"transform(names, (name, place) -> if({is_renamed}, get(registered, place), name))"
    )
    layouts = broadcast_if_small(get_registered_layouts(sources, registry))
    files = join_lookup(
        with_lineage(chunks, recover_names=True), layouts, ["client_id"]
    )
    return files.withColumn("names", names).select(*chunks.columns)


def _registered_type(name: Column) -> Column:
    return element_at(
        "registered_types", csv_lines.position_of(col("registered"), name)
    )


def _non_standard_names(names_column: str) -> Column:
    return array_except(names_column, lit([*MEMBER_FIELDS, "", None]))


def schema_drift(
    chunks: DataFrame, sources: DataFrame, registry: DataFrame
) -> DataFrame:
    """Report missing, added, repeated and moved columns in each file's header, relative to the registered layout."""
    name = col("field_name")
    drift_sql = """
        CASE WHEN file_position IS NULL THEN 'missing'
             WHEN registered_position IS NULL THEN 'added'
             WHEN size(array_remove(names, field_name)) < size(names) - 1 THEN 'repeated'
             WHEN file_position != registered_position THEN 'moved' END
    """
    return (
        _with_registered_layout(chunks.filter("is_first"), sources, registry)
        .withColumn("field_name", explode(array_union("names", "registered")))
        .filter(name != "")
        .withColumn("file_position", csv_lines.position_of(col("names"), name))
        .withColumn(
            "registered_position", csv_lines.position_of(col("registered"), name)
        )
        .select(
            _file_name(),
            name,
            expr(drift_sql).alias("drift"),
            "file_position",
            "registered_position",
        )
        .filter("drift IS NOT NULL")
    )


def _extract_added_values(chunks: DataFrame) -> DataFrame:
    """Return one row per ``value`` in a non-standard column, with the column's ``field_name``."""
    columns = chunks.withColumn("field_name", explode(_non_standard_names("names")))
    columns = columns.withColumn(
        "position", csv_lines.position_of(col("names"), col("field_name"))
    )
    return _parse_lines(columns).withColumn(
        "value", csv_lines.field_at(col("fields"), col("position"))
    )


def infer_added_columns(chunks: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, per client and non-standard column."""
    value = col("value")
    candidate_types = [
        when(F.min(when(value.isNotNull(), is_valid(value))), name)
        for name, is_valid in TYPE_VALIDATORS.items()
    ]
    return (
        _extract_added_values(chunks)
        .groupBy(
            lineage.client_of_path(col("file_path")).alias("client_id"), "field_name"
        )
        .agg(
            count_if("opens_file").alias("file_count"),
            F.count(value).alias("filled_values"),
            coalesce(*candidate_types, lit("string")).alias("inferred_type"),
        )
    )


def type_violations(
    chunks: DataFrame, sources: DataFrame, registry: DataFrame
) -> DataFrame:
    """Count the values that do not match the registered type, per file and registered non-standard column.

    Values are validated against every type first, so only the aggregated counts need to be joined with the registry.
    """
    value = col("value")
    name = col("field_name")
    field_type = col("field_type")
    invalid_by_type = {
        type_name: when(~is_valid(value), value)
        for type_name, is_valid in TYPE_VALIDATORS.items()
    }
    violation_aggs = [
        struct(
            F.count(invalid_value).alias("count"), F.min(invalid_value).alias("first")
        ).alias(type_name)
        for type_name, invalid_value in invalid_by_type.items()
    ]
    stats = (
        _extract_added_values(chunks)
        .groupBy("file_path", name)
        .agg(F.count(value).alias("filled_values"), *violation_aggs)
    )
    violations = coalesce(
        *[
            when(field_type == type_name, col(type_name))
            for type_name in TYPE_VALIDATORS
        ]
    )
    return (
        _with_registered_layout(stats, sources, registry)
        .filter(array_contains("registered", name))
        .withColumn("field_type", _registered_type(name))
        .withColumns(
            {
                "bad_values": zeroifnull(violations["count"]),
                "first_bad": violations["first"],
            }
        )
        .select(
            _file_name(), name, field_type, "filled_values", "bad_values", "first_bad"
        )
    )


def _resolve_common_types(columns: DataFrame, field_type: Column) -> DataFrame:
    """Widen the non-null ``field_type`` values of each ``field_name`` to their narrowest common type."""
    type_checks = {name: field_type == name for name in TYPE_VALIDATORS} | {
        "double": field_type.isin("int", "double")
    }
    common_type = coalesce(
        *[when(bool_and(check), name) for name, check in type_checks.items()],
        lit("string"),
    )
    return columns.groupBy("field_name").agg(common_type.alias("field_type"))


def get_registered_columns(sources: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the non-standard columns registered for active clients, each with its common type across clients."""
    columns = get_registered_layouts(sources.filter("is_active"), registry)
    columns = columns.withColumn(
        "field_name", explode(_non_standard_names("registered"))
    )
    return _resolve_common_types(
        columns, coalesce(_registered_type(col("field_name")), lit("string"))
    )


def infer_received_columns(chunks: DataFrame) -> DataFrame:
    """Return the non-standard columns received from any client, each with an inferred type that fits all its values.

    Files whose first line has no ``member_id`` column are skipped, as that line may be a member record, not a header.
    """
    inferred = infer_added_columns(chunks.filter(array_contains("names", "member_id")))
    return _resolve_common_types(
        inferred, when(col("filled_values") > 0, col("inferred_type"))
    )
