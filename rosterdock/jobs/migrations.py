"""Evolve the schemas of existing tables without breaking their readers."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_except, col, lit, size, when
from pyspark.sql.types import StructType

from rosterdock.functions.text import TYPE_VALIDATORS
from rosterdock.operators.layouts import get_registered_columns, infer_received_columns
from rosterdock.schema import MEMBER_FIELDS, SERVING_COLUMNS, WORKING_COLUMNS
from rosterdock.sources.files import pack_small_files
from rosterdock.sources.store import TableStore
from rosterdock.sources.tables import reused
from rosterdock.sources.warehouse import MEMBERS, Warehouse, added_columns

# Headers with more names than this are treated as malformed and contribute no columns.
MAX_HEADER_NAMES = 1_000


def _get_rejection_reason(
    name: str, data_type: str, existing_types: Mapping[str, str]
) -> str | None:
    """Return the reason a column cannot be added to the serving table, or ``None`` if it can."""
    if not re.fullmatch(r"[a-z][a-z0-9_]*", name) or name in (
        *SERVING_COLUMNS,
        *WORKING_COLUMNS,
    ):
        return "the name is reserved or no plain lower-case word"
    if data_type not in (*TYPE_VALIDATORS, "string"):
        return f"{data_type} is no type of the registry"
    if existing_types.get(name, data_type) != data_type:
        return f"it is stored as {existing_types[name]} and needs a migration to {data_type}"
    return None


def add_member_columns(warehouse: Warehouse, approved_types: Mapping[str, str]) -> None:
    """Add any missing columns in ``approved_types`` (column name to data type) to the serving table.

    Existing rows read them as null and are not rewritten. Later loads populate them from source columns of the same name.
    """
    existing_types = added_columns(warehouse.snapshot())
    for name, data_type in approved_types.items():
        if reason := _get_rejection_reason(name, data_type, existing_types):
            raise ValueError(f"Cannot add column {name!r}: {reason}.")
    if missing_fields := [
        f"`{name}` {data_type}"
        for name, data_type in approved_types.items()
        if name not in existing_types
    ]:
        with warehouse.transaction("add columns") as transaction:
            transaction.add_columns(
                MEMBERS, StructType.fromDDL(", ".join(missing_fields))
            )


def _add_compatible_columns(
    warehouse: Warehouse, columns_df: DataFrame
) -> dict[str, str]:
    requested_types = dict(sorted(columns_df.collect()))
    existing_types = added_columns(warehouse.snapshot())
    rejections = {
        name: reason
        for name, data_type in requested_types.items()
        if (reason := _get_rejection_reason(name, data_type, existing_types))
    }
    add_member_columns(
        warehouse,
        {
            name: data_type
            for name, data_type in requested_types.items()
            if name not in rejections
        },
    )
    return rejections


def reconcile_with_registry(
    warehouse: Warehouse, sources: DataFrame, registry: DataFrame
) -> dict[str, str]:
    """Add every column registered for an active client to the serving table.

    Return the columns that need manual review, mapped to their rejection reasons.
    """
    return _add_compatible_columns(warehouse, get_registered_columns(sources, registry))


def add_inferred_columns(warehouse: Warehouse, chunks_df: DataFrame) -> dict[str, str]:
    """Like ``reconcile_with_registry``, but add every column found in the files, inferring its type from its values.

    There is no approval step, so a sender's typo also becomes a column. Use this in development, not production. A file
    with a malformed header is rejected individually and reported under its path.
    """
    is_malformed = size("names") > MAX_HEADER_NAMES
    has_extra_columns = size(array_except("names", lit(list(MEMBER_FIELDS)))) > 0
    candidates_df = chunks_df.filter(
        when(is_malformed, col("is_first")).otherwise(has_extra_columns)
    )
    with pack_small_files(warehouse.spark), reused(
        candidates_df, chunks_df
    ) as cached_df:
        malformed_files = (
            cached_df.filter(is_malformed).select("file_path", size("names")).collect()
        )
        rejections = {
            path: f"its header has {n_names:,} names"
            for path, n_names in malformed_files
        }
        return rejections | _add_compatible_columns(
            warehouse, infer_received_columns(cached_df.filter(~is_malformed))
        )


def migrate_column_type(
    store: TableStore,
    tables: Sequence[str],
    column: str,
    convert: Callable[[Column], Column],
    interim_name: str,
) -> None:
    """Change a column's type in three commits, keeping the old column readable until the last one.

    The first adds the new column as ``interim_name``, the second backfills it, and the third drops the old column
    and renames the new one to replace it. Only the backfill writes data.
    """
    converted = convert(col(column)).alias(interim_name)
    with store.transaction(f"add {interim_name}") as transaction:
        for table in tables:
            transaction.add_columns(
                table, transaction.read(table).select(converted).schema
            )
    with store.transaction(f"backfill {interim_name}") as transaction:
        backfilled_tables = {
            table: transaction.read(table).withColumn(interim_name, converted)
            for table in tables
        }
        transaction.replace_all(backfilled_tables)
    with store.transaction(f"retire the old {column}") as transaction:
        for table in tables:
            transaction.hand_over_column(table, column, interim_name)
