"""Process erasure requests for individual members or entire clients."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, lit

from rosterdock.functions.lineage import client_of_path
from rosterdock.operators.erasure import filter_erasure_targets, exclude_erasure_targets
from rosterdock.schema import DELETE
from rosterdock.session import run_concurrently
from rosterdock.sources.store import Snapshot, TableStore, Transaction
from rosterdock.sources.warehouse import (
    ERASED,
    MEMBERS,
    QUARANTINE,
    RELEASED,
    Warehouse,
)

PII_TABLES = (MEMBERS, QUARANTINE, RELEASED)

_REQUEST_COLUMNS = ("request_id", "member_id", "client_id", "requested_at")


def exclude_erased_rows(
    df: DataFrame, snapshot: Snapshot, requests: DataFrame | None = None
) -> DataFrame:
    """Filter out cleaned rows that match a recorded erasure or any of the additional ``requests``."""
    if snapshot.has_rows(ERASED):
        df = exclude_erasure_targets(df, snapshot.read(ERASED))
    return df if requests is None else exclude_erasure_targets(df, requests)


def _remember(transaction: Transaction, requests: DataFrame) -> None:
    incoming = requests.select(*_REQUEST_COLUMNS)
    transaction.append(
        ERASED,
        (
            incoming.subtract(transaction.read(ERASED))
            if transaction.has_rows(ERASED)
            else incoming
        ),
    )


def erase_members(warehouse: Warehouse, requests: DataFrame) -> int:
    """Delete matching rows from the serving table, emitting a change row for each. Return the committed version.

    The rows are also deleted from quarantine and excluded from future loads. They remain in earlier versions;
    use ``purge_warehouse`` to create a copy without that history.
    """
    with warehouse.transaction("erase") as transaction:

        def erase_from_table(table: str) -> None:
            deletes = filter_erasure_targets(
                transaction.read(table), requests
            ).withColumn("change_type", lit(DELETE))
            transaction.change(
                table,
                deletes,
                unchanged=exclude_erasure_targets(
                    transaction.read_for_update(table), requests
                ),
            )

        delete_tasks = [
            partial(erase_from_table, table)
            for table in PII_TABLES
            if transaction.has_rows(table)
        ]
        run_concurrently(
            warehouse.spark, *delete_tasks, partial(_remember, transaction, requests)
        )
    return transaction.version


def _with_client_id(df: DataFrame) -> DataFrame:
    return (
        df
        if "client_id" in df.columns
        else df.withColumn("client_id", client_of_path(col("file_path")))
    )


def _apply_erasure_requests(df: DataFrame, requests: DataFrame) -> DataFrame:
    return exclude_erasure_targets(_with_client_id(df), requests).select(*df.columns)


def _import_into_new_store(target: TableStore, tables: Mapping[str, DataFrame]) -> None:
    if target.latest_version():
        raise ValueError(
            f"{target.root} has earlier versions, which could hold erased rows; purge into a new store."
        )
    target.import_tables(**tables)


def purge_tables(
    tables: Mapping[str, DataFrame], requests: DataFrame, target: TableStore
) -> None:
    """Copy the tables to a new store, filtering first so that rows matching ``requests`` never reach its files.

    The owner is responsible for deleting the original tables once readers have migrated.
    """
    _import_into_new_store(
        target,
        {name: _apply_erasure_requests(df, requests) for name, df in tables.items()},
    )


def purge_warehouse(warehouse: Warehouse, target: Warehouse) -> None:
    """Copy the current tables to a new warehouse, omitting the version history that still contains erased rows."""
    snapshot = warehouse.snapshot()
    # Use a store with no declared tables so that columns added to the serving table carry over.
    target_store = TableStore(target.spark, target.root)
    _import_into_new_store(
        target_store, {name: snapshot.read(name) for name in snapshot.tables}
    )


def build_purge_report(
    tables: Mapping[str, DataFrame], purged_store: TableStore
) -> DataFrame:
    """Return row counts per table and client: before the purge, read back after it, and the difference."""
    tagged_dfs = [
        _with_client_id(df).select(
            lit(name).alias("source_table"),
            "client_id",
            lit(is_purged).alias("is_purged"),
        )
        for name, original_df in tables.items()
        for df, is_purged in ((original_df, False), (purged_store.read(name), True))
    ]
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("source_table", "client_id")
        .agg(
            expr("count_if(NOT is_purged)").alias("rows_before"),
            count_if("is_purged").alias("rows_after"),
        )
        .withColumn("rows_erased", col("rows_before") - col("rows_after"))
    )
