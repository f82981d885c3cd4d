"""Compact small files and roll back bad loads."""

from __future__ import annotations

from functools import partial

from pyspark.sql.functions import col, count_if, lit

from rosterdock.jobs.erasure import PII_TABLES, exclude_erased_rows
from rosterdock.operators.joins import build_key_filter, replicate_rows
from rosterdock.schema import DELETE, INSERT
from rosterdock.session import run_concurrently
from rosterdock.sources.store import TableStore

MAX_FOLDERS = 100


def compact_small_files(store: TableStore, max_folders: int = MAX_FOLDERS) -> list[str]:
    """Compact tables with more than ``max_folders`` append commits and return their names.

    Table contents, change feeds and earlier versions are unaffected. Nothing is committed if no table qualifies.
    """
    fragmented_tables = [
        name
        for name, table in store.snapshot().tables.items()
        if len(table.appended) > max(max_folders, 1)
    ]
    if fragmented_tables:
        with store.transaction("gather small files") as transaction:
            run_concurrently(
                store.spark,
                *[partial(transaction.gather, name) for name in fragmented_tables],
            )
    return fragmented_tables


def restore_table(store: TableStore, table: str, version: int) -> int:
    """Restore a table to its contents at ``version``, excluding erased members. Return the committed version.

    Only differing rows are changed, by deleting their current copies and inserting the earlier ones, so change feed
    consumers see the restore. A single aggregation computes the diff; large tables are first filtered to rows in the feed.
    """
    with store.transaction(f"restore version {version}") as transaction:
        current_df = transaction.read(table)
        columns = transaction.tables[table].shown_columns
        previous_df = store.read(table, version)
        changed_df = store.changes(table, version + 1).select(*columns)
        row_images = current_df.withColumn("change_type", lit(DELETE)).unionByName(
            previous_df.withColumn("change_type", lit(INSERT)), allowMissingColumns=True
        )
        if transaction.dwarfs(table, changed_df):
            row_images = build_key_filter(changed_df)(row_images)
        count_exprs = [
            count_if(col("change_type") == change_type).alias(f"_{change_type}")
            for change_type in (DELETE, INSERT)
        ]
        diff_df = (
            row_images.groupBy(*columns)
            .agg(*count_exprs)
            .filter(f"_{DELETE} != _{INSERT}")
        )
        deletes, inserts = (
            diff_df.selectExpr(
                *columns,
                f"'{change_type}' AS change_type",
                f"_{change_type} AS _copies",
            )
            for change_type in (DELETE, INSERT)
        )
        if table in PII_TABLES:
            inserts = exclude_erased_rows(inserts, transaction)
        transaction.change(
            table, replicate_rows(deletes.unionByName(inserts), "_copies")
        )
    return transaction.version
