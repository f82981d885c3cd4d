"""Publish copies of the serving table, partitioned for downstream consumers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_distinct, expr, lit

from rosterdock.functions.text import folder_label
from rosterdock.operators.joins import broadcast_if_small, join_lookup
from rosterdock.sources.store import TableStore

PUBLISHED_TABLE = "published_members"
ROUTED_TABLE = "routed_members"
DEFAULT_TARGET = "members_main"

_ROUTED_VERSION = "routed version"


def publish_members(
    store: TableStore, members: DataFrame, by_client: bool = False
) -> None:
    """Overwrite the published table with ``members``, partitioned by creation date and optionally by client."""
    with store.transaction("publish") as transaction:
        transaction.replace(
            PUBLISHED_TABLE,
            members,
            ["creation_date", "client_id"] if by_client else ["creation_date"],
        )


def read_published(store: TableStore, start_date: date, end_date: date) -> DataFrame:
    """Read published rows created from ``start_date`` to ``end_date`` inclusive, using partition pruning."""
    # Every row has a client, so a null is an empty ID that was read back from a partition path.
    return (
        store.read(PUBLISHED_TABLE)
        .filter(col("creation_date").between(start_date, end_date))
        .fillna({"client_id": ""})
    )


def _partition_value() -> str:
    return "if(partition_key = 'plan_id', plan_id, string(creation_date))"


def route_members(
    store: TableStore,
    members: DataFrame,
    sources: DataFrame,
    version: int | None = None,
) -> None:
    """Overwrite every target with its clients' rows, in one pass and one commit.

    Each target is the ``target=<name>/partition_key=<column>`` directory of the routed table, with one partition per value
    of that column. The write is skipped if ``version`` matches the last routed version.
    """
    if version is not None and version == store.snapshot().marks.get(_ROUTED_VERSION):
        return
    routes = broadcast_if_small(
        sources.select("client_id", "target_table", "partition_key")
    )
    partition_columns = {
        "target": folder_label(coalesce("target_table", lit(DEFAULT_TARGET))),
        "partition_key": expr(
            "if(partition_key = 'plan_id', 'plan_id', 'creation_date')"
        ),
        "partition": folder_label(expr(_partition_value())),
    }
    routed_df = (
        join_lookup(members, routes, ["client_id"])
        .withColumns(partition_columns)
        .select(*members.columns, *partition_columns)
    )
    with store.transaction("route") as transaction:
        if ROUTED_TABLE in transaction.tables:
            transaction.add_columns(ROUTED_TABLE, routed_df.schema)
        transaction.replace(ROUTED_TABLE, routed_df, list(partition_columns))
        transaction.marks[_ROUTED_VERSION] = version


def count_routed_members(store: TableStore, sources: DataFrame) -> DataFrame:
    """Count rows and distinct members per target and partition."""
    counts = (
        store.read(ROUTED_TABLE)
        .groupBy(
            "target", "partition_key", expr(_partition_value()).alias("partition_value")
        )
        .agg(
            count("*").alias("stored_rows"),
            count_distinct("member_id").alias("total_members"),
        )
    )
    target_names = sources.select(
        folder_label(col("target_table")).alias("target"), "target_table"
    ).distinct()
    return join_lookup(counts, target_names, ["target"]).select(
        coalesce("target_table", "target").alias("target_table"), *counts.columns[1:]
    )
