"""Downstream tables updated incrementally from the change feed, without rescanning the serving table."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rosterdock.functions.changes import change_sign
from rosterdock.jobs.tallies import AggregateTable
from rosterdock.operators.joins import replicate_rows
from rosterdock.schema import SERVING_COLUMNS
from rosterdock.sources.store import TableStore, Transaction
from rosterdock.sources.warehouse import MEMBERS, Warehouse


class ChangeFeedConsumer(ABC):
    """A table initialized from a serving table snapshot and updated by change rows, which may arrive in any order."""

    def __init__(self, store: TableStore, table: str) -> None:
        self.store = store
        self.table = table
        self._applied = f"last version in {table}"

    def read(self) -> DataFrame:
        """Read the table as of the last applied change."""
        return self.store.read(self.table)

    def last_version(self) -> int | None:
        """Return the last applied serving table version, or ``None`` if this table is not initialized."""
        return self.store.snapshot().marks.get(self._applied)

    def start_from(self, snapshot: DataFrame, version: int = 0) -> None:
        """Initialize the table from the serving table snapshot at ``version``. No-op if already initialized."""
        if self.last_version() is None:
            with self.store.transaction(f"build {self.table}") as transaction:
                self._add(transaction, snapshot.withColumn("copies", lit(1)))
                transaction.marks[self._applied] = version

    def refresh(self, changes: DataFrame, up_to: int | None = None) -> None:
        """Apply change feed commits newer than the last applied version. Nothing is written if there are none."""
        commit_version = col("commit_version")
        applied_version = self.last_version()
        if applied_version is None:
            raise ValueError(
                f"Table {self.table} has to start from a snapshot before it can be refreshed."
            )
        pending_df = changes.filter(
            commit_version > applied_version
            if up_to is None
            else commit_version.between(applied_version + 1, up_to)
        )
        latest_version = pending_df.agg(F.max(commit_version)).first()[0]
        if latest_version is not None:
            with self.store.transaction(f"refresh {self.table}") as transaction:
                self.apply(transaction, pending_df)
                transaction.marks[self._applied] = latest_version

    def catch_up(self, warehouse: Warehouse) -> None:
        """Sync to the warehouse's latest version. Only the first call reads the serving table."""
        snapshot = warehouse.snapshot()
        applied_version = self.last_version()
        if applied_version is None:
            self.start_from(snapshot.read(MEMBERS), snapshot.version)
        elif applied_version > snapshot.version:
            raise ValueError(
                f"Table {self.table} is at version {applied_version}, so it follows another warehouse."
            )
        else:
            self.refresh(
                warehouse.changes(MEMBERS, applied_version + 1, snapshot.version)
            )

    def apply(self, transaction: Transaction, changes: DataFrame) -> None:
        """Apply change rows from any commits. The caller must ensure that each row is applied exactly once."""
        self._add(transaction, changes.withColumn("copies", change_sign()))

    @abstractmethod
    def _add(self, transaction: Transaction, df: DataFrame) -> None:
        """Apply serving rows whose ``copies`` column is a count delta: positive to add, negative to remove."""


class Replica(ChangeFeedConsumer):
    """A replica of the serving table, stored as a count per distinct row.

    A count goes negative when a delete arrives before its matching insert, and is offset when the insert arrives.
    """

    def __init__(self, store: TableStore) -> None:
        super().__init__(store, "replica")
        key_columns = tuple(dict.fromkeys(("client_id", *SERVING_COLUMNS)))
        self._rows = AggregateTable(
            self.table, key_columns, {"copies": "sum"}, keep="copies != 0"
        )

    def read(self) -> DataFrame:
        """Return the serving table's rows, including duplicates."""
        return replicate_rows(
            super().read().select(*SERVING_COLUMNS, "copies"), "copies"
        )

    def _add(self, transaction: Transaction, df: DataFrame) -> None:
        self._rows.add(transaction, df)


class MemberTotals(ChangeFeedConsumer):
    """A gold table of ``total_members`` per non-null value of the ``by`` column.

    Distinct counts are not additive: an ID can be stored under several names, and deleting one keeps the member.
    A second table therefore counts each member's rows, and the total changes when a count starts or stops being positive.
    """

    def __init__(self, store: TableStore, by: str) -> None:
        super().__init__(store, f"members_by_{by}")
        self.by = by
        self._memberships = AggregateTable(
            f"member_rows_by_{by}",
            (by, "member_id"),
            {"copies": "sum"},
            keep="copies != 0",
        )
        self._totals = AggregateTable(
            self.table, (by,), {"total_members": "sum"}, keep="total_members > 0"
        )

    def _add(self, transaction: Transaction, df: DataFrame) -> None:
        count_changes = self._memberships.add(
            transaction, df.filter(col(self.by).isNotNull())
        )
        self._totals.add(
            transaction,
            count_changes.filter("copies > 0").withColumn(
                "total_members", change_sign()
            ),
        )
