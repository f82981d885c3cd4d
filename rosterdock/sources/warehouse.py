"""The serving, quarantine and audit tables, which every load updates together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterdock.schema import (
    AUDIT_SCHEMA,
    QUARANTINE_SCHEMA,
    SERVING_COLUMNS,
    SERVING_SCHEMA,
)
from rosterdock.sources.store import Snapshot, TableStore

MEMBERS = "members"
QUARANTINE = "quarantine"
AUDIT = "audit"
# Repaired rows released from quarantine by replays, with their original rejection reasons.
RELEASED = "released"
# Completed erasure requests. No later load, replay or restore reintroduces the erased rows.
ERASED = "erased"


class Warehouse(TableStore):
    """A store with the current ``members``, the rejected rows in ``quarantine`` and an ``audit`` row per file."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(
            spark,
            root,
            {
                MEMBERS: SERVING_SCHEMA,
                QUARANTINE: QUARANTINE_SCHEMA,
                AUDIT: AUDIT_SCHEMA,
            },
        )

    def adopt(self, **tables: DataFrame) -> None:
        """Import serving, quarantine or audit tables from another system.

        Columns are matched by name and upcast where needed. Missing columns become null and extra ones are dropped.
        """
        self.import_tables(
            **{name: df.to(self.declared[name]) for name, df in tables.items()}
        )

    def register_views(self, version: int | None = None) -> None:
        """Register the three tables as temporary views, all at the same version."""
        snapshot = self.snapshot(version)
        for name in self.declared:
            snapshot.read(name).createOrReplaceTempView(name)


def added_columns(snapshot: Snapshot) -> dict[str, str]:
    """Return a name-to-type mapping of the approved columns added to the serving table."""
    return {
        column.name: column.dataType.simpleString()
        for column in snapshot.tables[MEMBERS].schema
        if column.name not in SERVING_COLUMNS and not column.name.startswith("_")
    }
