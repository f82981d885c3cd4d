"""Fault injection to verify that a restarted job neither loses nor duplicates rows."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, suppress

from pyspark.sql import DataFrame

from rosterdock.sources.store import Transaction
from rosterdock.sources.warehouse import Warehouse


class InjectedFailure(Exception):
    """Raised to simulate a crash during a recovery drill."""


class _CrashingTransaction(Transaction):
    def change(self, name: str, changes: DataFrame, *args: object) -> DataFrame:
        raise InjectedFailure(
            f"Recovery drill: stopped on purpose before upserting {name}."
        )


class CrashingWarehouse(Warehouse):
    """A warehouse whose loads fail after writing quarantine rows and before upserting into the serving table."""

    transaction_type = _CrashingTransaction


@contextmanager
def crashing(warehouse: Warehouse) -> Iterator[Warehouse]:
    """Yield a fault-injecting warehouse over the same tables. Raise if the load commits a batch instead of crashing."""
    initial_version = warehouse.latest_version()
    with suppress(InjectedFailure):
        yield CrashingWarehouse(warehouse.spark, warehouse.root)
    if warehouse.latest_version() != initial_version:
        raise RuntimeError("The recovery drill committed a batch without crashing.")
