"""Validate raw rows against client-specific rules as a separate step before the load."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rosterdock.operators.client_rules import with_failed_rules
from rosterdock.session import repartition_small_input
from rosterdock.sources.store import TableStore
from rosterdock.sources.tables import reused

FAILED_TABLE = "quarantine"
PASSED_TABLE = "passed"


def split_by_client_rules(
    store: TableStore, raw_df: DataFrame, rules: DataFrame
) -> None:
    """Append failing rows (with the failed rule IDs) and passing rows to separate tables in one commit."""
    validated_df = with_failed_rules(repartition_small_input(raw_df), rules)
    with store.transaction("check client rules") as transaction, reused(
        validated_df, raw_df
    ) as cached_df:
        transaction.append(FAILED_TABLE, cached_df.filter("size(failed_rules) > 0"))
        transaction.append(
            PASSED_TABLE,
            cached_df.filter("size(failed_rules) = 0").drop("failed_rules"),
        )
