"""Aggregate tables that are updated incrementally from new rows only.

Sum, min and max are independent of row order and batch boundaries, so the table is the only state required.
Late-arriving rows are always accepted, and no state accumulates in executor memory.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, struct

from rosterdock.operators.joins import join_lookup
from rosterdock.schema import DELETE, INSERT, POSTIMAGE, PREIMAGE
from rosterdock.session import cached
from rosterdock.sources.store import Transaction

# SQL templates that merge a stored aggregate with the batch aggregate; either may be null.
_MERGE_EXPRESSIONS = {
    "sum": "zeroifnull(stored.{0}) + {0}",
    "min": "least(stored.{0}, {0})",
    "max": "greatest(stored.{0}, {0})",
}


@dataclass(frozen=True)
class AggregateTable:
    """An aggregate table with one row per ``key``, partitioned by the first key column.

    measures: maps each input column to its aggregate function: "sum", "min" or "max".
    derived: additional columns, as SQL expressions over the key and measures.
    keep: a SQL predicate on the measures; rows that no longer satisfy it are deleted.
    """

    table: str
    key: tuple[str, ...]
    measures: Mapping[str, str]
    derived: Mapping[str, str] = field(default_factory=dict)
    keep: str = "true"

    def add(self, transaction: Transaction, df: DataFrame) -> DataFrame:
        """Merge ``df`` into the aggregates, scanning it once, and return the table's change records."""
        aggregates = [
            expr(f"{agg_func}({name}) AS {name}")
            for name, agg_func in self.measures.items()
        ]
        batch_df = df.groupBy(*self.key).agg(*aggregates)
        if not transaction.has_rows(self.table):
            return self._apply(
                transaction,
                batch_df.filter(self.keep).withColumn("change_type", lit(INSERT)),
            )
        with cached(batch_df):
            stored_df = transaction.read_for_update(self.table, batch_df, self.key)
            return self._apply(transaction, self._changes(stored_df, batch_df))

    def _apply(self, transaction: Transaction, changes_df: DataFrame) -> DataFrame:
        derived_columns = {
            name: expr(expression) for name, expression in self.derived.items()
        }
        return transaction.change(
            self.table, changes_df.withColumns(derived_columns), self.key[0], self.key
        )

    def _changes(self, stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        preimage_df = stored_df.select(
            *self.key, struct(*self.measures).alias("stored")
        )
        merged_measures = {
            name: expr(_MERGE_EXPRESSIONS[agg_func].format(name))
            for name, agg_func in self.measures.items()
        }
        change_types_sql = f"""
            CASE WHEN stored IS NULL THEN if({self.keep}, array('{INSERT}'), array())
                 ELSE if({self.keep}, array('{PREIMAGE}', '{POSTIMAGE}'), array('{DELETE}')) END
        """
        is_addition = f"change_type IN ('{INSERT}', '{POSTIMAGE}')"
        return (
            join_lookup(batch_df, preimage_df, self.key)
            .withColumns(merged_measures)
            .filter(
                " OR ".join(
                    f"{name} IS DISTINCT FROM stored.{name}" for name in self.measures
                )
            )
            .withColumn("change_type", explode(expr(change_types_sql)))
            .selectExpr(
                *self.key,
                *[
                    f"if({is_addition}, {name}, stored.{name}) AS {name}"
                    for name in self.measures
                ],
                "change_type",
            )
        )
