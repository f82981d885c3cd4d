"""Column expressions for change feed rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from rosterdock.schema import ADDITION_CHANGE_TYPES, REMOVAL_CHANGE_TYPES


def change_sign() -> Column:
    """Return 1 for a change that adds a row image, -1 for one that removes it, and 0 for unknown change types."""
    change_type = col("change_type")
    return (
        when(change_type.isin(*ADDITION_CHANGE_TYPES), 1)
        .when(change_type.isin(*REMOVAL_CHANGE_TYPES), -1)
        .otherwise(0)
    )
