"""Prevent Spark from re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expression to block predicate pushdown through it.

    Spark pushes a filter below the projections it depends on by inlining their expressions, so each parse runs at
    least twice. It cannot do this with generator output, so the value is wrapped in a single-row generator.
    """
    return explode(array(value))
