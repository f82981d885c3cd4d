"""Column expressions that tokenize, mask or generalize PII."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    pmod,
    repeat,
    right,
    sha2,
    substring,
    year,
)

from rosterdock.functions.cleaning import zip_text


def token(column_name: str, salt: str) -> Column:
    """Return a column's salted SHA-256. Its name is hashed too, so equal values cannot be linked across columns."""
    return sha2(
        concat(lit(f"{salt}|{column_name}|"), col(column_name).cast("string")), 256
    )


def mask(text: Column, visible: int = 2) -> Column:
    """Replace all but the last ``visible`` characters with asterisks."""
    return concat(repeat(lit("*"), length(text) - visible), right(text, lit(visible)))


def zip3(zip5: Column) -> Column:
    """Return the three-digit prefix of a numeric zip code."""
    return substring(zip_text(zip5), 1, 3)


def birth_decade(dob: Column) -> Column:
    """Round the birth year down to the start of its decade."""
    return year(dob) - pmod(year(dob), lit(10))
