"""Error-tolerant number and date parsers, and string validation helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, regexp_like, sha2, trim, when

ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, the end anchor used here rejects a trailing newline."""
    return regexp_like(text, lit(rf"^(?:{pattern})\z"))


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return coalesce(trim(text) == "", lit(True))


def to_int(text: Column) -> Column:
    """Parse a signed 32-bit integer, ignoring surrounding whitespace and control characters. Return null if invalid.

    The regex check runs first because a failed cast throws and catches an exception for every invalid row.
    """
    return when(
        matches(text, r"[\x00-\x20\x7f]*+[+-]?\d++[\x00-\x20\x7f]*+"),
        text.try_cast("int"),
    )


def to_iso_date(text: Column) -> Column:
    """Parse a date, returning null unless the entire string is a valid yyyy-MM-dd date."""
    return when(matches(text, ISO_DATE_PATTERN), text.try_cast("date"))


# Validators for the schema registry types, narrowest first. "string" accepts any value, so it needs no validator.
TYPE_VALIDATORS = {
    "boolean": lambda text: matches(text, "(?i)true|false"),
    "int": lambda text: matches(text, r"-?\d{1,9}"),
    "double": lambda text: matches(text, r"-?\d++(\.\d++)?"),
    "date": lambda text: to_iso_date(text).isNotNull(),
}


def to_type(text: Column, data_type: str) -> Column:
    """Cast the text to a schema registry type, returning null if it cannot be parsed."""
    if data_type == "int":
        return to_int(text)
    return (
        when(TYPE_VALIDATORS[data_type](text), text.try_cast(data_type))
        if data_type in TYPE_VALIDATORS
        else text
    )


def folder_label(text: Column) -> Column:
    """Return a partition folder name: the text itself if it is safe on all file systems, otherwise its hash."""
    return when(matches(text, r"[\w.-]{1,100}"), text).otherwise(
        concat(lit("~"), sha2(text, 256))
    )
