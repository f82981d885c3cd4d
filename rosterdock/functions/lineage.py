"""Extract lineage metadata from file paths. Files are named ``CLIENT_yyyy-MM-dd[_N].csv``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    instr,
    lit,
    regexp_extract,
    substring,
    substring_index,
    when,
)

from rosterdock.functions.text import matches, to_iso_date

_UP_TO_LAST_DATE = r"(?s)^(.*)_(\d{4}-\d{2}-\d{2})"


def file_name(path: Column) -> Column:
    """Extract the file name (the text after the last slash) from a path."""
    return substring_index(path, "/", -1)


def client_id(name: Column) -> Column:
    """Extract the client id (the text before the first underscore) from a file name."""
    return substring_index(name, "_", 1)


def client_of_path(path: Column) -> Column:
    """Extract the client id from a full file path."""
    return client_id(file_name(path))


def creation_date(name: Column) -> Column:
    """Parse the date immediately after the first underscore, or return null if there is none."""
    return when(
        name.contains("_"), to_iso_date(substring(name, instr(name, "_") + 1, 10))
    )


def is_proper_name(name: Column) -> Column:
    """Check whether the entire file name follows the naming convention."""
    return (
        matches(name, r"[^_]+_\d{4}-\d{2}-\d{2}(_\d+)?\.csv")
        & creation_date(name).isNotNull()
    )


def guessed_client(name: Column) -> Column:
    """Infer the client id from the text before the last date in the file name. Supports ids with underscores."""
    return when(name.rlike(_UP_TO_LAST_DATE), regexp_extract(name, _UP_TO_LAST_DATE, 1))


def guessed_date(name: Column) -> Column:
    """Parse the last underscore-prefixed date in the file name, or return null if it is missing or invalid."""
    return to_iso_date(regexp_extract(name, _UP_TO_LAST_DATE, 2))


def daily_file_name(client: Column, day: Column, sequence_number: int) -> Column:
    """Build the expected file name for a client, delivery date and sequence number."""
    return concat(client, lit("_"), day.cast("string"), lit(f"_{sequence_number}.csv"))
