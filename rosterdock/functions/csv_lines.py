"""Parse lines, fields and headers from CSV text whose schema is not known in advance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    trim,
    try_element_at,
    when,
)

# Group 1 captures the field value. An opening quote is skipped only if its closing quote ends the field.
_FIELD_AND_COMMA = r'(?:"(?=[^"]*+",))?+((?<=")[^"]*+|[^,]*+)"?,'


def lines(text: Column) -> Column:
    """Split file contents into lines on LF, CRLF or CR, removing any leading byte order mark."""
    return split(regexp_replace(text, r"^\x{FEFF}", ""), r"[\r\n]+")


def has_content(line: Column) -> Column:
    """Check whether the line contains anything other than ASCII whitespace."""
    return line.rlike(r"\S")


def header(text: Column) -> Column:
    """Extract the first non-blank line without splitting the whole file, or return null if there is none."""
    line = regexp_extract(text, r"^\x{FEFF}?+(?:\s*[\r\n])?([^\r\n]*)", 1)
    return when(has_content(line), line)


def fields(line: Column) -> Column:
    """Split a line into fields. Double-quoted fields may contain commas and are returned unquoted."""
    unquoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_AND_COMMA), 1
    )
    return when(line.contains('"'), unquoted_fields).otherwise(split(line, ","))


def field_at(values: Column, position: Column) -> Column:
    """Return the field at a 1-based position, or null if it is empty or the position is null or out of range."""
    return nullif(try_element_at(values, position), lit(""))


def column_names(names: Column) -> Column:
    """Trim and lowercase header or registry column names for comparison."""
    return transform(names, lambda name: lower(trim(name)))


def position_of(names: Column, name: Column | str) -> Column:
    """Return the 1-based position of the first occurrence of ``name``, or null if it is absent."""
    return nullif(array_position(names, name), lit(0)).cast("int")
