"""Column expressions that parse and normalize member fields."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    find_in_set,
    instr,
    lit,
    lpad,
    replace,
    substring,
    trim,
    upper,
    when,
)

from rosterdock.functions.text import ISO_DATE_PATTERN, matches, to_int

MONTH_NAMES = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)


class DateFormat(NamedTuple):
    """A date format, defined by a datetime ``pattern`` and the corresponding regex (``shape``)."""

    pattern: str
    shape: str

    def fits(self, text: Column) -> Column:
        """Check whether the text matches this format. Testing the first separator skips the regex for most rows."""
        separator = re.search(r"\W", self.pattern)
        return (instr(text, separator.group()) == separator.end()) & matches(
            text, self.shape
        )

    def as_iso(self, text: Column) -> Column:
        """Reorder text in this format to year-month-day, which can be cast without a formatter or time zone."""
        if self.shape == ISO_DATE_PATTERN:
            return text

        def extract_part(specifier: str) -> Column:
            return substring(text, self.pattern.index(specifier) + 1, len(specifier))

        if "MMM" in self.pattern:
            month = find_in_set(
                upper(extract_part("MMM")), lit(",".join(MONTH_NAMES))
            ).cast("string")
        else:
            month = extract_part("MM")
        return concat_ws("-", extract_part("yyyy"), month, extract_part("dd"))


# Birth date formats used by clients. Note that the year-first format with slashes puts the day before the month.
DOB_FORMATS = (
    DateFormat("MM/dd/yyyy", r"\d{2}/\d{2}/(?!0000)\d{4}"),
    DateFormat("yyyy/dd/MM", r"(?!0000)\d{4}/\d{2}/\d{2}"),
    DateFormat("dd MMM yyyy", r"\d{2} [A-Za-z]{3} (?!0000)\d{4}"),
    DateFormat("yyyy-MM-dd", ISO_DATE_PATTERN),
)
# Matches text that a strict parser would try to parse: anything containing a space or a numeric date pattern.
DOB_LIKE_PATTERN = r" |\d{2}/\d{2}/\d{4}|\d{4}/\d{2}/\d{2}|\d{4}-\d{2}-\d{2}"
# Phone number formatting characters: parentheses, hyphens and whitespace.
PHONE_PUNCTUATION = "()- \t\n\x0b\f\r"


def member_id(text: Column) -> Column:
    """Parse the member id as a bigint, returning null unless it is a valid 32-bit integer."""
    return to_int(text).cast("bigint")


def gender(text: Column) -> Column:
    """Map F/f to FEMALE and M/m to MALE, and uppercase any other value."""
    return (
        when(text.isin("F", "f"), "FEMALE")
        .when(text.isin("M", "m"), "MALE")
        .otherwise(upper(text))
    )


def phone(text: Column) -> Column:
    """Strip formatting from a phone number. Literal replacements operate on bytes and are faster than a regex."""
    for character in PHONE_PUNCTUATION:
        text = replace(text, lit(character))
    return text


def zip5(text: Column) -> Column:
    """Parse the first five characters as an integer, dropping any ZIP+4 suffix and leading zeros."""
    return to_int(substring(trim(text), 1, 5))


def zip_text(number: Column) -> Column:
    """Zero-pad a numeric zip code to five characters, returning null outside the range 0 to 99999."""
    return when(number.between(0, 99999), lpad(number.cast("string"), 5, "0"))


def dob(text: Column) -> Column:
    """Parse a birth date, returning null unless the entire string is a valid date in a supported format."""
    candidates = [when(fmt.fits(text), fmt.as_iso(text)) for fmt in DOB_FORMATS]
    return coalesce(*candidates).try_cast("date")


def dob_format(text: Column) -> Column:
    """Return the pattern of the matching format, even if the date is invalid, or null if no format matches."""
    return coalesce(*[when(fmt.fits(text), fmt.pattern) for fmt in DOB_FORMATS])


def resembles_dob_format(text: Column) -> Column:
    """Check whether the text looks enough like a date that a strict parser would try to parse it."""
    return coalesce(text.rlike(DOB_LIKE_PATTERN), lit(False))


def is_fatal_dob(text: Column) -> Column:
    """Check whether a strict parser would fail on the text: it resembles a known format but is not a valid date."""
    return dob(text).isNull() & resembles_dob_format(text)
