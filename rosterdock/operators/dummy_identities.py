"""Mask PII in a raw feed for development and testing, preserving formats, errors, duplicates and merge behaviour."""

from __future__ import annotations

import secrets
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_format,
    date_sub,
    length,
    lit,
    lower,
    overlay,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    struct,
    substr,
    translate,
    trim,
    upper,
    when,
    xxhash64,
)

from rosterdock.functions import cleaning
from rosterdock.functions.invented_names import (
    FIRST_NAME_SUFFIXES,
    LAST_NAME_SUFFIXES,
    generate_synthetic_name,
)
from rosterdock.functions.lineage import file_name
from rosterdock.functions.scrambling import scramble
from rosterdock.functions.text import matches
from rosterdock.operators.joins import build_key_filter, join_lookup
from rosterdock.operators.merge import STANDARD_RULE
from rosterdock.operators.validation import filter_accepted, validate
from rosterdock.schema import MEMBER_KEY, PLACEHOLDER_DOB
from rosterdock.sources.tables import materialize

MAX_DOB_SHIFT_DAYS = 365
# Longer values in a name field are treated as pasted notes and keep their length.
MAX_NAME_LENGTH = 40
# Placeholders that clients send for missing contact details: a repeated digit, or a word such as "none".
_CONTACT_PLACEHOLDER_PATTERN = r"(?i)\W*(?:(\d)(?:\W*+\1){6,20}|(?:no|none|n/a|unknown)[ _.-]?(?:phone|e?mail)?(?:@\S+)?)\W*"
_CONTACT_FIELDS = ("phone", "email")
_CONTACT_PREFIX_PATTERN = r"^[^0-9A-Za-z]*"
_CHARACTER_CLASSES = (string.digits, string.ascii_uppercase, string.ascii_lowercase)

# The prefix to preserve so that a number is interpreted the same way: padding, sign, leading zeros and one more digit.
# Ids also keep leading nines, so that only the placeholder maps to the placeholder, and the digits that a ten-digit id
# shares with 2147483648, so that it stays on the same side of the 32-bit limit.
_ZIP_PREFIX_PATTERN = r"^[^\p{L}\p{Nd}]*0*\d?"
_ID_PREFIX_PATTERN = r"^[^\p{L}\p{Nd}]*0*(?:9+|(?=\d{10}(?!\d))(?:2(?:1(?:4(?:7(?:4(?:8(?:3(?:64?)?)?)?)?)?)?)?))?\d?"


def with_dummy_identities(raw_df: DataFrame, secret: str | None = None) -> DataFrame:
    """Replace ids, names, birth dates, phones, emails and zips with synthetic values; other columns are unchanged.

    For each person, equal values stay equal and distinct values stay distinct. Placeholders and formats are preserved,
    and unparseable values stay unparseable. Among conflicting rows in a file, the same row wins the merge.
    No mapping is stored: masking is irreversible without ``secret``, which is random by default.
    """
    secret = secret or secrets.token_hex()

    def derive_seed(field: str, *context: Column) -> Column:
        return xxhash64(sha2(concat_ws("|", lit(secret), lit(field), *context), 256))

    def mask_name(field: str, suffixes: list[str]) -> Column:
        text = col(field)
        is_name = (length(text) <= MAX_NAME_LENGTH) & text.rlike(r"\p{L}")
        fallback = scramble(when(~is_name, text), derive_seed(field, member_id))
        return when(
            is_name,
            generate_synthetic_name(
                text, derive_seed(field, member_id, text), suffixes
            ),
        ).otherwise(fallback)

    member_id = col("_person")
    scrambled_email = scramble(col("email"), derive_seed("email", lower(trim("email"))))
    scrambled_columns = {
        "_phone": scramble(
            col("phone"), derive_seed("phone", cleaning.phone(col("phone")))
        ),
        # Use a reserved top-level domain so that test systems cannot email real recipients.
        "_email": regexp_replace(
            scrambled_email, r"(@[\w.-]+\.)[A-Za-z]+", "$1example"
        ),
        "_zip5": _scramble_after_prefix(col("zip5"), _ZIP_PREFIX_PATTERN, derive_seed),
        "_noise": scramble(
            when(col("_born").isNull(), col("dob")), derive_seed("dob", member_id)
        ),
        "_shift": (
            pmod(derive_seed("dob", member_id), lit(MAX_DOB_SHIFT_DAYS)) + 1
        ).cast("int"),
        "member_id": _scramble_after_prefix(
            col("member_id"), _ID_PREFIX_PATTERN, derive_seed
        ),
        "first_name": mask_name("first_name", FIRST_NAME_SUFFIXES),
        "last_name": mask_name("last_name", LAST_NAME_SUFFIXES),
    }
    parsed_columns = {
        "_person": cleaning.member_id(col("member_id")),
        "_born": cleaning.dob(trim("dob")),
    }
    df = raw_df.withColumns(parsed_columns | {"_file": file_name(col("file_path"))})
    df = join_lookup(
        df, _resolve_ties(raw_df), ["_person", "first_name", "last_name", "_file"]
    ).withColumns(scrambled_columns)
    tie_break_columns = {
        "phone": _scramble_preserving_rank(
            "phone", cleaning.phone(col("phone")), _CONTACT_PREFIX_PATTERN
        ),
        "email": _scramble_preserving_rank(
            "email", col("email"), _CONTACT_PREFIX_PATTERN
        ),
        "zip5": _scramble_preserving_rank(
            "zip5", cleaning.zip5(col("zip5")), _ZIP_PREFIX_PATTERN
        ),
    }
    return df.withColumns(tie_break_columns | {"dob": _dummy_dob()}).select(
        *raw_df.columns
    )


def _find_tie_candidates(raw_df: DataFrame) -> DataFrame:
    """Return a superset of the few rows whose member key repeats within a file, shuffling only one hash per row."""
    member_id = cleaning.member_id(col("member_id"))
    source_file = file_name(col("file_path"))
    key_hash = xxhash64(member_id, "first_name", "last_name", source_file)
    # The hashes are materialized, so salt them with a random secret that is then discarded.
    hashed_df = raw_df.withColumn(
        "_place", xxhash64(sha2(concat(lit(secrets.token_hex()), F.hex(key_hash)), 256))
    )
    duplicate_hashes_df = materialize(
        hashed_df.groupBy("_place").count().filter("count > 1").drop("count"),
        "repeated-members",
    )
    return build_key_filter(duplicate_hashes_df)(hashed_df).drop("_place")


def _resolve_ties(raw_df: DataFrame) -> DataFrame:
    """Return the tie-break ``_winner`` and any contact placeholders for each member with conflicting rows in a file."""
    sort_key = struct(*STANDARD_RULE.order)
    placeholders = [
        F.min(when(matches(col(name), _CONTACT_PLACEHOLDER_PATTERN), col(name))).alias(
            name
        )
        for name in _CONTACT_FIELDS
    ]
    return (
        filter_accepted(validate(_find_tie_candidates(raw_df)))
        .groupBy(*MEMBER_KEY, "file_name")
        .agg(
            F.min(sort_key).alias("_winner"),
            F.max(sort_key).alias("_last"),
            struct(*placeholders).alias("_placeholders"),
        )
        .filter("_winner != _last")
        .withColumnsRenamed({"member_id": "_person", "file_name": "_file"})
    )


def _scramble_preserving_rank(
    field: str, cleaned_value: Column, prefix_pattern: str
) -> Column:
    """Return a field's scrambled value, adjusted so that the same row wins the merge tie-break.

    In a tie, the first character after the prefix is mapped low for the winning value and high for the others.
    Placeholders are left unchanged, so values competing with one get the lowest or highest character of their class.
    """
    scrambled = col(f"_{field}")
    is_contact = field in _CONTACT_FIELDS
    position = length(regexp_extract(scrambled, prefix_pattern, 0)) + 1
    has_placeholder = (
        col(f"_placeholders.{field}").isNotNull() if is_contact else lit(False)
    )

    def remap_char(side: int) -> Column:
        half_chars = "".join(
            2 * (chars[: len(chars) // 2], chars[len(chars) // 2 :])[side]
            for chars in _CHARACTER_CLASSES
        )
        boundary_chars = "".join(
            chars[side] * len(chars) for chars in _CHARACTER_CLASSES
        )
        boundary_char, half_char = (
            translate(
                substr(scrambled, position, lit(1)), "".join(_CHARACTER_CLASSES), target
            )
            for target in (boundary_chars, half_chars)
        )
        return when(has_placeholder, boundary_char).otherwise(half_char)

    first_char = when(
        cleaned_value.eqNullSafe(col(f"_winner.{field}")), remap_char(0)
    ).otherwise(remap_char(-1))
    return (
        when(
            lit(is_contact) & matches(col(field), _CONTACT_PLACEHOLDER_PATTERN),
            col(field),
        )
        .when(col("_winner").isNotNull(), overlay(scrambled, first_char, position))
        .otherwise(scrambled)
    )


def _scramble_after_prefix(text: Column, prefix_pattern: str, derive_seed) -> Column:
    prefix = regexp_extract(text, prefix_pattern, 0)
    # A trailing ".0" is a data error that a replay can repair, so it must be preserved.
    suffix = regexp_extract(substr(text, length(prefix) + 1), r"\.0\z", 0)
    middle = substr(
        text, length(prefix) + 1, length(text) - length(prefix) - length(suffix)
    )
    significant_digits = regexp_extract(prefix, r"[1-9]\d*", 0)
    return concat(
        prefix,
        scramble(middle, derive_seed(prefix_pattern, significant_digits)),
        suffix,
    )


def _dummy_dob() -> Column:
    """Shift a valid birth date back by ``_shift`` days, keeping its format; otherwise use unparseable ``_noise``."""
    raw_dob = col("dob")
    parsed_dob = col("_born")
    scrambled_dob = col("_noise")
    trimmed_dob = trim(raw_dob)
    shifted_dob = date_sub(parsed_dob, col("_shift"))
    formatted = date_format(shifted_dob, cleaning.DOB_FORMATS[-1].pattern)
    for fmt in cleaning.DOB_FORMATS[:-1]:
        formatted = when(
            trimmed_dob.rlike(fmt.shape), date_format(shifted_dob, fmt.pattern)
        ).otherwise(formatted)
    case_matched = when(trimmed_dob.rlike("[A-Z]{3}"), upper(formatted)).when(
        trimmed_dob.rlike("[a-z]{3}"), lower(formatted)
    )
    return (
        when(parsed_dob <= PLACEHOLDER_DOB, raw_dob)
        .when(
            parsed_dob.isNotNull(),
            replace(raw_dob, trimmed_dob, case_matched.otherwise(formatted)),
        )
        .when(cleaning.dob(trim(scrambled_dob)).isNull(), scrambled_dob)
        .otherwise(regexp_replace(scrambled_dob, r"\d", "9"))
    )
