"""Tests for row validation, quarantine reasons and per-file audit counts. All invalid values are synthetic."""

import random
from datetime import date

from rosterdock.operators import client_rules, validation
from rosterdock.operators.audit import audit_files
from rosterdock.operators.validation import (
    ID_AND_PLAN_CHECK,
    ID_FORMAT_CHECK,
    DOB_NOT_FUTURE_CHECK,
    DOB_FORMAT_CHECK,
    STANDARD_CHECKS,
)
from rosterdock.schema import RULE_SCHEMA
from tests.helpers import make_df, raw_rows, values

BAD_FILE = "/drop/birch_2026-03-02.csv"


def test_lists_all_quarantine_reasons_in_check_order(spark):
    cases = [
        ({}, []),
        ({"dob": "2099-01-01", "first_name": None, "zip5": "x"}, []),
        ({"member_id": "abc"}, [ID_AND_PLAN_CHECK, ID_FORMAT_CHECK]),
        ({"member_id": None}, [ID_AND_PLAN_CHECK, ID_FORMAT_CHECK]),
        ({"plan_id": None}, [ID_AND_PLAN_CHECK]),
        ({"plan_id": "pln1"}, [ID_AND_PLAN_CHECK]),
        ({"dob": "02/30/1984"}, [DOB_FORMAT_CHECK]),
        ({"member_id": "", "dob": None, "file_path": "notes.csv"}, STANDARD_CHECKS),
    ]
    results = validation.validate(raw_rows(spark, *[row for row, _ in cases])).collect()
    assert [row.quarantine_reason for row in results] == [
        [check.reason for check in failed] for _, failed in cases
    ]
    assert [row.is_accepted for row in results] == [not failed for _, failed in cases]


def test_rejected_rows_preserve_raw_values(spark):
    rejected_df = validation.rejected(
        validation.validate(raw_rows(spark, {}, {"member_id": "501.0", "gender": "f"}))
    )
    assert values(rejected_df, "member_id", "gender", "raw.zip5") == [
        (None, "FEMALE", "04101")
    ]
    assert values(rejected_df, "raw.member_id", "raw.gender") == [("501.0", "f")]


def test_supports_additional_checks(spark):
    result_df = validation.validate(
        raw_rows(spark, {}, {"dob": "2099-01-01"}),
        [*STANDARD_CHECKS, DOB_NOT_FUTURE_CHECK],
    )
    assert values(result_df, "quarantine_reason") == [
        (),
        (DOB_NOT_FUTURE_CHECK.reason,),
    ]


def test_empty_check_list_accepts_all_rows(spark):
    result_df = validation.validate(raw_rows(spark, {"member_id": None}), [])
    assert values(result_df, "is_accepted", "quarantine_reason") == [(True, ())]


def test_deduplicates_rows_that_differ_only_in_formatting(spark):
    raw_df = raw_rows(
        spark,
        {},
        {"dob": "07/23/1984", "gender": "f"},
        {"phone": "1005550102"},
        {"plan_id": None},
    )
    assert values(validation.get_valid_members(raw_df), "phone", "total_rows") == [
        ("1005550101", 4),
        ("1005550102", 4),
    ]


def test_audit_separates_duplicates_from_rejections_and_includes_fully_invalid_files(
    spark,
):
    bad = {"member_id": None, "file_path": BAD_FILE}
    audit_df = audit_files(
        validation.validate(
            raw_rows(spark, {}, {}, {"member_id": "502"}, {"dob": None}, bad, bad)
        )
    )
    count_columns = (
        "total_rows",
        "valid_count",
        "invalid_count",
        "quarantined_count",
        "duplicate_count",
    )
    assert values(audit_df, "client_id", *count_columns) == [
        ("acme", 4, 2, 2, 1, 1),
        ("birch", 2, 0, 2, 2, 0),
    ]


def test_client_ids_with_underscores_can_be_recovered(spark):
    raw_df = raw_rows(spark, {"file_path": "/drop/two_part_2026-03-02_1.csv"})
    for recover, expected in (
        (False, ("two", None)),
        (True, ("two_part", date(2026, 3, 2))),
    ):
        assert values(
            validation.with_lineage(raw_df, recover_names=recover),
            "client_id",
            "creation_date",
        ) == [expected]


def test_parseable_date_column_takes_precedence_over_file_name(spark):
    raw_df = raw_rows(
        spark,
        *[{"as_of": day} for day in ("2020-01-31", "2020-02-31", None)],
        extra="as_of string",
    )
    dates = values(
        validation.with_lineage(raw_df, date_column="as_of"), "creation_date"
    )
    assert dates == [date(2020, 1, 31), date(2026, 3, 2), date(2026, 3, 2)]


def test_filled_value_is_transformed_only_by_later_rules(spark):
    steps = [
        ("upper", None),
        ("fill", " None Given "),
        ("fill", "second"),
        ("trim", None),
    ]
    rules_df = make_df(
        spark,
        RULE_SCHEMA,
        [(i, "acme", "email", *step, True) for i, step in enumerate(steps)],
    )
    raw_df = raw_rows(
        spark,
        {"email": None},
        {"email": " a@b "},
        {"email": " a@b ", "file_path": BAD_FILE},
    )
    assert values(client_rules.apply_transforms(raw_df, rules_df), "email") == [
        " a@b ",
        "A@B",
        "None Given",
    ]


def test_long_transform_chains_match_sequential_application(spark):
    rng = random.Random(4)
    transforms = {
        "trim": lambda text: text.strip(" "),
        "upper": str.upper,
        "lower": str.lower,
    }
    # Unicode characters whose case conversion does not round-trip.
    unicode_text = " ẞ ß İ ı ǅ ſ \u212a ΑΣ "
    rules, rows, expected = [], [], []
    for client in map(str, range(200)):
        rule_types = rng.choices(
            [*transforms, "upper", "lower", "fill"],
            k=rng.choice([1, 2, 3, 4, 6, 9, 40]),
        )
        steps = [
            (rule_type, rng.choice([unicode_text, unicode_text * 2, None]))
            for rule_type in rule_types
        ]
        rules += [
            (len(rules) + i, client, "email", *step, True)
            for i, step in enumerate(steps)
        ]
        for value in (unicode_text, None):
            rows.append({"email": value, "file_path": f"{client}_{len(rows)}"})
            for rule_type, argument in steps:
                value = (
                    (value or argument)
                    if rule_type == "fill"
                    else value and transforms[rule_type](value)
                )
            expected.append((rows[-1]["file_path"], value))
    transformed_df = client_rules.apply_transforms(
        raw_rows(spark, *rows), make_df(spark, RULE_SCHEMA, rules)
    )
    assert values(transformed_df, "file_path", "email") == sorted(expected)


def test_lists_all_applicable_failed_rules_per_row(spark):
    rules = [
        (9, "acme", "zip5", "digits", None, True),
        (4, "acme", "zip5", "digits", None, True),
        (5, "acme", "email", "required", None, True),
        (6, "acme", "email", "prefix", "x", True),
        (7, "acme", "zip5", "max_length", "two", True),
        (8, "acme", "plan_id", "one_of", "PLN2|PLN3", False),
    ]
    invalid_row = {"zip5": "04101-1234", "email": None}
    raw_df = raw_rows(spark, invalid_row, {**invalid_row, "file_path": BAD_FILE})
    result_df = client_rules.with_failed_rules(
        raw_df, make_df(spark, RULE_SCHEMA, rules)
    )
    assert values(result_df, "failed_rules") == [(), (4, 5, 9)]
