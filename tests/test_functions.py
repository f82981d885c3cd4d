"""Tests for column functions on valid and deliberately malformed input. All values are synthetic."""

import hashlib
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import lit

from rosterdock.functions import cleaning, csv_lines, lineage, masking, text, times
from rosterdock.functions.scrambling import scramble
from tests.helpers import evaluate_column_function, make_df, values

JULY_23 = date(1984, 7, 23)
MARCH_2 = date(2026, 3, 2)

EXPECTED = {
    cleaning.member_id: {
        **dict.fromkeys(["501", " 501 ", "+501", "0501", "501\t\n"], 501),
        **{"-5": -5, "2147483647": 2**31 - 1, "-2147483648": -(2**31)},
        **dict.fromkeys(
            [
                "2147483648",
                "501.0",
                "1e3",
                "5 01",
                "abc",
                "５０１",
                "501\xa0",
                "+",
                "",
                None,
            ]
        ),
    },
    cleaning.dob: {
        **dict.fromkeys(
            ["1984-07-23", "07/23/1984", "1984/23/07", "23 Jul 1984", "23 jUL 1984"],
            JULY_23,
        ),
        **{
            "1984/03/04": date(1984, 4, 3),
            "03/04/1984": date(1984, 3, 4),
            "2000-02-29": date(2000, 2, 29),
        },
        **dict.fromkeys(
            [
                "1900-02-29",
                "02/30/1984",
                "1984/07/23",
                "3 Jul 1984",
                "23 July 1984",
                "23 Jux 1984",
            ]
        ),
        **dict.fromkeys(
            [
                " 1984-07-23",
                "1984-07-23\n",
                "1984-07-23T",
                "1984-7-23",
                "0000-01-01",
                "",
                None,
            ]
        ),
    },
    cleaning.is_fatal_dob: {
        **dict.fromkeys(["02/30/1984", "not known", "x1984-07-23"], True),
        **dict.fromkeys(["1984-07-23", "unknown", "23-07-1984", "", None], False),
    },
    cleaning.gender: {
        "F": "FEMALE",
        "f": "FEMALE",
        "m": "MALE",
        "male": "MALE",
        " f": " F",
        "né": "NÉ",
        None: None,
    },
    cleaning.phone: {
        **dict.fromkeys(
            ["(100) 555-0101", "100-555-0101", "100\t555 0101\n"], "1005550101"
        ),
        **{
            "+1 100.555.0101x2": "+1100.555.0101x2",
            "100\xa0555": "100\xa0555",
            "( ) -": "",
            None: None,
        },
    },
    cleaning.zip5: {
        **dict.fromkeys(["04101", "4101", "04101-1234", "  04101 "], 4101),
        **{"\t04101": 410, "4101-1234": None, "A1B 2C3": None, " ": None, None: None},
    },
    lineage.client_of_path: {
        "/in_box/acme_2026-03-02.csv": "acme",
        "a_b_c.csv": "a",
        "/x/y.csv": "y.csv",
        "/x/": "",
    },
    lineage.creation_date: {
        **dict.fromkeys(
            ["acme_2026-03-02.csv", "acme_2026-03-02_2.csv", "_2026-03-02 (1)"], MARCH_2
        ),
        **dict.fromkeys(
            [
                "2026-03-02.csv",
                "two_part_2026-03-02.csv",
                "acme_2026-02-30.csv",
                "acme_2026-3-2.csv",
            ]
        ),
    },
    lineage.is_proper_name: {
        **dict.fromkeys(["acme_2026-03-02.csv", "b c_2026-03-02_12.csv"], True),
        **dict.fromkeys(
            [
                "acme_2026-03-02.CSV",
                "_2026-03-02.csv",
                "a_2026-02-30.csv",
                "a_2026-03-02.csv\n",
            ],
            False,
        ),
    },
    lineage.guessed_client: {
        "two_part_2026-03-02_1.csv": "two_part",
        "_2026-99-99": "",
        "acme.csv": None,
    },
    csv_lines.fields: {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","",c': ["a,b", "", "c"],
        'a"b,"c': ['a"b', '"c'],
        "": [""],
    },
    text.folder_label: {
        "PLN-1.a": "PLN-1.a",
        "../up": "~" + hashlib.sha256(b"../up").hexdigest(),
    },
    masking.mask: {
        "1005550101": "********01",
        "名字😀": "*字😀",
        "ab": "ab",
        "a": "a",
        "": "",
        None: None,
    },
}


@pytest.mark.parametrize("function", EXPECTED, ids=lambda function: function.__name__)
def test_text_function(spark, function):
    assert (
        evaluate_column_function(spark, function, EXPECTED[function])
        == EXPECTED[function]
    )


def test_zip_codes_are_zero_padded(spark):
    expected = {
        4101: "04101",
        0: "00000",
        99999: "99999",
        100000: None,
        -1: None,
        None: None,
    }
    assert (
        evaluate_column_function(spark, cleaning.zip_text, expected, "int") == expected
    )


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        ("boolean", {"TRUE": True, "false": False, "yes": None, "1": None}),
        ("double", {"2.5": 2.5, "-3": -3.0, "1e3": None, "NaN": None}),
        ("date", {"2026-03-02": MARCH_2, "2026-03": None}),
        ("string", {" as sent ": " as sent "}),
    ],
)
def test_added_columns_are_cast_strictly(spark, kind, expected):
    assert (
        evaluate_column_function(spark, lambda col: text.to_type(col, kind), expected)
        == expected
    )


def test_date_boundaries_are_at_utc_midnight(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
        datetime(2026, 3, 1, 23, 59, 59, 999999, UTC),
    ]
    df = make_df(
        spark,
        "at timestamp",
        [(timestamp,) for timestamp in (*timestamps, times.utc_midnight(MARCH_2))],
    )
    assert values(df, times.utc_date(df["at"])) == [
        date(1969, 12, 31),
        date(2026, 3, 1),
        MARCH_2,
    ]


def test_scrambling_is_one_to_one_and_preserves_format(spark):
    numbers = [f"{number:03d}" for number in range(1000)]
    scrambled = evaluate_column_function(
        spark,
        lambda col: scramble(col, lit(7)),
        [*numbers, "O'Quill-9", "o quill 9", "", None],
    )
    assert sorted(scrambled[number] for number in numbers) == numbers
    assert sum(scrambled[number] == number for number in numbers) < 20
    name = scrambled["O'Quill-9"]
    assert name != "O'Quill-9" and (name[1], name[7]) == ("'", "-") and name.istitle()
    assert scrambled["o quill 9"] == name.lower().replace("'", " ").replace("-", " ")
    assert (scrambled[""], scrambled[None]) == ("", None)
