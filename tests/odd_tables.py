"""Small edge-case tables: nulls, ties, duplicates, boundary values, unusual text and adversarial file names.

All data is synthetic, and much of it is deliberately malformed. Values are sampled from short lists so that key
collisions and ties are frequent.
"""

import hashlib
import random
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from rosterdock.schema import MEMBER_FIELDS

TEXT = pa.string()
BIG = pa.int64()
INSTANT = pa.timestamp("us", "UTC")
CLIENTS = ["acme", "Acme", "b c", "two_part", "", "név"]
FIRST_NAMES = ["Ada", "Ada", "ada", " Ada", "Adal", "Zoë", "名字", "😀", "￮", "", None]
LAST_NAMES = ["Quill", "Quill", "Quil", "O'Quill", "q" * 300, None]
PHONES = ["1005550101", "1005550102", "1005550103", "same@text", "", None]
EMAILS = [
    "a@mail.example",
    " A@Mail.example ",
    "b@mail.example",
    "same@text",
    " ",
    None,
]
PLANS = ["PLN1", "PLN2", "PLN", "PLN1 ", "PLN/=%é", "PLN" + "x" * 300]

RAW_VALUES = {
    "member_id": [
        "501",
        "501",
        "501",
        " 501 ",
        "+501",
        "0501",
        "501\t",
        "502",
        "502",
        "\x7f502",
        "999999",
        "-5",
    ]
    + [
        "501.0",
        "501.0.0",
        "2147483647",
        "2147483648",
        "-2147483648",
        "abc",
        "５０１",
        "1e3",
        "+",
        "",
        " ",
        None,
    ],
    "first_name": FIRST_NAMES,
    "last_name": LAST_NAMES,
    "dob": [
        "1984-07-23",
        "07/23/1984",
        "1984/23/07",
        "23 Jul 1984",
        "23 jUL 1984",
        "03/04/1984",
        "1984/04/04",
    ]
    * 5
    + [
        "2000-02-29",
        "1900-02-29",
        "02/30/1984",
        "1984/07/23",
        "3 Jul 1984",
        "23 July 1984",
        "23 Jux 1984",
    ]
    + [
        " 1984-07-23",
        "1984-07-23 ",
        "1984-07-23T",
        "1984-7-23",
        "x1984-07-23",
        "0000-01-01",
        "1582-10-10",
    ]
    + ["2099-01-01", "1905-12-31", "1906-01-01", "19840723", "", None],
    "gender": ["F", "f", "M", "m", "male", " f", "féminin", "ß", "", None],
    "phone": [
        "(100) 555-0101",
        "100-555-0101",
        "1005550102",
        "+1 100.555\t0103",
        "100 555",
        "( ) -",
        None,
    ],
    "email": EMAILS,
    "zip5": [
        "04101",
        "4101",
        "04101-1234",
        "  04101 ",
        "\t04101",
        "4101-1234",
        "-4101",
        "A1B 2C3",
        " ",
        None,
    ],
    "plan_id": [*PLANS[:4] * 4, " pln1", "pln1", "GRP1", "", None],
}
TYPED_VALUES = {
    "member_id": (BIG, [501, 502, 503, 504, 505, 1234567, 999999, -5, 2**40]),
    "first_name": (TEXT, FIRST_NAMES),
    "last_name": (TEXT, LAST_NAMES),
    "dob": (
        pa.date32(),
        [
            date(1984, 7, 23),
            date(1984, 7, 23),
            date(1989, 12, 31),
            date(1990, 1, 1),
            None,
        ],
    ),
    "gender": (TEXT, ["FEMALE", "FEMALE", "MALE", "", None]),
    "phone": (TEXT, PHONES),
    "email": (TEXT, EMAILS),
    "zip5": (pa.int32(), [4101, 4101, 4102, 0, 7, 99999, 100000, -1, None]),
    "plan_id": (TEXT, [*PLANS, ""]),
}
FILE_NAMES = [
    f"{client}_2026-03-0{day}_{number}.csv"
    for client in CLIENTS
    for day in (1, 2)
    for number in (1, 2)
] + [
    *[
        "acme_2026-03-03.csv",
        "acme_2025-12-03_1.csv",
        "acme_2026-03-01_1.CSV",
        "acme_2026-03-01_1 (1)+%20.csv",
    ],
    *[
        "acme_2026-02-30.csv",
        "acme_2026-3-1.csv",
        "2026-03-01.csv",
        "acme.csv",
        "acme__2026-03-01.csv",
        "acme_",
    ],
    *[
        "acme_2026-03-01_2026-03-09x.csv",
        ".acme_2026-03-01.csv",
        "a:b_2026-03-01.csv",
        "encoded~%41_2026-03-01.csv",
    ],
    *[
        "x[1]{a,b}*?'#\\_2026-03-01.csv",
        "acme_2026-03-04.csv.gz",
        "acme_2026-03-01_1.csv\n",
    ],
]
ADDED_VALUES = {
    "middle_initial": ["A", " b", ""],
    "dependents": ["1", "-2", " 3", "two", "1234567890", ""],
    "coverage_start": ["2026-01-01", "2026-01-31", "2026-02-30", ""],
    "copay": ["1", "2.5", "-0.5"],
    "paperless": ["true", "FALSE"],
    "Spare.1 ": [""],
    "": ["x"],
}


def _boundary_timestamps(*month_days):
    """Return UTC midnight for each (month, day) in 2026, plus offsets of +/-1 microsecond, 4 hours and 25 hours."""
    offsets = [
        *(timedelta(microseconds=micros) for micros in (0, 1, -1)),
        timedelta(hours=4),
        timedelta(hours=25),
    ]
    return [
        datetime(2026, month, day, tzinfo=UTC) + offset
        for month, day in month_days
        for offset in offsets
    ]


def _random_table(rng, num_rows, columns, repeats=0):
    """Generate a table of random rows plus ``repeats`` exact duplicates. ``columns`` maps names to (type, choices)."""
    rows = [
        {name: rng.choice(choices) for name, (_, choices) in columns.items()}
        for _ in range(num_rows)
    ]
    rows += rng.choices(rows, k=repeats)
    return pa.Table.from_pylist(
        rows, pa.schema([(name, data_type) for name, (data_type, _) in columns.items()])
    )


def _with_row_ids(table, id_column):
    return table.add_column(0, id_column, pa.array(range(1, table.num_rows + 1), BIG))


def _with_resent_files(feed):
    """Append redeliveries of one file: identical, reversed, missing a row, and with a row replaced by a duplicate."""
    rows = feed.to_pylist()
    original_rows = [row for row in rows if row["file_path"] == rows[0]["file_path"]]
    for file_number, resent_rows in enumerate(
        [
            original_rows,
            original_rows[::-1],
            original_rows[1:],
            [original_rows[1], *original_rows[1:]],
        ],
        start=3,
    ):
        rows += [
            {**row, "file_path": f"/drop/acme_2026-03-02_{file_number}.csv"}
            for row in resent_rows
        ]
    return pa.Table.from_pylist(rows, feed.schema)


def _random_csv_text(rng):
    columns = [*MEMBER_FIELDS, *rng.sample(sorted(ADDED_VALUES), rng.randrange(4))]
    if rng.random() < 0.3:
        columns[rng.randrange(4, len(columns))] = rng.choice(columns)
    if rng.random() < 0.15:
        columns.pop(rng.randrange(len(columns)))
    header = rng.choice([str, str, str.upper, lambda text: text.replace(",", ", ")])(
        ",".join(columns)
    )
    lines = [header]
    for _ in range(rng.choice([0, 1, 8, 20])):
        fields = [
            rng.choice({**RAW_VALUES, **ADDED_VALUES}[name]) or "" for name in columns
        ]
        fields = [
            rng.choice([*[field] * 12, f'"{field}"', f'"{field},"']) for field in fields
        ]
        line = ",".join(rng.choice([*[fields] * 6, fields[:4], [*fields, "", "more"]]))
        lines += rng.choice(
            [*[[line]] * 6, [line, line], [line, ""], [" \t", line], [header], [",,"]]
        )
    line_ending = rng.choice(["\n", "\r\n", "\r"])
    text = rng.choice(
        ["", "", "﻿", line_ending, "﻿ " + line_ending]
    ) + line_ending.join(lines)
    return rng.choice([*[text + line_ending] * 8, text, text, "", "﻿", " \n"])


def _random_landing_files(rng):
    files = _random_table(
        rng,
        70,
        {
            "file_name": (TEXT, FILE_NAMES),
            "landed_at": (INSTANT, _boundary_timestamps((3, 1), (3, 12))),
        },
    )
    csv_texts = [_random_csv_text(rng) for _ in range(60)]
    csv_texts += rng.choices(csv_texts, k=10)
    digests = [hashlib.md5(text.encode()).hexdigest() for text in csv_texts]
    sent_checksums = [
        rng.choice([digest, f" {digest.upper()} ", f"\t{digest}", "0", " ", "", None])
        for digest in digests
    ]
    return (
        _with_row_ids(files, "drop_id")
        .append_column("csv_text", [csv_texts])
        .append_column("sent_md5", [sent_checksums])
    )


def _random_roster_and_changes(rng):
    lineage_columns = {
        "file_name": (TEXT, FILE_NAMES[:3]),
        "client_id": (TEXT, CLIENTS),
        "creation_date": (
            pa.date32(),
            [
                date(2025, 11, 30),
                date(2025, 12, 1),
                date(2025, 12, 7),
                date(2026, 3, 2),
            ],
        ),
        "ingestion_time": (INSTANT, _boundary_timestamps((1, 1))[:2]),
    }
    row_images = _random_table(rng, 260, {**TYPED_VALUES, **lineage_columns})
    roster = row_images.take([*range(200), *rng.choices(range(30), k=30)])
    change_types = [
        "insert",
        "delete",
        "update_preimage",
        "update_preimage",
        "update_postimage",
        "update_postimage",
        "INSERT",
    ]
    commit_columns = {
        "commit_version": (BIG, [1, 2, 100, 101, 180, 181, 250, 251, 353]),
        "commit_time": (INSTANT, [datetime(2025, 12, 31, tzinfo=UTC)]),
        "change_type": (TEXT, change_types),
    }
    changes = _random_table(rng, 500, commit_columns).to_pydict()
    changes["commit_time"] = [
        start + timedelta(hours=version * 4.2 + rng.choice([0, 20]))
        for start, version in zip(
            changes["commit_time"], changes["commit_version"], strict=True
        )
    ]
    changed_rows = row_images.take(rng.choices([*range(40), *range(200, 260)], k=500))
    return roster, pa.table(
        {
            **changes,
            **dict(zip(changed_rows.column_names, changed_rows.columns, strict=True)),
        }
    )


def _random_audit_entries(rng):
    count_spec = (BIG, [0, 1, 3, 8, 20, 160, 800, 20000, -8, 2**55])
    columns = {
        "client_id": (TEXT, [*CLIENTS[:4], "unlisted"]),
        "file_name": (
            TEXT,
            [
                "_1.csv",
                "_2.csv",
                ".csv",
                "_1.CSV",
                "x",
                "_fix_1234567_1005550101_123456.csv",
            ],
        ),
        "checksum": (TEXT, ["0", None, None]),
        "total_rows": count_spec,
        "valid_count": count_spec,
        "invalid_count": count_spec,
        "ingestion_time": (
            INSTANT,
            _boundary_timestamps((1, 5), (2, 15), (2, 27), (2, 28)),
        ),
        "run_id": (TEXT, ["run"]),
    }
    table = _random_table(rng, 120, columns, repeats=10)
    entries = table.to_pylist()
    for entry in entries:
        file_date = rng.choice(
            [
                "2026-01-01",
                "2026-02-09",
                "2026-02-10",
                "2026-02-28",
                "2026-03-01",
                "2026-02-30",
            ]
        )
        entry["file_name"] = (
            f"{rng.choice([*[entry['client_id']] * 5, 'acme'])}_{file_date}{entry['file_name']}"
        )
    return entries, table.schema


def _random_config_tables(rng):
    source_columns = {
        "is_active": (pa.bool_(), [True, True, True, False]),
        "schema_id": (BIG, [1, 1, 2, 2, 3, 4, 99, None]),
        "max_error_pct": (pa.int32(), [0, 5, 40, -1, None]),
        "max_delay_hours": (pa.int32(), [0, 4, 24, -1, 2**31 - 1, None]),
        "target_table": (TEXT, ["members_main", "other", "../up", "", None]),
        "partition_key": (
            TEXT,
            ["plan_id", "plan_id", "PLAN_ID", "creation_date", None],
        ),
    }
    client_ids = [*CLIENTS, "silent"]
    rule_columns = {
        "client_id": (TEXT, [*CLIENTS[:3], "silent"]),
        "field_name": (
            TEXT,
            ["member_id", "first_name", "gender", "plan_id", "zip5", "Gender", "badge"],
        ),
        "rule_kind": (
            TEXT,
            "required prefix one_of max_length digits trim upper lower fill fill TRIM other".split(),
        ),
        "rule_arg": (
            TEXT,
            ["PLN", "F|M||f", "3", "03", "3\n", "1234567890", "ten", " x ", "", None],
        ),
        "is_enabled": (pa.bool_(), [True, True, True, False]),
    }
    standard_fields = [(name, "string") for name in MEMBER_FIELDS]
    schemas = [
        [
            *standard_fields,
            ("dependents", "int"),
            ("coverage_start", "date"),
            ("copay", "int"),
            ("copay", "double"),
        ],
        [
            (None, None),
            ("", "int"),
            *standard_fields[1:],
            (" PaperLess", "boolean"),
            ("middle_initial", None),
            ("copay", "?"),
        ],
        standard_fields,
        [],
    ]
    registry = {
        "layout_name": ["layout"] * len(schemas),
        "version_no": pa.array([1] * len(schemas), pa.int32()),
        "field_list": pa.array(
            schemas, pa.list_(pa.struct([("field_name", TEXT), ("field_type", TEXT)]))
        ),
    }
    policy_columns = {
        "role_name": (TEXT, ["care", "Care", "call desk`", "audit"]),
        "field_name": (TEXT, [*MEMBER_FIELDS, "Phone", "badge"]),
        "treatment": (TEXT, ["show", "show", "mask", "mask", "hash", "hide", "SHOW"]),
    }
    return {
        "feed_sources": _random_table(rng, len(client_ids), source_columns).add_column(
            0, "client_id", [client_ids]
        ),
        "feed_rules": _with_row_ids(
            _random_table(rng, 90, rule_columns, repeats=10), "rule_id"
        ),
        "schema_versions": _with_row_ids(pa.table(registry), "schema_id"),
        "access_policies": _random_table(rng, 40, policy_columns),
    }


def odd_tables(seed=7):
    """Generate all twelve edge-case tables, keyed by table name."""
    rng = random.Random(seed)
    paths = [
        f"{directory}{name}"
        for name in FILE_NAMES
        for directory in ("/drop/", "/drop/", "/other_2020-01-01/", "")
    ]
    feed_columns = {
        **{name: (TEXT, choices) for name, choices in RAW_VALUES.items()},
        "file_path": (TEXT, paths),
        "landed_at": (INSTANT, _boundary_timestamps((3, 1), (3, 8), (3, 15), (3, 22))),
        "record_date": (
            TEXT,
            [
                *[None] * 8,
                "2025-01-01",
                "2026-03-02",
                "2026-04-01",
                " 2026-04-01",
                "2026-02-30",
                "",
            ],
        ),
    }
    reasons = [["a"], ["a", "b"], ["b", "a"], ["a", "a"], ["a", None], [None], [""], []]
    quarantine_columns = {
        "member_id": (BIG, [*TYPED_VALUES["member_id"][1], 777, None]),
        "file_path": (TEXT, paths[:20]),
        "quarantine_reason": (pa.list_(TEXT), reasons),
        "ingestion_time": (INSTANT, _boundary_timestamps((1, 1), (2, 15))),
    }
    request_columns = {
        "member_id": (BIG, [501, 503, 777, None, None]),
        "client_id": (TEXT, ["acme", "b c", None]),
        "requested_at": (INSTANT, _boundary_timestamps((3, 8), (3, 15))),
    }
    member_id_spec = (BIG, [*TYPED_VALUES["member_id"][1], 777])
    review_columns = {
        "left_member_id": member_id_spec,
        "right_member_id": member_id_spec,
        "same_person": (pa.bool_(), [True, False, False, None]),
        "reviewed_at": (INSTANT, [*_boundary_timestamps((1, 5), (2, 10)), None]),
    }
    landing_files = _random_landing_files(rng)
    roster, changes = _random_roster_and_changes(rng)
    audit_entries, audit_schema = _random_audit_entries(rng)
    for landing_file in landing_files.slice(0, 25).to_pylist():
        digest = hashlib.md5(landing_file["csv_text"].encode()).hexdigest()
        checksum = rng.choice([digest, digest, None])
        audit_entries.append(
            {
                **audit_entries[0],
                "file_name": landing_file["file_name"],
                "checksum": checksum,
            }
        )
    requests = _with_row_ids(_random_table(rng, 6, request_columns), "request_id")
    return {
        "member_feed": _with_resent_files(
            _random_table(rng, 1500, feed_columns, repeats=150)
        ),
        "landing_files": landing_files,
        "member_roster": roster,
        "roster_changes": changes,
        "ingest_audit": pa.Table.from_pylist(audit_entries, audit_schema),
        "quarantine_log": _random_table(
            rng, 120, {**TYPED_VALUES, **quarantine_columns}, repeats=20
        ),
        "erasure_requests": pa.concat_tables([requests, requests.slice(0, 2)]),
        "match_reviews": _with_row_ids(
            _random_table(rng, 30, review_columns), "review_id"
        ),
        **_random_config_tables(rng),
    }


def write_edge_case_tables(output_dir, seed=7):
    for name, table in odd_tables(seed).items():
        pq.write_table(table, f"{output_dir}/{name}.parquet")
