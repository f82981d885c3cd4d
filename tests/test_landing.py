"""Tests for reading, hashing and writing landing files, using synthetic edge-case names and contents."""

import gzip
import hashlib

import pytest
from pyspark.sql.functions import col

from rosterdock.functions.lineage import file_name
from rosterdock.operators.layouts import ragged_lines
from rosterdock.schema import MEMBER_FIELDS
from rosterdock.sources.csv_text import read_columns, read_csv, read_chunks
from rosterdock.sources.landing import write_landing_files, build_file_manifest
from tests.helpers import row_multiset, configured, csv_text, make_df, values

NAMES = [
    "a b+c%20_2026-03-02.csv",
    "_hidden.csv",
    ".dot.csv",
    "a:b.csv",
    "x[1]{a,b}*?'.csv",
    "plain.csv.gz",
    "név.csv",
]
FILES = {name: csv_text({"member_id": str(i)}) for i, name in enumerate(NAMES)}


@pytest.fixture(scope="module")
def delivered(spark, tmp_path_factory):
    landing_dir = str(tmp_path_factory.mktemp("drop zone [1]"))
    write_landing_files(
        make_df(
            spark,
            "file_name string, csv_text string",
            [*FILES.items(), ("empty.csv", "")],
        ),
        landing_dir,
    )
    return landing_dir


def collect_file_names(df):
    return values(df, file_name(col("file_path")))


def test_original_file_names_are_preserved(spark, delivered):
    assert collect_file_names(read_csv(spark, [delivered])) == sorted(NAMES)
    assert collect_file_names(
        read_chunks(spark, delivered).filter("is_first")
    ) == sorted(NAMES)


@pytest.mark.parametrize("whole_file_bytes", [0, 2**20], ids=["in blocks", "whole"])
def test_manifest_checksums_match_file_contents(spark, delivered, whole_file_bytes):
    expected = {
        (name, hashlib.md5(text.encode()).hexdigest(), len(text.encode()))
        for name, text in FILES.items()
    }
    manifest_df = build_file_manifest(spark, delivered, whole_file_bytes)
    assert (
        set(row_multiset(manifest_df.select("file_name", "checksum", "size_bytes")))
        == expected
    )


def test_read_csv_opens_only_selected_files(spark, delivered, landing):
    # This deliberately invalid gzip file would fail any job that opened it.
    (landing / "unreadable.csv.gz").write_text("no gzip")
    (landing / "chosen.csv").write_text(csv_text({}))
    selected_paths = values(
        build_file_manifest(spark, delivered).filter(col("file_name").isin(NAMES[:5])),
        "stored_path",
    )
    df = read_csv(
        spark, [*selected_paths, selected_paths[0], str(landing / "chosen.csv")]
    )
    assert collect_file_names(df) == sorted([*NAMES[:5], "chosen.csv"])


def test_read_csv_returns_empty_dataframe_without_files(spark, landing):
    for df in (read_csv(spark, []), read_csv(spark, [str(landing)])):
        assert df.columns == [*MEMBER_FIELDS, "file_path"] and df.isEmpty()


def test_ragged_lines_are_padded_or_truncated(spark, landing):
    lines = [
        "﻿any header",
        "",
        " \t",
        "1, Ada ",
        '2,"Quill, Ada",""',
        "3,,,,,,,,PLN1,more,more",
    ]
    (landing / "acme.csv").write_bytes("\r\n".join(lines).encode())
    rows = values(
        read_csv(spark, [str(landing / "acme.csv")]),
        "member_id",
        "first_name",
        "last_name",
        "plan_id",
    )
    assert rows == [
        ("1", " Ada ", None, None),
        ("2", "Quill, Ada", None, None),
        ("3", None, None, "PLN1"),
    ]


def test_read_csv_supports_gzip_files(spark, landing):
    (landing / "acme_2026-03-02.csv.gz").write_bytes(
        gzip.compress(csv_text({}, {"member_id": "502"}).encode())
    )
    assert values(read_csv(spark, [str(landing)]), "member_id") == ["501", "502"]


def test_file_split_across_partitions_uses_first_header(spark, landing, monkeypatch):
    monkeypatch.setattr("rosterdock.operators.joins.UNMEASURED_BYTES", 0)
    header = " Plan_ID ,member_id,plan_id"
    body = [f"PLN{i},{i},ignored" for i in range(500)]
    (landing / "acme.csv").write_text("\n".join(["", header, *body, header, "short"]))
    expected = [
        (None, "short"),
        ("member_id", " Plan_ID "),
        *((str(i), f"PLN{i}") for i in range(500)),
    ]
    chunks_df = read_chunks(spark, str(landing))
    for partition_bytes in ("2000", "700", "1m"):
        with configured(spark, {"spark.sql.files.maxPartitionBytes": partition_bytes}):
            assert row_multiset(
                read_columns(chunks_df, ["member_id", "plan_id"]).drop("file_path")
            ) == dict.fromkeys(expected, 1)
            assert list(row_multiset(ragged_lines(chunks_df))) == [
                ("acme.csv", 3, 502, 1, 0, 1)
            ]


def test_first_filtered_row_is_not_treated_as_header(spark, landing):
    (landing / "acme.csv").write_text(csv_text({}, {"member_id": "502"}))
    assert read_csv(spark, [str(landing)]).filter("member_id = '502'").count() == 1
