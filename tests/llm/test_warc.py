"""WARC archives deduplicate payloads, conform to the format, and round-trip every capture."""

import gzip
import hashlib
import random
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from rosterdock.llm.warc import (
    merge_archives,
    read_index,
    read_records,
    resolve_revisits,
    write_archives,
)
from tests.helpers import configured
from tests.llm.corpus import (
    collect_sorted_by_id,
    table,
    with_duplicates_and_conflicting_columns,
)

CAPTURE_SCHEMA = "page_id bigint, url string, payload binary"


def test_round_trip_preserves_all_payloads(spark, tmp_path):
    # Synthetic data: a payload and a URL that contain WARC header syntax.
    warc_like_payload = (
        b"\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
        + random.Random(12).randbytes(300)
    )
    captures = [
        (1, "http://a.test/", b"x" * 99, "response", None),
        (2, "http://b.test/", b"x" * 99, "response", None),
        (3, None, b"x" * 100, "response", None),
        (4, "http://d.test/\r\nWARC-Type: response", b"x" * 100, "revisit", 3),
        (5, "http://é.test/", warc_like_payload, "response", None),
        (6, "", None, "response", None),
        (7, "http://long.test/", b"long " * 4_000_000, "response", None),
        *[
            (page_id, "http://é.test/", warc_like_payload, "revisit", 5)
            for page_id in range(10, 300)
        ],
        (None, "http://a.test/", warc_like_payload, "revisit", 5),
    ]
    archive_dir = str(tmp_path / "archives [1]")
    write_archives(
        table(
            spark, [capture[:3] for capture in reversed(captures)], CAPTURE_SCHEMA
        ).repartition(3),
        archive_dir,
    )
    rows = collect_sorted_by_id(
        resolve_revisits(read_records(spark, archive_dir)), "page_id"
    )
    for row, (page_id, _, payload, record_type, refers_to) in zip(
        rows, captures, strict=True
    ):
        assert (row["page_id"], row["record_type"], row["refers_to"]) == (
            page_id,
            record_type,
            refers_to,
        )
        assert (row["payload"], row["payload_bytes"]) == (
            payload or b"",
            len(payload or b""),
        )
        assert row["payload_digest"] == hashlib.sha256(payload or b"").hexdigest()
    record_ids = {row["page_id"]: row["record_id"] for row in rows}
    assert len(set(record_ids.values())) == len(captures)
    assert all(
        row["refers_to_record"] == record_ids[row["refers_to"]]
        for row in rows
        if row["refers_to"]
    )
    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "archives [1]").glob("*.warc.gz")
    )
    assert archive_bytes.count(warc_like_payload) == 1


def test_each_record_is_a_gzip_member_with_generated_headers(spark, tmp_path):
    captures_df = table(
        spark, [(1, "http://a.test/a b", b"hello")], CAPTURE_SCHEMA
    ).coalesce(1)
    write_archives(
        captures_df, str(tmp_path / "out"), at=datetime(2026, 3, 1, 12, tzinfo=UTC)
    )
    (path,) = (tmp_path / "out").glob("*.warc.gz")
    decompressor = zlib.decompressobj(wbits=31)
    assert (
        decompressor.decompress(path.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )
        and decompressor.eof
    )
    header, _, block = gzip.decompress(decompressor.unused_data).partition(b"\r\n\r\n")
    assert block == b"HTTP/1.1 200 OK\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    assert set(header.decode().split("\r\n")) >= {
        "WARC-Date: 2026-03-01T12:00:00Z",
        "WARC-Target-URI: http://a.test/a%20b",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block[:-4]).hexdigest()}",
        f"Content-Length: {len(block) - 4}",
    }


def test_merge_deduplicates_payloads_across_crawls(spark, tmp_path):
    for crawl, page_ids in {"first": (3, 4), "second": (1, 2)}.items():
        write_archives(
            table(spark, [(n, "u", b"y" * 200) for n in page_ids], CAPTURE_SCHEMA),
            f"{tmp_path}/crawls/{crawl}",
        )
    merge_archives(spark, f"{tmp_path}/crawls", f"{tmp_path}/merged")
    rows = collect_sorted_by_id(read_index(spark, f"{tmp_path}/merged"), "page_id")
    assert [(row["refers_to"], row["payload_bytes"]) for row in rows] == [
        (None, 200),
        (1, 200),
        (1, 200),
        (1, 200),
    ]


def test_reader_accepts_orphan_revisit_and_rejects_truncated_record(spark, tmp_path):
    # Synthetic third-party archives: a revisit without its response, then a deliberately truncated record.
    record_template = (
        b"WARC/1.0\r\nwarc-type: revisit\r\nWARC-Payload-Digest: sha1:X\r\n"
    )
    record_template += b"Note: a\r\n b\r\nContent-Length: %d\r\n\r\n"
    (tmp_path / "orphan.warc").write_bytes(record_template % 0)
    (row,) = read_index(spark, str(tmp_path)).collect()
    assert (row.record_type, row.payload_bytes, row.refers_to) == (
        "revisit",
        None,
        None,
    )
    (tmp_path / "short.warc").write_bytes(record_template % 10)
    with pytest.raises(PythonException, match="short.warc is damaged"):
        read_records(spark, str(tmp_path)).collect()


def test_chunked_read_preserves_record_delimiters_in_payloads(spark, tmp_path):
    # Synthetic data: payloads with complete and partial record delimiters, and invalid UTF-8 bytes.
    rng = random.Random(5)
    fragments = [
        b"\nWARC/",
        b"\nWARC",
        b"\nWA",
        b"\n",
        b"\r\n\r\n",
        b"\xff\xfe",
        b"\x00",
        b"x" * 500,
    ]
    payloads = [
        b"".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(300)
    ]
    record_template = b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Page-ID: %d\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
    records = [
        record_template % (page_id, len(payload), payload)
        for page_id, payload in enumerate(payloads)
    ]
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[:100]))
    )
    (tmp_path / "one stream.warc.gz").write_bytes(
        gzip.compress(b"".join(records[100:200]))
    )
    (tmp_path / "plain.warc").write_bytes(b"".join(records[200:]))
    small_batch_conf = {
        "spark.sql.files.maxPartitionBytes": "16k",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with configured(spark, small_batch_conf):
        assert [
            row["payload"]
            for row in collect_sorted_by_id(
                read_records(spark, str(tmp_path)), "page_id"
            )
        ] == payloads


def test_truncated_gzip_error_includes_file_name(spark, tmp_path):
    # Synthetic data: the file is deliberately truncated.
    record = b"WARC/1.1\r\nContent-Length: 900\r\n\r\n" + random.Random(1).randbytes(
        900
    )
    (tmp_path / "broken.warc.gz").write_bytes(gzip.compress(record)[:500])
    with pytest.raises(Exception, match="broken.warc.gz"):
        read_records(spark, str(tmp_path)).collect()


def test_write_handles_duplicate_rows_conflicting_columns_and_empty_input(
    spark, tmp_path
):
    captures_df = table(
        spark, [(1, "u", b"y" * 200), (2, "v", b"y" * 200)], CAPTURE_SCHEMA
    )
    write_archives(
        with_duplicates_and_conflicting_columns(captures_df, "digest", "original"),
        str(tmp_path / "twice"),
    )
    rows = collect_sorted_by_id(read_index(spark, str(tmp_path / "twice")), "page_id")
    assert [row["refers_to"] for row in rows] == [None, None, 1, 1]
    write_archives(table(spark, [], CAPTURE_SCHEMA), str(tmp_path / "none"))
    assert read_index(spark, str(tmp_path / "none")).collect() == []
