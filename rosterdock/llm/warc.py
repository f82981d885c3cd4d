"""Read and write web archives (WARC 1.1, ISO 28500), deduplicating payloads with revisit records.

Only headers are shuffled by payload digest. I/O goes through Spark's built-in file sources, so any file system is
supported and a failed task leaves no partial file. Each record is a separate gzip member, as WARC tools expect.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnull,
    lit,
    min_by,
    raise_error,
    sha2,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterdock.llm.batches import BATCH_BYTES, ROW_BYTES, limit_arrow_batch_size
from rosterdock.operators.joins import broadcast_if_small, join_lookup
from rosterdock.sources.files import HadoopFolder, escape_glob
from rosterdock.sources.tables import materialize, scratch_tables

# Below this size a revisit record would be no smaller than the response it replaces.
MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "page_id": "warc-page-id",
    "stated_digest": "warc-payload-digest",
    "refers_to_record": "warc-refers-to",
}
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
# Spark splits files into chunks on this delimiter. Payloads may contain it too, so chunks are rejoined before parsing.
_RECORD_START = b"\nWARC/"
_RENAME_THREADS = 16


def write_archives(
    captures: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    at: datetime | None = None,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``payload`` to ``.warc.gz`` files in a new directory.

    Among captures with identical payloads of at least ``min_revisit_bytes``, the one with the smallest id is written
    as the response and the rest as revisits; null ids sort last and a URL hash breaks ties. Record ids, lengths and
    digests are regenerated, and records are timestamped with ``at`` (default: now). A null payload is written as empty
    and a null URL is omitted from the header. Duplicate rows produce duplicate records, other columns are ignored, and
    empty input produces a directory with no records.
    """
    spark = captures.sparkSession
    date = f"{(at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = coalesce(col("payload").cast("binary"), lit(b""))
    df = captures.select(col("page_id").cast("bigint"), "url", payload.alias("payload"))
    df = df.withColumn("digest", sha2("payload", 256))

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_warcinfo = [_build_warcinfo_record(date)]
        for batch in batches:
            records = pending_warcinfo + [
                _build_capture_record(date, **row) for row in batch.to_pylist()
            ]
            pending_warcinfo = []
            yield pa.record_batch(
                {
                    "member": pa.array(
                        map(_gzip_without_final_byte, records), pa.binary()
                    )
                }
            )

    limit_arrow_batch_size(spark)
    with scratch_tables(spark) as materialize_temp:
        originals = broadcast_if_small(
            materialize_temp(
                _find_originals(df.where(F.length("payload") >= min_revisit_bytes))
            )
        )
        gzip_members = join_lookup(df, originals, ["digest"]).mapInArrow(
            serialize, "member binary"
        )
        gzip_members.select(col("member").cast("string")).write.text(
            output_dir, compression="none", lineSep="\0"
        )
    hadoop_folder = HadoopFolder(spark, output_dir)
    stems = [
        name.removesuffix(".txt")
        for name in hadoop_folder.names()
        if name.endswith(".txt")
    ]
    with ThreadPoolExecutor(_RENAME_THREADS) as pool:
        list(
            pool.map(
                lambda stem: hadoop_folder.rename(f"{stem}.txt", f"{stem}.warc.gz"),
                stems,
            )
        )


def _find_originals(captures: DataFrame) -> DataFrame:
    """Return the ``page_id`` and ``url`` of the ``original`` capture for each duplicated digest."""
    sort_key = struct(isnull("page_id"), "page_id", xxhash64("url"))
    original = min_by(struct("page_id", "url"), sort_key).alias("original")
    return (
        captures.groupBy("digest")
        .agg(original, count("*").alias("captures"))
        .where("captures > 1")
        .drop("captures")
    )


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _record(fields: dict, block: bytes) -> bytes:
    digest = hashlib.sha256(block).hexdigest()
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _build_warcinfo_record(date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
    }
    block = b"software: rosterdock\r\nformat: WARC File Format 1.1\r\n"
    return _record({**fields, "Content-Type": "application/warc-fields"}, block)


def _build_capture_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: dict | None,
) -> bytes:
    def escape_uri(uri: str | None) -> str | None:
        return uri and _INVALID_HEADER_CHARS.sub(lambda match: quote(match[0]), uri)

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(date, page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": escape_uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload)
    if original in (None, {"page_id": page_id, "url": url}):
        return _record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            date, original["page_id"], original["url"], digest
        ),
        "WARC-Refers-To-Target-URI": escape_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return _record(fields | revisit_fields, http_header)


def _gzip_without_final_byte(record: bytes) -> bytes:
    """Gzip a record and drop the trailing zero byte, which Spark's text writer restores as the line separator.

    A gzip member ends with its uncompressed size in little-endian order, so the last byte is nonzero only for records
    of 16 MiB or more. In that case an empty member is appended.
    """
    member = gzip.compress(record, compresslevel=3, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def read_records(
    spark: SparkSession, input_dir: str, with_payload: bool = True
) -> DataFrame:
    """Read all records from the ``.warc`` and ``.warc.gz`` files under a directory.

    ``payload_bytes``, ``payload_digest`` (SHA-256) and ``payload`` describe the record's own content after its HTTP
    header; the other columns come from its WARC header. A corrupt file fails the job with an error naming the file.
    Compressed files are streamed record by record and can be any size; uncompressed files must fit in memory.
    """
    schema = ", ".join(
        f"{name} string" for name in ("file", *_HEADER_COLUMNS, "payload_digest")
    )
    schema = StructType.fromDDL(
        f"{schema}, payload_bytes bigint{', payload binary' if with_payload else ''}"
    )
    arrow_schema = to_arrow_schema(schema)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        chunks = (
            chunk
            for batch in batches
            for chunk in zip(batch["path"].to_pylist(), batch["content"].to_pylist())
        )
        for path, file_chunks in groupby(chunks, itemgetter(0)):
            for row in _parse_file(path, map(itemgetter(1), file_chunks)):
                rows.append(row)
                if (
                    buffered_bytes := buffered_bytes + row["payload_bytes"] + ROW_BYTES
                ) > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    limit_arrow_batch_size(spark)
    records = _read_file_chunks(spark, input_dir).mapInArrow(parse, schema)
    return records.withColumn("page_id", col("page_id").try_cast("bigint"))


def _read_file_chunks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each archive's ``path`` and uncompressed ``content`` as consecutive chunks within a single task."""
    pattern = escape_glob(input_dir)
    compressed_df = spark.read.text(
        pattern,
        lineSep=_RECORD_START.decode(),
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )
    # The text reader would split an uncompressed file across tasks, possibly in the middle of a payload.
    uncompressed_df = spark.read.format("binaryFile").load(
        pattern, pathGlobFilter="*.warc", recursiveFileLookup=True
    )
    return uncompressed_df.select("path", "content").union(
        compressed_df.select("_metadata.file_path", col("value").cast("binary"))
    )


class _ChunkStream(io.RawIOBase):
    """Byte stream that reassembles a file from its chunks, buffering one chunk at a time."""

    def __init__(self, parts: Iterable[bytes]) -> None:
        self._parts = iter(parts)
        self._current = io.BytesIO(next(self._parts))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while (
            not (bytes_read := self._current.readinto(buffer))
            and (chunk := next(self._parts, None)) is not None
        ):
            self._current = io.BytesIO(_RECORD_START + chunk)
        return bytes_read


def _parse_file(path: str, parts: Iterable[bytes]) -> Iterator[dict]:
    try:
        for fields, block in _iter_records(io.BufferedReader(_ChunkStream(parts))):
            is_http = fields.get("content-type", "").startswith("application/http")
            payload = block.partition(b"\r\n\r\n")[2] if is_http else block
            row = {"file": path, "payload": payload, "payload_bytes": len(payload)}
            row["payload_digest"] = hashlib.sha256(payload).hexdigest()
            yield row | {
                column: fields.get(name) for column, name in _HEADER_COLUMNS.items()
            }
    except (KeyError, ValueError) as error:
        raise ValueError(f"{path} is damaged: {error!r}") from error


def _iter_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    for version_line in filter(bytes.strip, stream):
        if not version_line.startswith(b"WARC/"):
            raise ValueError("A record does not start with its version.")
        fields, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t":
                fields[name] += f" {line.strip()}"
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip(" \t")
        length = int(fields["content-length"])
        if len(block := stream.read(length)) != length:
            raise ValueError("A record is cut short.")
        yield fields, block


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the responses and revisits in ``records``, filling each revisit's payload columns from its original.

    The original is the response matching the revisit's declared digest; ties go to the smallest page id, then record
    id. ``refers_to`` is the original's page id. These columns are null for a revisit with no original.
    """
    payload_cols = [
        name
        for name in ("payload_bytes", "payload_digest", "payload")
        if name in records.columns
    ]
    responses = records.where("record_type = 'response'").withColumn(
        "refers_to", lit(None).cast("bigint")
    )
    sort_key = struct(isnull("page_id"), "page_id", "record_id")
    original = min_by(
        struct(col("page_id").alias("refers_to"), *payload_cols), sort_key
    ).alias("original")
    originals = (
        responses.dropna(subset="stated_digest").groupBy("stated_digest").agg(original)
    )
    revisits = records.where("record_type = 'revisit'").drop("refers_to", *payload_cols)
    return responses.unionByName(
        join_lookup(
            revisits, originals.select("stated_digest", "original.*"), ["stated_digest"]
        )
    )


def read_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the resolved captures in an archive directory, without payloads, in a single pass over the files."""
    return resolve_revisits(
        materialize(
            read_records(spark, input_dir, with_payload=False), "archive-headers"
        )
    )


def merge_archives(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Rewrite the captures of all archives under a directory, deduplicating payloads across archives.

    The job fails if a revisit's original is missing from the input, since its payload would be lost.
    """
    missing_original_error = raise_error(
        concat_ws(" ", lit("No original for the revisit"), "record_id")
    )
    captures = resolve_revisits(read_records(spark, input_dir))
    write_archives(
        captures.withColumn("payload", coalesce("payload", missing_original_error)),
        output_dir,
    )
