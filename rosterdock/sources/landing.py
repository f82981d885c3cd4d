"""Utilities for the landing directory, where clients deliver their CSV files."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import count
from urllib.parse import quote, quote_plus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    replace,
    substring_index,
    try_url_decode,
    url_decode,
    url_encode,
    when,
)

from rosterdock.sources.files import HadoopFolder, escape_glob

# Larger files are hashed block by block instead of being loaded as one value.
MAX_WHOLE_FILE_BYTES = 256 * 2**20

# Hadoop hides names that start with "_" or ".", cannot open those with ":", and infers compression from extensions.
# Such names are stored percent-encoded with this prefix, and the readers restore the original names.
_ENCODED_PREFIX = "encoded~"
_UNREADABLE_NAME_PATTERN = rf"^[_.]|^{_ENCODED_PREFIX}|[:/]|(?i)\.(_COPYING_|bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"
# Expected magic bytes for each compression extension. Hadoop's block formats start with a length.
_COMPRESSION_MAGIC_BYTES = {
    ".bz2": b"BZh",
    ".deflate": b"\x78",
    ".gz": b"\x1f\x8b",
    ".gzip": b"\x1f\x8b",
    ".lz4": b"\x00",
    ".snappy": b"\x00",
    ".zst": b"\x28\xb5\x2f\xfd",
    ".zstd": b"\x28\xb5\x2f\xfd",
}
# Matches everything except the common case: non-hidden names that end in ".csv" and contain no colon.
_NONSTANDARD_NAME_GLOB = "{[_.]*,*:*,*[!v],*[!s]v,*[!c]sv,*[!.]csv,v,sv,csv}"


def sanitize_file_names(
    spark: SparkSession, directory: str, check_contents: bool = False
) -> int:
    """Rename files under a directory whose names Spark would skip or fail on, and return the number renamed.

    Hidden files are renamed only if they have a CSV extension; the rest are markers or incomplete uploads. With
    ``check_contents``, every file with a compression extension is opened to verify its magic bytes.
    """
    renamed_count = 0
    for parent, name in list(
        HadoopFolder(spark, directory).find(_NONSTANDARD_NAME_GLOB)
    ):
        extension = next(filter(name.lower().endswith, _COMPRESSION_MAGIC_BYTES), "")
        stem = name[: len(name) - len(extension)]
        is_hidden = name.startswith(("_", "."))
        if (
            is_hidden
            and not stem.lower().endswith(".csv")
            or name.endswith("._COPYING_")
        ):
            continue
        has_unreadable_name = is_hidden or ":" in name
        has_wrong_extension = (
            extension
            and (has_unreadable_name or check_contents)
            and not parent.starts_with(name, _COMPRESSION_MAGIC_BYTES[extension])
        )
        if has_unreadable_name or has_wrong_extension:
            stem = name if has_wrong_extension else stem
            encoded_name = (
                quote_plus(stem).replace(".", "%2E").replace("~", "%7E")
                + name[len(stem) :]
            )
            # Extend the prefix on a name collision so that a redelivered file does not overwrite an earlier one.
            candidates = (
                f"{_ENCODED_PREFIX}{'~' * attempt}{encoded_name}" for attempt in count()
            )
            parent.rename(
                name,
                next(
                    candidate
                    for candidate in candidates
                    if not parent.exists(candidate)
                ),
            )
            renamed_count += 1
    return renamed_count


def run_with_sanitized_file_names[Result](
    spark: SparkSession, directory: str, job: Callable[[], Result]
) -> Result:
    """Sanitize the file names under a directory, then run ``job``, which must be safe to retry.

    Opening every compressed file is too slow for each run, so contents are checked only after a read failure. The job
    is retried if that pass renames any files, including ones that arrived in the meantime.
    """
    sanitize_file_names(spark, directory)
    while True:
        try:
            return job()
        except Exception as error:
            if not (
                re.search("FAILED_READ_FILE|URISyntax", str(error))
                and sanitize_file_names(spark, directory, True)
            ):
                raise


def _decode_file_name(stored_name: Column) -> Column:
    decoded_name = when(
        stored_name.startswith(_ENCODED_PREFIX),
        try_url_decode(substring_index(stored_name, "~", -1)),
    )
    return coalesce(decoded_name, stored_name)


def _decode_uri(uri: Column) -> Column:
    """Percent-decode a URI, preserving any literal "+" that form decoding would turn into a space."""
    return when(
        uri.contains("%"), url_decode(replace(uri, lit("+"), lit("%2B")))
    ).otherwise(uri)


def _source_file_name() -> Column:
    return _decode_file_name(_decode_uri(col("_metadata.file_name")))


def with_source_path(scan: DataFrame) -> DataFrame:
    """Add a ``file_path`` column with the path of each row's source file, without URL encoding."""
    path = _decode_uri(col("_metadata.file_path"))
    original_path = concat(regexp_replace(path, r"[^/]*\z", ""), _source_file_name())
    is_encoded = col("_metadata.file_name").startswith(_ENCODED_PREFIX)
    return scan.withColumn("file_path", when(is_encoded, original_path).otherwise(path))


def build_file_manifest(
    spark: SparkSession,
    directory: str,
    max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """List non-empty files under a directory with ``size_bytes`` and an MD5 ``checksum`` computed on the executors.

    ``file_name`` and ``file_path`` match the values on the file's rows; ``stored_path`` is its physical location.
    """
    files = spark.read.format("binaryFile").load(
        escape_glob(directory), recursiveFileLookup=True
    )
    files = with_source_path(files).withColumn("file_name", _source_file_name())
    columns = ["file_name", "file_path", "path AS stored_path", "length AS size_bytes"]
    is_large = col("_metadata.file_size") > max_whole_file_bytes
    small_files = files.where(~is_large).selectExpr(
        *columns, "md5(content) AS checksum"
    )
    large_files = files.where(is_large).selectExpr(
        *columns, "_metadata.file_path AS uri"
    )
    return (
        small_files
        if large_files.isEmpty()
        else small_files.union(_hash_in_blocks(large_files))
    )


def _hash_in_blocks(files: DataFrame) -> DataFrame:
    def add_checksums(batches: Iterator) -> Iterator:
        import hashlib

        from pyarrow import fs

        def compute_checksum(uri: str) -> str:
            file_system, path = fs.FileSystem.from_uri(
                re.sub(r"^s3a:", "s3:", quote(uri, safe="%/:@"))
            )
            with file_system.open_input_stream(path, compression=None) as stream:
                return hashlib.file_digest(stream, "md5").hexdigest()

        for batch in batches:
            yield batch.assign(checksum=batch["uri"].map(compute_checksum)).drop(
                columns="uri"
            )

    return files.mapInPandas(
        add_checksums, files.withColumnRenamed("uri", "checksum").schema
    )


def write_landing_files(files: DataFrame, directory: str) -> None:
    """Write each row's ``csv_text`` to the directory as ``file_name``, byte for byte, from the executors.

    Rows with a ``folder`` value are written to that subdirectory. Each file is published by an atomic rename, so a
    running stream never reads a partial file and task retries are idempotent.
    """
    target = HadoopFolder(files.sparkSession, directory)
    target.create()
    target_uri = target.arrow_uri()

    def write_files(batches: Iterator) -> Iterator:
        import uuid

        from pyarrow import fs

        file_system, root = fs.FileSystem.from_uri(target_uri)
        for batch in batches:
            for name, text in zip(
                batch["stored_name"].to_pylist(), batch["csv_text"], strict=True
            ):
                temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(text.as_buffer())
                if "/" in name:
                    file_system.create_dir(f"{root}/{name.rpartition('/')[0]}")
                file_system.move(temp_path, f"{root}/{name}")
            yield batch.select(["stored_name"])

    name = col("file_name")
    encoded_name = concat(
        lit(_ENCODED_PREFIX), replace(url_encode(name), lit("."), lit("%2E"))
    )
    stored_name = when(name.rlike(_UNREADABLE_NAME_PATTERN), encoded_name).otherwise(
        name
    )
    if "folder" in files.columns:
        stored_name = concat_ws("/", "folder", stored_name)
    files.select(stored_name.alias("stored_name"), "csv_text").mapInArrow(
        write_files, "stored_name string"
    ).count()
