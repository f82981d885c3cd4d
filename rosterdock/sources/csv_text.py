"""CSV reader that scans files as text, so oversized or malformed lines cannot fail the read.

Operations that need headers receive files as *chunks*: rows with a ``file_path``, the file's ``header`` line and
column ``names`` (both null for an empty file), and a subset of its data lines as ``body``. Exactly one chunk per
file has ``is_first`` set.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, explode_outer, expr, get, lit

from rosterdock.functions import csv_lines
from rosterdock.functions.evaluation import with_pushdown_barrier
from rosterdock.operators.joins import broadcast_if_small, join_lookup
from rosterdock.schema import MEMBER_FIELDS
from rosterdock.sources.files import (
    escape_glob,
    limit_listing_parallelism,
    file_stream_reader,
    pack_small_files,
)
from rosterdock.sources.landing import with_source_path


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively read every non-blank ``line`` from the given files and directories. Empty ``paths`` yields no rows.

    Each row has its ``file_path``, and ``is_header`` flags the first line of each file. No other files are opened.
    """
    with limit_listing_parallelism(spark):
        scan = spark.read.text(
            [escape_glob(path) for path in dict.fromkeys(paths)],
            recursiveFileLookup=True,
        )
    return _lines_with_header_flag(scan)


def stream_lines(
    spark: SparkSession, directory: str, files_per_batch: int | None = None
) -> DataFrame:
    """Like ``read_lines``, but stream new files from a directory. Each path is read once, even if overwritten."""
    with limit_listing_parallelism(spark):
        scan = file_stream_reader(spark, files_per_batch).text(escape_glob(directory))
    return _lines_with_header_flag(scan)


def _lines_with_header_flag(scan: DataFrame) -> DataFrame:
    # Text scans have no line numbers. Detecting the start of each file's first block needs no second scan or shuffle,
    # and works regardless of how blocks are assigned to tasks. Only eight bytes per line are sent to Python.
    @arrow_udf("boolean")
    def is_first_line(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        path_hashes = np.zeros(1, np.int64)
        for batch in batches:
            path_hashes = np.concatenate([path_hashes[-1:], batch.to_numpy()])
            yield pa.array(
                (path_hashes[1:] != path_hashes[:-1]) & (path_hashes[1:] != 0)
            )

    path_hash = expr(
        "if(_metadata.file_block_start = 0, xxhash64(_metadata.file_path), 0)"
    )
    lines = with_source_path(scan).filter(csv_lines.has_content(col("value")))
    flagged_lines = lines.select(
        "file_path",
        "value",
        is_first_line.asNondeterministic()(path_hash).alias("is_header"),
    )
    # Downstream filters on the line must not be pushed down below header detection.
    return flagged_lines.select(
        "file_path", with_pushdown_barrier(col("value")).alias("line"), "is_header"
    )


def read_rows(lines: DataFrame, by_name: Sequence[str] = ()) -> DataFrame:
    """Parse each non-header line into its first nine fields, any extra ``by_name`` columns, and ``file_path``.

    Short lines are padded with nulls and long lines are truncated.
    """
    if by_name:
        return read_columns(chunks_from_lines(lines), by_name, MEMBER_FIELDS)
    return _select_fields_by_position(
        lines.filter("NOT is_header"), _leading_field_positions(MEMBER_FIELDS)
    )


def read_csv(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the given CSV files and directories using the standard schema."""
    return read_rows(read_lines(spark, paths))


def _with_column_names(headers: DataFrame) -> DataFrame:
    return headers.withColumn(
        "names", csv_lines.column_names(csv_lines.fields(col("header")))
    )


def chunks_from_files(files: DataFrame, path_column: str = "file_path") -> DataFrame:
    """Build one chunk per row of a table that stores whole files in ``csv_text``."""
    text = col("csv_text")
    non_blank_lines = F.filter(csv_lines.lines(text), csv_lines.has_content).alias(
        "lines"
    )
    file_lines = files.select(
        col(path_column).alias("file_path"),
        csv_lines.header(text).alias("header"),
        non_blank_lines,
    )
    body_expr = "slice(lines, 2, size(lines)) AS body"
    return _with_column_names(
        file_lines.selectExpr("file_path", "header", body_expr, "true AS is_first")
    )


def chunks_from_lines(
    lines: DataFrame, rename_columns: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Build one chunk per line. ``rename_columns`` can remap the column ``names``, once per ``file_path``."""
    headers = _with_column_names(
        lines.filter("is_header").selectExpr("file_path", "line AS header")
    )
    return join_lookup(
        lines,
        broadcast_if_small(rename_columns(headers) if rename_columns else headers),
        ["file_path"],
    ).selectExpr(
        "file_path",
        "header",
        "names",
        "is_header AS is_first",
        "if(is_header, array(), array(line)) AS body",
    )


def read_chunks(spark: SparkSession, directory: str) -> DataFrame:
    """Read the non-empty files under a directory as chunks."""
    with pack_small_files(spark):
        return chunks_from_lines(read_lines(spark, [directory]))


def read_columns(
    chunks: DataFrame, by_name: Sequence[str], by_position: Sequence[str] = ()
) -> DataFrame:
    """Parse chunks from files of any schema into one DataFrame of string columns, plus ``file_path``.

    ``by_position`` names the leading fields of every line. Each ``by_name`` column is resolved against the file's own
    header, and is null for files that lack it.
    """
    header_positions = array(
        *[csv_lines.position_of(col("names"), name) for name in by_name]
    )
    positions = _leading_field_positions(by_position) | {
        name: get("positions", index) for index, name in enumerate(by_name)
    }
    # With a plain explode, Spark would add an empty-array filter and split every file twice.
    lines = chunks.withColumn("positions", header_positions).withColumn(
        "line", explode_outer("body")
    )
    return _select_fields_by_position(lines.filter("line IS NOT NULL"), positions)


def _leading_field_positions(names: Sequence[str]) -> dict[str, Column]:
    return {name: lit(position) for position, name in enumerate(names, start=1)}


def _select_fields_by_position(
    lines: DataFrame, positions: Mapping[str, Column]
) -> DataFrame:
    columns = [
        csv_lines.field_at(col("fields"), position).alias(name)
        for name, position in positions.items()
    ]
    return lines.withColumn("fields", csv_lines.fields(col("line"))).select(
        *columns, "file_path"
    )
