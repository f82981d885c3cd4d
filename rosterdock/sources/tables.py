"""Parquet table I/O. An input directory has one file or directory per table, named ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rosterdock.session import PARQUET_CODEC, cached, input_bytes, new_scratch_path
from rosterdock.sources.files import HadoopFolder, escape_glob, file_stream_reader

# Writes a DataFrame to storage and reads it back.
Materializer = Callable[[DataFrame], DataFrame]
# A cached partition is one uncompressed block, about 8x the size of its input files, fetched in full on every use.
# Limit caching to what a single task could hold.
MAX_CACHED_INPUT_BYTES = 16 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_configuration(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a config table from Parquet or, if the path ends in ``.json``, from files containing arrays of objects.

    The path may be a glob, so a client can be onboarded by adding a file. A malformed file fails the job.
    """
    reader = spark.read.schema(schema)
    return (
        reader.json(path, multiLine=True, mode="FAILFAST")
        if path.endswith(".json")
        else reader.parquet(path)
    )


def write_table(rows: DataFrame, path: str, codec: str | None = None) -> DataFrame:
    """Write the rows as Parquet and read them back. ``path`` must not already exist."""
    rows.write.parquet(path, compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize the rows in a new shared scratch directory. This truncates lineage and survives executor loss."""
    return write_table(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def scratch_tables(
    spark: SparkSession, codec: str | None = None
) -> Iterator[Materializer]:
    """Yield a function that materializes intermediate results. Their files are deleted on exit."""
    with HadoopFolder.temporary(spark, "scratch") as scratch_dir:
        table_ids = count()
        yield lambda rows: write_table(rows, f"{scratch_dir}/{next(table_ids)}", codec)


@contextmanager
def reused(rows: DataFrame, source: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows``, derived from ``source``, so they are computed only once within the block.

    The rows are cached if the source is small. Otherwise they are written to a scratch table, which is compressed,
    supports column pruning, uses no executor memory and survives executor loss.
    """
    if input_bytes(source) <= MAX_CACHED_INPUT_BYTES:
        with cached(rows):
            yield rows
    else:
        with scratch_tables(rows.sparkSession, PARQUET_CODEC) as materializer:
            yield materializer(rows)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream without copying its files."""
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    pattern = f"{escape_glob(data_dir)}/{{{name}.parquet}}"
    return (
        file_stream_reader(spark)
        .schema(read_table(spark, data_dir, name).schema)
        .parquet(pattern)
    )


def split_by_time(
    rows: DataFrame, time_column: str, boundaries: Sequence
) -> Iterator[DataFrame]:
    """Split the rows into periods at the ascending ``boundaries``. ``time_column`` must be non-null.

    A row exactly on a boundary belongs to the later period.
    """
    for start, end in zip([None, *boundaries], [*boundaries, None], strict=True):
        period_df = rows if start is None else rows.filter(col(time_column) >= start)
        yield period_df if end is None else period_df.filter(col(time_column) < end)


def replay(
    rows: DataFrame, time_column: str, boundaries: Sequence
) -> Iterator[DataFrame]:
    """Replay stored rows, unchanged, as a file stream, one period at a time.

    Each iteration appends the next period to a scratch directory and yields a stream over it for a job to consume.
    """
    source_dir = new_scratch_path(rows.sparkSession, "inbox")
    for period_df in split_by_time(rows, time_column, boundaries):
        period_df.write.mode("append").parquet(source_dir, compression=PARQUET_CODEC)
        yield file_stream_reader(rows.sparkSession).schema(rows.schema).parquet(
            escape_glob(source_dir)
        )
