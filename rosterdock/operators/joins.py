"""Skew-tolerant joins and row replication."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    least,
    lit,
    octet_length,
    sequence,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from rosterdock.session import auto_broadcast_threshold, estimated_bytes
from rosterdock.sources.tables import materialize

# The maximum measured size to broadcast, and the estimated size up to which the decision can be left to Spark.
MAX_BROADCAST_BYTES = 128 * 2**20
UNMEASURED_BYTES = 10 * 2**20
# At eight bytes per hash, this caps a broadcast key filter at 32 MB.
MAX_BROADCAST_HASHES = 4_000_000
COPIES_PER_PIECE = 10_000


def null_safe_join_condition(join_keys: Sequence[str], right_prefix: str) -> Column:
    """Build a null-safe equality condition between each join key and its prefixed right-side column."""
    return expr(" AND ".join(f"`{key}` <=> `{right_prefix}{key}`" for key in join_keys))


def join_lookup(
    df: DataFrame, table: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``table`` on null-safe ``join_keys``, dropping the right-side key columns.

    Spark broadcasts ``table`` if it is small enough. Otherwise, adaptive query execution splits skewed partitions,
    but only if both sides come directly from a shuffle. Null-safe keys ensure this: unlike plain keys, they never
    reuse the partitioning of the aggregation that usually produces ``table``.
    """
    key_aliases = {key: f"_on_{key}" for key in join_keys}
    return df.join(
        table.withColumnsRenamed(key_aliases),
        null_safe_join_condition(join_keys, "_on_"),
        how,
    ).drop(*key_aliases.values())


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Hint a broadcast join if the measured size of ``table`` allows it, and a sort-merge join otherwise.

    Spark overestimates aggregates of large tables and starts shuffling the other side before it has runtime statistics.
    Unless its estimate is already small, ``table`` is therefore materialized and measured as JSON during the write.
    """
    if estimated_bytes(table) <= min(
        UNMEASURED_BYTES, auto_broadcast_threshold(table.sparkSession)
    ):
        return table
    observation = Observation()
    size_bytes = zeroifnull(F.sum(octet_length(to_json(struct("*")))))
    materialized_df = materialize(
        table.observe(observation, size_bytes.alias("bytes")), "join-side"
    )
    return materialized_df.hint(
        "broadcast" if observation.get["bytes"] <= MAX_BROADCAST_BYTES else "merge"
    )


def build_key_filter(
    wanted: DataFrame, max_hashes: int = MAX_BROADCAST_HASHES
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that prefilters a table during its scan, ahead of a join on the columns of ``wanted``.

    All matching rows are kept, with few false positives left to shuffle. Keys are cast to the types of ``wanted``
    before hashing. With more than ``max_hashes`` distinct key hashes, nothing is broadcast and the filter is a no-op.
    """
    key_hash = xxhash64(
        *[col(field.name).try_cast(field.dataType) for field in wanted.schema]
    )
    hashes_df = wanted.select(key_hash.alias("_key_hash")).distinct()
    if hashes_df.count() > max_hashes:
        return lambda df: df
    return lambda df: df.join(
        broadcast(hashes_df), key_hash == col("_key_hash"), "left_semi"
    )


def replicate_rows(
    df: DataFrame, count_column: str, piece: int = COPIES_PER_PIECE
) -> DataFrame:
    """Repeat each row by its ``count_column`` value and drop that column; counts of zero or less yield no rows.

    Counts above ``piece`` are split into chunks and repartitioned before being exploded, to avoid skew.
    """
    num_copies = col(count_column)
    chunks_df = (
        df.filter(num_copies > piece)
        .withColumn("_done", explode(sequence(lit(0), num_copies - 1, lit(piece))))
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, "_done", count_column
        )
        .withColumn(count_column, least(num_copies - col("_done"), lit(piece)))
        .drop("_done")
    )
    bounded_df = df.filter(num_copies.between(1, piece)).unionByName(chunks_df)
    return bounded_df.withColumn(
        count_column, explode(sequence(lit(1), num_copies))
    ).drop(count_column)
