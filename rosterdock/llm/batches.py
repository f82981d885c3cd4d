"""Helpers for running vectorised text functions as Arrow UDFs, with batches limited by bytes rather than row count."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType

from rosterdock.session import set_default_configs

# Size of the Arrow batches Spark sends to a Python worker, and default size of the slices passed to a function.
TRANSFER_BYTES = 8 * 2**20
BATCH_BYTES = 2 * 2**20
# Per-row overhead added to the text size, so that batches of empty strings are also bounded.
ROW_BYTES = 128


def to_valid_utf8(column: str | Column) -> Column:
    """Convert the column to a valid UTF-8 string, replacing nulls with empty strings."""
    text = col(column) if isinstance(column, str) else column
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size in bytes unless already configured. A batch of 10,000 texts can be very large."""
    set_default_configs(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(TRANSFER_BYTES)}
    )


def slice_by_bytes(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Return contiguous slices of similar byte size. A slice may exceed ``limit`` by less than the size of its last row."""
    row_sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES
    total_bytes = int(row_sizes.sum())
    target_offsets = np.linspace(0, total_bytes, -(-total_bytes // limit) + 1)
    boundaries = np.unique(
        np.searchsorted(lengths_to_offsets(row_sizes), target_offsets)
    ).tolist()
    return (
        map(slice, boundaries, boundaries[1:]) if total_bytes else iter([slice(0, 0)])
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. Inverse of ``texts_to_bytes``."""
    buffers = pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def build_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return flat values and offsets, treating null lists as empty. Inverse of ``build_list_array``."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def with_arrow_columns(
    df: DataFrame,
    compute: Callable[..., dict],
    schema: str,
    *inputs: Column,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, replacing any existing columns with the same names.

    ``compute`` takes one Arrow array per input, the first being non-null strings, and returns a dict mapping each new
    column name to an array. Only the inputs are sent to the Python worker, and only the new columns are returned.
    """
    limit_arrow_batch_size(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    names = result_type.names

    def compute_in_batches(*arrays: pa.Array) -> pa.Array:
        outputs = (
            compute(*[array[batch] for array in arrays])
            for batch in slice_by_bytes(arrays[0], batch_bytes)
        )
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays([output[name] for name in names], names)
                for output in outputs
            ]
        )

    result = arrow_udf(compute_in_batches, result_type)(*inputs)
    return df.withColumns({name: result[name] for name in names})
