"""Scaled MinHash text sketches, which keep every shingle hash below a fixed fraction of the hash range (Broder, 1997).

Sketch size grows with text length, and shingles are sampled consistently across texts. The fraction of one sketch
found in another therefore estimates containment, even for texts of very different lengths, and the sketch of several
texts is the union of their sketches.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    count_distinct,
    explode_outer,
    lower,
    lpad,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from rosterdock.llm.batches import build_list_array, to_valid_utf8, with_arrow_columns
from rosterdock.llm.words import SHINGLE_WORDS, shingle_sets

SCALE = 8


def _max_sketch_hash(scale: int) -> int:
    return (2**63 - 1) // scale


def with_sketch(
    docs_df: DataFrame,
    text_col: str = "text",
    output_col: str = "sketch",
    scale: int = SCALE,
    shingle_size: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add a sketch of the full text in ``text_col``: about one in ``scale`` of its shingle hashes, in ascending order.

    The minimum hash is always kept, even above the threshold, so only null texts and texts without words have an empty
    sketch. An existing ``output_col`` is replaced. Rows are sketched independently, without a shuffle, so identical
    texts have identical sketches and empty input gives empty output.
    """
    max_hash = _max_sketch_hash(scale)

    def compute_sketches(texts: pa.Array) -> dict:
        hashes, offsets = shingle_sets(texts, shingle_size)
        hashes = (hashes >> 1).astype(np.int64)
        is_sampled = np.append(hashes <= max_hash, False)
        is_sampled[offsets] = True
        sampled_indices = np.flatnonzero(is_sampled[:-1])
        return {
            output_col: build_list_array(
                hashes[sampled_indices], np.searchsorted(sampled_indices, offsets)
            )
        }

    return with_arrow_columns(
        docs_df,
        compute_sketches,
        f"`{output_col}` array<bigint>",
        to_valid_utf8(text_col),
    )


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def estimate_containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of ``query`` shingles in ``reference``. An empty query scores 1 if both are empty, else 0."""
    containment = try_divide(size(array_intersect(query, reference)), size(query))
    return coalesce(containment, (size(reference) == 0).cast("double"))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches. Returns 1 if both are empty."""
    similarity = try_divide(
        size(array_intersect(left, right)), size(array_union(left, right))
    )
    return when(left == right, 1.0).otherwise(similarity)


def merge(left: Column, right: Column, scale: int = SCALE) -> Column:
    """Merge two sketches into the sketch of the union of their texts' shingles."""
    union = sort_array(array_union(left, right))
    return F.filter(
        union, lambda value, index: (value <= _max_sketch_hash(scale)) | (index == 0)
    )


def estimate_distinct_shingles(
    sketches_df: DataFrame, group_cols: Sequence[str], scale: int = SCALE
) -> DataFrame:
    """Estimate each group's distinct shingle count (``n_shingles``) from the union of its ``sketch`` values.

    Sketches are exploded to one row per hash before aggregation, so groups can be arbitrarily large.
    """
    hashes_df = sketches_df.select(
        struct(*group_cols).alias("key"), explode_outer("sketch").alias("hash")
    )
    sampled_hash = when(col("hash") <= _max_sketch_hash(scale), col("hash"))
    return (
        hashes_df.groupBy("key")
        .agg((count_distinct(sampled_hash) * scale).alias("n_shingles"))
        .select("key.*", "n_shingles")
    )
