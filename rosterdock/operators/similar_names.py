"""Similarity join that finds all name pairs within edit distance two, without an all-pairs comparison.

Split the shorter name of a pair into chunks. Two edits affect at most two chunks, so the substrings before, between
and after them also appear in the other name, shifted by any insertions or deletions. Names are joined on a signature
(a hash of those substrings) for every combination of chunks and shifts, and edit distance is computed only for the
resulting candidate pairs. There are no false negatives, and the number of signatures is independent of name length.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, levenshtein

MAX_EDIT_DISTANCE = 2

_NUM_CHUNKS = 8
# For each length difference that two edits can produce, the possible shifts caused by the first edited chunk.
_SHIFTS_BY_LENGTH_DIFF = {0: (-1, 0, 1), 1: (0, 1), 2: (0, 1, 2)}
_ALIGNMENTS = [
    (first_chunk, second_chunk, length_diff, shift)
    for first_chunk, second_chunk in combinations(range(_NUM_CHUNKS), 2)
    for length_diff, shifts in _SHIFTS_BY_LENGTH_DIFF.items()
    for shift in (shifts if second_chunk > first_chunk + 1 else (0,))
]
_UNSHIFTED_ALIGNMENTS = [
    alignment for alignment in _ALIGNMENTS if alignment[2:] == (0, 0)
]


def find_similar_names(names: DataFrame, blocking_key: Sequence[str]) -> DataFrame:
    """Return similar but unequal ``name``, ``other_name`` pairs within each block, with their ``name_distance``.

    ``names`` must hold distinct rows of the ``blocking_key`` columns and ``name``. Each pair appears once, with the
    shorter name first.
    """
    shorter = _build_signatures(names, blocking_key, _UNSHIFTED_ALIGNMENTS)
    longer = _build_signatures(names, blocking_key, _ALIGNMENTS).withColumnRenamed(
        "name", "other_name"
    )
    # Force a sort-merge join: Spark's size estimates ignore rows added by generators, so it could broadcast either side.
    return (
        longer.join(shorter.hint("merge"), ["signature", *blocking_key])
        .filter("struct(length(name), name) < struct(length(other_name), other_name)")
        .select(
            *blocking_key,
            "name",
            "other_name",
            levenshtein("name", "other_name", MAX_EDIT_DISTANCE).alias("name_distance"),
        )
        .filter("name_distance >= 0")
        .distinct()
    )


def _build_signatures(
    names: DataFrame, blocking_key: Sequence[str], alignments: Sequence[tuple[int, ...]]
) -> DataFrame:
    def offset_sql(chunk_index: str) -> str:
        return f"int(size * ({chunk_index}) DIV {_NUM_CHUNKS})"

    prefix = f"left(name, {offset_sql('first')})"
    middle = f"substring(name, {offset_sql('first + 1')} + shift + 1, {offset_sql('second')} - {offset_sql('first + 1')})"
    suffix = f"substring(name, {offset_sql('second + 1')} + growth + 1)"
    alignments_sql = f"inline(array({', '.join(map(str, alignments))})) AS (first, second, growth, shift)"
    return (
        names.selectExpr(
            *blocking_key, "name", "length(name) AS length", alignments_sql
        )
        .withColumn("size", col("length") - col("growth"))
        .selectExpr(
            *blocking_key,
            "name",
            f"xxhash64(size, first, second, {prefix}, {middle}, {suffix}) AS signature",
        )
    )
