"""Exact Jaccard set similarity self-join using a token-group matrix (Li, Yu and Koudas, VLDB 2021).

Similar sets are partitioned into groups of bounded size. Each group stores the union of its members' tokens, which is
its row of the matrix. A set's overlap with that union is an upper bound on its overlap with any member, so groups with
too little overlap can be pruned. The choice of groups affects performance, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    collect_list,
    explode,
    explode_outer,
    expr,
    flatten,
    greatest,
    lit,
    size,
    sort_array,
    struct,
)

from rosterdock.llm.batches import flatten_lists, offsets_to_parent_indices
from rosterdock.operators.joins import join_lookup

# Target number of tokens per group. Each member counts as at least MEMBER_LOAD tokens.
GROUP_LOAD = 2**18
MEMBER_LOAD = 512
SKETCH_TOKENS = 16
_TOKENS_PER_PRODUCT = 4096


def build_groups(sets: DataFrame, group_load: int = GROUP_LOAD) -> DataFrame:
    """Return one row per group with its ``group_id``, ``label``, ``members`` and the sorted ``union`` of their tokens.

    ``sets`` has a unique ``set_id``, a ``copies`` count, ``tokens`` in ascending order and a nullable ``label``.
    Sets are clustered by label and by the most frequent token in their bottom-k sketch. Tokens far above the sketch's
    median frequency are skipped because they come from boilerplate. Each cluster (``family``) is then hash-partitioned
    into as many groups as its size requires.
    """
    load = greatest(size("tokens"), lit(MEMBER_LOAD)).alias("load")
    sketches = sets.select(
        "set_id",
        "label",
        load,
        explode(F.slice("tokens", 1, SKETCH_TOKENS)).alias("token"),
    )
    non_boilerplate = (
        "filter(marks, mark -> mark.count <= 4 * marks[size(marks) DIV 2].count)"
    )
    clusters = (
        join_lookup(sketches, sketches.groupBy("token").count(), ["token"], "inner")
        .groupBy("set_id", "label", "load")
        .agg(sort_array(collect_list(struct("count", "token"))).alias("marks"))
        .selectExpr(
            "set_id",
            "load",
            f"xxhash64(array_max({non_boilerplate}).token, label) AS family",
        )
    )
    group_counts = clusters.groupBy("family").agg(
        ceil(F.sum("load") / group_load).alias("parts")
    )
    assignments = join_lookup(clusters, group_counts, ["family"], "inner")
    assignments = assignments.selectExpr(
        "set_id", "xxhash64(family, pmod(xxhash64(set_id, load), parts)) AS group_id"
    )
    members = collect_list(struct("set_id", "copies", "tokens")).alias("members")
    return (
        sets.join(assignments, "set_id")
        .groupBy("group_id")
        .agg(
            expr(
                "if(count(label) = count(*) AND min(label) = max(label), min(label), NULL) AS label"
            ),
            members,
        )
        .withColumn("union", sort_array(array_distinct(flatten("members.tokens"))))
    )


def build_probes(groups: DataFrame, min_percent: int) -> DataFrame:
    """Return one row per group and probe ``token``, the join key for finding links to other groups.

    Uses prefix filtering, with tokens ordered by the number of groups containing them. Two sets with a required overlap
    of k must share a token followed by at least k - 1 others in both, so only these prefix tokens are probes. A set
    with many tokens unique to its group needs no probes, and a passage found in most groups is a probe only for sets
    that contain little else. ``smallest`` and ``largest`` are the group's minimum and maximum member sizes.
    """
    group_tokens = groups.select("group_id", explode("union").alias("token"))
    shared_tokens = (
        join_lookup(
            group_tokens,
            group_tokens.groupBy("token").count().filter("count > 1"),
            ["token"],
            "inner",
        )
        .groupBy("group_id")
        .agg(
            sort_array(collect_list(struct("count", "token")))["token"].alias(
                "crossing"
            )
        )
    )
    min_overlap = f"(size(tokens) * {min_percent}L + 99) DIV 100"
    prefix = f"slice(reverse(array_intersect(crossing, tokens)), int({min_overlap}), size(tokens))"
    probes = groups.join(shared_tokens, "group_id").selectExpr(
        "group_id",
        "label",
        "array_min(transform(members.tokens, tokens -> bigint(size(tokens)))) AS smallest",
        "array_max(transform(members.tokens, tokens -> bigint(size(tokens)))) AS largest",
        f"array_distinct(flatten(transform(members.tokens, tokens -> {prefix}))) AS token",
    )
    return probes.withColumn("token", explode_outer("token")).filter(
        "token IS NOT NULL"
    )


def find_candidate_pairs(
    probes: DataFrame, min_percent: int, query_probes: DataFrame | None = None
) -> DataFrame:
    """Return the group pairs (``group_id``, ``other_id``) that share a probe but no label and pass the size filter.

    If ``query_probes``, a subset of ``probes``, is given, return only pairs that involve one of those probes.
    """
    other_probes = probes.toDF(
        "other_id", "other_label", "other_smallest", "other_largest", "token"
    )
    size_filter = f"100 * largest >= {min_percent} * other_smallest AND 100 * other_largest >= {min_percent} * smallest"
    return (
        (probes if query_probes is None else query_probes)
        .join(other_probes, "token")
        .filter(
            f"group_id != other_id AND (label = other_label) IS NOT TRUE AND {size_filter}"
        )
        .selectExpr(
            "least(group_id, other_id) AS group_id",
            "greatest(group_id, other_id) AS other_id",
        )
        .distinct()
    )


def select_minority_probes(probes: DataFrame) -> DataFrame:
    """Drop the probes with each token's most common label. Every candidate pair involves a remaining probe."""
    counts = probes.filter("label IS NOT NULL").groupBy("token", "label").count()
    most_common_labels = counts.groupBy("token").agg(
        F.max(struct("count", "label"))["label"].alias("label")
    )
    return join_lookup(probes, most_common_labels, ["token", "label"], "left_anti")


def open_groups(groups: DataFrame, pairs: DataFrame, min_percent: int) -> DataFrame:
    """Compare members within each group and across the candidate ``pairs``, without emitting individual links.

    Each comparison yields one row per linked ``set_id``. ``root`` is the smallest ID reachable within that comparison,
    and ``n_links`` is the set's link count there, weighted by each neighbour's ``copies``.
    """
    groups = groups.drop("label")
    other_groups = groups.toDF("other_id", "other_members", "other_union")
    cross_group = (
        pairs.join(groups, "group_id")
        .join(other_groups, "other_id")
        .drop("group_id", "other_id")
    )
    within_group = groups.filter("size(members) > 1").drop("group_id")

    def compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = (
                _Group.all_of(batch[f"{prefix}members"], batch[f"{prefix}union"])
                for prefix in ("", "other_")
            )
            results = [
                _find_links(one, other if len(other.ids) else one, min_percent)
                for one, other in zip(*sides)
            ]
            yield pa.record_batch(
                list(np.hstack(results)), ["set_id", "root", "n_links"]
            )

    comparisons = within_group.unionByName(cross_group, allowMissingColumns=True)
    return comparisons.mapInArrow(
        compare_groups, "set_id bigint, root bigint, n_links bigint"
    )


class _Group(NamedTuple):
    """A group's members, their flattened tokens, each token's member index (``owners``) and the token union."""

    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    owners: np.ndarray
    union: np.ndarray

    @classmethod
    def all_of(cls, members: pa.Array, unions: pa.Array) -> Iterator[_Group]:
        ids, copies, sets = members.flatten().flatten()
        ids, copies, (tokens, token_offsets) = (
            ids.to_numpy(),
            copies.to_numpy(),
            flatten_lists(sets),
        )
        union_tokens, union_offsets = flatten_lists(unions)
        start = 0
        for row, n_members in enumerate(
            members.value_lengths().fill_null(0).to_pylist()
        ):
            member_slice = slice(start, start + n_members)
            offsets = token_offsets[start : start + n_members + 1]
            group_tokens = tokens[offsets[0] : offsets[-1]]
            union = union_tokens[union_offsets[row] : union_offsets[row + 1]]
            yield cls(
                ids[member_slice],
                copies[member_slice],
                np.diff(offsets),
                group_tokens,
                offsets_to_parent_indices(offsets),
                union,
            )
            start += n_members

    def qualifying(self, union: np.ndarray, min_percent: int) -> _Group:
        """Return the members that overlap ``union`` enough to allow a link, keeping only their tokens in ``union``."""
        token_mask = (
            union[np.searchsorted(union, self.tokens) % len(union)] == self.tokens
        )
        member_mask = (
            100 * np.bincount(self.owners[token_mask], minlength=len(self.ids))
            >= min_percent * self.sizes
        )
        token_mask &= member_mask[self.owners]
        owners = (np.cumsum(member_mask) - 1)[self.owners[token_mask]]
        return _Group(
            *(column[member_mask] for column in self[:3]),
            self.tokens[token_mask],
            owners,
            self.union,
        )

    def incidence(self, columns: np.ndarray, start: int, width: int) -> np.ndarray:
        """Build ``width`` columns of the member-token incidence matrix from ``start``, given each token's column."""
        matrix = np.zeros((len(self.ids), width), np.float32)
        in_range = (columns >= start) & (columns < start + width)
        matrix[self.owners[in_range], columns[in_range] - start] = 1
        return matrix


def _find_links(one: _Group, other: _Group, min_percent: int) -> np.ndarray:
    """Return a 3-row array of IDs, roots and link counts for members linked across two groups or within one."""
    is_self_join = one is other
    if not is_self_join:
        one, other = one.qualifying(other.union, min_percent), other.qualifying(
            one.union, min_percent
        )
    if not (len(one.ids) and len(other.ids)):
        return np.empty((3, 0), np.int64)
    overlaps = _count_overlaps(one, other)
    is_similar = 100 * overlaps >= min_percent * (
        one.sizes[:, None] + other.sizes - overlaps
    )
    roots, other_roots = _min_reachable_ids(is_similar, one.ids, other.ids)
    adjacency = is_similar & (one.ids[:, None] != other.ids)
    result = np.stack([one.ids, roots, adjacency @ other.copies])
    if not is_self_join:
        result = np.hstack(
            [result, np.stack([other.ids, other_roots, one.copies @ adjacency])]
        )
    return result[:, result[2] > 0]


def _count_overlaps(one: _Group, other: _Group) -> np.ndarray:
    """Count the shared tokens for each pair of members. All tokens of ``other`` must be in ``one.union``."""
    columns = np.searchsorted(one.union, one.tokens)
    other_columns = np.searchsorted(one.union, other.tokens)
    overlaps = np.zeros((len(one.ids), len(other.ids)), np.int64)
    for start in range(0, len(one.union), _TOKENS_PER_PRODUCT):
        width = min(_TOKENS_PER_PRODUCT, len(one.union) - start)
        product = (
            one.incidence(columns, start, width)
            @ other.incidence(other_columns, start, width).T
        )
        overlaps += product.astype(np.int64)
    return overlaps


def _min_reachable_ids(
    adjacency: np.ndarray, ids: np.ndarray, other_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    while True:
        other_ids = np.where(
            adjacency, np.minimum(ids[:, None], other_ids), other_ids
        ).min(axis=0)
        next_ids = np.where(adjacency, other_ids, ids[:, None]).min(axis=1)
        if np.array_equal(next_ids, ids):
            return ids, other_ids
        ids = next_ids
