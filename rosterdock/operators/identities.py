"""Entity resolution for member ids: duplicate enrollment detection and household clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    greatest,
    least,
    levenshtein,
    lit,
    lower,
    trim,
)

from rosterdock.operators.components import connected_components
from rosterdock.operators.joins import join_lookup
from rosterdock.operators.similar_names import MAX_EDIT_DISTANCE, find_similar_names
from rosterdock.schema import PLACEHOLDER_ID
from rosterdock.sources.tables import materialize, scratch_tables

# Blocks (same birth date and zip) up to this size are compared pairwise, which is cheaper than hashing their names.
MAX_PAIRWISE_BLOCK_SIZE = 64
# A phone number or email address shared by more members than this is a placeholder or an office, not a household.
MAX_MEMBERS_PER_CONTACT = 20

_BLOCKING_KEYS = ["dob", "zip5"]


def _exclude_placeholder_ids(members_df: DataFrame) -> DataFrame:
    return members_df.filter(col("member_id") != PLACEHOLDER_ID)


def _get_distinct_identities(members_df: DataFrame) -> DataFrame:
    """Return the distinct, non-null combinations of id, birth date, zip and normalized name."""
    normalized_name = concat(
        lower(trim("first_name")), lit(" "), lower(trim("last_name"))
    )
    complete_df = _exclude_placeholder_ids(members_df).dropna(
        subset=["first_name", "last_name", *_BLOCKING_KEYS]
    )
    return complete_df.select(
        "member_id", *_BLOCKING_KEYS, normalized_name.alias("name")
    ).distinct()


def _find_matching_pairs(
    identities_df: DataFrame, max_pairwise_block_size: int
) -> DataFrame:
    """Return ``member_id``, ``other_id`` and ``name_distance`` per match; pairs may repeat or be in either order."""
    block_sizes_df = (
        identities_df.groupBy(*_BLOCKING_KEYS)
        .agg(count("*").alias("block_size"))
        .filter("block_size > 1")
    )
    is_large_block = col("block_size") > max_pairwise_block_size
    observation = Observation()
    candidates_df = join_lookup(
        identities_df, block_sizes_df, _BLOCKING_KEYS, "inner"
    ).observe(observation, count_if(is_large_block).alias("in_large_blocks"))
    # Candidates contain PII (names and birth dates), so only the matched ids may persist beyond this step.
    with scratch_tables(identities_df.sparkSession) as materialize_temp:
        candidates_df = materialize_temp(candidates_df)
        matches_df = _compare_pairwise(
            candidates_df.filter(~is_large_block).drop("block_size")
        )
        if observation.get["in_large_blocks"]:
            matches_df = matches_df.unionByName(
                _compare_by_signature(
                    candidates_df.filter(is_large_block).drop("block_size")
                )
            )
        return materialize(matches_df, "matches")


def _rename_for_self_join(identities_df: DataFrame) -> DataFrame:
    return identities_df.withColumnsRenamed(
        {"member_id": "other_id", "name": "other_name"}
    )


def _compare_pairwise(identities_df: DataFrame) -> DataFrame:
    return (
        identities_df.join(_rename_for_self_join(identities_df), _BLOCKING_KEYS)
        .filter("member_id < other_id")
        .select(
            "member_id",
            "other_id",
            levenshtein("name", "other_name", MAX_EDIT_DISTANCE).alias("name_distance"),
        )
        .filter("name_distance >= 0")
    )


def _compare_by_signature(identities_df: DataFrame) -> DataFrame:
    # Each name explodes into hundreds of rows, so repartition explicitly to stop AQE from coalescing small partitions.
    num_partitions = identities_df.sparkSession.sparkContext.defaultParallelism
    names_df = (
        identities_df.select(*_BLOCKING_KEYS, "name")
        .distinct()
        .repartition(num_partitions)
    )
    similar_names_df = find_similar_names(names_df, _BLOCKING_KEYS).union(
        names_df.selectExpr("*", "name", "0")
    )
    name_matches_df = join_lookup(
        identities_df, similar_names_df, [*_BLOCKING_KEYS, "name"], "inner"
    )
    pairs_df = join_lookup(
        name_matches_df,
        _rename_for_self_join(identities_df),
        [*_BLOCKING_KEYS, "other_name"],
        "inner",
    )
    return pairs_df.filter("member_id != other_id").select(
        "member_id", "other_id", "name_distance"
    )


def find_probable_duplicates(
    members_df: DataFrame, max_pairwise_block_size: int = MAX_PAIRWISE_BLOCK_SIZE
) -> DataFrame:
    """Find all id pairs with the same birth date and zip whose names are within an edit distance of two."""
    return (
        _find_matching_pairs(
            _get_distinct_identities(members_df), max_pairwise_block_size
        )
        .groupBy(
            least("member_id", "other_id").alias("low_member_id"),
            greatest("member_id", "other_id").alias("high_member_id"),
        )
        .agg(F.min("name_distance").alias("name_distance"))
    )


def resolve_identities(members_df: DataFrame, reviews_df: DataFrame) -> DataFrame:
    """Assign each member id a ``person_id`` by transitively linking probable duplicates and confirmed reviews.

    Ids with the same name, birth date and zip are linked to the smallest among them, and only that id is matched with
    other names. This yields the same connected components as linking all pairs, with a linear number of edges.
    """
    ids_df = _exclude_placeholder_ids(members_df).select("member_id").distinct()
    identities_df = _get_distinct_identities(members_df)
    canonical_ids_df = identities_df.groupBy(*_BLOCKING_KEYS, "name").agg(
        F.min("member_id").alias("anchor"), count("*").alias("namesakes")
    )
    exact_matches_df = join_lookup(
        identities_df,
        canonical_ids_df.filter("namesakes > 1"),
        [*_BLOCKING_KEYS, "name"],
        "inner",
    ).select("member_id", "anchor")
    fuzzy_matches_df = _find_matching_pairs(
        canonical_ids_df.selectExpr("anchor AS member_id", *_BLOCKING_KEYS, "name"),
        MAX_PAIRWISE_BLOCK_SIZE,
    )
    confirmed_df = reviews_df.filter("same_person").select(
        "left_member_id", "right_member_id"
    )
    for id_column in confirmed_df.columns:
        confirmed_df = join_lookup(
            confirmed_df, ids_df.toDF(id_column), [id_column], "left_semi"
        )
    edges_df = exact_matches_df.union(fuzzy_matches_df.drop("name_distance")).union(
        confirmed_df
    )
    return connected_components(ids_df, edges_df).toDF(
        "member_id", "person_id", "person_ids"
    )


def cluster_households(
    members_df: DataFrame, max_members_per_contact: int = MAX_MEMBERS_PER_CONTACT
) -> DataFrame:
    """Assign each member id to a cluster of ids connected by shared phone numbers or email addresses."""
    valid_members_df = _exclude_placeholder_ids(members_df)
    contact_keys = ["kind", "contact"]
    contacts_df = valid_members_df.selectExpr(
        "member_id", "posexplode(array(phone, lower(trim(email)))) AS (kind, contact)"
    )
    contacts_df = contacts_df.filter("contact != ''").distinct()
    contact_stats_df = contacts_df.groupBy(*contact_keys).agg(
        F.min("member_id").alias("anchor"), count("*").alias("holders")
    )
    edges_df = join_lookup(
        contacts_df,
        contact_stats_df.filter(col("holders").between(2, max_members_per_contact)),
        contact_keys,
        "inner",
    )
    clusters_df = connected_components(
        valid_members_df.select("member_id").distinct(),
        edges_df.select("member_id", "anchor"),
    )
    return clusters_df.toDF("member_id", "cluster_id", "cluster_size")
